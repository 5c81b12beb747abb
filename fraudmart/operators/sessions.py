"""Gap-based sessionization of time intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_session_start(
    intervals_df: DataFrame, key: str, max_gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to each interval from ``start_dt`` to ``end_dt``. Intervals may overlap.

    Pre-aggregate events into one interval per key and time slot, with slots no wider than ``max_gap``. The
    size of each window partition is then bounded by the time range, regardless of the key's event volume.
    """
    window = Window.partitionBy(key).orderBy("start_dt", "end_dt")
    gap = col("start_dt") - F.max("end_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(gap.isNull() | (gap > max_gap), col("start_dt"))
    marked_df = intervals_df.withColumn("session_start", new_session_start)
    return marked_df.withColumn("session_start", F.max("session_start").over(window))
