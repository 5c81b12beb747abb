"""Data profiling for the string columns of the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, lit

from fraudmart.operators.rows import create_values_df
from fraudmart.sources.tables import read_table

LEGACY_COLUMN_WIDTH = 128
PROFILED_TABLES = (
    "card_transactions",
    "cards",
    "accounts",
    "client_snapshots",
    "terminal_snapshots",
    "blacklist_snapshots",
)


def profile_text_columns(df: DataFrame, width: int = LEGACY_COLUMN_WIDTH) -> DataFrame:
    """Return one row of metrics per string column, computed in a single scan.

    Each distinct value is evaluated once and weighted by its count.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value_counts_df = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts_df = create_values_df(
        df.sparkSession, lit(string_columns), "column_name"
    ).withColumn("count", lit(0))
    metric_conditions = {
        "row_count": "true",
        "null_count": "value IS NULL",
        "empty_count": "value = ''",
        "padded_count": "value LIKE ' %' OR value LIKE '% '",
        "too_long_count": f"length(value) > {width}",
    }
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in metric_conditions.items()
            ),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the source tables, including values too long for 128-character columns."""
    profile_dfs = [
        profile_text_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    ]
    return reduce(DataFrame.unionByName, profile_dfs)
