"""Date and timestamp column expressions.

All timestamps are in the bank's local time, without a time zone. Spark's ``date_format``, ``date_trunc`` and
``unix_timestamp`` convert through the session time zone and shift timestamps that fall into a daylight-saving
gap, so these helpers avoid them. The run date is always passed explicitly.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    substring_index,
    when,
    zeroifnull,
)

RUN_TIME_OF_DAY = timedelta(hours=22)
TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)


def moment(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value}'")


def day_literal(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports any year, since a file name may be dated year 24."""
    return expr(_date_literal_sql(day))


def run_time(day: Column | date | None) -> Column:
    """Return the timestamp of the nightly run on ``day``."""
    return (day if isinstance(day, Column) else day_literal(day)).cast(
        "timestamp_ntz"
    ) + RUN_TIME_OF_DAY


def last_run_day(time: Column) -> Column:
    """Return the date of the latest nightly run at or before ``time``."""
    return (time - RUN_TIME_OF_DAY).cast("date")


def day_array(days: Sequence[date]) -> Column:
    return expr(
        f"CAST(array({', '.join(map(_date_literal_sql, days))}) AS ARRAY<DATE>)"
    )


def is_in_days(date_col: str, days: Sequence[date]) -> Column:
    """Check whether ``date_col`` is in ``days``, using a predicate that can be pushed down for data skipping."""
    return expr(
        f"{date_col} IN ({', '.join(map(_date_literal_sql, days))})"
        if days
        else "false"
    )


def day_number(day: Column | str, days: Sequence[date]) -> Column:
    """Return the 1-based index of ``day`` in ``days``."""
    return array_position(day_array(days), _to_column(day)).cast("int")


def latest_day_up_to(
    day: Column, days: Sequence[date], default: date | None = None
) -> Column:
    """Binary search the sorted ``days`` for the latest date on or before ``day``, falling back to ``default``."""
    if not days:
        return day_literal(default)
    middle = len(days) // 2
    earlier = latest_day_up_to(day, days[:middle], default)
    later = latest_day_up_to(day, days[middle + 1 :], days[middle])
    return when(day >= day_literal(days[middle]), later).otherwise(earlier)


def first_run_after(time: Column, days: Sequence[date]) -> Column:
    """Return the 1-based index of the first run strictly after ``time``, given the sorted run dates ``days``."""
    return zeroifnull(day_number(latest_day_up_to(last_run_day(time), days), days)) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def time_slot(time: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``time``, using fixed buckets of size ``width``."""
    return call_function("div", time - moment(datetime.min), lit(width))


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, or a date as ``yyyy-MM-dd``."""
    return substring_index(_to_column(time).cast("string"), ".", 1)


def day_first_text(time: Column | str) -> Column:
    """Format a timestamp as ``dd-MM-yyyy HH:mm:ss``."""
    return regexp_replace(iso_text(time), r"^(\d{4})-(\d\d)-(\d\d)", "$3-$2-$1")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _date_literal_sql(day: date | None) -> str:
    return f"DATE '{day}'" if day else "CAST(NULL AS DATE)"
