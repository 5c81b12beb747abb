"""Strict parsers for source file fields. Malformed input returns null instead of raising an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit, replace, when

from fraudmart.schemas import AMOUNT, DATE, LONG, TIME

# The only formats accepted from the feeds for IDs, dates, timestamps and amounts.
ID_PATTERN = r"[0-9]{1,18}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:,[0-9]{1,2})?"

SPREADSHEET_EPOCH = date(1899, 12, 30)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    return when(matches(text, ID_PATTERN), text).try_cast(LONG)


def parse_date(text: Column) -> Column:
    return when(matches(text, DATE_PATTERN), text).try_cast(DATE)


def parse_timestamp(text: Column) -> Column:
    return when(matches(text, TIME_PATTERN), text).try_cast(TIME)


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma. Spark's CSV reader would misread ``1046,40`` as 104640."""
    return when(
        matches(text, AMOUNT_PATTERN), replace(text, lit(","), lit("."))
    ).try_cast(AMOUNT)


def parse_serial_date(number: Column) -> Column:
    """Parse an Excel serial date, discarding the fractional part (the time of day)."""
    days = number.try_cast("double").try_cast("int")
    is_in_range = days.between(
        (date.min - SPREADSHEET_EPOCH).days, (date.max - SPREADSHEET_EPOCH).days
    )
    return date_add(lit(SPREADSHEET_EPOCH), when(is_in_range, days))
