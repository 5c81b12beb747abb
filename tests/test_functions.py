"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from fraudmart.functions.parsing import (
    parse_amount,
    parse_id,
    parse_serial_date,
    parse_timestamp,
)
from fraudmart.functions.text import card_key, full_name
from fraudmart.functions.times import (
    END_OF_TIME,
    day_first_text,
    hour_start,
    iso_text,
    last_run_day,
    latest_day_up_to,
    moment,
    run_time,
    seconds_between,
)
from fraudmart.schemas import CLIENT, DATE, INT, TEXT, TIME, schema
from tests.support import at, day, make_df, rows, values


def evaluate(spark, column_fn, data_type, inputs: list) -> list:
    indexed_df = make_df(spark, schema(place=INT, value=data_type), enumerate(inputs))
    return [
        result
        for _, result in rows(indexed_df.select("place", column_fn(col("value"))))
    ]


def assert_evaluates_to(spark, column_fn, data_type, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, data_type, list(expected))))
        == expected
    )


def test_card_key_removes_only_ascii_spaces(spark):
    expected = {
        "0011 22 ": "001122",
        " ": None,
        "": None,
        None: None,
        "\t": "\t",
        "1\u00a02": "1\u00a02",
    }
    assert_evaluates_to(spark, lambda _: card_key("value"), TEXT, expected)


def test_full_name_keeps_separators_for_null_parts(spark):
    names = make_df(spark, CLIENT, [{"last_name": "Doe", "first_name": "Sam"}, {}])
    assert values(names.select(full_name()), "fio") == ["  ", "Doe Sam "]


def test_parse_amount_uses_decimal_comma(spark):
    valid = {
        "1046,40": "1046.40",
        "7,5": "7.50",
        "-0,01": "-0.01",
        "007": "7",
        "9" * 16 + ",99": "9" * 16 + ".99",
    }
    invalid = [
        "1.5",
        "1,",
        ",5",
        "1,234",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "9" * 17,
        "١",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        parse_amount,
        TEXT,
        {text: Decimal(amount) for text, amount in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_parse_id_accepts_up_to_18_ascii_digits(spark):
    invalid = ["-1", "1.0", "1 ", "9" * 19, "１", "", None]
    assert_evaluates_to(
        spark, parse_id, TEXT, {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid)
    )


def test_parse_timestamp_requires_valid_value_and_exact_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": at(3, "02:30"),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 00:00:60",
        "2024-3-1 00:00:00",
    ]
    invalid += [
        "2024-03-01T00:00:00",
        "2024-03-01 00:00:00.5",
        "0000-01-01 00:00:00",
        "2024-03-01",
    ]
    assert_evaluates_to(spark, parse_timestamp, TEXT, valid | dict.fromkeys(invalid))


def test_parse_serial_date_drops_time_of_day(spark):
    valid = {
        "45352": date(2024, 3, 1),
        "45352.99": date(2024, 3, 1),
        "4.4256E4": date(2021, 3, 1),
    }
    assert_evaluates_to(
        spark,
        parse_serial_date,
        TEXT,
        valid | dict.fromkeys(["1e30", "20240301", "NaN", "soon", None]),
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = at(3, "02:30:05.25")
    assert_evaluates_to(
        spark,
        iso_text,
        TIME,
        {
            timestamp: "2024-03-10 02:30:05",
            END_OF_TIME: "9999-12-31 23:59:59",
            None: None,
        },
    )
    assert_evaluates_to(spark, day_first_text, TIME, {timestamp: "10-03-2024 02:30:05"})
    assert_evaluates_to(spark, hour_start, TIME, {timestamp: at(3, "02:00")})
    assert_evaluates_to(
        spark,
        lambda end: seconds_between(moment(at(3, "01:30")), end),
        TIME,
        {timestamp: Decimal("3605.25")},
    )


def test_daily_run_takes_effect_at_10pm(spark):
    assert_evaluates_to(spark, run_time, DATE, {day(3): at(3, "22:00")})
    assert_evaluates_to(
        spark,
        last_run_day,
        TIME,
        {at(3, "21:59:59.999999"): day(2), at(3, "22:00"): day(3)},
    )


@pytest.mark.parametrize("numbers", [[], [3], [2, 3, 6, 7, 9]])
def test_latest_day_up_to_matches_linear_search(spark, numbers):
    days = list(map(day, numbers))
    expected = {
        day(n): max(
            (candidate for candidate in days if candidate <= day(n)), default=None
        )
        for n in range(11)
    }
    assert_evaluates_to(
        spark,
        lambda value: latest_day_up_to(value, days),
        DATE,
        expected | {None: None},
    )
