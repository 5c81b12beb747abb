"""Parse the daily branch transaction files: a header followed by lines of seven semicolon-delimited fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from fraudmart.functions.parsing import parse_amount, parse_id, parse_timestamp
from fraudmart.functions.text import empty_to_null
from fraudmart.sources.landing import TRANSACTIONS_FEED, loadable_files

LINES_PER_BLOCK = 10_000

# (field name, parser, rejection reason if parsing fails), in file order.
TYPED_FIELDS = (
    ("trans_id", parse_id, "bad_id"),
    ("trans_date", parse_timestamp, "bad_time"),
    ("amt", parse_amount, "bad_amount"),
)
TEXT_FIELDS = ("card_num", "oper_type", "oper_result", "terminal")


def read_lines(files: DataFrame) -> DataFrame:
    """Split a landing table's transaction files into data lines: ``file_path, file_date, line_no, line_text``.

    Lines are repartitioned in blocks, so uneven file sizes do not cause task skew.
    """
    lines = split(make_valid_utf8(col("content").cast("string")), r"\r?\n")
    block_starts = sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK)
    )
    line_no = col("block_no").cast("long") * LINES_PER_BLOCK + col("place") + 1
    return (
        loadable_files(files, TRANSACTIONS_FEED)
        .select("file_path", "file_date", lines.alias("lines"))
        .select("file_path", "file_date", posexplode(blocks).alias("block_no", "block"))
        .repartition("file_path", "block_no")
        .select(
            "file_path",
            "file_date",
            "block_no",
            posexplode("block").alias("place", "line_text"),
        )
        .select("file_path", "file_date", line_no.alias("line_no"), "line_text")
        .filter("line_no > 1 AND line_text != ''")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the seven fields by position and add a rejection ``reason``, which is null for valid lines."""
    raw_fields = [
        empty_to_null(get("fields", index))
        for index in range(len(TYPED_FIELDS) + len(TEXT_FIELDS))
    ]
    typed_columns = [
        parse(raw).alias(name)
        for raw, (name, parse, _) in zip(raw_fields, TYPED_FIELDS)
    ]
    text_columns = [
        raw.alias(name)
        for raw, name in zip(raw_fields[len(typed_columns) :], TEXT_FIELDS)
    ]

    reason = when(size("fields") != len(raw_fields), "field_count")
    for raw, (name, _, reason_code) in zip(raw_fields, TYPED_FIELDS):
        reason = reason.when(raw.isNotNull() & col(name).isNull(), reason_code)

    split_lines = _with_columns_evaluated_once(
        lines, split("line_text", ";").alias("fields")
    )
    return (
        _with_columns_evaluated_once(split_lines, *typed_columns)
        .select("*", *text_columns, reason.alias("reason"))
        .drop("fields")
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed transactions with their source file."""
    typed_names = [name for name, _, _ in TYPED_FIELDS]
    return parsed.filter("reason IS NULL").select(
        *typed_names, *TEXT_FIELDS, "file_date", "file_path"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number and first applicable rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_path", "file_date", "line_no", "reason", "line_text"
    )


def _with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns via a single-row generator, so filters do not re-evaluate them at every reference."""
    return df.select("*", inline(array(struct(*columns))))
