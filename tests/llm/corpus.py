"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)
LABEL = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "result",
        "id",
        "node",
        "block",
        "bucket",
        "line",
        "lines",
        "place",
        "blob",
        "label",
        "count",
    ),
    *(
        "range",
        "weight",
        "words",
        "others",
        "component",
        "vector",
        "shard",
        "candidates",
        "_key_hash",
        "a.b c",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\n",
    "one",
    "\0",
    "naïve 😀 日本語 x y",
    "a\r\nb\vc\fd  e\n",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(DOCUMENT, rows))


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(LABEL, rows))


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    assert {row[name] for row in rows for name in CLASHING_NAMES} == {"mine"}


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_sample_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
