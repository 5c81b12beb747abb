"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fraudmart.llm.texts import slices


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct so their names cannot collide with an operator's columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``results``. A result replaces any column of the same name in place."""
    result_columns = {
        name.lower(): value.alias(name) for name, value in results.items()
    }
    columns = [
        result_columns.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*columns, *result_columns.values())


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    packed = docs.select(pack_row(), result.alias("result"))
    return unpack_row(
        packed,
        {name: col("result")[name] for name in packed.schema["result"].dataType.names},
    )


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest to shuffle in place of the full text. Null is treated as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def sanitize_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, since Arrow rejects them."""
    return make_valid_utf8(col(text_col).cast("string"))


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice a task's batches by ``text`` size so that working memory is independent of Spark's batch size."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slices(pc.binary_length(batch["text"]))
        )


def apply_text_udf(
    func: Callable[..., dict],
    fields: dict[str, pa.DataType],
    text_col: str,
    *extra_cols: Column
) -> Column:
    """Apply ``func`` to batches of text and ``extra_cols``, converting the dict it returns to a ``fields`` struct."""
    result_type = pa.struct(fields)

    @arrow_udf(from_arrow_type(result_type))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.record_batch(
                func(*batch.columns), pa.schema(result_type)
            ).to_struct_array()

    return process_batches(struct(sanitize_utf8(text_col).alias("text"), *extra_cols))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``id``, ``text`` and a binary ``label`` for at most ``max_rows`` ids, sampled from ``labels`` by hash.

    Null labels are ignored, and an id with multiple labels gets the maximum. Only the sampled labels are
    broadcast, so no text is shuffled.
    """
    binary_labels = labels.select(
        col(id_col).alias("id"),
        (col("label").cast("int") > 0).cast("int").alias("label"),
    )
    ordered_labels = (
        binary_labels.dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
    )
    texts = docs.select(col(id_col).alias("id"), sanitize_utf8(text_col).alias("text"))
    return texts.join(broadcast(ordered_labels.limit(max_rows)), "id")
