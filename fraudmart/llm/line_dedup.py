"""Removal of boilerplate lines shared across many sites, such as cookie notices, licences and share buttons.

The threshold applies to distinct sites, so a line repeated on every page of a single site is kept.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fraudmart.llm.frames import text_digest, unpack_row, pack_row
from fraudmart.llm.texts import WHITE_SPACE, WORD_PATTERN
from fraudmart.operators.joins import skew_aware_join
from fraudmart.storage.scratch import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STANDARD_ERRORS = 6


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 5,
    *,
    spare_mirrors: bool = False,
    sketch_bits: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds and compared after trimming whitespace. With ``spare_mirrors``, a text that would
    lose all its words is left unchanged: it is a mirrored page, and document deduplication keeps one copy.

    Blank lines are always kept. Null text stays null; null and empty texts have zero lines. Null sites count as one
    site, and null ids are valid. Duplicate rows get the same result and add no sites. Empty input gives empty output.
    """
    doc_key = struct(
        col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")
    ).alias("key")
    # Compute the key in a separate projection; otherwise Spark rehashes the text for every exploded line.
    keyed_docs = docs.select(
        doc_key, xxhash64(site_col).alias("site"), _split_lines(text_col).alias("lines")
    )
    exploded = keyed_docs.select(
        "key", "site", posexplode_outer("lines").alias("place", "line")
    )
    trimmed = exploded.withColumn("line", _trim_line(col("line"))).filter(
        col("line") != ""
    )
    occurrences = materialize(trimmed.withColumn("line", text_digest("line")))

    removed_lines = skew_aware_join(
        occurrences,
        find_shared_lines(occurrences, min_sites, sketch_bits),
        "line",
        "left_semi",
    )
    removed_positions = removed_lines.groupBy("key").agg(
        collect_set("place").alias("places")
    )
    joined = skew_aware_join(
        docs.select(doc_key, pack_row()), removed_positions, "key", "left"
    )

    text = col("row")[text_col]
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "places")
    cleaned = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    joined = joined.withColumn("lines", _split_lines(text)).withColumn(
        "cleaned", cleaned
    )
    use_cleaned = (
        col("cleaned").rlike(WORD_PATTERN)
        if spare_mirrors
        else col("cleaned").isNotNull()
    )
    results = {
        text_col: when(use_cleaned, col("cleaned")).otherwise(text),
        "n_lines": when(text != "", size("lines")).otherwise(0).cast("long"),
        "n_removed_lines": when(use_cleaned, size("places")).otherwise(0).cast("long"),
    }
    return unpack_row(joined, results)


def find_shared_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return the ``line`` values that occur with at least ``min_sites`` distinct ``site`` values.

    Each task aggregates a line's sites into a HyperLogLog sketch of at most ``2 ** sketch_bits`` registers. The
    sketches are then merged, so a line on a million sites costs a few kilobytes per task. Exact distinct counts
    are computed only for lines whose estimate is too close to the threshold to be reliable.
    """
    margin = 1 + min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    sketches = occurrences.groupBy("line").agg(
        hll_sketch_agg("site", sketch_bits).alias("sites")
    )
    estimates = sketches.select("line", hll_sketch_estimate("sites").alias("estimate"))
    candidates = materialize(estimates.filter(col("estimate") >= min_sites - margin))

    is_above_margin = col("estimate") > min_sites + margin
    borderline = skew_aware_join(
        occurrences, candidates.filter(~is_above_margin), "line", "left_semi"
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    return (
        candidates.filter(is_above_margin)
        .select("line")
        .union(exact_counts.filter(col("sites") >= min_sites).select("line"))
    )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` with a character set decodes the whole line, so it runs only if needed."""
    whitespace_checks = [
        predicate(char)
        for char in WHITE_SPACE
        for predicate in (line.startswith, line.endswith)
    ]
    return when(greatest(*whitespace_checks), btrim(line, lit(WHITE_SPACE))).otherwise(
        line
    )
