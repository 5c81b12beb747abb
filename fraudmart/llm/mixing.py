"""Source mixing to target weights with Efraimidis-Spirakis sampling, using only built-in Spark functions.

A source's target is first filled with complete epochs. The remainder is a weighted sample without replacement:
each document gets an exponentially distributed sampling key, divided by its quality weight, and documents are
selected in key order until their cumulative word count reaches the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudmart.llm.frames import unpack_row, pack_row
from fraudmart.llm.texts import WORD_PATTERN
from fraudmart.operators.joins import skew_aware_join
from fraudmart.storage.scratch import materialize

# Characters that are rare in prose. A text's weight is halved when they make up 1% of it.
NOISE_PATTERN = "[#*$%&|<>!]"
NOISE_PENALTY = 100


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    *,
    quality: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies). Sizes are in words.

    The budget, ``share`` of the total word count, is allocated by each ``source``'s ``weight`` in ``weights``. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. Documents are never
    split, so a source misses its target by at most half a document. ``quality`` defaults to :func:`prose_weight`.
    The result is deterministic for a given seed, regardless of row order or partitioning.

    Null sources and ids are valid. Sources without a positive weight are not sampled. Null or empty texts have
    size 0 and no copies. Documents with null or non-positive quality are sampled last. Ties are broken by id.
    Rows with the same id, source and text all count and are sampled together. Empty input produces empty output.
    """
    doc_key = struct(
        col(id_col).alias("id"),
        _null_safe_key(source_col),
        xxhash64(text_col).alias("text_hash"),
    ).alias("key")
    word_count = coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    quality = prose_weight(text_col) if quality is None else quality
    doc_stats = docs.select(
        doc_key,
        word_count.alias("size"),
        nanvl(quality.cast("double"), lit(0.0)).alias("quality"),
    )
    sampling_units = materialize(
        doc_stats.groupBy("key", "size").agg(
            F.sum("size").alias("words"), F.max("quality").alias("quality")
        )
    ).withColumn("source", col("key.source"))

    source_sizes = sampling_units.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    targets = _allocate_source_targets(source_sizes, weights, share, max_epochs)

    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2**52
    sampling_key = when(col("quality") > 0, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )
    ranked_units = with_prefix_sums(
        sampling_units.withColumn("draw", sampling_key),
        ["source"],
        ["draw", "key"],
        ["words"],
    )

    full_epochs = floor(try_divide("target", "source_size"))
    is_sampled = col("words_before") + col("words") / 2 <= col(
        "target"
    ) - full_epochs * col("source_size")
    copies = (
        when(col("size") > 0, full_epochs + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    plan = skew_aware_join(ranked_units, targets, "source").select(
        "key", "size", "source_size", "target", copies.alias("copies")
    )

    results = {name: col(name) for name in plan.columns[1:]} | {
        "taken": col("size") * col("copies")
    }
    return unpack_row(
        skew_aware_join(docs.select(doc_key, pack_row()), plan, "key"), results
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a 1-based ``epoch`` column."""
    return plan.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(1), "copies"))
    )


def prose_weight(text_col: str) -> Column:
    """Return a quality weight in (0, 1] that decreases with the proportion of markup and exclamation marks."""
    noise_ratio = try_divide(
        regexp_count(text_col, lit(NOISE_PATTERN)), octet_length(text_col)
    )
    return 1 / (1 + NOISE_PENALTY * noise_ratio)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Build :func:`plan_mix` weights by repeating ``weight_cycle`` over the sources in code-point order, nulls last."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    rank_inputs = sources.withColumns({"is_null": isnull("source"), "sources": lit(1)})
    cycle_index = (col("sources_before") % len(weight_cycle)).cast("int")
    ranked = with_prefix_sums(rank_inputs, [], ["is_null", "source"], ["sources"])
    return ranked.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value_col>_before``, the exclusive prefix sum within each group, without moving a group to a single task.

    Rows are range-partitioned evenly and summed within each partition. Only the partition totals are then combined.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )

    def sum_preceding(
        value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    totals = partitioned.groupBy(*group_cols, "range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    partition_offsets = struct(
        *(sum_preceding(name, group_cols, ["range"]).alias(name) for name in value_cols)
    ).alias("carried")
    joined = skew_aware_join(
        partitioned,
        totals.select(*group_cols, "range", partition_offsets),
        [*group_cols, "range"],
    )
    prefix_sums = {
        f"{name}_before": col("carried")[name]
        + sum_preceding(name, [*group_cols, "range"], order_cols)
        for name in value_cols
    }
    return joined.withColumns(prefix_sums).drop("range", "carried")


def _null_safe_key(source_col: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col(source_col).alias("name")).alias("source")


def _allocate_source_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate ``min(cap, level * weight)`` to each source, at the water-filling level where they sum to the budget.

    Sources saturate in order of ``cap / weight``. Assuming that exactly the first k sources are capped gives a lower
    bound on the level, which is exact for the correct k, so the level is the maximum of these candidates.
    """
    source_weights = weights.groupBy(_null_safe_key("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    sources = source_sizes.join(source_weights, "source", "left").withColumns(
        {"weight": weight, "cap": cap, "full_at": try_divide(cap, weight)}
    )
    ranked_sources = materialize(
        with_prefix_sums(sources, [], ["full_at", "source"], ["cap", "weight"])
    )

    total_words, total_weight = (
        total or 0
        for total in ranked_sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    candidate_level = try_divide(
        share * total_words - col("cap_before"), total_weight - col("weight_before")
    )
    level = ranked_sources.agg(F.max(candidate_level)).first()[0] or 0.0
    return ranked_sources.select(
        "source", "source_size", least("cap", level * col("weight")).alias("target")
    )
