from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr

from fraudmart.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    explode_copies,
    with_prefix_sums,
)
from fraudmart.llm.queries import source_mix
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import rows

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(remaining.values())
        over_cap = [
            source
            for source, weight in remaining.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in remaining.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del remaining[source]


def assert_meets_targets(plan: list, weights: dict) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        group = by_source[source]
        assert [(row.source_size, row.target) for row in group] == [
            (sizes[source], pytest.approx(target))
        ] * len(group)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6
        )
        copies = {row.copies for row in group if row.size} or {0}
        assert max(copies) <= min(3, min(copies) + 1)


def test_query_meets_source_targets(spark, sample_corpus):
    docs = read_sample_rows(sample_corpus, "documents")
    plan = collect_by_id(source_mix(spark, sample_corpus))
    assert [plan[row["doc_id"]].size for row in docs] == [
        len(split_words(row["text"])) for row in docs
    ]
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted({row["source"] for row in docs}))
    }
    assert_meets_targets(list(plan.values()), weights)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, configure):
    counts = {"B": 600, "a": 2, "b": 90, "c": 1, "￮": 40, "😀": 300, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [
            (n, "w " * (n % 7 + 1) * (source != "c"), source)
            for n, source in enumerate(sources)
        ],
    )
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights).collect()
    assert_meets_targets(plan, dict(zip(counts, (1, 2, 3, 1, 2, 3, 1))))

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed = explode_copies(plan_mix(docs.repartition(5), weights))
    assert rows(mixed, "doc_id", "epoch") == sorted(
        (row.doc_id, n + 1) for row in plan for n in range(row.copies)
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = expr("CASE doc_id % 4 WHEN 0 THEN 1 WHEN 1 THEN 4 WHEN 2 THEN 0 END")
    plan = plan_mix(
        docs,
        spark.createDataFrame([("a", 1.0)], WEIGHT_SCHEMA),
        share=0.04,
        quality=quality,
    )
    sampled = Counter(row.doc_id % 4 for row in plan.filter("copies = 1").collect())
    assert (
        sampled.total() == 1_200
        and set(sampled) == {0, 1}
        and 3.2 < sampled[1] / sampled[0] < 4.6
    )


def test_prefix_sums_span_range_partitions_of_large_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = with_prefix_sums(
        spark.range(1_000).withColumn("group", col("id") < 900),
        ["group"],
        ["id"],
        ["id"],
    )
    expected = [
        *accumulate(range(899), initial=0),
        *accumulate(range(900, 999), initial=0),
    ]
    assert rows(result, "id", "id_before") == list(enumerate(expected))


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, "a b", None),
        (1, None, None),
        (2, "", "empty"),
        (3, "a b c", "twice"),
        (3, "a b c", "twice"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*edge_cases, (4, "w " * 300_000, "unwanted")]),
        "size",
        "target",
    )
    weights = spark.createDataFrame(
        [(None, 1.0), ("empty", 1.0), ("twice", 1.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    plan = plan_mix(docs, weights).collect()
    assert_clashing_columns_preserved(plan)
    assert Counter(
        (row.doc_id, row.size, row.target, row.taken) for row in plan
    ) == Counter(
        [
            (None, 2, 6, 6),
            (1, 0, 6, 0),
            (2, 0, 0, 0),
            (3, 3, 18, 9),
            (3, 3, 18, 9),
            (4, 300_000, 0, 0),
        ]
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, (1, 2))).collect() == []
