"""Tests for the generic operators, checked against plain Python reference implementations."""

from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudmart.operators import graphs
from fraudmart.operators.bloom import build_filter, probe_filter
from fraudmart.operators.conform import conform_by_name, conform_by_position
from fraudmart.operators.graphs import (
    connected_components,
    find_nearest_sources,
    find_shared_groups,
)
from fraudmart.operators.joins import anti_join, skew_aware_join, semi_join
from fraudmart.operators.rows import deduplicate_by_key
from fraudmart.operators.sequences import SlicedWindows, Windows, apply_per_key
from fraudmart.operators.skew import detect_hot_keys, detect_hot_keys_with_maxima
from fraudmart.schemas import INT, LONG, TEXT, TIME, schema
from tests.support import at, make_df, sort_rows, rows, values

SEQUENCE_SCHEMA = schema(key=TEXT, time=TIME, place=INT, value=LONG)
MEMBERSHIP_SCHEMA = schema(node=TEXT, group=TEXT)
PARAMETRIZE_WINDOWS = pytest.mark.parametrize(
    "windows", [Windows(), SlicedWindows()], ids=["whole", "sliced"]
)


@pytest.fixture(scope="module")
def sequences() -> dict[str, list[tuple]]:
    """Ordered rows per key, with skewed row counts. Half of the largest key's rows share one timestamp."""
    rng = Random(1)

    def make_sequence(key: str, size: int) -> list[tuple]:
        times = sorted(
            at(1) + timedelta(seconds=rng.choice([600, rng.randrange(3000)]))
            for _ in range(size)
        )
        return [
            (key, time, index, rng.randrange(-5, 40))
            for index, time in enumerate(times)
        ]

    return {
        key: make_sequence(key, size)
        for key, size in {"one": 1, "two": 2, "few": 7, "many": 400}.items()
    }


def make_shuffled_df(spark, sequences: dict) -> DataFrame:
    return make_df(
        spark,
        SEQUENCE_SCHEMA,
        [row for sequence in sequences.values() for row in sequence],
    ).repartition("value")


@PARAMETRIZE_WINDOWS
@pytest.mark.parametrize(
    "length", [30, 400], ids=["slices shorter than the reach", "longer slices"]
)
def test_neighbours(spark, sequences, windows, length):
    sequences = {key: sequence[:length] for key, sequence in sequences.items()}
    offsets = {"far_back": -3, "back": -1, "ahead": 2}
    result_df = windows.neighbours(
        make_shuffled_df(spark, sequences),
        ["key"],
        ["time", "place"],
        ["place"],
        offsets,
    )
    expected = [
        (
            key,
            index,
            *(
                index + offset if 0 <= index + offset < len(sequence) else None
                for offset in offsets.values()
            ),
        )
        for key, sequence in sequences.items()
        for index in range(len(sequence))
    ]
    assert rows(
        result_df, "key", "place", *(f"{name}.place" for name in offsets)
    ) == sort_rows(expected)


@PARAMETRIZE_WINDOWS
def test_running_total(spark, sequences, windows):
    result_df = windows.running_total(
        make_shuffled_df(spark, sequences),
        ["key"],
        ["time", "place"],
        col("value"),
        "total",
    )
    expected = [
        (key, index, total)
        for key, sequence in sequences.items()
        for index, total in enumerate(accumulate(row[3] for row in sequence))
    ]
    assert rows(result_df, "key", "place", "total") == sort_rows(expected)


@PARAMETRIZE_WINDOWS
def test_trailing_totals(spark, sequences, windows):
    lookback = timedelta(seconds=100)
    result_df = windows.trailing_totals(
        make_shuffled_df(spark, sequences), ["key"], "time", lookback, ["value"]
    )
    expected = [
        (
            key,
            index,
            sum(row[3] for row in sequence if time - lookback <= row[1] <= time),
        )
        for sequence in sequences.values()
        for key, time, index, _ in sequence
    ]
    assert rows(result_df, "key", "place", "value") == sort_rows(expected)


@PARAMETRIZE_WINDOWS
def test_median(spark, sequences, windows):
    result_df = windows.median(
        make_shuffled_df(spark, sequences), "key", "value", "median", min_rows=2
    )
    medians = {
        key: median_low(row[3] for row in sequence)
        for key, sequence in sequences.items()
        if key != "one"
    }
    assert rows(result_df, "key", "median") == sort_rows(
        pair for pair in medians.items() for _ in sequences[pair[0]]
    )


def test_only_hot_keys_are_sliced(spark, sequences, small_hot_keys):
    def flag_sliced_keys(df: DataFrame, windows: Windows) -> DataFrame:
        return df.select(
            "key", lit(isinstance(windows, SlicedWindows)).alias("sliced")
        ).distinct()

    sliced_by_key = dict(
        rows(apply_per_key(make_shuffled_df(spark, sequences), "key", flag_sliced_keys))
    )
    assert sliced_by_key == {"one": False, "two": False, "few": False, "many": True}


def test_hot_keys_are_detected_by_sampling(spark):
    keys_df = spark.range(900_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key"
    )
    assert rows(detect_hot_keys(keys_df, "key").table) == [(-1,)]
    hot_keys, maxima = detect_hot_keys_with_maxima(
        keys_df.withColumn("double", col("key") * 2), "key", "double"
    )
    assert (rows(hot_keys.table), maxima.double) == ([(-1,)], 998)


def test_slicing_has_no_hot_key_limit(spark, small_hot_keys):
    def select_sliced_keys(df: DataFrame, windows: Windows) -> DataFrame:
        return df.filter(lit(isinstance(windows, SlicedWindows))).distinct()

    assert (
        apply_per_key(
            spark.range(30_000).selectExpr("id % 3000 AS key"),
            "key",
            select_sliced_keys,
        ).count()
        == 3_000
    )


def test_skew_aware_join_matches_keys_of_different_types(spark):
    int_keys_df = spark.range(100).selectExpr("int(id) AS id")
    assert (
        skew_aware_join(spark.range(200), int_keys_df, "id").count()
        == skew_aware_join(int_keys_df, spark.range(200), "id").count()
        == 100
    )


def test_semi_join_is_null_safe_and_does_not_fan_out(spark):
    left_df = spark.createDataFrame(
        [(None, "x"), (1, None), (1, None), (2, "y")], "a int, b string"
    )
    right_df = spark.createDataFrame(
        [(None, "x"), (None, "x"), (1, None), (2, None)], "a int, b string"
    )
    assert rows(semi_join(left_df, right_df, ["a", "b"])) == [
        (None, "x"),
        (1, None),
        (1, None),
    ]


def test_anti_join_is_null_safe(spark):
    key_schema = schema(a=INT, b=TEXT)
    right_df = make_df(spark, key_schema, [(1, None), (None, None), (None, None)])
    left_df = make_df(
        spark, key_schema, [(1, None), (1, ""), (None, None), (None, "x"), (None, "x")]
    )
    assert rows(anti_join(left_df, right_df, ["a", "b"])) == [
        (None, "x"),
        (None, "x"),
        (1, ""),
    ]


def test_deduplicate_by_key_compares_columns_left_to_right_with_nulls_lowest(spark):
    duplicates_df = make_df(
        spark,
        schema(a=TEXT, key=INT, b=INT),
        [(None, 1, 9), ("x", 1, None), ("x", 1, 0), ("y", None, 1)],
    )
    assert rows(deduplicate_by_key(duplicates_df, "key")) == [("x", 1, 0)]


def test_conform_resolves_columns_by_name_or_position(spark):
    source_df = make_df(spark, schema(B=TEXT, a=TEXT), [("", " 7")])
    assert rows(conform_by_name(source_df, schema(a=TEXT, b=TEXT))) == [(" 7", None)]
    assert rows(conform_by_position(source_df, schema(a=TEXT, b=LONG))) == [(None, 7)]
    with pytest.raises(ValueError, match="lacks the columns c"):
        conform_by_name(source_df, schema(a=TEXT, c=TEXT))
    with pytest.raises(ValueError, match="expected the 1 columns"):
        conform_by_position(source_df, schema(a=TEXT))


def make_chain_edges(prefix: str, length: int) -> list[tuple]:
    return [
        (f"{prefix}{index:04d}", f"{prefix}{index + offset}")
        for index in range(length)
        for offset in (0, 1)
    ]


def test_connected_components_handles_long_chain_and_large_group(spark):
    large_group = [(f"b{index:04d}", "crowd") for index in range(500)]
    edges_df = find_shared_groups(
        make_df(
            spark,
            MEMBERSHIP_SCHEMA,
            make_chain_edges("a", 600)
            + large_group
            + large_group[:9]
            + [("alone", "own")],
        )
    )
    components = defaultdict(list)
    for node, component in rows(connected_components(edges_df)):
        components[component].append(node[0])
    assert sorted(components.values()) == [["a"] * 600, ["b"] * 500]


def test_find_nearest_sources_converges_quickly_on_long_chain(spark, monkeypatch):
    calls, original_improved = [], graphs._improved
    monkeypatch.setattr(
        graphs,
        "_improved",
        lambda *args: calls.append(args) or original_improved(*args),
    )
    sources_df = make_df(spark, schema(node=TEXT), [("a0000",), ("a0300",)])
    nearest_df = find_nearest_sources(
        find_shared_groups(
            make_df(spark, MEMBERSHIP_SCHEMA, make_chain_edges("a", 600))
        ),
        sources_df,
    )
    assert rows(nearest_df) == [
        (f"a{n:04d}", *min((n, "a0000"), (abs(n - 300), "a0300"))) for n in range(600)
    ]
    assert len(calls) <= 11


def test_find_nearest_sources_matches_iterative_edge_relaxation(spark):
    rng = Random(4)
    memberships = [
        (f"n{rng.randrange(60):02d}", f"g{rng.randrange(50)}") for _ in range(110)
    ]
    cycle_edges = [*make_chain_edges("r", 9), ("r0000", "r9")]
    memberships += cycle_edges
    sources = ["n07", "n07", "n21", "n22", "n40", "unlinked", "r0003"]

    expected = {source: (0, source) for source in sources}
    for _ in memberships:
        for (node, group), (other_node, other_group) in product(memberships, repeat=2):
            if group == other_group and node in expected:
                candidate = (expected[node][0] + 1, expected[node][1])
                expected[other_node] = min(
                    expected.get(other_node, candidate), candidate
                )

    edges_df = find_shared_groups(make_df(spark, MEMBERSHIP_SCHEMA, memberships))
    nearest_df = find_nearest_sources(
        edges_df, make_df(spark, schema(node=TEXT), zip(sources))
    )
    assert rows(nearest_df) == sort_rows(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert max(expected.values())[0] >= 3


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    candidates_df = spark.range(size + 20_000).selectExpr(
        "id", "format_string('%012d', id) AS value"
    )
    bloom = build_filter(candidates_df.filter(col("id") < size), "value")
    matched_ids = values(
        probe_filter(candidates_df, "value", bloom, "maybe").filter("maybe"), "id"
    )
    assert matched_ids[:size] == list(range(size))
    assert len(matched_ids) - size <= 200
