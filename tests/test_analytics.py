"""Test analytics that have no SQL equivalent against exact counts and Python reference implementations."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from fraudmart.analytics.identities import find_similar_clients
from fraudmart.analytics.networks import (
    card_communities,
    detect_communities,
    propagate_risk,
    terminal_risk_propagation,
)
from fraudmart.analytics.screening import (
    blacklist_prefilter,
    store_blacklist_bloom_filter,
)
from fraudmart.analytics.volumes import (
    PERCENTILES,
    estimate_amount_percentiles,
    approx_amount_quantiles,
    approx_distinct_cards,
    estimate_distinct_cards,
    build_card_sketches,
)
from fraudmart.schemas import CLIENT, TEXT, schema
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    sort_rows,
    rows,
    source_rows,
    run_reference_sql,
    make_transaction,
    values,
    write_tables,
)


@pytest.fixture(params=["messy_bank", "bank"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_operations(data_dir: str) -> list[dict]:
    columns, records = run_reference_sql(data_dir, "operations")
    return [dict(zip(columns, row)) for row in records]


def test_risk_propagation_matches_python_reference(spark, folder):
    operations = load_operations(folder)
    edges = {
        (row["card_key"], row["terminal"])
        for row in operations
        if row["card_key"] and row["terminal"]
    }
    card_degrees = Counter(card for card, _ in edges)
    terminal_degrees = Counter(terminal for _, terminal in edges)
    fraud_ids = {
        label["trans_id"]
        for label in source_rows(folder, "fraud_labels")
        if label["is_fraud"] == 1
    } - {None}
    seeds = {
        row["card_key"] for row in operations if row["trans_id"] in fraud_ids
    } & card_degrees.keys()

    card_risk = initial_risk = {
        card: (card in seeds) / len(seeds) for card in card_degrees
    }
    for _ in range(10):
        terminal_risk = Counter()
        for card, terminal in edges:
            terminal_risk[terminal] += card_risk[card] / card_degrees[card]
        card_risk = {card: 0.15 * risk for card, risk in initial_risk.items()}
        for card, terminal in edges:
            card_risk[card] += (
                0.85 * terminal_risk[terminal] / terminal_degrees[terminal]
            )

    expected = [
        (terminal, terminal_degrees[terminal], risk)
        for terminal, risk in terminal_risk.items()
    ]
    assert_same_rows(terminal_risk_propagation(spark, folder).collect(), expected)


def test_risk_is_zero_without_seeds(spark):
    edges = make_df(spark, schema(card_key=TEXT, terminal=TEXT), [("1", "A")])
    assert rows(propagate_risk(edges, edges.limit(0), passes=2)) == [("A", 1, 0.0)]


def test_detects_planted_communities_despite_hubs_and_noise(spark, tmp_path):
    rng = Random(0)
    cards, terminals = (
        [f"{community}{n}" for community in "abcdef" for n in range(size)]
        for size in (12, 4)
    )
    edges = [
        (card, f"{card[0]}{rng.randrange(4)}") for card in cards for _ in range(12)
    ]
    edges += [
        (card, terminal)
        for card in cards
        for terminal in ("web shop", rng.choice(terminals))
    ]
    edges += [("pool", terminal) for terminal in terminals * 3] + [
        (None, "a0"),
        ("a0", ""),
        (" ", None),
    ]
    transactions = [
        make_transaction(None, None, card_num=card, terminal=terminal)
        for card, terminal in edges
    ]

    members = card_communities(
        spark, write_tables(tmp_path, card_transactions=transactions)
    ).collect()
    assert sorted(member.member for member in members) == sorted(
        [*cards, *terminals, "pool", "web shop"]
    )
    planted_members = [
        member for member in members if member.member not in ("pool", "web shop")
    ]
    assert len({member.community_id for member in planted_members}) == 6
    assert (
        len({(member.community_id, member.member[0]) for member in planted_members})
        == 6
    )
    assert all(member.tight for member in planted_members)

    community_ids = {
        (member.kind, member.member): member.community_id for member in members
    }
    community_edges = [
        (community_ids["card", card], community_ids["terminal", terminal])
        for card, terminal in edges[:-3]
    ]
    for member in members:
        incident_edges = [
            edge for edge in community_edges if member.community_id in edge
        ]
        assert member.inside_operations == sum(
            src == dst for src, dst in incident_edges
        )
        assert member.inside_share == pytest.approx(
            member.inside_operations / len(incident_edges)
        )


def test_communities_merge_until_convergence(spark):
    """Each card is used mostly at the next, busier terminal, so merges must propagate along an eight-hop chain."""
    edges = [(f"card {n}", f"T{n}", 4 * 100**n) for n in range(9)]
    edges += [(f"card {n}", f"T{n + 1}", 5 * 100**n) for n in range(8)]
    members = detect_communities(
        spark.createDataFrame(
            edges, "card_key string, terminal string, operations long"
        )
    )
    assert set(rows(members, "community_id", "terminal_count", "inside_share")) == {
        ("T0", 9, 1.0)
    }


def test_distinct_card_estimates_are_within_tolerance(spark, folder):
    cards = defaultdict(list)
    for row in load_operations(folder):
        if row["card_key"] and row["terminal"]:
            cards[row["terminal"], row["file_date"]].append(row["card_key"])
            cards[row["terminal"], None].append(row["card_key"])
    estimates = rows(approx_distinct_cards(spark, folder))
    assert [row[:3] for row in estimates] == sort_rows(
        (*group, len(card_keys)) for group, card_keys in cards.items()
    )
    for terminal, file_date, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(cards[terminal, file_date])), rel=0.05, abs=2
        )


def test_card_sketches_have_bounded_size_and_ignore_order_and_duplicates(spark):
    def make_operations(id_expr: str, copies: int, num_partitions: int) -> DataFrame:
        ids = spark.range(60_000 * copies, numPartitions=num_partitions).selectExpr(
            f"({id_expr}) % 60000 AS n"
        )
        return ids.selectExpr(
            "string(length(n)) terminal",
            "DATE '2024-03-01' file_date",
            "string(n) card_key",
        )

    baseline = build_card_sketches(make_operations("id", copies=1, num_partitions=1))
    permuted = build_card_sketches(
        make_operations("id * 7919", copies=3, num_partitions=5)
    )
    estimates = rows(estimate_distinct_cards(baseline).drop("operations"))
    assert estimates == rows(estimate_distinct_cards(permuted).drop("operations"))
    assert [row[2] for row in estimates[::2]] == pytest.approx(
        [10, 90, 900, 9_000, 50_000], rel=0.05
    )
    assert max(map(len, values(baseline, "cards"))) < 9_000


def assert_percentiles_accurate(
    estimates: DataFrame, amounts: dict[tuple, list]
) -> None:
    actual = rows(estimates)
    assert [row[:4] for row in actual] == sort_rows(
        (*g, pct, len(amounts[g])) for g in amounts for pct in PERCENTILES
    )
    for oper_type, oper_result, pct, count, estimate in actual:
        group_amounts = amounts[oper_type, oper_result]
        assert estimate in group_amounts
        assert (
            sum(amount < estimate for amount in group_amounts)
            <= (pct / 100 + 0.001) * count + 1
        )
        assert (
            sum(amount <= estimate for amount in group_amounts)
            >= (pct / 100 - 0.001) * count - 1
        )


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts = defaultdict(list)
    for row in load_operations(folder):
        if row["amt"] is not None:
            amounts[row["oper_type"], row["oper_result"]].append(row["amt"])
    assert_percentiles_accurate(approx_amount_quantiles(spark, folder), amounts)


def test_percentiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    count = 1_000_003
    amounts = spark.range(count).selectExpr(
        "'T' oper_type", "'R' oper_result", f"decimal(id * 7919 % {count}) AS amt"
    )
    assert_percentiles_accurate(
        estimate_amount_percentiles(amounts), {("T", "R"): range(count)}
    )


def test_blacklist_prefilter_has_no_false_negatives(spark, warehouse, folder):
    blacklisted = {
        passport for passport, _ in run_reference_sql(folder, "current_blacklist")[1]
    }
    client_passports = {
        client[5] for client in run_reference_sql(folder, "scan_clients_table")[1]
    } - {None}
    results = rows(blacklist_prefilter(spark, folder, warehouse.root))
    candidates = {passport for passport, maybe_listed in results if maybe_listed}
    assert [passport for passport, _ in results] == sorted(client_passports)
    assert client_passports & blacklisted <= candidates
    assert (
        len(candidates - blacklisted) <= 0.02 * len(client_passports - blacklisted) + 3
    )


@pytest.mark.parametrize("listed", [0, 12, 50_000])
def test_stored_bloom_filter_size_is_bounded(spark, warehouse, listed):
    store_blacklist_bloom_filter(
        warehouse, spark.range(listed).selectExpr("string(id) AS passport_num")
    )
    assert (
        sum(
            path.stat().st_size
            for path in Path(warehouse.root).rglob("*")
            if path.is_file()
        )
        <= 4 * listed + 1024
    )


def test_similar_clients_are_within_edit_distance_one(spark):
    names = ["abcd", "ABC D", "abd", "abxd", "bacd", "\U0001d400bcd", " ", "x"]
    clients = [
        {"client_id": str(n), "last_name": name, "date_of_birth": at(1)}
        for n, name in enumerate(names)
    ]
    matches = rows(
        find_similar_clients(make_df(spark, CLIENT, clients)),
        "client_a",
        "client_b",
        "name_distance",
    )
    one_edit_pairs = ["02", "03", "05", "12", "13", "15", "23", "67"]
    assert matches == [("0", "1", 0), *((*pair, 1) for pair in one_edit_pairs)]
