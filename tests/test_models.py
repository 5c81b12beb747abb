"""Tests for the quality of the scoring and segmentation models on unseen data."""

from datetime import date

import numpy as np
import pytest

from fraudmart.models.anomalies import score_anomalies, transaction_anomaly_scores
from fraudmart.models.fraud_score import DEFAULT_FIRST_SCORED_DAY, fraud_score_model
from fraudmart.models.segments import card_segments
from fraudmart.rules.evidence import to_operations
from fraudmart.schemas import TERMINAL, TRANSACTION
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_df,
    rows,
    source_rows,
    run_reference_sql,
    make_transaction,
    values,
    write_tables,
)


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


def get_scoring_period_ids(
    transactions: list[dict], first_scored_day: date
) -> set[int]:
    training_period_ids = {
        row["trans_id"] for row in transactions if row["file_date"] < first_scored_day
    }
    return {row["trans_id"] for row in transactions} - training_period_ids - {None}


def split_scores_by_label(
    scores: dict[int, float], source_dir: str
) -> tuple[list[float], list[float]]:
    labels = dict(run_reference_sql(source_dir, "verdicts")[1])
    positives, negatives = (
        [scores[key] for key in scores if labels.get(key) == label] for label in (1, 0)
    )
    return positives, negatives


def test_fraud_scores_meet_auc_and_calibration_targets_on_holdout(
    spark, warehouse, bank
):
    scored_rows = rows(fraud_score_model(spark, bank, warehouse.root))
    expected_ids = get_scoring_period_ids(
        source_rows(bank, "card_transactions"), DEFAULT_FIRST_SCORED_DAY
    )
    assert [trans_id for trans_id, _ in scored_rows] == sorted(expected_ids)

    positives, negatives = split_scores_by_label(dict(scored_rows), bank)
    auc = area_under_roc(positives, negatives)
    fraud_rate = len(positives) / len(positives + negatives)
    assert auc >= 0.80
    assert np.mean(positives + negatives) == pytest.approx(fraud_rate, abs=0.07)
    (metrics,) = rows(warehouse.table("fraud_score_quality").read())
    assert metrics == pytest.approx(
        (len(positives + negatives), fraud_rate, np.mean(positives + negatives), auc),
        abs=0.002,
    )


def test_scoring_period_labels_do_not_leak_into_scores(
    spark, tmp_path, messy_tables, messy_bank
):
    scoring_ids = get_scoring_period_ids(messy_tables["card_transactions"], day(3))
    labels = [
        row | {"is_fraud": 1} if row["trans_id"] in scoring_ids else row
        for row in messy_tables["fraud_labels"]
    ]
    relabelled_dir = write_tables(tmp_path, **(messy_tables | {"fraud_labels": labels}))
    scored_rows = rows(fraud_score_model(spark, messy_bank, first_scored_day=day(3)))
    assert [trans_id for trans_id, score in scored_rows if 0 <= score <= 1] == sorted(
        scoring_ids
    )
    assert_same_rows(
        fraud_score_model(spark, relabelled_dir, first_scored_day=day(3)).collect(),
        scored_rows,
    )


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        card_transactions=[make_transaction(1, at(1))],
        terminal_snapshots=[],
        fraud_labels=[],
    )
    assert rows(fraud_score_model(spark, source_dir)) == [(1, 0.5)]


def test_segments_are_compact(spark, bank):
    segments_df = card_segments(spark, bank)
    assert_matches_sql(segments_df.drop("segment"), bank, "card_behaviour")
    matrix = np.array(segments_df.drop("card_key").collect())
    segments, features = matrix[:, -1], np.column_stack(
        [np.log(matrix[:, 0]), matrix[:, 1:-1]]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), segments.astype(int)].sum()
        <= 0.6 * (features**2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.9


@pytest.mark.parametrize("cards", [0, 1, 3])
def test_segmentation_handles_too_few_and_identical_cards(spark, tmp_path, cards):
    transactions = [
        make_transaction(None, None, card_num=str(card))
        for card in range(cards)
        for _ in range(5)
    ]
    source_dir = write_tables(tmp_path, card_transactions=transactions)
    assert values(card_segments(spark, source_dir), "segment") == [0] * cards


def test_each_anomaly_type_ranks_highest_on_its_component_score(spark):
    baseline_rows = [make_transaction(n, at(n, "12:00"), 90 + n) for n in range(10, 40)]
    anomalous_rows = [
        make_transaction(1, at(1, "12:00"), 90_000),
        make_transaction(2, at(2, "03:00")),
        make_transaction(3, at(3, "12:00"), terminal="B"),
    ]
    night_baseline_rows = [
        make_transaction(n, at(n, "03:00"), terminal="B", card_num="2")
        for n in range(40, 50)
    ]
    null_row = make_transaction(4, None, None, card_num=None, terminal=None)
    operations_df = to_operations(
        make_df(
            spark,
            TRANSACTION,
            [*baseline_rows, *anomalous_rows, *night_baseline_rows, null_row],
        )
    )
    scored_rows = score_anomalies(
        operations_df, make_df(spark, TERMINAL, [(city, None, city) for city in "AB"])
    ).collect()

    ranking = [
        row.trans_id for row in sorted(scored_rows, key=lambda row: -row.anomaly_score)
    ]
    assert (len(ranking), set(ranking[:3]), ranking[-1]) == (44, {1, 2, 3}, 4)
    for trans_id, score_col in enumerate(
        ["amount_score", "hour_score", "place_score"], start=1
    ):
        assert max(scored_rows, key=lambda row: row[score_col]).trans_id == trans_id


def test_unsupervised_anomaly_scores_rank_confirmed_fraud_higher(spark, bank):
    scored_df = transaction_anomaly_scores(spark, bank)
    assert scored_df.count() == len(source_rows(bank, "card_transactions"))
    assert (
        area_under_roc(
            *split_scores_by_label(
                dict(rows(scored_df, "trans_id", "anomaly_score")), bank
            )
        )
        >= 0.7
    )
