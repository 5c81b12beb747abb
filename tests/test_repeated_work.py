"""Tests that multi-day jobs compute shared work once and match the output of sequential nightly runs."""

from dataclasses import replace

from fraudmart.history.dimensions import SNAPSHOT_TABLES
from fraudmart.operators.skew import TASK_ROWS_SETTING, detect_hot_keys_with_maxima
from fraudmart.plans import backfill, nightly, report
from fraudmart.plans.backlog import EvaluationState, operations_by_run, record_judged
from fraudmart.plans.facts import store_transactions
from fraudmart.rules.rulebook import (
    AMOUNT_PROBING,
    BAD_PASSPORT,
    BUILT_IN_RULES,
    CITY_HOP,
    EXPIRED_ACCOUNT,
)
from fraudmart.schemas import TRANSACTION
from fraudmart.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    day,
    make_df,
    make_landed_file,
    rows,
    make_transaction,
    values,
    make_workbook,
    write_tables,
)
from tests.test_nights import (
    SINGLE_CLIENT_SOURCES,
    make_blacklist_file,
    make_transactions_file,
)


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each subsequent call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_backlog_is_joined_and_evaluated_once(
    spark, warehouse, messy_bank, small_hot_keys, configure, monkeypatch
):
    """Force the large-scale query plans on ``messy_bank``, which has null keys, empty strings and duplicate IDs."""
    configure({TASK_ROWS_SETTING: 100})
    join_calls, alert_calls = (
        record_calls(monkeypatch, report, name)
        for name in ("with_clients", "find_alerts")
    )
    assert (
        assert_matches_sql(
            backfill.daily_replay(spark, messy_bank, warehouse.root),
            messy_bank,
            "daily_replay",
        )
        > 0
    )
    *earlier_days, last_day = warehouse.finished_days()
    assert earlier_days and len(join_calls) == len(alert_calls) == 1

    saved_state = rows(warehouse.table("judged_state").read())
    record_judged(
        warehouse,
        report.read_evidence_as_of(warehouse, last_day),
        last_day,
        BUILT_IN_RULES,
    )
    assert rows(warehouse.table("judged_state").read()) == saved_state


def test_custom_rules_are_evaluated_per_day_alongside_built_in_rules(
    spark, warehouse, messy_bank
):
    def find_custom_hops(evidence):
        columns = {
            *evidence.operations.columns,
            *evidence.holders.columns,
            *evidence.terminals.columns,
        }
        assert columns.isdisjoint(["run_no", "runs"])
        return CITY_HOP.find(evidence)

    rules = [
        BAD_PASSPORT,
        replace(EXPIRED_ACCOUNT, reach=None),
        replace(CITY_HOP, find=find_custom_hops),
        AMOUNT_PROBING,
    ]
    sources = (
        read_table(spark, messy_bank, name)
        for name in ("card_transactions", "cards", "accounts")
    )
    snapshots = {
        dimension: read_table(spark, messy_bank, name)
        for dimension, name in SNAPSHOT_TABLES.items()
    }
    backfill.backfill(warehouse, *sources, snapshots, rules)
    assert_matches_sql(
        warehouse.table("fraud_report").read(), messy_bank, "daily_replay"
    )


def test_hot_keys_and_maxima_are_computed_in_one_scan(spark, small_hot_keys):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    keys_df = spark.range(90).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "id"
    )
    hot_keys, maxima = detect_hot_keys_with_maxima(
        keys_df.mapInArrow(count_rows, keys_df.schema), "key", "id"
    )
    assert (rows(hot_keys.table), hot_keys.hot_rows, hot_keys.all_rows, maxima.id) == (
        [(-1,)],
        30,
        90,
        89,
    )
    assert rows_scanned.value == 90
    hot_keys, maxima = detect_hot_keys_with_maxima(keys_df.limit(0), "key", "id")
    assert (hot_keys.table, hot_keys.all_rows, maxima.id) == (None, 0, None)


def test_transaction_shared_by_multiple_runs_is_materialized_once(spark, warehouse):
    days = [day(1), day(2), day(3)]
    transactions = [
        make_transaction(day_num, at(1, "10:00"), file_date=day(day_num))
        for day_num in (1, 2, 3)
    ]
    store_transactions(warehouse, make_df(spark, TRANSACTION, transactions), days)
    evidence_by_day = {
        run_date: report.read_evidence_as_of(warehouse, run_date) for run_date in days
    }
    operations_df = operations_by_run(
        warehouse, EvaluationState(), evidence_by_day, CITY_HOP.reach
    )
    assert rows(operations_df, "run_no", "trans_id") == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 3),
    ]
    materialized_files = set(operations_df.inputFiles()) - set(
        warehouse.table("transactions").read().inputFiles()
    )
    assert rows(spark.read.parquet(*materialized_files), "trans_id") == [(1,), (2,)]


def test_catch_up_reuses_sources_and_finds_neighbours_of_out_of_order_rows(
    spark, tmp_path, monkeypatch
):
    """Rows 1 and 2 arrive a day early, row 6 a day late. Row 2 has a null city, breaking the hop from row 4 to 5."""
    day1_rows = [
        make_transaction(1, at(2, "09:00")),
        make_transaction(2, at(2, "14:10"), terminal="N"),
    ]
    day1_rows += [
        make_transaction(None, at(1, "23:50")),
        make_transaction(7, at(1, "12:00")),
        make_transaction(8, None),
    ]
    day2_rows = [make_transaction(3, at(2, "09:30"), terminal="B")] * 2 + [
        make_transaction(9, at(2, "00:10"), terminal="B")
    ]
    day2_rows += [
        make_transaction(4, at(2, "14:00")),
        make_transaction(5, at(2, "14:20"), terminal="B"),
    ]
    late_rows = [
        make_transaction(6, at(1, "11:30"), terminal="B"),
        make_transaction(10, at(1, "11:40"), card_num=None),
    ]
    terminals = make_workbook([["A", None, "Alpha"], ["B", None, "Beta"], ["N"]])
    files = [
        make_transactions_file("a", 1, *day1_rows),
        make_transactions_file("a", 2, *day2_rows),
        make_transactions_file("b", 1, *late_rows, lands=2),
    ]
    files += [
        make_landed_file(f"data/a/terminals_{day(1):%d%m%Y}.xlsx", terminals),
        make_blacklist_file("a", 3, "P1"),
    ]
    join_calls = record_calls(monkeypatch, report, "card_owners")
    stage_calls, load_calls = (
        record_calls(monkeypatch, nightly, name)
        for name in ("stage_clients", "load_transaction_files")
    )

    report_df = nightly.late_file_catch_up(
        spark, write_tables(tmp_path, landing_files=files, **SINGLE_CLIENT_SOURCES)
    )
    blacklist_alerts = [
        (1, trans_id, at(3, "22:00")) for trans_id in (None, *range(1, 10))
    ]
    hop_alerts = [(3, trans_id, at(2, "22:00")) for trans_id in (None, 1, 3, 6, 7, 9)]
    assert (
        rows(report_df, "rule_id", "trans_id", "report_dt")
        == blacklist_alerts + hop_alerts
    )
    assert (len(join_calls), len(stage_calls), len(load_calls)) == (1, 3, 3)
    input_paths = " ".join(
        path for call in stage_calls + load_calls for path in call[1].inputFiles()
    )
    assert "client_snapshots" not in input_paths and "archived_files" not in input_paths


def test_retractions_evaluate_only_transactions_near_an_alert(
    spark, tmp_path, warehouse, monkeypatch
):
    """On day 2 a passport is delisted and a late row breaks a city hop. ID 1 is on two cards; one stays blacklisted."""
    client_ids = ["delisted", "listed", "hops", "quiet"]
    transactions = [
        make_transaction(trans_id, at(1, "10:00"), card_num="delisted")
        for trans_id in (None, 1, 2, 2)
    ]
    transactions += [
        make_transaction(3, None, card_num="delisted"),
        make_transaction(4, at(1, "10:00"), card_num=None),
    ]
    transactions += [
        make_transaction(1, at(1, "10:00"), card_num="listed"),
        make_transaction(None, None, card_num="listed"),
    ]
    transactions += [
        make_transaction(5, at(1, "11:30"), card_num="hops"),
        make_transaction(9, at(1, "10:00"), card_num="quiet"),
    ]
    transactions += [
        make_transaction(6, at(1, "11:40"), card_num="hops", file_date=day(2))
    ]
    transactions += [
        make_transaction(7, at(1, "12:29"), card_num="hops", terminal="B"),
        make_transaction(8, at(2), card_num="hops"),
    ]
    blacklist_entries = [("delisted", 1), ("listed", 1), ("listed", 2)]
    data_dir = write_tables(
        tmp_path,
        card_transactions=transactions,
        cards=[{"card_num": key, "account_num": key} for key in client_ids],
        accounts=[{"account_num": key, "client": key} for key in client_ids],
        client_snapshots=[
            {"client_id": key, "passport_num": key, "snapshot_date": day(1)}
            for key in client_ids
        ],
        terminal_snapshots=[
            {"terminal_id": key, "terminal_city": key, "snapshot_date": day(1)}
            for key in "AB"
        ],
        blacklist_snapshots=[
            {"passport_num": key, "snapshot_date": day(day_num)}
            for key, day_num in blacklist_entries
        ],
    )
    alert_calls = record_calls(monkeypatch, backfill, "find_alerts")
    retractions_df = backfill.report_retractions(spark, data_dir, warehouse.root)
    assert rows(retractions_df, "trans_id", "rule_id") == [
        (None, 1),
        (2, 1),
        (3, 1),
        (5, 3),
    ]
    assert values(alert_calls[0][0].operations, "trans_id") == [
        None,
        None,
        1,
        1,
        2,
        2,
        3,
        5,
        6,
        7,
    ]

    custom_rules = [BAD_PASSPORT, replace(CITY_HOP, event_type="own_hop")]
    assert rows(backfill.find_retractions(warehouse, custom_rules)) == rows(
        retractions_df
    )
    assert alert_calls[1][0].operations.count() == len(transactions)
