"""Tests for consecutive nightly runs: incremental rule evaluation and late-arriving files."""

from dataclasses import replace

import pytest

from fraudmart.history.dimensions import BLACKLIST, SNAPSHOT_TABLES, TERMINALS
from fraudmart.operators.scd2 import cast_validity_to_string
from fraudmart.plans import nightly, report
from fraudmart.plans.backfill import backfill
from fraudmart.plans.nightly import late_file_catch_up, nightly_run
from fraudmart.rules.rulebook import BAD_PASSPORT, CITY_HOP, EXPIRED_ACCOUNT
from fraudmart.schemas import ACCOUNT, CARD, SOURCE_TABLES, TRANSACTION
from fraudmart.sources import workbooks
from fraudmart.tracing.judging import appended_report
from fraudmart.warehouse import Warehouse
from tests.support import (
    at,
    day,
    make_df,
    make_landed_file,
    rows,
    make_transaction,
    make_transaction_file,
    values,
    make_workbook,
    write_tables,
)

SINGLE_CLIENT_SOURCES = {
    "cards": [{"card_num": "00000001", "account_num": "A1"}],
    "accounts": [{"account_num": "A1", "client": "K1"}],
    "client_snapshots": [
        {"client_id": "K1", "passport_num": "P1", "snapshot_date": day(1)}
    ],
}


def make_transactions_file(
    branch: str, day_num: int, *transactions: dict, lands: int = 0
) -> dict:
    file = make_landed_file(
        f"data/{branch}/transactions_{day(day_num):%d%m%Y}.txt",
        make_transaction_file(transactions),
    )
    return file | {"landed_at": at(lands)}


def make_blacklist_file(
    branch: str, day_num: int, *passports: str, lands: int = 0
) -> dict:
    workbook = make_workbook([day(1), passport] for passport in passports)
    return make_landed_file(
        f"data/{branch}/passport_blacklist_{day(day_num):%d%m%Y}.xlsx", workbook
    ) | {"landed_at": at(lands)}


def test_incremental_run_evaluates_only_affected_operations_and_misses_no_alerts(
    spark, warehouse
):
    client_ids = ["quiet", "late", "listed", "moves", "ends", "swaps"]
    tables = {
        "client_snapshots": [
            {"client_id": key, "passport_num": key, "snapshot_date": day(1)}
            for key in client_ids
        ],
        "terminal_snapshots": [
            (key, None, city, None, day(1)) for key, city in zip("ABM", "aba")
        ],
        "blacklist_snapshots": [],
    }
    account_by_card = {key: key for key in client_ids}
    expiry_by_account = dict.fromkeys(client_ids) | {"closed": at(0)}
    transactions = [
        make_transaction(10 * n, at(1, "12:00"), card_num=key)
        for n, key in enumerate(client_ids)
    ]
    transactions += [make_transaction(11, at(-30), card_num="late", file_date=day(1))]
    transactions += [
        make_transaction(31, at(1, "12:30"), card_num="moves", terminal="M")
    ]
    evaluated_ids = []

    def spy_city_hop(evidence):
        evaluated_ids.append(values(evidence.operations, "trans_id"))
        return CITY_HOP.find(evidence)

    def run_backfill() -> list[tuple]:
        accounts = [
            (key, expiry, key if key in client_ids else "swaps")
            for key, expiry in expiry_by_account.items()
        ]
        snapshots = {
            dimension: make_df(spark, SOURCE_TABLES[name], tables[name])
            for dimension, name in SNAPSHOT_TABLES.items()
        }
        sources = (
            make_df(spark, TRANSACTION, transactions),
            make_df(spark, CARD, account_by_card.items()),
            make_df(spark, ACCOUNT, accounts),
        )
        backfill(
            warehouse,
            *sources,
            snapshots,
            [BAD_PASSPORT, EXPIRED_ACCOUNT, replace(CITY_HOP, find=spy_city_hop)],
        )
        return rows(warehouse.table("fraud_report").read(), "trans_id", "rule_id")

    assert run_backfill() == []
    transactions.append(
        make_transaction(
            12, at(1, "11:30"), card_num="late", terminal="B", file_date=day(2)
        )
    )
    tables["blacklist_snapshots"].append((None, "listed", day(2)))
    tables["terminal_snapshots"] += [
        (key, None, city, None, day(2)) for key, city in zip("ABM", "abb")
    ]
    expiry_by_account["ends"], account_by_card["swaps"] = at(1), "closed"
    assert run_backfill() == [
        (10, 3),
        (12, 3),
        (20, 1),
        (30, 3),
        (31, 3),
        (40, 2),
        (50, 2),
    ]
    transactions.append(make_transaction(21, at(3, "12:00"), card_num="listed"))
    assert (21, 1) in run_backfill()
    assert evaluated_ids == [
        [0, 10, 11, 20, 30, 31, 40, 50],
        [10, 12, 20, 30, 31, 40, 50],
        [21],
    ]


def test_workbook_landing_between_runs_gives_same_result_as_single_run(
    spark, tmp_path, warehouse
):
    """The passport is blacklisted on day 1 only, in a workbook that lands after day 2 has been processed."""
    initial_files = [
        make_transactions_file("a", 1, make_transaction(1, at(1))),
        make_blacklist_file("a", 1, "X"),
        make_blacklist_file("a", 2, "X", "Y"),
    ]
    source_dir = write_tables(
        tmp_path, landing_files=initial_files, **SINGLE_CLIENT_SOURCES
    )
    assert rows(nightly_run(spark, source_dir, warehouse.root)) == []
    write_tables(tmp_path, landing_files=[make_blacklist_file("b", 1, "P1")])

    def run_and_collect(target_warehouse: Warehouse) -> tuple:
        alerts = rows(
            nightly_run(spark, source_dir, target_warehouse.root), "trans_id", "rule_id"
        )
        archived_paths = values(
            target_warehouse.table("archived_files").read(), "file_path"
        )
        return (
            alerts,
            len(archived_paths),
            rows(cast_validity_to_string(target_warehouse.history(BLACKLIST).read())),
        )

    incremental_result = run_and_collect(warehouse)
    assert incremental_result == run_and_collect(
        Warehouse(spark)
    ) and incremental_result[:2] == ([(1, 1)], 4)


def test_late_files_are_reported_on_their_landing_date(spark, tmp_path, warehouse):
    files = [
        make_transactions_file("a", 1, make_transaction(1, at(1))),
        make_blacklist_file("a", 1, "X"),
    ]
    files += [
        make_blacklist_file("b", 1, "P1", lands=2),
        make_transactions_file("b", 1, make_transaction(2, at(1)), lands=3),
    ]
    source_dir = write_tables(tmp_path, landing_files=files, **SINGLE_CLIENT_SOURCES)
    for _ in range(2):
        report_rows = rows(
            late_file_catch_up(spark, source_dir, warehouse.root),
            "trans_id",
            "report_dt",
        )
        assert report_rows == [(1, at(2, "22:00")), (2, at(3, "22:00"))]
    assert (
        rows(warehouse.table("transactions").read(), "file_date", "create_dt")
        == [(day(1), at(1, "22:00"))] * 2
    )
    blacklist_rows = rows(
        warehouse.history(BLACKLIST).read(), "passport_num", "effective_from"
    )
    assert blacklist_rows == [("P1", at(1, "22:00")), ("X", at(1, "22:00"))]
    assert warehouse.history(TERMINALS).runs() == []


def test_catch_up_decodes_each_workbook_once(spark, tmp_path, warehouse, monkeypatch):
    files = [
        make_transactions_file("a", 1, make_transaction(1, at(1))),
        make_blacklist_file("a", 1, "X"),
    ]
    files += [
        make_blacklist_file("b", 1, "Y", lands=2),
        make_blacklist_file("c", 1, "P1", lands=3),
    ]
    decoded_paths = []
    original_loadable_files = workbooks.loadable_files
    evaluated_ids = []
    original_operations_by_run = report.operations_by_run

    def spy_loadable_files(*args):
        decoded_paths.extend(
            values(files_df := original_loadable_files(*args), "file_path")
        )
        return files_df

    def spy_operations_by_run(*args):
        evaluated_ids.append(
            values(operations_df := original_operations_by_run(*args), "trans_id")
        )
        return operations_df

    monkeypatch.setattr(workbooks, "loadable_files", spy_loadable_files)
    monkeypatch.setattr(report, "operations_by_run", spy_operations_by_run)
    report_df = late_file_catch_up(
        spark,
        write_tables(tmp_path, landing_files=files, **SINGLE_CLIENT_SOURCES),
        warehouse.root,
    )
    assert rows(report_df, "trans_id", "report_dt") == [(1, at(3, "22:00"))]
    assert decoded_paths == [file["file_path"] for file in files[1:]]
    assert warehouse.table("cards").last_write() == 3 and evaluated_ids == [
        [1],
        [],
        [1],
    ]
    assert values(warehouse.history(BLACKLIST).current(), "passport_num") == [
        "P1",
        "X",
        "Y",
    ]


def test_late_workbook_is_merged_with_workbook_archived_without_decoded_cells(
    spark, tmp_path, warehouse, monkeypatch
):
    archive = warehouse.table("archived_files")
    archived_file = make_blacklist_file("a", 1, "X") | {"file_date": day(1)}
    archive.overwrite_parts(
        make_df(spark, archive.schema, [archived_file]), str(day(1))
    )
    monkeypatch.setattr(nightly, "publish_days", lambda *_, **__: None)
    source_dir = write_tables(
        tmp_path,
        landing_files=[make_blacklist_file("b", 1, "Y", lands=2)],
        **SINGLE_CLIENT_SOURCES,
    )
    late_file_catch_up(spark, source_dir, warehouse.root)
    assert values(warehouse.history(BLACKLIST).current(), "passport_num") == ["X", "Y"]


def test_retry_of_evaluated_but_unarchived_run_ingests_newly_landed_files(
    spark, tmp_path, warehouse, stop_before_commit
):
    files = [
        make_transactions_file("a", 1, make_transaction(1, at(1))),
        make_blacklist_file("a", 1, "P1"),
    ]
    source_dir = write_tables(tmp_path, landing_files=files, **SINGLE_CLIENT_SOURCES)
    stop_before_commit("archived_files")
    with pytest.raises(InterruptedError):
        nightly_run(spark, source_dir, warehouse.root)
    assert warehouse.table("judged_state").parts() and not warehouse.finished_days()

    write_tables(
        tmp_path,
        landing_files=[
            make_transactions_file("b", 1, make_transaction(2, at(1, "20:00")))
        ],
    )
    assert rows(
        nightly_run(spark, source_dir, warehouse.root), "trans_id", "rule_id"
    ) == [(1, 1), (2, 1)]
    assert warehouse.finished_days() == [day(1)]


def test_report_is_appended_for_each_file_date_and_rule(spark, tmp_path):
    transactions = [
        make_transaction(1, at(1)),
        make_transaction(2, at(1, "00:10"), terminal="B", file_date=day(2)),
    ]
    transactions += [make_transaction(3, at(4))]
    source_dir = write_tables(
        tmp_path,
        card_transactions=transactions,
        terminal_snapshots=[
            {"terminal_id": key, "terminal_city": key, "snapshot_date": day(9)}
            for key in "AB"
        ],
        blacklist_snapshots=[{"passport_num": "P1", "snapshot_date": day(9)}],
        **SINGLE_CLIENT_SOURCES,
    )
    expected = [(1, 1, 1), (1, 3, 2), (2, 1, 2), (2, 3, 2), (3, 1, 4)]
    report_rows = rows(
        appended_report(spark, source_dir), "trans_id", "rule_id", "report_dt"
    )
    assert report_rows == [
        (trans_id, rule_id, at(day_num, "22:00"))
        for trans_id, rule_id, day_num in expected
    ]
