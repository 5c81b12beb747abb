"""Tests for jobs that write to the warehouse: idempotency, failure recovery and incremental loads."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fraudmart.analytics.alerts import fraud_summary_cube
from fraudmart.cli import main
from fraudmart.functions.times import is_in_days
from fraudmart.history.dimensions import TERMINALS
from fraudmart.history.store import StaleRunError
from fraudmart.operators.scd2 import cast_validity_to_string
from fraudmart.operators.snapshots import latest_snapshot
from fraudmart.plans.backfill import daily_replay, report_retractions
from fraudmart.plans.facts import (
    CompactionError,
    compact,
    read_facts_as_of,
    store_transactions,
)
from fraudmart.plans.legacy import fraud_report_compat, load_transactions_compat
from fraudmart.plans.loads import (
    load_accounts,
    load_cards,
    load_transactions,
    quarantine_transaction_lines,
    scan_clients_table,
    stage_clients,
)
from fraudmart.plans.nightly import nightly_run
from fraudmart.plans.upserts import (
    IDS_PER_RANGE,
    merge_accounts,
    merge_pending_days,
    merge_transactions,
    upsert_accounts,
    upsert_transactions,
)
from fraudmart.quality.profile import source_column_profile
from fraudmart.rules.city_hop import SWEEP_MINUTES, city_hop_threshold_sweep
from fraudmart.schemas import (
    ACCOUNT,
    BLACKLIST_ENTRY,
    SOURCE_CLIENT,
    SOURCE_TABLES,
    TERMINAL,
    TRANSACTION,
)
from fraudmart.sources.landing import BLACKLIST_FEED, TERMINALS_FEED
from fraudmart.sources.tables import read_table
from fraudmart.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    at,
    day,
    make_df,
    sort_rows,
    make_landed_file,
    rows,
    make_snapshot_workbooks,
    make_transaction,
    make_transaction_file,
    values,
    write_files,
    write_tables,
)


def landing_files(tables: dict[str, list[dict]]) -> list[dict]:
    """Build landing files from ``tables``: snapshot workbooks, plus transactions split across two branches."""
    files = make_snapshot_workbooks(
        tables["terminal_snapshots"], TERMINALS_FEED, TERMINAL.names
    )
    files += make_snapshot_workbooks(
        tables["blacklist_snapshots"], BLACKLIST_FEED, BLACKLIST_ENTRY.names
    )
    for file_date in {row["file_date"] for row in tables["card_transactions"]}:
        batch = [
            row for row in tables["card_transactions"] if row["file_date"] == file_date
        ]
        files += [
            make_landed_file(
                f"data/{n}/transactions_{file_date:%d%m%Y}.txt",
                make_transaction_file(batch[n::2]),
            )
            for n in (0, 1)
        ]
    return files


@pytest.fixture(scope="module")
def nights(messy_tables) -> dict[str, list[dict]]:
    """Source tables and landing files with identical data, so a nightly run must match a backfill."""
    tables = messy_tables | {
        "card_transactions": [
            row
            | {
                "trans_date": row["trans_date"]
                and row["trans_date"].replace(microsecond=0)
            }
            for row in messy_tables["card_transactions"]
        ],
        "client_snapshots": [
            row
            for row in messy_tables["client_snapshots"]
            if row["snapshot_date"] == day(1)
        ],
    }
    return tables | {
        "landing_files": [
            *landing_files(tables),
            make_landed_file("data/0/sent_01012030.flag", b""),
        ]
    }


def test_nightly_run_recovers_from_interruption_at_each_stage(
    spark, tmp_path, warehouse, nights, stop_before_commit
):
    data_dir = write_tables(tmp_path, **nights)
    for table, after_writes, finished_count in [
        ("transactions", 0, 0),
        ("fraud_report", 1, 1),
        ("archived_files", 1, 2),
    ]:
        stop_before_commit(table, after_writes)
        with pytest.raises(InterruptedError):
            nightly_run(spark, data_dir, warehouse.root)
        assert len(warehouse.finished_days()) == finished_count

    nightly_run(spark, data_dir, warehouse.root)
    report_df = nightly_run(spark, data_dir, warehouse.root)
    assert_matches_sql(report_df, data_dir, "daily_replay")
    assert set(values(report_df, "rule_id")) == {1, 2, 3, 4}
    assert_matches_sql(
        warehouse.table("transactions").read(), data_dir, "stamped_transactions"
    )
    assert_matches_sql(
        cast_validity_to_string(warehouse.history(TERMINALS).read()),
        data_dir,
        "stream_scd2_terminals",
    )
    expected_archive = [
        (f"archive{file['file_path'][4:]}.backup", file["content"])
        for file in nights["landing_files"][:-1]
    ]
    assert rows(
        warehouse.table("archived_files").read(), "archive_path", "content"
    ) == sort_rows(expected_archive)


def test_cli_nightly_runs_incrementally_and_ingests_late_file(
    spark, tmp_path, warehouse
):
    sources_dir = write_tables(
        tmp_path / "sources",
        cards=[{"card_num": "00000001", "account_num": "A1"}],
        accounts=[{"account_num": "A1", "valid_to": at(1), "client": "K1"}],
    )
    make_df(spark, SOURCE_CLIENT, [{"client_id": "K1"}]).write.parquet(
        f"{sources_dir}/clients.parquet"
    )

    def land_and_run(*files: tuple[str, int, int]) -> None:
        for branch, day_num, trans_id in files:
            content = (
                make_transaction_file(
                    [make_transaction(trans_id, at(day_num, "12:00"))]
                )
                + b"\na line made up to be bad"
            )
            write_files(
                tmp_path / "landing",
                [
                    make_landed_file(
                        f"{branch}/transactions_{day(day_num):%d%m%Y}.txt", content
                    )
                ],
            )
        main(
            [
                "nightly",
                "--landing",
                str(tmp_path / "landing"),
                "--sources",
                sources_dir,
                "--warehouse",
                warehouse.root,
            ]
        )

    land_and_run(("north", 1, 10))
    land_and_run(("south", 1, 11), ("north", 2, 20))
    land_and_run(("misdated", 99_999, 30))

    warehouse.publish_views()
    assert rows(spark.table("transactions"), "trans_id", "file_date") == [
        (10, day(1)),
        (11, day(1)),
        (20, day(2)),
    ]
    report_rows = rows(spark.table("fraud_report"), "trans_id", "report_dt")
    assert report_rows == [
        (10, at(1, "22:00")),
        (11, at(2, "22:00")),
        (20, at(2, "22:00")),
    ]
    assert (
        spark.table("rejected_lines").count()
        == spark.table("archived_files").count()
        == 3
    )
    assert len(list((tmp_path / "landing").rglob("*.txt"))) == 4


def test_cli_lists_and_runs_jobs(spark, tmp_path, warehouse, messy_bank, capsys):
    main(["list"])
    assert "load_cards  " in capsys.readouterr().out
    main(
        [
            "run",
            "load_cards",
            "--data",
            messy_bank,
            "--warehouse",
            warehouse.root,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), messy_bank, "load_cards"
    )
    assert_matches_sql(warehouse.table("cards").read(), messy_bank, "load_cards")


def test_backfill_resumes_and_rejects_stale_runs(
    spark, tmp_path, warehouse, messy_tables, stop_before_commit
):
    data_dir = write_tables(tmp_path, **messy_tables)
    stop_before_commit("finished_runs", after_writes=2)
    with pytest.raises(InterruptedError):
        daily_replay(spark, data_dir, warehouse.root)
    assert warehouse.finished_days() == [day(1), day(2)]
    for _ in range(2):
        assert_matches_sql(
            daily_replay(spark, data_dir, warehouse.root), data_dir, "daily_replay"
        )

    write_tables(tmp_path, card_transactions=[make_transaction(1, at(0))])
    with pytest.raises(StaleRunError):
        daily_replay(spark, data_dir, warehouse.root)


def test_long_backfill_reports_old_transactions_on_first_day_a_rule_matches(
    spark, tmp_path
):
    """All but one transaction arrive on day 1, and each later day introduces a single change."""

    def make_client(key: str, day_num: int) -> dict:
        expiry = at(0) if key == "expires" and day_num >= 3 else None
        return {
            "client_id": key,
            "passport_num": key,
            "passport_valid_to": expiry,
            "snapshot_date": day(day_num),
        }

    def make_terminals(day_num: int, **cities: str | None) -> list[dict]:
        return [
            {
                "terminal_id": key,
                "terminal_city": cities[key],
                "snapshot_date": day(day_num),
            }
            for key in cities
        ]

    client_ids = ["listed", "expires", "moves", "vanishes", "late"]
    data_dir = write_tables(
        tmp_path,
        cards=[{"card_num": key, "account_num": key} for key in client_ids],
        accounts=[{"account_num": key, "client": key} for key in client_ids],
        client_snapshots=[
            make_client(key, day_num) for key in client_ids for day_num in (1, 3)
        ],
        blacklist_snapshots=[{"passport_num": "listed", "snapshot_date": day(2)}],
        terminal_snapshots=[
            *make_terminals(1, A="Alpha", B="Beta", MOVES="Alpha", VANISHES=None),
            *make_terminals(4, A="Alpha", B="Beta", MOVES="Beta", VANISHES=None),
            *make_terminals(7, A="Alpha", B="Beta", MOVES="Beta"),
        ],
        card_transactions=[
            make_transaction(10, None, card_num="listed"),
            make_transaction(20, at(1), card_num="expires"),
            make_transaction(30, at(1, "11:30"), card_num="moves"),
            make_transaction(31, at(1, "12:29"), card_num="moves", terminal="MOVES"),
            make_transaction(40, at(1, "11:30"), card_num="vanishes"),
            make_transaction(
                41, at(1, "11:40"), card_num="vanishes", terminal="VANISHES"
            ),
            make_transaction(42, at(1, "12:29"), card_num="vanishes", terminal="B"),
            make_transaction(50, at(1, "11:30"), card_num="late", file_date=day(9)),
            make_transaction(51, at(1, "12:29"), card_num="late", terminal="B"),
        ],
    )
    report_day_by_id = {10: 2, 20: 3, 30: 4, 31: 4, 40: 7, 42: 7, 50: 9, 51: 9}
    expected = [
        (trans_id, at(day_num, "22:00"))
        for trans_id, day_num in report_day_by_id.items()
    ]
    assert rows(daily_replay(spark, data_dir), "trans_id", "report_dt") == expected


@pytest.mark.parametrize(
    "job",
    [
        load_cards,
        load_accounts,
        scan_clients_table,
        load_transactions,
        quarantine_transaction_lines,
        upsert_transactions,
        upsert_accounts,
        fraud_report_compat,
    ],
)
def test_load_is_idempotent(spark, warehouse, messy_bank, job):
    job(spark, messy_bank, warehouse.root)
    assert_matches_sql(job(spark, messy_bank, warehouse.root), messy_bank, job.__name__)


def test_reloading_a_day_overwrites_only_that_day(spark, tmp_path, warehouse):
    def load(subdir: str, ids_by_day: dict[int, list[int]]) -> list[int]:
        files = [
            make_landed_file(
                f"transactions_{day(day_num):%d%m%Y}.txt",
                make_transaction_file(make_transaction(i, None) for i in ids),
            )
            for day_num, ids in ids_by_day.items()
        ]
        facts_df = load_transactions(
            spark, write_tables(tmp_path / subdir, landing_files=files), warehouse.root
        )
        return values(facts_df, "trans_id")

    assert load("first", {1: [10, 10], 2: [20], 3: [30]}) == [10, 10, 20, 30]
    assert load("corrected", {2: [21], 3: []}) == [10, 10, 21]


def test_clients_are_staged_by_column_name(spark, warehouse, messy_bank):
    source_df = latest_snapshot(read_table(spark, messy_bank, "client_snapshots"))
    reordered_df = source_df.select(
        *(col(name).alias(name.upper()) for name in reversed(source_df.columns))
    )
    assert_matches_sql(
        stage_clients(warehouse, reordered_df).read(), messy_bank, "scan_clients_table"
    )
    with pytest.raises(ValueError, match="phone"):
        stage_clients(warehouse, source_df.drop("phone"))


def test_daily_batches_can_be_upserted_in_any_order(spark, warehouse, messy_bank):
    transactions_df = read_table(spark, messy_bank, "card_transactions")
    for day_num in (3, 1, 4, 1, 2):
        merge_transactions(
            warehouse, transactions_df.filter(is_in_days("file_date", [day(day_num)]))
        )
    assert_matches_sql(
        warehouse.table("latest_transactions").read(), messy_bank, "upsert_transactions"
    )
    assert (
        warehouse.table("keyless_transactions").read().count()
        == transactions_df.filter("trans_id IS NULL").count()
    )


def test_upsert_does_not_rewrite_other_id_ranges(spark, warehouse):
    table = warehouse.table("latest_transactions")
    merge_transactions(
        warehouse, make_df(spark, TRANSACTION, [make_transaction(1, at(1))])
    )
    old_files = set(table.read().inputFiles())
    merge_transactions(
        warehouse, make_df(spark, TRANSACTION, [make_transaction(IDS_PER_RANGE, at(2))])
    )
    assert old_files < set(table.read().inputFiles())


def test_pending_days_are_upserted_into_existing_table(spark, warehouse):
    large_id = 4_096 * IDS_PER_RANGE + 1
    transactions = [
        make_transaction(1, at(1), 10),
        make_transaction(1, at(2), 20),
        make_transaction(large_id, at(2)),
    ]
    assert merge_pending_days(warehouse, make_df(spark, TRANSACTION, transactions)) == [
        day(1),
        day(2),
    ]
    assert (
        merge_pending_days(warehouse, make_df(spark, TRANSACTION, transactions)) == []
    )
    assert merge_pending_days(
        warehouse,
        make_df(spark, TRANSACTION, [*transactions, make_transaction(2, at(1), 5)]),
    ) == [day(1)]
    table = warehouse.table("latest_transactions")
    expected = [
        (1, 20, at(1, "22:00")),
        (2, 5, at(1, "22:00")),
        (large_id, 100, at(2, "22:00")),
    ]
    assert (rows(table.read(), "trans_id", "amt", "create_dt"), table.parts()) == (
        expected,
        ["0", "4096"],
    )


def test_only_changed_and_new_accounts_are_merged_despite_future_dated_row(
    spark, warehouse
):
    initial_accounts = [
        ("A", None, "K1", at(1)),
        ("B", None, "K1", at(2)),
        ("C", None, "K1", at(0)),
    ]
    initial_accounts += [("D", None, "K1", at(27_700))]
    merge_accounts(warehouse, make_df(spark, ACCOUNT, initial_accounts))
    changes = [
        ("A", None, None, at(1), at(3)),
        ("C", None, "K2", at(1)),
        ("OLD", None, "K2", at(1)),
    ]
    merge_accounts(
        warehouse, make_df(spark, ACCOUNT, [*changes, ("", None, "K3", at(3))])
    )
    client_by_account = dict(
        rows(warehouse.table("latest_accounts").read(), "account_num", "client")
    )
    assert client_by_account == {
        "A": None,
        "B": "K1",
        "C": "K1",
        "D": "K1",
        "OLD": "K2",
    }
    assert rows(warehouse.table("latest_accounts_mark").read()) == [(at(3),)]
    assert values(warehouse.table("keyless_accounts").read(), "client") == ["K3"]


def test_legacy_jobs_append_on_every_run(spark, warehouse, messy_bank):
    alert_counts = [
        fraud_report_compat(spark, messy_bank, warehouse.root).count() for _ in range(2)
    ]
    assert (
        warehouse.table("legacy_fraud_report").read().count()
        == sum(alert_counts)
        == 2 * alert_counts[0]
        > 0
    )
    first_count, second_count = (
        load_transactions_compat(spark, messy_bank, warehouse.root).count()
        for _ in range(2)
    )
    assert second_count == 2 * first_count > 0


def test_legacy_amounts_are_rounded_away_from_zero(spark, tmp_path):
    content = make_transaction_file(
        make_transaction(1, at(3, "02:30"), amount)
        for amount in ("2.5", "-2.5", "-0.49", None)
    )
    data_dir = write_tables(
        tmp_path, landing_files=[make_landed_file("transactions_10032024.txt", content)]
    )
    loaded_rows = rows(load_transactions_compat(spark, data_dir), "amt", "trans_date")
    assert loaded_rows == [
        (amount, "2024-03-10 02:30:00") for amount in (None, -3, 0, 3)
    ]


def test_compaction_recovers_from_interruption_and_allows_batch_reload(
    spark, warehouse, stop_before_commit
):
    transactions = [
        make_transaction(1, at(1)),
        make_transaction(1, at(1)),
        make_transaction(2, at(1), file_date=day(2)),
    ]
    transactions += [make_transaction(3, None, file_date=day(2))]
    table = warehouse.table("transactions")
    store_transactions(
        warehouse, make_df(spark, TRANSACTION, transactions), [day(1), day(2)]
    )
    stop_before_commit("transactions")
    with pytest.raises(InterruptedError):
        compact(warehouse)
    assert values(table.read(), "trans_id") == [1, 1, 2, 3]

    compact(warehouse)
    assert values(table.read_parts([f"on_{day(1)}"]), "trans_id") == [1, 1, 2]
    assert (
        values(read_facts_as_of(table, day(1)), "trans_id"),
        table.unused_folders(),
    ) == ([1, 1], [])

    reopened_warehouse = Warehouse(spark, warehouse.root)
    store_transactions(
        reopened_warehouse,
        make_df(spark, TRANSACTION, [*transactions[:3], make_transaction(4, at(2))]),
        [day(2)],
    )
    compact(reopened_warehouse)
    assert values(table.read(), "trans_id") == [1, 1, 2, 4]
    assert table.unused_folders() and all(
        Path(url.removeprefix("file:")).exists() for url in table.unused_folders()
    )


def test_compaction_aborts_on_row_loss(spark, warehouse, monkeypatch):
    store_transactions(
        warehouse,
        make_df(spark, TRANSACTION, [make_transaction(1, at(1))] * 2),
        [day(1)],
    )
    monkeypatch.setattr(
        "fraudmart.plans.facts.grouped_by_part", lambda df, _: df.distinct()
    )
    with pytest.raises(CompactionError):
        compact(warehouse)
    assert warehouse.table("transactions").read().count() == 2


def test_empty_sources_produce_empty_reports_and_zero_totals(spark, tmp_path):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SOURCE_TABLES, []))
    assert (
        rows(nightly_run(spark, data_dir))
        == rows(report_retractions(spark, data_dir))
        == []
    )
    assert rows(fraud_summary_cube(spark, data_dir)) == [("total", None, None, 0, 0, 0)]
    assert rows(city_hop_threshold_sweep(spark, data_dir)) == [
        (threshold, 0, 0, 0) for threshold in SWEEP_MINUTES
    ]
    assert values(source_column_profile(spark, data_dir), "row_count") == [0] * 19
