"""Tests for guarded history merges, view publishing, PII erasure and legacy SCD2. All personal data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fraudmart.functions.times import END_OF_TIME
from fraudmart.history.dimensions import BLACKLIST
from fraudmart.history.erasure import erase_departed, erase_departed_clients
from fraudmart.history.guard import guarded_snapshot_merge
from fraudmart.history.merges import merge_snapshots, scd2_blacklist, scd2_clients
from fraudmart.history.publishing import publish_current_views
from fraudmart.history.store import History
from fraudmart.plans.legacy import scd2_blacklist_compat, scd2_terminals_compat
from fraudmart.schemas import SOURCE_TABLES
from fraudmart.warehouse import Warehouse
from tests.support import (
    at,
    day,
    make_df,
    make_landed_file,
    rows,
    values,
    make_workbook,
    write_tables,
)

OPEN_END_TIMESTAMP = "9999-12-31 23:59:59"
EMPTY_SOURCES = dict.fromkeys(SOURCE_TABLES, [])


def starts(day_num: int) -> str:
    return str(at(day_num, "22:00"))


def ends(day_num: int) -> str:
    return str(at(day_num, "21:59"))


def make_blacklist_rows(
    day_num: int, passports: str, entry_dt: date | None = None
) -> list[dict]:
    return [
        {"entry_dt": entry_dt, "passport_num": key, "snapshot_date": day(day_num)}
        for key in passports
    ]


def test_guard_holds_snapshots_missing_over_ten_percent_of_keys_or_a_branch(
    spark, tmp_path, warehouse
):
    def make_file(branch: str, day_num: int, *keys: str) -> dict:
        return make_landed_file(
            f"data/{branch}/terminals_{day(day_num):%d%m%Y}.xlsx",
            make_workbook([key] for key in keys),
        )

    blacklist = make_blacklist_rows(1, "0123456789") + make_blacklist_rows(
        2, "012345678"
    )
    blacklist += make_blacklist_rows(3, "01234567") + make_blacklist_rows(
        4, "012345678"
    )
    files = [
        make_file("a", 1, "A"),
        make_file("b", 1),
        make_file("a", 2, "A", "B"),
        make_file("a", 3, "A", "B"),
        make_file("b", 3),
    ]
    source_dir = write_tables(
        tmp_path,
        **EMPTY_SOURCES | {"blacklist_snapshots": blacklist, "landing_files": files},
    )
    for _ in range(2):
        assert rows(
            guarded_snapshot_merge(spark, source_dir, warehouse.root).filter(
                "key_value >= '8'"
            )
        ) == [
            ("blacklist", "8", starts(1), OPEN_END_TIMESTAMP, 0),
            ("blacklist", "9", starts(1), ends(2), 0),
            ("blacklist", "9", starts(2), OPEN_END_TIMESTAMP, 1),
            ("terminals", "A", starts(1), OPEN_END_TIMESTAMP, 0),
            ("terminals", "B", starts(3), OPEN_END_TIMESTAMP, 0),
        ]
    for expected in [
        ("blacklist", day(3), "missing_keys", 9, 1, 0),
        ("terminals", day(2), "missing_branch", 1, 0, 1),
    ]:
        assert rows(warehouse.table(f"held_{expected[0]}_snapshots").read()) == [
            expected
        ]
    assert values(warehouse.table("held_terminals").read(), "terminal_id") == ["A", "B"]


def test_guard_holds_truncated_blacklist_in_sample_data(spark, bank, warehouse):
    guarded_snapshot_merge(spark, bank, warehouse.root)
    assert values(warehouse.table("held_blacklist_snapshots").read(), "snapshot_date")[
        0
    ] == date(2024, 2, 24)
    assert date(2024, 2, 24) not in warehouse.history(BLACKLIST).runs()


def test_published_views_reflect_latest_committed_merge(
    spark, tmp_path, warehouse, stop_before_commit
):
    source_dir = write_tables(
        tmp_path,
        **EMPTY_SOURCES
        | {
            "blacklist_snapshots": make_blacklist_rows(1, "AB")
            + make_blacklist_rows(2, "B", day(1))
        },
    )
    for _ in range(2):
        published_df = publish_current_views(spark, source_dir, warehouse.root)
        assert rows(published_df, "feed", "passport_num", "entry_dt", "versions") == [
            ("blacklist", "B", day(1), 2)
        ]

    def read_passports_in_new_session() -> list[str]:
        return values(spark.newSession().table("current_blacklist"), "passport_num")

    reopened_warehouse = Warehouse(spark, warehouse.root)
    snapshot_df = make_df(
        spark, SOURCE_TABLES["blacklist_snapshots"], make_blacklist_rows(3, "C")
    )
    stop_before_commit("blacklist_history")
    with pytest.raises(InterruptedError):
        merge_snapshots(reopened_warehouse, BLACKLIST, snapshot_df)
    assert read_passports_in_new_session() == ["B"]
    merge_snapshots(reopened_warehouse, BLACKLIST, snapshot_df)
    assert read_passports_in_new_session() == ["C"]


@pytest.fixture
def departures(tmp_path) -> str:
    def make_client_rows(key: str | None, name: str, *day_nums: int) -> list[dict]:
        return [
            {
                "client_id": key,
                "last_name": name,
                "phone": "shared",
                "snapshot_date": day(n),
            }
            for n in day_nums
        ]

    snapshot_rows = (
        make_client_rows("gone", "Secret", 1, 1)
        + make_client_rows(None, "Secret", 1)
        + make_client_rows("back", "Back", 1, 3)
    )
    return write_tables(
        tmp_path,
        client_snapshots=snapshot_rows + make_client_rows("stays", "Stays", 1, 2, 3),
    )


def test_merged_days_are_skipped_unless_quarantine_output_is_missing(
    spark, departures, warehouse, stop_before_commit
):
    stop_before_commit("rejected_clients")
    with pytest.raises(InterruptedError):
        scd2_clients(spark, departures, warehouse.root)
    merged_df = scd2_clients(spark, departures, warehouse.root)
    assert warehouse.table("rejected_clients").read().count() > 0
    assert set(scd2_clients(spark, departures, warehouse.root).inputFiles()) == set(
        merged_df.inputFiles()
    )


def test_workbooks_are_merged_from_earliest_changed_date(
    spark, tmp_path, warehouse, monkeypatch
):
    original_merge, merged_days = History.merge, []
    monkeypatch.setattr(
        History,
        "merge",
        lambda *args: merged_days.append(args[2]) or original_merge(*args),
    )

    def land_and_merge(*entries: tuple[str, int]) -> list[tuple]:
        path_template = "data/{}/passport_blacklist_{:%d%m%Y}.xlsx"
        files = [
            make_landed_file(
                path_template.format(passport, day(day_num)),
                make_workbook([[None, passport]]),
            )
            for passport, day_num in entries
        ]
        history_df = scd2_blacklist(
            spark, write_tables(tmp_path, landing_files=files), warehouse.root
        )
        return rows(history_df, "passport_num", "effective_from", "deleted_flg")

    assert (
        land_and_merge(("A", 1), ("A", 2), ("A", 3))
        == land_and_merge()
        == [("A", starts(1), 0)]
    )
    corrected_rows = [("A", starts(1), 0), ("B", starts(2), 0), ("B", starts(3), 1)]
    assert land_and_merge(("B", 2)) == corrected_rows
    warehouse.history(BLACKLIST).roll_back(at(2))
    assert land_and_merge() == corrected_rows
    assert merged_days == [
        [day(day_num) for day_num in day_nums]
        for day_nums in ((1, 2, 3), (2, 3), (1, 2, 3))
    ]


def test_erasure_removes_pii_from_all_files(spark, departures, warehouse):
    for _ in range(2):
        history_df = erase_departed_clients(spark, departures, warehouse.root)
        assert rows(
            history_df, "client_id", "last_name", "phone", "deleted_flg", "erased"
        ) == [
            *(("back", "Back", "shared", deleted, False) for deleted in (0, 0, 1)),
            *(("gone", None, None, deleted, True) for deleted in (0, 1)),
            ("stays", "Stays", "shared", 0, False),
        ]
    assert not any(
        "Secret" in str(pq.read_table(file).to_pylist())
        for file in Path(warehouse.root).rglob("*.parquet")
    )
    assert rows(warehouse.table("erased_clients").read()) == [("gone",)]


def test_erasure_reports_paths_from_earlier_runs_that_it_cannot_delete(
    spark, departures, warehouse
):
    scd2_clients(spark, departures, warehouse.root)
    reported_dirs = [
        Path(url.removeprefix("file:")) for url in erase_departed(warehouse)
    ]
    files = Path(warehouse.root).rglob("*.parquet")
    dirs_with_pii = {
        file.parent
        for file in files
        if "Secret" in str(pq.read_table(file).to_pylist())
    }
    assert set() < dirs_with_pii <= set(reported_dirs)


def test_legacy_blacklist_treats_nulled_date_as_change_and_leaves_tombstones_open(
    spark, tmp_path
):
    snapshot_rows = (
        make_blacklist_rows(1, "A", day(1))
        + make_blacklist_rows(1, "A")
        + make_blacklist_rows(2, "A")
        + make_blacklist_rows(3, [""])
        + make_blacklist_rows(4, "A")
    )
    assert rows(
        scd2_blacklist_compat(
            spark, write_tables(tmp_path, blacklist_snapshots=snapshot_rows)
        )
    ) == [
        (str(day(1)), "A", starts(1), ends(2), 0),
        ("NaT", "A", starts(2), ends(3), 0),
        ("NaT", "A", starts(3), OPEN_END_TIMESTAMP, 1),
        ("NaT", "A", starts(4), OPEN_END_TIMESTAMP, 0),
    ]


def test_legacy_terminals_ignore_null_changes_and_close_old_tombstones_on_next_update(
    spark, tmp_path
):
    tombstone = {
        "terminal_id": "A",
        "effective_from": at(0, "22:00"),
        "effective_to": END_OF_TIME,
        "deleted_flg": 1,
    }
    cities = enumerate(["Alpha", None, "Beta"], 1)
    snapshot_rows = [
        {"terminal_id": "A", "terminal_city": city, "snapshot_date": day(day_num)}
        for day_num, city in cities
    ]
    source_dir = write_tables(
        tmp_path, terminal_history=[tombstone, {}], terminal_snapshots=snapshot_rows
    )
    assert rows(
        scd2_terminals_compat(spark, source_dir),
        "terminal_city",
        "effective_from",
        "effective_to",
    ) == [
        (None, None, None),
        (None, starts(0), ends(3)),
        ("Alpha", starts(1), ends(3)),
        ("Beta", starts(3), OPEN_END_TIMESTAMP),
    ]
