"""Tests for merging, repairing and rolling back SCD2 history tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from fraudmart.functions.times import END_OF_TIME
from fraudmart.history.dimensions import (
    BLACKLIST,
    CLIENTS,
    SNAPSHOT_TABLES,
    TERMINALS,
    read_current,
    read_snapshots,
)
from fraudmart.history.maintenance import history_repair, history_rollback
from fraudmart.history.merges import (
    WORKBOOK_FEEDS,
    merge_into_stored_history,
    merge_snapshots,
    scd2_blacklist,
    scd2_terminals,
)
from fraudmart.history.store import History, StaleRunError
from fraudmart.operators.scd2 import Dimension, cast_validity_to_string
from fraudmart.plans.legacy import scd2_clients_compat
from fraudmart.schemas import SOURCE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_df,
    sort_rows,
    make_landed_file,
    rows,
    make_snapshot_workbooks,
    source_rows,
    values,
    make_workbook,
    write_tables,
)

TERMINAL_SNAPSHOT_SCHEMA = SOURCE_TABLES["terminal_snapshots"]


def make_terminal_snapshots(spark, *cities_by_day: dict) -> DataFrame:
    """Build daily terminal snapshots, starting at day 1, from one {terminal_id: city} dict per day."""
    snapshots = enumerate(cities_by_day, start=1)
    return make_df(
        spark,
        TERMINAL_SNAPSHOT_SCHEMA,
        [
            (key, None, cities[key], None, day(n))
            for n, cities in snapshots
            for key in cities
        ],
    )


def versions(history: History) -> list[tuple]:
    return rows(
        history.read(),
        "terminal_id",
        "effective_from",
        "effective_to",
        "terminal_city",
        "deleted_flg",
    )


def compute_expected_history(
    snapshot_rows: list[dict], dimension: Dimension, legacy: bool = False
) -> list[tuple]:
    """Compute the expected SCD2 history by applying snapshots one day and one key at a time."""

    def has_changed(old: dict, new: dict) -> bool:
        pairs = [(old[name], new[name]) for name in dimension.tracked]
        return any(a != b and not (legacy and None in (a, b)) for a, b in pairs)

    history, columns = [], dimension.schema.names
    for snapshot_date in sorted({row["snapshot_date"] for row in snapshot_rows}):
        snapshot = [
            row for row in snapshot_rows if row["snapshot_date"] == snapshot_date
        ]
        sorted_rows = sort_rows(
            [row[name] or None for name in columns] for row in snapshot
        )
        incoming = {
            row[dimension.key]: row
            for row in (dict(zip(columns, cells)) for cells in sorted_rows)
        }
        current = {
            row[dimension.key]: row
            for row in history
            if row["to"] == END_OF_TIME and not row["deleted"]
        }
        run_time = datetime.fromisoformat(f"{snapshot_date} 22:00")
        for key in (incoming.keys() | current.keys()) - {None}:
            if (
                key in incoming
                and key in current
                and not has_changed(current[key], incoming[key])
            ):
                continue
            for row in history:
                if (
                    row[dimension.key] == key
                    and row["to"] == END_OF_TIME
                    and (key in current or not legacy)
                ):
                    row["to"] = run_time - timedelta(minutes=1)
            validity = {
                "from": run_time,
                "to": END_OF_TIME,
                "deleted": int(key not in incoming),
            }
            history.append((incoming.get(key) or current[key]) | validity)
    return [
        tuple((row | {"from": str(row["from"]), "to": str(row["to"])}).values())
        for row in history
    ]


@pytest.mark.parametrize("legacy", [False, True])
def test_history_tracks_insert_update_delete_and_reinsert(spark, warehouse, legacy):
    history = warehouse.history(TERMINALS)
    snapshots_df = make_terminal_snapshots(
        spark, {"T": "a"}, {"T": "b"}, {}, {"T": "b"}, {"T": "c"}
    )
    for day_num in range(1, 6):
        history.merge(snapshots_df, [day(day_num)], legacy)
    assert versions(history) == [
        ("T", at(1, "22:00"), at(2, "21:59"), "a", 0),
        ("T", at(2, "22:00"), at(3, "21:59"), "b", 0),
        ("T", at(3, "22:00"), at(5 if legacy else 4, "21:59"), "b", 1),
        ("T", at(4, "22:00"), at(5, "21:59"), "b", 0),
        ("T", at(5, "22:00"), END_OF_TIME, "c", 0),
    ]
    cities_by_day = [
        values(history.after_run(day(day_num)), "terminal_city") for day_num in range(7)
    ]
    assert cities_by_day == [[], ["a"], ["b"], [], ["b"], ["c"], ["c"]]


def test_incremental_and_repeated_merges_match_single_merge(
    spark, warehouse, messy_bank
):
    snapshots_df = read_snapshots(spark, messy_bank, CLIENTS)
    for days in ([day(1)], [day(2)], [day(2)], [day(4)], [day(2), day(4)]):
        merge_snapshots(warehouse, CLIENTS, snapshots_df, days)
    assert_matches_sql(
        cast_validity_to_string(warehouse.history(CLIENTS).read()),
        messy_bank,
        "scd2_clients",
    )
    assert rows(spark.table("current_clients")) == rows(
        read_current(spark, messy_bank, CLIENTS)
    )


def test_corrected_snapshot_replaces_latest_run(spark, warehouse):
    history = warehouse.history(TERMINALS)
    history.merge(
        make_terminal_snapshots(spark, {"T": "a", "U": "a"}, {"T": "wrong"}),
        [day(1), day(2)],
    )
    history.merge(make_terminal_snapshots(spark, {}, {"T": "a", "U": "a"}), [day(2)])
    assert versions(history) == [
        (key, at(1, "22:00"), END_OF_TIME, "a", 0) for key in "TU"
    ]


def test_stale_run_is_rejected_until_history_is_rolled_back(spark, warehouse):
    history = warehouse.history(TERMINALS)
    snapshots_df = make_terminal_snapshots(spark, {"T": "a"}, {"T": "b", None: "b"}, {})
    history.merge(snapshots_df, [day(1), day(3)])
    with pytest.raises(StaleRunError):
        merge_snapshots(warehouse, TERMINALS, snapshots_df, [day(2)])
    assert warehouse.table("rejected_terminals").parts() == []

    history.roll_back(at(2, "12:00"))
    merge_snapshots(warehouse, TERMINALS, snapshots_df, [day(2)])
    assert history.runs() == [day(1), day(2)]
    assert versions(history) == [
        ("T", at(1, "22:00"), at(2, "21:59"), "a", 0),
        ("T", at(2, "22:00"), END_OF_TIME, "b", 0),
    ]


def test_interrupted_merge_preserves_previous_history(
    spark, warehouse, stop_before_commit
):
    history = warehouse.history(TERMINALS)
    snapshots_df = make_terminal_snapshots(spark, {"T": "a"}, {"T": "b"})
    history.merge(snapshots_df, [day(1)])
    stop_before_commit("terminals_history")
    with pytest.raises(InterruptedError):
        history.merge(snapshots_df, [day(2)])
    assert versions(history) == [("T", at(1, "22:00"), END_OF_TIME, "a", 0)]
    history.merge(snapshots_df, [day(2)])
    assert values(history.current(), "terminal_city") == ["b"]


def test_merge_does_not_rewrite_closed_versions(spark, warehouse):
    history = warehouse.history(TERMINALS)
    snapshots_df = make_terminal_snapshots(spark, {"T": "a"}, {"T": "b"}, {"T": "c"})
    history.merge(snapshots_df, [day(1), day(2)])
    closed_version_files = set(history.read().inputFiles()) - set(
        history.current().inputFiles()
    )
    history.merge(snapshots_df, [day(3)])
    assert closed_version_files and closed_version_files <= set(
        history.read().inputFiles()
    )


def test_null_keys_conflicts_and_duplicates_are_quarantined(spark, warehouse):
    cities = [
        ("T", "b"),
        ("T", "b"),
        ("T", "a"),
        ("T", "a"),
        ("U", "a"),
        (None, "a"),
        ("", "a"),
    ]
    merge_snapshots(
        warehouse,
        TERMINALS,
        make_df(
            spark,
            TERMINAL_SNAPSHOT_SCHEMA,
            [(key, "", city, "", day(1)) for key, city in cities],
        ),
    )
    assert rows(spark.table("current_terminals")) == [
        ("T", None, "b", None),
        ("U", None, "a", None),
    ]
    assert rows(
        warehouse.table("rejected_terminals").read(),
        "terminal_id",
        "terminal_city",
        "reason",
        "copies",
    ) == [
        (None, "a", "null_key", 2),
        ("T", "a", "conflict", 2),
        ("T", "b", "repeat", 1),
    ]


@pytest.mark.parametrize(
    ("job", "dimension"), [(scd2_terminals, TERMINALS), (scd2_blacklist, BLACKLIST)]
)
def test_builds_history_from_workbooks(spark, tmp_path, messy_tables, job, dimension):
    """Day 5's only workbook is unreadable and changes nothing. Day 6's is empty and deletes every key."""
    feed = WORKBOOK_FEEDS[dimension]
    snapshot_rows = messy_tables[SNAPSHOT_TABLES[dimension]]
    files = make_snapshot_workbooks(snapshot_rows, feed, dimension.schema.names)
    files += [
        make_landed_file(f"{feed}_{day(5):%d%m%Y}.xlsx", b"PK"),
        make_landed_file(f"{feed}_{day(6):%d%m%Y}.xlsx", make_workbook([])),
    ]
    empty_snapshot_row = dict.fromkeys(dimension.schema.names) | {
        "snapshot_date": day(6)
    }
    history_df = job(spark, write_tables(tmp_path, landing_files=files))
    assert_same_rows(
        history_df.collect(),
        compute_expected_history([*snapshot_rows, empty_snapshot_row], dimension),
    )


@pytest.mark.parametrize("source", ["messy_bank", "bank"])
def test_legacy_client_history_matches_reference(spark, request, source):
    source_dir = request.getfixturevalue(source)
    snapshot_rows = source_rows(source_dir, "client_snapshots")
    expected = compute_expected_history(snapshot_rows, CLIENTS, legacy=True)
    assert_same_rows(scd2_clients_compat(spark, source_dir).collect(), expected)
    assert sort_rows(expected) != sort_rows(
        compute_expected_history(snapshot_rows, CLIENTS)
    )


@pytest.mark.parametrize(
    "job", [merge_into_stored_history, history_repair, history_rollback]
)
def test_maintenance_jobs_are_idempotent(spark, warehouse, messy_bank, job):
    job(spark, messy_bank, warehouse.root)
    assert_matches_sql(job(spark, messy_bank, warehouse.root), messy_bank, job.__name__)


def test_repair_quarantines_rows_without_id_or_effective_from(
    spark, warehouse, messy_bank, messy_tables, stop_before_commit
):
    stop_before_commit("terminals_history", after_writes=1)
    with pytest.raises(InterruptedError):
        history_repair(spark, messy_bank, warehouse.root)
    assert warehouse.history(TERMINALS).read().count() == len(
        messy_tables["terminal_history"]
    )

    history_repair(spark, messy_bank, warehouse.root)
    invalid_rows = [
        row
        for row in messy_tables["terminal_history"]
        if not (row["terminal_id"] and row["effective_from"])
    ]
    assert (
        warehouse.table("rejected_terminal_versions").read().count()
        == len(invalid_rows)
        > 0
    )
