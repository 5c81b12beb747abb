"""Tests that streaming jobs match the batch results regardless of arrival order or interruptions."""

import shutil
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from fraudmart.cli import main
from fraudmart.plans.loads import load_transactions
from fraudmart.schemas import TRANSACTION
from fraudmart.streaming.activity import stream_card_bursts, stream_terminal_declines
from fraudmart.streaming.alerts import (
    stream_amount_probing,
    stream_blacklist_matches,
    stream_city_hop,
    stream_validity_alerts,
)
from fraudmart.streaming.batches import CheckpointError
from fraudmart.streaming.ingest import (
    ingest_files_once,
    stream_dedup_transactions,
    stream_scd2_terminals,
)
from fraudmart.streaming.monitor import stream_decline_spikes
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
    write_files,
    write_tables,
)

# Maps each job to its streaming source tables and the last table it writes.
STREAMS = {
    ingest_files_once: (["landing_files"], "file_ledger"),
    stream_dedup_transactions: (["card_transactions"], "untimely_transactions"),
    stream_scd2_terminals: (["terminal_snapshots"], "terminals_history"),
    stream_validity_alerts: (["card_transactions"], "validity_alerts"),
    stream_city_hop: (["card_transactions"], "city_hop_flags"),
    stream_amount_probing: (["card_transactions"], "probing_flags"),
    stream_blacklist_matches: (
        ["card_transactions", "blacklist_snapshots"],
        "blacklist_matches",
    ),
    stream_terminal_declines: (["card_transactions"], "terminal_hours"),
    stream_card_bursts: (["card_transactions"], "card_bursts"),
    stream_decline_spikes: (["card_transactions"], "spike_hours"),
}


def remove_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's last write and its commit."""
    (commits_dir,) = Path(warehouse.root).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def feed(
    spark, job, folder: Path, warehouse: Warehouse, *transactions: dict
) -> DataFrame:
    return job(
        spark, write_tables(folder, card_transactions=transactions), warehouse.root
    )


def test_late_transaction_updates_city_hop_flags_across_midnight(
    spark, tmp_path, warehouse
):
    terminals = [
        {"terminal_id": city, "terminal_city": city, "snapshot_date": day(1)}
        for city in "AB"
    ]
    write_tables(tmp_path, terminal_snapshots=terminals)
    run_stream = partial(feed, spark, stream_city_hop, tmp_path, warehouse)
    assert values(run_stream(make_transaction(1, at(1, "23:40"))), "trans_id") == []
    assert values(
        run_stream(make_transaction(3, at(2, "00:20"), terminal="B")), "trans_id"
    ) == [1, 3]
    assert values(
        run_stream(make_transaction(2, at(2, "00:05"), file_date=day(50))), "trans_id"
    ) == [2, 3]


def test_appends_new_flags_without_rewriting_existing_files(spark, tmp_path, warehouse):
    terminals = [
        {"terminal_id": city, "terminal_city": city, "snapshot_date": day(1)}
        for city in "AB"
    ]
    write_tables(tmp_path, terminal_snapshots=terminals)
    run_stream = partial(feed, spark, stream_city_hop, tmp_path, warehouse)
    other_transactions = [
        make_transaction(100 + n, at(1, "10:00"), card_num=f"card{n}")
        for n in range(50)
    ]
    initial_flags_df = run_stream(
        make_transaction(1, at(1, "10:00")),
        make_transaction(2, at(1, "10:30"), terminal="B"),
        *other_transactions,
    )
    updated_flags_df = run_stream(make_transaction(3, at(1, "11:29")))
    assert values(updated_flags_df, "trans_id") == [1, 2, 3]
    assert set(initial_flags_df.inputFiles()) < set(updated_flags_df.inputFiles())

    files = warehouse.table("seen_visits").read().inputFiles()
    groups_per_file = [pq.read_table(path)["card_group"].to_pylist() for path in files]
    assert (
        all(groups == sorted(groups) for groups in groups_per_file)
        and max(len(set(groups)) for groups in groups_per_file) > 20
    )


def test_late_transactions_can_complete_or_invalidate_probing_sequence(
    spark, tmp_path, warehouse
):
    declines = [
        make_transaction(n, at(1, f"23:5{n}"), 900 - n, oper_result="REJECT")
        for n in (1, 2, 3)
    ]
    run_stream = partial(feed, spark, stream_amount_probing, tmp_path, warehouse)
    assert (
        values(
            run_stream(*declines[1:], make_transaction(9, at(2, "00:05"))), "trans_id"
        )
        == []
    )
    assert values(run_stream(declines[0]), "trans_id") == [9]
    assert (
        values(run_stream(make_transaction(4, at(1, "23:59"), 1000)), "trans_id") == []
    )


def test_late_transaction_merges_two_sessions_into_one_burst(
    spark, tmp_path, warehouse
):
    timestamps = [at(1, "23:30"), at(1, "23:45"), at(2, "00:25"), at(2, "00:30")]
    run_stream = partial(feed, spark, stream_card_bursts, tmp_path, warehouse)
    assert rows(run_stream(*(make_transaction(1, ts) for ts in timestamps))) == []
    assert rows(run_stream(make_transaction(2, at(2, "00:05")))) == [
        ("00000001", timestamps[0], timestamps[-1], 5, 0, 500)
    ]


def test_micro_batch_rewrites_only_affected_date_partitions(spark, tmp_path, warehouse):
    run_stream = partial(feed, spark, stream_terminal_declines, tmp_path, warehouse)
    initial_files = set(run_stream(make_transaction(1, at(1))).inputFiles())
    assert initial_files < set(run_stream(make_transaction(2, at(2))).inputFiles())


def test_spike_is_reported_after_window_closes_and_includes_late_rows(
    spark, tmp_path, warehouse
):
    times_of_day = ["02:05", "02:30", "02:55"]
    declines = [
        make_transaction(n, at(3, time), oper_result="REJECT")
        for n, time in enumerate(times_of_day)
    ]
    future_transaction = make_transaction(7, at(90), file_date=day(3))
    run_stream = partial(feed, spark, stream_decline_spikes, tmp_path, warehouse)
    assert rows(run_stream(*declines[:2], future_transaction)) == []
    assert rows(run_stream(declines[2], make_transaction(8, at(3, "03:30")))) == [
        ("A", at(3, "02:00"), 3, 3)
    ]
    assert rows(run_stream(declines[0], make_transaction(9, at(3, "12:00")))) == [
        ("A", at(3, "01:40"), 3, 3),
        ("A", at(3, "02:00"), 4, 4),
    ]
    assert values(warehouse.table("unmonitored_transactions").read(), "trans_id") == [7]


def test_detects_spike_across_midnight_in_either_arrival_order(
    spark, tmp_path, warehouse
):
    def make_declines(terminal: str, *timestamps) -> list[dict]:
        return [
            make_transaction(
                0, ts, oper_result="REJECT", terminal=terminal, file_date=day(5)
            )
            for ts in timestamps
        ]

    run_stream = partial(feed, spark, stream_decline_spikes, tmp_path, warehouse)
    run_stream(*make_declines("A", at(1, "23:45")), make_transaction(1, at(5)))
    run_stream(
        *make_declines("A", at(2, "00:10"), at(2, "00:30")),
        *make_declines("B", at(2, "00:10"), at(2, "00:30")),
    )
    assert rows(run_stream(*make_declines("B", at(1, "23:45")))) == [
        (terminal, at(1, "23:40"), 3, 3) for terminal in "AB"
    ]


def test_stream_reads_source_partitioned_by_date(spark, tmp_path):
    transactions_df = make_df(
        spark, TRANSACTION, [make_transaction(1, at(1)), make_transaction(2, at(9))]
    )
    transactions_df.write.partitionBy("file_date").parquet(
        str(tmp_path / "card_transactions.parquet")
    )
    assert values(stream_dedup_transactions(spark, str(tmp_path)), "trans_id") == [1, 2]


def test_quarantines_rows_with_null_or_out_of_range_timestamps(
    spark, tmp_path, warehouse
):
    transactions = [
        make_transaction(n, ts, file_date=day(5))
        for n, ts in enumerate([None, at(1, "23:59"), at(2), at(6)])
    ]
    assert values(
        feed(spark, stream_dedup_transactions, tmp_path, warehouse, *transactions),
        "trans_id",
    ) == [2]
    assert values(warehouse.table("untimely_transactions").read(), "trans_id") == [
        0,
        1,
        3,
    ]


def test_landing_folder_files_are_ingested_exactly_once(spark, tmp_path, warehouse):
    content = (
        make_transaction_file([make_transaction(1, at(1), "7.50")])
        + b"\na line made up to be bad"
    )
    for branch in ("north", "south", "south"):
        folder = write_files(
            tmp_path / "landing",
            [make_landed_file(f"data/{branch}/transactions_08032024.txt", content)],
        )
        main(["ingest", "--landing", folder, "--warehouse", warehouse.root])
    assert values(warehouse.table("transactions").read(), "trans_id") == [1, 1]
    assert warehouse.table("rejected_lines").read().count() == 2
    assert rows(
        warehouse.table("file_ledger").read().drop("file_path", "file_date")
    ) == [
        (1, 1, Decimal("7.50"), f"archive/{branch}/transactions_08032024.txt.backup")
        for branch in ("north", "south")
    ]


def test_stream_raises_when_tables_exist_without_checkpoint(spark, tmp_path, warehouse):
    file = make_landed_file(
        "a/transactions_08032024.txt",
        make_transaction_file([make_transaction(1, at(1))]),
    )
    folder = write_tables(tmp_path, landing_files=[file])
    ingest_files_once(spark, folder, warehouse.root)
    restored_root = shutil.copytree(
        warehouse.root,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    with pytest.raises(CheckpointError):
        ingest_files_once(spark, folder, str(restored_root))


def test_mixing_batch_and_streaming_loaders_does_not_duplicate_rows(
    spark, tmp_path, warehouse
):
    def write_landing_file(trans_id: int) -> str:
        content = (
            make_transaction_file([make_transaction(trans_id, at(1))])
            + b"\na line made up to be bad"
        )
        return write_tables(
            tmp_path,
            landing_files=[
                make_landed_file(f"{trans_id}/transactions_08032024.txt", content)
            ],
        )

    ingest_files_once(spark, write_landing_file(1), warehouse.root)
    assert values(
        load_transactions(spark, write_landing_file(2), warehouse.root), "trans_id"
    ) == [1, 2]
    with pytest.raises(StreamingQueryException, match="not loaded by this stream"):
        ingest_files_once(spark, str(tmp_path), warehouse.root)
    assert (
        warehouse.table("transactions").read().count()
        == warehouse.table("rejected_lines").read().count()
        == 2
    )
