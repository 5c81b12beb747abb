"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, upper

from fraudmart.schemas import INT, TEXT, schema
from fraudmart.session import run_concurrently
from fraudmart.storage.folders import Folder
from fraudmart.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from fraudmart.storage.table import Table
from tests.support import make_df, rows

ROW_SCHEMA = schema(day=INT, value=TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "with space, and comma" / "things"), ROW_SCHEMA)


def test_table_is_empty_before_first_write(table):
    assert table.read().schema == ROW_SCHEMA
    assert rows(table.read()) == table.parts() == []


def test_partitions_are_overwritten_independently(spark, table):
    table.overwrite_parts(
        make_df(spark, ROW_SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), col("day")
    )
    table.overwrite_parts(
        make_df(spark, ROW_SCHEMA, [(2, "new")]), col("day"), names=[2, 3]
    )
    assert rows(table.read()) == [(1, "a"), (2, "new")]
    assert rows(table.read_parts([2, 3, 4])) == [(2, "new")]
    assert table.parts() == ["1", "2", "3"]


def test_table_can_be_overwritten_from_itself(spark, table):
    table.append(make_df(spark, ROW_SCHEMA, [(1, "a")]))
    table.append(make_df(spark, ROW_SCHEMA, [(2, "b")]))
    original_df = table.read()
    table.overwrite(original_df.withColumn("value", upper("value")))
    assert rows(table.read()) == [(1, "A"), (2, "B")]
    assert rows(original_df) == [(1, "a"), (2, "b")]


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="broken on purpose"):
        table.overwrite(
            table.read().withColumn(
                "value", raise_error("broken on purpose").cast("string")
            )
        )
    assert rows(table.read()) == [(1, "a")]


def test_uncommitted_write_is_ignored_and_listed_as_unused(
    spark, table, stop_before_commit
):
    table.overwrite(make_df(spark, ROW_SCHEMA, [(1, "a")]))
    stop_before_commit("things")
    with pytest.raises(InterruptedError):
        table.overwrite(make_df(spark, ROW_SCHEMA, [(2, "lost")]))
    table.append(make_df(spark, ROW_SCHEMA, [(3, "c")]))
    assert rows(table.read()) == [(1, "a"), (3, "c")]
    assert [url.split("/things/")[1] for url in table.unused_folders()] == [
        "00000002-table/part=all"
    ]


def test_reader_sees_external_commits_and_caches_partition_listings(
    spark, tmp_path, monkeypatch
):
    writer, reader = (Table(spark, str(tmp_path), ROW_SCHEMA) for _ in range(2))
    writer.overwrite_parts(make_df(spark, ROW_SCHEMA, []), "superseded")
    writer.overwrite(make_df(spark, ROW_SCHEMA, []), "a")
    assert reader.parts() == ["a"]
    writer.overwrite_parts(make_df(spark, ROW_SCHEMA, []), "b")

    original_glob, patterns = Folder.glob, []
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: patterns.append(pattern)
        or original_glob(folder, pattern),
    )
    assert reader.parts() == reader.parts() == ["a", "b"]
    assert [pattern for pattern in patterns if "/" in pattern] == ["00000003-parts/*"]


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Build a session stub for resolving the checkpoint folder, as a running session cannot change these settings."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_space_uses_configured_checkpoint_folder(spark):
    assert (
        get_checkpoint_folder(make_stub_session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    (file_url,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert urlparse(file_url).path.startswith(
        urlparse(get_checkpoint_folder(spark)).path
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_stub_session("yarn", None))


def test_short_lived_scratch_removes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert not any(
        Path(urlparse(file_url).path).exists() for file_url in temp_df.inputFiles()
    )
    assert retained_df.count() == materialize(retained_df).count() == 3
