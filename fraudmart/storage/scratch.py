"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from fraudmart.storage.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. By default, its data is kept until the application exits."""
    parent = _scoped_scratch_folder.get() or _get_application_folder(
        spark.sparkContext, get_checkpoint_folder(spark)
    )
    return f"{parent}/{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running streams."""
    folder = TemporaryFolder(spark.sparkContext, get_checkpoint_folder(spark))
    token = _scoped_scratch_folder.set(folder.url)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet, partitioned by ``partition_by``, and read them back.

    Like a checkpoint, this truncates the lineage. It also gives the optimizer accurate size statistics
    and enables column pruning for each reader.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fraudmart-"))
    return context.getCheckpointDir()


@cache
def _get_application_folder(context: SparkContext, parent: str) -> str:
    return TemporaryFolder(context, parent).url
