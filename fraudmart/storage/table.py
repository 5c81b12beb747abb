"""Parquet tables that a job can overwrite atomically, even while reading them.

Spark's built-in overwrite deletes before it writes, so a failure in between loses the table. Here, each
write goes to a new folder and is committed by creating a marker file::

    transactions/00000001-parts/part=2024-03-01/*.parquet
    transactions/00000001-parts/_COMMITTED
    transactions/00000002-parts/part=2024-03-01/*.parquet     reload of the same day
    transactions/00000002-parts/_COMMITTED

Readers resolve each partition to the latest committed write that contains it. Data from earlier runs
is never deleted, and a table supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fraudmart.storage.folders import Folder, ManagedFolder

COMMIT_MARKER = "_COMMITTED"
PARTITION_PREFIX = "part="
TABLE_SCOPE = "table"
PARTITION_SCOPE = "parts"
WRITE_DIR_GLOB = "[0-9]*-*"


def grouped_by_part(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows by ``partition`` into evenly sized tasks to avoid writing a file per task to every partition."""
    return df.withColumn("_part", partition).hint("rebalance", "_part").drop("_part")


class Table:
    """A table with a fixed schema and named partitions. A table that has never been written reads as empty.

    Each file is sorted by the ``sorted_by`` columns, so that filters on them can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        on_commit: Callable[[], None] | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark.sparkContext, path)
        self._on_commit = on_commit
        self._sorted_by = sorted_by
        self._own_writes: dict[str, ManagedFolder] = {}
        self._committed: dict[str, list[str]] = {}

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition name. Later writes are not visible."""
        folders = self._part_folders()
        return self._read_folders(
            [folders[name] for name in filter(partition_filter, folders)]
        )

    def read_parts(self, names: Iterable[object]) -> DataFrame:
        """Read the named partitions, ignoring any that do not exist."""
        requested_names = set(map(str, names))
        return self.read(lambda name: name in requested_names)

    def parts(self, after_write: int = 0) -> list[str]:
        """List all partition names, or only those written after ``after_write``, a number from :meth:`last_write`."""
        return sorted(
            name
            for name, folder in self._part_folders().items()
            if _parse_write_number(folder) > after_write
        )

    def last_write(self) -> int:
        return max(map(_parse_write_number, self._part_folders().values()), default=0)

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot that does not depend on this session."""
        if not self.read().inputFiles():
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        return f"SELECT {columns} FROM parquet.`{self._folder.url}/{{{','.join(self._part_folders().values())}}}`"

    def overwrite(
        self,
        df: DataFrame,
        partition: Column | str = "all",
        names: Iterable[object] = (),
    ) -> None:
        """Overwrite the whole table. See :meth:`overwrite_parts` for the arguments."""
        self._write(df, partition, names, TABLE_SCOPE)

    def overwrite_parts(
        self,
        df: DataFrame,
        partition: Column | str,
        names: Iterable[object] = (),
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite some partitions, leaving the others unchanged.

        ``partition`` is either one partition name for all rows or a column with each row's partition name.
        Partitions in ``names`` are overwritten even if they receive no rows. ``validate`` is called with
        the written data and may raise to abort the commit.
        """
        self._write(df, partition, names, PARTITION_SCOPE, validate)

    def append(self, df: DataFrame) -> str:
        """Append ``df`` as a new partition and return its name."""
        name = f"{len(self.parts()) + 1:08d}"
        self.overwrite_parts(df, name)
        return name

    def unused_folders(self) -> list[str]:
        """List the URLs of superseded and uncommitted partitions, for a retention job to delete while no job runs."""
        active_folders = set(self._part_folders().values())
        return [
            f"{self._folder.url}/{path}"
            for path in self._folder.glob(f"*/{PARTITION_PREFIX}*")
            if path not in active_folders
        ]

    def remove_own_unused(self) -> None:
        """Delete the :meth:`unused_folders` that were written by this instance."""
        active_folders = set(self._part_folders().values())
        for write_dir, folder in self._own_writes.items():
            for entry in folder.glob(f"{PARTITION_PREFIX}*"):
                if f"{write_dir}/{entry}" not in active_folders:
                    folder.remove_child(entry)

    def _write(
        self,
        df: DataFrame,
        partition: Column | str,
        names: Iterable[object],
        scope: str,
        validate: Callable | None = None,
    ) -> None:
        write_dir = f"{max(map(_parse_write_number, self._folder.glob(WRITE_DIR_GLOB)), default=0) + 1:08d}-{scope}"
        folder = self._own_writes[write_dir] = ManagedFolder(
            self.spark.sparkContext, f"{self._folder.url}/{write_dir}"
        )
        output_df = df.select(
            *self.schema.names, lit(partition).cast("string").alias("part")
        )
        if self._sorted_by:
            output_df = output_df.sortWithinPartitions("part", *self._sorted_by)
        output_df.write.partitionBy("part").parquet(folder.url, mode="append")
        for name in [*names, partition] if isinstance(partition, str) else names:
            folder.make_folder(f"{PARTITION_PREFIX}{name}")
        if validate:
            validate(
                self._read_folders(
                    self._folder.glob(f"{write_dir}/{PARTITION_PREFIX}*")
                )
            )
        self._folder.touch(f"{write_dir}/{COMMIT_MARKER}")
        if self._on_commit:
            self._on_commit()

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self._folder.url}/{folder}" for folder in folders)
        )

    def _part_folders(self) -> dict[str, str]:
        """Map each partition name to its latest committed folder.

        Committed writes are immutable, so their listings are cached. Writes before the latest full overwrite
        are never listed.
        """
        folders: dict[str, str] = {}
        for write_dir in reversed(self._folder.glob(WRITE_DIR_GLOB)):
            if write_dir not in self._committed:
                entries = [
                    path.partition("/")[2]
                    for path in self._folder.glob(f"{write_dir}/*")
                ]
                if COMMIT_MARKER not in entries:
                    continue
                self._committed[write_dir] = [
                    entry for entry in entries if entry.startswith(PARTITION_PREFIX)
                ]
            for entry in self._committed[write_dir]:
                folders.setdefault(
                    entry.removeprefix(PARTITION_PREFIX), f"{write_dir}/{entry}"
                )
            if write_dir.endswith(TABLE_SCOPE):
                break
        return dict(sorted(folders.items()))


def _parse_write_number(write: str) -> int:
    return int(write.split("-")[0])
