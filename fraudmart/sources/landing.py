"""Read the landing folder and derive each file's feed and date from its name.

A landing table has one row per file: ``file_path``, ``landed_at`` and ``content``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from fraudmart.functions.parsing import matches, parse_date
from fraudmart.functions.text import empty_to_null
from fraudmart.functions.times import day_number
from fraudmart.operators.snapshots import distinct_days
from fraudmart.sources.tables import read_table
from fraudmart.storage.folders import Folder

TRANSACTIONS_FEED = "transactions"
TERMINALS_FEED = "terminals"
BLACKLIST_FEED = "passport_blacklist"

# Each feed's files are named <feed>_DDMMYYYY<extension>.
FEED_EXTENSIONS = {
    TRANSACTIONS_FEED: ".txt",
    TERMINALS_FEED: ".xlsx",
    BLACKLIST_FEED: ".xlsx",
}

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as a landing table. Content is read only for files that pass the query's filters."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return _to_landing_table(files, Folder(spark.sparkContext, path).url)


def stream_landing_folder(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the files arriving under ``path`` as a streaming landing table."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(path)
    return _to_landing_table(files, Folder(spark.sparkContext, path).url)


def route_files(files: DataFrame) -> DataFrame:
    """Parse ``feed`` and ``file_date`` from each file name, and mark exact matches with a valid date as ``loadable``."""
    file_name = substring_index("file_path", "/", -1)
    date_digits = regexp_extract(file_name, "[0-9]{8}", 0)
    file_date = parse_date(regexp_replace(date_digits, "(..)(..)(....)", "$3-$2-$1"))
    name_pattern = "|".join(
        f"{feed}_[0-9]{{8}}{re.escape(extension)}"
        for feed, extension in FEED_EXTENSIONS.items()
    )
    return files.withColumns(
        {
            "feed": empty_to_null(
                regexp_extract(file_name, f"^({'|'.join(FEED_EXTENSIONS)})", 1)
            ),
            "file_date": file_date,
            "loadable": matches(file_name, name_pattern) & file_date.isNotNull(),
        }
    )


def loadable_files(files: DataFrame, feed: str | None = None) -> DataFrame:
    """Return the loadable files with their ``feed`` and ``file_date``, optionally filtered to one feed."""
    loadable = route_files(files).filter("loadable").drop("loadable")
    return loadable if feed is None else loadable.filter(col("feed") == feed)


def archive_path() -> Column:
    """Return the archive path for a processed file."""
    relative_path = regexp_replace("file_path", "^data/", "")
    return concat(lit("archive/"), relative_path, lit(".backup")).alias("archive_path")


def route_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every landed file a feed and date, and give each date with loadable files a batch number."""
    routed = route_files(read_table(spark, data_dir, "landing_files"))
    batch_dates = distinct_days(routed.filter("loadable"), "file_date")
    return routed.select(
        "file_path",
        "feed",
        "file_date",
        "loadable",
        when(col("loadable"), day_number("file_date", batch_dates)).alias("batch_no"),
        octet_length("content").cast("long").alias("size_bytes"),
    )


def _to_landing_table(files: DataFrame, folder_url: str) -> DataFrame:
    # Filters on the metadata column, unlike those on ``path``, prune files during listing.
    url = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return files.select(
        substr(url, lit(len(folder_url) + 2)).alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )
