"""Readers for exported source tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fraudmart.schemas import SOURCE_TABLES
from fraudmart.storage.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its explicit schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its stored schema, for loads that map and validate the columns themselves."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a source table as a file stream with its explicit schema."""
    reader = spark.readStream.schema(SOURCE_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{data_dir}/{name}.parquet"
    # The streaming file source treats any non-glob path as a directory, so a single file needs a glob pattern.
    return reader.parquet(
        path
        if Folder(spark.sparkContext, path).exists()
        else f"{data_dir}/{{{name}}}.parquet"
    )
