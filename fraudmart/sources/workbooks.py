"""Readers for the terminal and blacklist workbooks. A daily snapshot is the union of all branches' workbooks."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from fraudmart.functions.parsing import parse_date, parse_serial_date
from fraudmart.schemas import BLACKLIST_ENTRY, TERMINAL
from fraudmart.sources import xlsx
from fraudmart.sources.landing import BLACKLIST_FEED, TERMINALS_FEED, loadable_files

cloudpickle.register_pickle_by_value(xlsx)

SHEET_COLUMNS = {TERMINALS_FEED: TERMINAL, BLACKLIST_FEED: BLACKLIST_ENTRY}


def decode_workbooks(files: DataFrame, feed: str) -> DataFrame:
    """Decode a feed's workbooks for use by :func:`extract_sheet_rows` and :func:`get_workbook_status`.

    Workbooks are small but slow to decode, so they are partitioned by path rather than by size. An autoscaling
    cluster may have few cores at planning time, so the partition count is at least ``spark.sql.shuffle.partitions``.
    """
    spark = files.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    workbooks = (
        loadable_files(files, feed)
        .select("file_path", "file_date", "content")
        .repartition(num_partitions, "file_path")
    )
    decode = partial(xlsx.decode_batches, width=len(SHEET_COLUMNS[feed]))
    return workbooks.mapInArrow(decode, from_arrow_schema(xlsx.SHEET_ROW))


def extract_sheet_rows(decoded: DataFrame, feed: str) -> DataFrame:
    """Return the rows below the header, mapping cells to the feed's columns by position."""
    columns = []
    for index, field in enumerate(SHEET_COLUMNS[feed]):
        cell = col("cells")[index]
        if field.dataType.typeName() == "date":
            cell = when(col("is_number")[index], parse_serial_date(cell)).otherwise(
                parse_date(cell)
            )
        columns.append(cell.alias(field.name))
    return decoded.where("row_no > 1").select(
        "file_path", "file_date", "row_no", *columns
    )


def get_workbook_status(decoded: DataFrame) -> DataFrame:
    """Return one row per workbook, with a null ``error`` if it was readable."""
    return decoded.where("row_no IS NULL").select("file_path", "file_date", "error")
