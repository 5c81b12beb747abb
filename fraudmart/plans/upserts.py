"""Incremental upserts into tables that hold one current row per key."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, struct

from fraudmart.functions.times import is_in_days, moment
from fraudmart.operators.conform import nullify_empty_strings
from fraudmart.operators.joins import anti_join, bloom_filter_condition
from fraudmart.operators.rows import deduplicate_by_key
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans.facts import to_facts
from fraudmart.schemas import TRANSACTION
from fraudmart.session import run_concurrently
from fraudmart.sources.tables import read_table
from fraudmart.storage.scratch import materialize
from fraudmart.storage.table import grouped_by_part
from fraudmart.warehouse import Warehouse

IDS_PER_RANGE = 2**24
DEFAULT_FIRST_LOAD_END = datetime(2024, 2, 22)


def id_range_partition() -> Column:
    """Return the range partition for ``trans_id``. IDs increase over time, so one day's rows span few partitions."""
    return expr(f"CAST(trans_id DIV {IDS_PER_RANGE} AS STRING)")


def latest_versions(facts: DataFrame) -> DataFrame:
    """Deduplicate by ID, keeping the row from the latest file and the earliest ``create_dt``.

    Ties are broken by the greatest column values, so the result does not depend on row order.
    """
    value_columns = [
        name for name in TRANSACTION.names if name not in ("trans_id", "file_date")
    ]
    latest_record = F.max(struct("file_date", *value_columns, "update_dt")).alias(
        "winner"
    )
    latest_df = facts.groupBy("trans_id").agg(
        latest_record, F.min("create_dt").alias("create_dt")
    )
    return latest_df.select("trans_id", "winner.*", "create_dt")


def merge_transactions(warehouse: Warehouse, batches_df: DataFrame) -> None:
    """Upsert one or more daily batches into ``latest_transactions``, and quarantine rows with a null ID.

    Only the affected ID range partitions are read and rewritten, and existing rows with no incoming version
    are copied without a shuffle. The upsert is idempotent, and the version kept for an ID does not depend on
    the order of the batches.
    """
    table = warehouse.table("latest_transactions")
    quarantine = warehouse.table("keyless_transactions")
    cleaned_df = nullify_empty_strings(batches_df)
    days, partitions = cleaned_df.agg(
        collect_set("file_date"), collect_set(id_range_partition())
    ).first()
    existing_df = table.read_parts(partitions)
    incoming_df = to_facts(cleaned_df.filter("trans_id IS NOT NULL"))
    candidate_ids_df = incoming_df.select("trans_id").filter(
        col("trans_id") <= existing_df.select(F.max("trans_id")).scalar()
    )
    might_match = bloom_filter_condition(
        existing_df, materialize(candidate_ids_df), "trans_id"
    )
    latest_df = latest_versions(
        existing_df.filter(might_match).unionByName(incoming_df)
    )
    merged_df = existing_df.filter(~might_match).unionByName(
        grouped_by_part(latest_df, id_range_partition())
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.overwrite_parts(merged_df, id_range_partition()),
        lambda: quarantine.overwrite_parts(
            cleaned_df.filter("trans_id IS NULL"), col("file_date"), days
        ),
    )


def merge_pending_days(warehouse: Warehouse, batches_df: DataFrame) -> list[date]:
    """Upsert each new or changed daily batch in turn and log its row count and checksum. Return the days merged."""
    batch_log = warehouse.table("upserted_batches")
    checksum = F.sum(F.hash(struct("*").cast("string"))).alias("checksum")
    totals_df = materialize(
        batches_df.groupBy("file_date").agg(count("*").alias("row_count"), checksum)
    )
    pending_days = distinct_days(
        anti_join(totals_df, batch_log.read(), totals_df.columns), "file_date"
    )
    for day in pending_days:
        merge_transactions(warehouse, batches_df.filter(is_in_days("file_date", [day])))
        batch_log.overwrite_parts(
            totals_df.filter(is_in_days("file_date", [day])), str(day)
        )
    return pending_days


def changed_at() -> Column:
    return coalesce("update_dt", "create_dt")


def merge_accounts(
    warehouse: Warehouse, source: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Upsert the source rows that changed since the last load, and advance the high watermark.

    Rows exactly at the watermark are read again, in case more were written with that timestamp, and new
    accounts are inserted regardless of their timestamp. A row dated after ``loaded_at`` (default: now) is
    merged but does not advance the watermark, or real changes up to that date would be skipped. The watermark
    is written last, so an interruption only makes the next load reprocess some rows.
    """
    table = warehouse.table("latest_accounts")
    watermark_table = warehouse.table("latest_accounts_mark")
    incoming_df = nullify_empty_strings(source).withColumn("changed_at", changed_at())
    warehouse.table("keyless_accounts").overwrite(
        incoming_df.filter("account_num IS NULL")
    )

    watermark = watermark_table.read().first()
    if watermark and watermark.changed_at:
        is_before_watermark = (
            col("changed_at") < moment(watermark.changed_at)
        ).eqNullSafe(True)
        incoming_df = incoming_df.filter(~is_before_watermark).unionByName(
            incoming_df.filter(is_before_watermark).join(
                table.read(), "account_num", "left_anti"
            )
        )
    candidates_df = table.read().unionByName(incoming_df)
    by_precedence_df = candidates_df.select(
        "account_num", "changed_at", "valid_to", "client", "create_dt", "update_dt"
    )
    table.overwrite(deduplicate_by_key(by_precedence_df, "account_num"))
    past_changes_df = table.read().filter(
        col("changed_at") <= moment(loaded_at or datetime.now())
    )
    watermark_table.overwrite(
        past_changes_df.agg(F.max("changed_at").alias("changed_at"))
    )


def upsert_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a fact table with one row per transaction ID, upserting each day's resent and corrected rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    merge_pending_days(warehouse, read_table(spark, data_dir, "card_transactions"))
    return warehouse.table("latest_transactions").read()


def upsert_accounts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_load_end: datetime = DEFAULT_FIRST_LOAD_END,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Maintain one current row per account, with an initial load up to ``first_load_end``, then incremental loads."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("latest_accounts")
    source = read_table(spark, data_dir, "accounts")
    if not table.parts():
        initial_df = source.filter(
            changed_at().isNull() | (changed_at() < moment(first_load_end))
        )
        merge_accounts(warehouse, initial_df, loaded_at)
    merge_accounts(warehouse, source, loaded_at)
    return table.read()
