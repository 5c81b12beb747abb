"""Warehouse table schemas and access by name to the tables stored under a single root directory."""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, BooleanType, StructType

from fraudmart import schemas
from fraudmart.functions.times import END_OF_TIME
from fraudmart.history.dimensions import DIMENSIONS
from fraudmart.history.store import History
from fraudmart.operators.scd2 import Dimension
from fraudmart.schemas import (
    AMOUNT,
    BYTES,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIME,
    TOTAL,
    WHOLE_AMOUNT,
    schema,
)
from fraudmart.storage.folders import Folder
from fraudmart.storage.scratch import new_scratch_path
from fraudmart.storage.table import Table

FACT = schema(schemas.TRANSACTION, create_dt=TIME, update_dt=TIME)
ALERT = schema(
    trans_id=LONG,
    rule_id=INT,
    event_dt=TIME,
    passport=TEXT,
    fio=TEXT,
    phone=TEXT,
    event_type=TEXT,
)
FILE = schema(file_path=TEXT, file_date=DATE)
REJECTED_LINE = schema(FILE, line_no=LONG, reason=TEXT, line_text=TEXT)
SHEET_ROW = schema(
    FILE,
    row_no=INT,
    cells=ArrayType(TEXT),
    is_number=ArrayType(BooleanType()),
    error=TEXT,
)
CARD_EVENT = schema(card_key=TEXT, trans_id=LONG, trans_date=TIME)
CLIENT_EVENT = schema(trans_id=LONG, trans_date=TIME, client_id=TEXT, passport_num=TEXT)
REJECTED_SNAPSHOT_ROW = schema(snapshot_date=DATE, reason=TEXT, copies=LONG)
SNAPSHOT = schema(feed=TEXT, snapshot_date=DATE)
QUARANTINED_SNAPSHOT = schema(
    SNAPSHOT, reason=TEXT, expected_keys=LONG, missing_keys=LONG, missing_branches=LONG
)
TERMINAL_COUNTS = schema(
    terminal=TEXT, window_start=TIME, operations=LONG, declines=LONG
)
LEGACY_FACT = schema(
    schema(
        trans_id=LONG,
        trans_date=TEXT,
        amt=WHOLE_AMOUNT,
        card_num=TEXT,
        oper_type=TEXT,
        oper_result=TEXT,
    ),
    schema(terminal=TEXT, create_dt=TIME, update_dt=TIME),
)

TABLES = {
    # Written by the nightly run.
    "cards": schemas.CARD,
    "accounts": schemas.ACCOUNT,
    "staged_clients": schema(schemas.CLIENT, effective_from=TIME),
    "transactions": FACT,
    "fraud_report": schema(ALERT, report_dt=TIME),
    "archived_files": schema(FILE, feed=TEXT, archive_path=TEXT, content=BYTES),
    "decoded_terminals_workbooks": SHEET_ROW,
    "decoded_blacklist_workbooks": SHEET_ROW,
    "finished_runs": schema(run_date=DATE),
    "judged_state": schema(card_key=TEXT, terminal=TEXT, fingerprint=LONG),
    # Records rejected during ingestion.
    "rejected_lines": REJECTED_LINE,
    "rejected_terminals_workbooks": schema(FILE, error=TEXT),
    "rejected_blacklist_workbooks": schema(FILE, error=TEXT),
    "rejected_clients": schema(schemas.CLIENT, REJECTED_SNAPSHOT_ROW),
    "rejected_terminals": schema(schemas.TERMINAL, REJECTED_SNAPSHOT_ROW),
    "rejected_blacklist": schema(schemas.BLACKLIST_ENTRY, REJECTED_SNAPSHOT_ROW),
    "rejected_terminal_versions": schema(schemas.TERMINAL, schemas.VALIDITY),
    "keyless_transactions": schemas.TRANSACTION,
    "keyless_accounts": schemas.ACCOUNT,
    "rejected_snapshot_rows": schema(
        SNAPSHOT,
        schemas.SOURCE_CLIENT,
        schemas.TERMINAL,
        entry_dt=DATE,
        reason=TEXT,
        copies=LONG,
    ),
    # Guarded merge: quarantined snapshots and expected branches.
    **{
        f"held_{dimension.name}_snapshots": QUARANTINED_SNAPSHOT
        for dimension in DIMENSIONS
    },
    **{
        f"held_{dimension.name}": schema(dimension.schema, snapshot_date=DATE)
        for dimension in DIMENSIONS
    },
    **{
        f"{dimension.name}_branches": schema(snapshot_date=DATE, branch=TEXT)
        for dimension in DIMENSIONS
    },
    # Other batch jobs.
    "merged_terminals_workbooks": schema(file_date=DATE, checksum=LONG),
    "merged_blacklist_workbooks": schema(file_date=DATE, checksum=LONG),
    "erased_clients": schema(client_id=TEXT),
    "legacy_transactions": LEGACY_FACT,
    "legacy_rejected_lines": REJECTED_LINE,
    "legacy_fraud_report": schema(
        event_dt=TEXT,
        passport=TEXT,
        fio=TEXT,
        phone=TEXT,
        event_type=TEXT,
        report_dt=TEXT,
    ),
    "latest_transactions": FACT,
    "upserted_batches": schema(file_date=DATE, row_count=LONG, checksum=LONG),
    "latest_accounts": schema(schemas.ACCOUNT, changed_at=TIME),
    "latest_accounts_mark": schema(changed_at=TIME),
    "terminal_card_sketches": schema(
        terminal=TEXT, file_date=DATE, operations=LONG, cards=BYTES
    ),
    "blacklist_summary": schema(word_no=INT, bits=LONG),
    "fraud_score_quality": schema(
        labelled=LONG, fraud_share=DOUBLE, mean_score=DOUBLE, area_under_roc=DOUBLE
    ),
    # Streaming job outputs.
    "file_ledger": schema(
        FILE, loaded_rows=LONG, rejected_lines=LONG, total_amt=TOTAL, archive_path=TEXT
    ),
    "validity_alerts": ALERT,
    "city_hop_flags": schema(CARD_EVENT, terminal=TEXT, city=TEXT),
    "probing_flags": schema(CARD_EVENT, amt=AMOUNT, first_dt=TIME, first_amt=AMOUNT),
    "blacklist_matches": schema(CLIENT_EVENT, entry_dt=DATE),
    "unique_transactions": schema(
        trans_id=LONG,
        trans_date=TIME,
        amt=AMOUNT,
        card_key=TEXT,
        oper_type=TEXT,
        oper_result=TEXT,
        terminal=TEXT,
    ),
    "untimely_transactions": schemas.TRANSACTION,
    "terminal_hours": schema(TERMINAL_COUNTS, accepted_amt=TOTAL),
    "spike_hours": TERMINAL_COUNTS,
    "unmonitored_transactions": schemas.TRANSACTION,
    "card_bursts": schema(
        card_key=TEXT,
        start_dt=TIME,
        end_dt=TIME,
        operations=LONG,
        declines=LONG,
        total_amt=TOTAL,
    ),
    # Streaming job state: processed rows, partitioned by day so arbitrarily late rows can match adjacent events.
    "seen_visits": schema(CARD_EVENT, terminal=TEXT, city=TEXT, card_group=INT),
    "seen_attempts": schema(CARD_EVENT, amt=AMOUNT, oper_result=TEXT, card_group=INT),
    "seen_client_operations": CLIENT_EVENT,
    "seen_terminal_slots": schema(TERMINAL_COUNTS, last_dt=TIME),
    "seen_listings": schemas.BLACKLIST_ENTRY,
    "seen_terminal_snapshots": schema(schemas.TERMINAL, snapshot_date=DATE),
}
SORT_COLUMNS = {"seen_visits": ["card_group"], "seen_attempts": ["card_group"]}


class Warehouse:
    """Tables stored under ``root``, which defaults to a scratch directory that lasts until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self._tables: dict[str, Table] = {}
        self._databases = Folder(spark.sparkContext, f"{self.root}/published_in")

    def table(self, name: str) -> Table:
        return self._table(name, TABLES[name])

    def history(self, dimension: Dimension, prefix: str = "") -> History:
        history_schema = schema(dimension.schema, schemas.VALIDITY)
        return History(
            self._table(f"{prefix}{dimension.name}_history", history_schema), dimension
        )

    def finished_days(self) -> list[date]:
        """Return the dates of completed runs: nightly runs whose files are archived, plus backfilled dates."""
        archived_days = {
            date.fromisoformat(name.partition("_")[0])
            for name in self.table("archived_files").parts()
        }
        return sorted(archived_days.union(self.backfilled_days()))

    def backfilled_days(self) -> list[date]:
        return list(map(date.fromisoformat, self.table("finished_runs").parts()))

    def publish_in(self, database: str) -> None:
        """Register persistent catalog views for the stored tables, histories and ``current_<name>`` dimensions.

        The database name is saved in the warehouse. Any job that later commits a write also refreshes the
        table's view, so readers never see superseded or uncommitted files.
        """
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self._databases.make_folder(database)
        for name in TABLES:
            if self.table(name).parts():
                self._refresh_views(name)
        for dimension in DIMENSIONS:
            self.history(dimension)
            self._refresh_views(history_table := f"{dimension.name}_history")
            is_current = (
                f"deleted_flg = 0 AND effective_to = TIMESTAMP_NTZ '{END_OF_TIME}'"
            )
            query = f"SELECT {', '.join(dimension.schema.names)} FROM `{database}`.{history_table} WHERE {is_current}"
            self._set_view(f"`{database}`.current_{dimension.name}", query)

    def publish_current_view(self, dimension: Dimension) -> None:
        """Register the dimension's current state as the temporary view ``current_<name>``."""
        self.history(dimension).current().createOrReplaceTempView(
            f"current_{dimension.name}"
        )

    def publish_views(self) -> None:
        """Register temporary views over the current state of every table and dimension history."""
        for name in TABLES:
            self.table(name).read().createOrReplaceTempView(name)
        for dimension in DIMENSIONS:
            self.history(dimension).read().createOrReplaceTempView(
                f"{dimension.name}_history"
            )
            self.publish_current_view(dimension)

    def _table(self, name: str, table_schema: StructType) -> Table:
        """Return one cached instance per table, since it tracks the directories written by this run."""
        if name not in self._tables:
            refresh = partial(self._refresh_views, name)
            table = Table(
                self.spark,
                f"{self.root}/{name}",
                table_schema,
                refresh,
                SORT_COLUMNS.get(name, ()),
            )
            self._tables.setdefault(name, table)
        return self._tables[name]

    def _refresh_views(self, name: str) -> None:
        for database in filter(
            self.spark.catalog.databaseExists, self._databases.glob("*")
        ):
            self._set_view(f"`{database}`.{name}", self._tables[name].as_sql())

    def _set_view(self, name: str, query: str) -> None:
        """Create or alter a view. CREATE OR REPLACE would drop it first, leaving it briefly unavailable."""
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )
