"""Command-line interface for running jobs from a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudmart import catalog
from fraudmart.plans.nightly import run_nightly_batches
from fraudmart.session import build_session
from fraudmart.sources.database import read_database_table
from fraudmart.sources.landing import read_landing_folder, stream_landing_folder
from fraudmart.sources.tables import read_export
from fraudmart.streaming.ingest import start_file_ingest
from fraudmart.warehouse import Warehouse

# Source tables for the nightly run, mapped to the column used to partition JDBC reads.
SOURCE_KEYS = {"cards": "card_num", "accounts": "account_num", "clients": "client_id"}
CREDENTIAL_VARIABLES = {
    "user": "FRAUDMART_DB_USER",
    "password": "FRAUDMART_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fraudmart", description="A card-fraud warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    nightly = subparsers.add_parser(
        "nightly", help="run all open nights, from landed files to the fraud report"
    )
    nightly.add_argument(
        "--landing", required=True, help="the folder in which the branches' files land"
    )
    nightly.add_argument(
        "--sources", required=True, help="a JDBC URL, or a folder of Parquet exports"
    )
    nightly.add_argument(
        "--warehouse", required=True, help="the folder that holds the warehouse"
    )
    nightly.add_argument(
        "--schema", help="the database schema of the tables cards, accounts and clients"
    )
    nightly.add_argument(
        "--connections", type=int, default=8, help="database connections per table"
    )
    nightly.add_argument(
        "--until",
        type=date.fromisoformat,
        default=date.today(),
        help="the last night to run, by default today's, so that a misdated file cannot finish a future night",
    )
    nightly.set_defaults(command=_cmd_nightly)

    ingest = subparsers.add_parser(
        "ingest", help="load transaction files as they land, each once"
    )
    ingest.add_argument(
        "--landing", required=True, help="the folder in which the branches' files land"
    )
    ingest.add_argument(
        "--warehouse", required=True, help="the folder that holds the warehouse"
    )
    ingest.add_argument(
        "--every", help="keep running and look this often, such as '1 hour'"
    )
    ingest.set_defaults(command=_cmd_ingest)

    run = subparsers.add_parser(
        "run", help="run one job over a folder of source tables"
    )
    run.add_argument(
        "job",
        choices=catalog.discover_jobs(),
        metavar="JOB",
        help="one of the names that 'list' prints",
    )
    run.add_argument(
        "--data", required=True, help="the folder that holds the source tables"
    )
    run.add_argument(
        "--warehouse",
        help="where a job that stores tables keeps them; by default they are discarded",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    run.set_defaults(command=_cmd_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    return parser


def _cmd_nightly(options: argparse.Namespace) -> None:
    spark = build_session("fraudmart nightly")
    sources = {name: _read_source_table(spark, options, name) for name in SOURCE_KEYS}
    landing = read_landing_folder(spark, options.landing)
    run_nightly_batches(
        Warehouse(spark, options.warehouse), landing, **sources, until=options.until
    )


def _read_source_table(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> DataFrame:
    if not options.sources.startswith("jdbc:"):
        return read_export(spark, options.sources, name)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    table = f"{options.schema}.{name}" if options.schema else name
    return read_database_table(
        spark,
        options.sources,
        table,
        SOURCE_KEYS[name],
        options.connections,
        credentials,
    )


def _cmd_ingest(options: argparse.Namespace) -> None:
    spark = build_session("fraudmart ingest")
    landing = stream_landing_folder(spark, options.landing)
    start_file_ingest(
        Warehouse(spark, options.warehouse), landing, options.every
    ).awaitTermination()


def _cmd_run(options: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[options.job]
    if options.warehouse and "warehouse_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores no tables, so it takes no --warehouse")
    job_kwargs = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    result = job(build_session(f"fraudmart {options.job}"), options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _cmd_list(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in catalog.discover_jobs().items()
        )
    )
