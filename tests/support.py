"""Helpers for building test data and comparing results. Input rows are dicts; missing columns default to null."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudmart.catalog import load_sql_statement
from fraudmart.schemas import SOURCE_TABLES, TRANSACTION

HEADER = "id;time;amount;card;type;result;terminal"
SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK_NAMESPACE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def day(number: int) -> date:
    """Return a test date, with day 1 as 2024-03-08. Day 3 has the test time zone's DST gap (02:00 to 03:00)."""
    return date(2024, 3, 7) + timedelta(days=number)


def at(number: int, time_of_day: str = "00:00") -> datetime:
    return datetime.fromisoformat(f"{day(number)} {time_of_day}")


def make_transaction(
    trans_id: int | None, time: datetime | None, amt: object = 100, **overrides: object
) -> dict:
    """Build a transaction, defaulting to a successful purchase with card 1 at terminal A and a same-day file date."""
    return {
        "trans_id": trans_id,
        "trans_date": time,
        "amt": None if amt is None else Decimal(amt),
        "card_num": "0000 0001",
        "oper_type": "PURCHASE",
        "oper_result": "SUCCESS",
        "terminal": "A",
        "file_date": time.date() if time else day(1),
    } | overrides


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts, or from tuples in schema order."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each of the named source tables in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(SOURCE_TABLES[name], rows),
            table_dir / f"{file_index:04d}.parquet",
        )
    return str(data_dir)


def source_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_landed_file(path: str, content: bytes) -> dict:
    return {"file_path": path, "landed_at": at(1), "content": content}


def write_files(landing_dir: Path, files: Iterable[Mapping]) -> str:
    """Write each landing table row as a file under ``landing_dir``."""
    for file in files:
        path = landing_dir / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    return str(landing_dir)


def make_transaction_file(transactions: Iterable[Mapping]) -> bytes:
    def format_field(value: object) -> str:
        return (
            ""
            if value is None
            else (
                str(value).replace(".", ",")
                if isinstance(value, Decimal)
                else str(value)
            )
        )

    lines = [
        ";".join(format_field(row.get(name)) for name in TRANSACTION.names[:7])
        for row in transactions
    ]
    return "\n".join([HEADER, *lines]).encode()


def make_workbook(rows: Iterable[Sequence[object]]) -> bytes:
    """Build an XLSX workbook with a header followed by ``rows`` as inline strings, omitting ``None`` cells."""

    def render_cells(row_no: int, row: Sequence[object]) -> str:
        non_null_cells = (
            (column, value) for column, value in zip("ABCDEF", row) if value is not None
        )
        template = (
            '<c r="{}{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
        )
        return "".join(
            template.format(column, row_no, escape(str(value)))
            for column, value in non_null_cells
        )

    numbered_rows = enumerate([["header"], *rows], start=1)
    return make_raw_workbook(
        "".join(
            f'<row r="{row_no}">{render_cells(row_no, row)}</row>'
            for row_no, row in numbered_rows
        )
    )


def make_snapshot_workbooks(
    snapshots: Sequence[Mapping], feed: str, columns: Sequence[str]
) -> list[dict]:
    """Split each daily snapshot into two landed workbooks, as if sent by two branches."""
    files = []
    for snapshot_date in {row["snapshot_date"] for row in snapshots}:
        sheet_rows = [
            [row[name] for name in columns]
            for row in snapshots
            if row["snapshot_date"] == snapshot_date
        ]
        files += [
            make_landed_file(
                f"data/{n}/{feed}_{snapshot_date:%d%m%Y}.xlsx",
                make_workbook(sheet_rows[n::2]),
            )
            for n in (0, 1)
        ]
    return files


def make_raw_workbook(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build a workbook with ``rows_xml`` in its first sheet (``sheet2.xml``) and a second sheet readers must ignore."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        template = '<Relationship Id="rId{}" Type="{}/{}" Target="{}"/>'
        elements = (
            template.format(rel_id, LINK_NAMESPACE, *target)
            for rel_id, target in enumerate(targets, start=1)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_template = (
        f"<worksheet {SHEET_NAMESPACE}><sheetData>{{}}</sheetData></worksheet>"
    )
    members = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {SHEET_NAMESPACE} xmlns:r="{LINK_NAMESPACE}"><sheets>'
        '<sheet name="list" sheetId="2" r:id="rId2"/><sheet name="notes" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="2"><c r="A2"><v>999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(rows_xml),
        "xl/sharedStrings.xml": f"<sst {SHEET_NAMESPACE}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, value) for value in floats_last]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        if not all(
            a == b or isinstance(a, float) and b is not None and math.isclose(a, b)
            for a, b in pairs
        ):
            raise AssertionError(f"got {actual_row} in place of {expected_row}")
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows in place of {len(expected)}"


def run_reference_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's SQL statements in DuckDB and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(load_sql_statement(query_name))
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> int:
    """Assert that ``df`` matches the output of the named SQL statement and return the row count."""
    columns, expected = run_reference_sql(data_dir, query_name)
    assert df.columns == columns, f"got the columns {df.columns} in place of {columns}"
    assert_same_rows(df.collect(), expected)
    return len(expected)
