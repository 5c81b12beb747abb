"""Tests for reading landing files and database tables. All corrupt files and lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fraudmart.history.merges import scan_blacklist_xlsx, scan_terminals_xlsx
from fraudmart.schemas import LANDED_FILE, TEXT, schema
from fraudmart.sources.database import build_range_predicates, read_database_table
from fraudmart.sources.landing import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    loadable_files,
    read_landing_folder,
    route_files,
)
from fraudmart.sources.transaction_files import (
    LINES_PER_BLOCK,
    get_rejected_lines,
    get_valid_rows,
    parse_lines,
    read_lines,
)
from fraudmart.sources.workbooks import decode_workbooks, extract_sheet_rows
from tests.support import (
    make_df,
    sort_rows,
    make_landed_file,
    make_raw_workbook,
    rows,
    values,
    make_workbook,
    write_files,
    write_tables,
)


def landing(spark, files: dict[str, bytes]) -> DataFrame:
    return make_df(
        spark, LANDED_FILE, [make_landed_file(*file) for file in files.items()]
    )


def decode_sheet_rows(spark, feed: str, content: bytes) -> list[tuple]:
    decoded_df = decode_workbooks(
        landing(spark, {f"{feed}_01032024.xlsx": content}), feed
    )
    return rows(extract_sheet_rows(decoded_df, feed).drop("file_path", "file_date"))


def test_only_exact_file_names_with_valid_dates_are_loadable(spark):
    expected = {
        "terminals_29022024.xlsx": ("terminals", date(2024, 2, 29), True),
        "01012020/a/passport_blacklist_01030024.xlsx": (
            "passport_blacklist",
            date(24, 3, 1),
            True,
        ),
        "transactions_01032024.xlsx": ("transactions", date(2024, 3, 1), False),
        "transactions_01032024.txt\n": ("transactions", date(2024, 3, 1), False),
        "transactions_010320245.txt": ("transactions", date(2024, 3, 1), False),
        "transactions_29022023.txt": ("transactions", None, False),
        "transactions_01010000.txt": ("transactions", None, False),
        "transactions_01032024.txt/": (None, None, False),
        "~$terminals_01032024.xlsx": (None, date(2024, 3, 1), False),
    }
    routed_rows = rows(
        route_files(landing(spark, dict.fromkeys(expected, b""))).drop(
            "landed_at", "content"
        )
    )
    assert {path: tuple(route) for path, *route in routed_rows} == expected


def test_every_line_is_loaded_or_rejected_with_line_number(spark):
    content = b"\n".join(
        [
            b"1;2024-03-01 10:00:00;1;a header is skipped whatever it holds;;;",
            '70000000001;2024-03-01 10:00:00;7,5; 01 ;ПЕРЕВОД;"x;y"\r'.encode(),
            b"\r",
            b";;;;;;",
            b"x;never;1.5;;;;",
            b"2;never;1.5;;;;",
            b"3;;1.5;\xff\xe2\x82;;;",
            b"4;;;;;;;",
            b"5;;;;;;cut\roff\r",
        ]
    )
    parsed_df = parse_lines(
        read_lines(landing(spark, {"transactions_01032024.txt": content}))
    )
    assert rows(get_valid_rows(parsed_df).drop("file_date", "file_path")) == [
        (None,) * 7,
        (5, None, None, None, None, None, "cut\roff\r"),
        (
            70000000001,
            datetime(2024, 3, 1, 10),
            Decimal("7.50"),
            " 01 ",
            "ПЕРЕВОД",
            '"x',
            'y"',
        ),
    ]
    assert rows(get_rejected_lines(parsed_df), "line_no", "reason", "line_text") == [
        (5, "bad_id", "x;never;1.5;;;;"),
        (6, "bad_time", "2;never;1.5;;;;"),
        (7, "bad_amount", "3;;1.5;\ufffd\ufffd;;;"),
        (8, "field_count", "4;;;;;;;"),
    ]


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    line_count = 6 * LINES_PER_BLOCK
    content = "\n".join(str(line_no) for line_no in range(1, line_count + 1)).encode()
    lines_df = read_lines(landing(spark, {"transactions_01032024.txt": content}))
    lines_df = lines_df.withColumn("task", spark_partition_id())
    matching_count, partition_count = lines_df.selectExpr(
        "count_if(line_text = line_no)", "count(DISTINCT task)"
    ).first()
    assert matching_count == line_count - 1
    assert partition_count > 1


def test_decodes_shared_inline_and_formula_cell_text(spark):
    shared_strings_xml = (
        "<si><t>T1</t></si>"
        '<si><r><rPr><b/></rPr><t xml:space="preserve"> A&amp;</t></r><r><t>B </t></r><rPh><t>sound</t></rPh></si>'
        "<si><t/></si>"
    )
    sheet_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c><c r="D3"><v>12.50</v></c></row>'
        '<row><c t="s"><v>2</v></c><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>'
        '<c t="str"><f>A1</f><v>computed</v></c></row>'
        '<row r="7"><c r="A7" s="1"/><c r="B7" t="s"><v>2</v></c><c r="AA7"><v>1</v></c></row>'
    )
    assert decode_sheet_rows(
        spark, TERMINALS_FEED, make_raw_workbook(sheet_xml, shared_strings_xml)
    ) == [
        (3, "T1", None, " A&B ", "12.50"),
        (4, None, "a\rb_x0041_", "computed", None),
    ]


def test_parses_entry_dates_from_serial_numbers_or_iso_strings(spark):
    def make_text_cell(cell_ref: str, value: str) -> str:
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{value}</t></is></c>'

    sheet_xml = (
        f'<row r="2"><c r="A2" s="1"><v>45352.75</v></c>{make_text_cell("B2", "0012 000034")}</row>'
        f'<row r="3">{make_text_cell("A3", "2024-02-29")}<c r="B3"><v>12000034</v></c></row>'
        f'<row r="4">{make_text_cell("A4", "45352")}</row>'
        f'<row r="5">{make_text_cell("A5", "2023-02-29")}</row>'
        '<row r="6"><c r="A6" t="b"><v>1</v></c></row>'
    )
    assert decode_sheet_rows(spark, BLACKLIST_FEED, make_raw_workbook(sheet_xml)) == [
        (2, date(2024, 3, 1), "0012 000034"),
        (3, date(2024, 2, 29), "12000034"),
        *[(row_no, None, None) for row_no in (4, 5, 6)],
    ]


def test_corrupt_workbooks_are_rejected_and_produce_no_rows(spark, tmp_path, warehouse):
    valid_workbook = make_workbook([["T1", "POS", "Альфа", "<1>"]])
    corrupt_workbooks = {
        "empty": b"",
        "cut_off": valid_workbook[: len(valid_workbook) // 2],
        "garbled": valid_workbook[:60] + bytes(40) + valid_workbook[100:],
        "ends_badly": make_raw_workbook(
            '<row r="2"><c r="A2"><v>1</v></c></row><row r="3">'
        ),
        "unknown_string": make_raw_workbook(
            '<row r="2"><c r="A2" t="s"><v>5</v></c></row>'
        ),
        "row_beyond_any_sheet": make_raw_workbook(
            '<row r="99999999999"><c><v>1</v></c></row>'
        ),
    }
    files = [
        make_landed_file(f"{name}/terminals_01032024.xlsx", content)
        for name, content in (corrupt_workbooks | {"good": valid_workbook}).items()
    ]
    scanned_df = scan_terminals_xlsx(
        spark, write_tables(tmp_path, landing_files=files), warehouse.root
    )
    assert rows(scanned_df) == [
        (
            "good/terminals_01032024.xlsx",
            date(2024, 3, 1),
            2,
            "T1",
            "POS",
            "Альфа",
            "<1>",
        )
    ]
    rejected_paths = values(
        warehouse.table("rejected_terminals_workbooks").read(), "file_path"
    )
    assert [path.split("/")[0] for path in rejected_paths] == sorted(corrupt_workbooks)


def test_blacklist_workbook_round_trip(spark, tmp_path, messy_tables):
    input_rows = [
        (row["entry_dt"], row["passport_num"])
        for row in messy_tables["blacklist_snapshots"]
    ]
    folder = write_tables(
        tmp_path,
        landing_files=[
            make_landed_file(
                "passport_blacklist_01032024.xlsx", make_workbook(input_rows)
            )
        ],
    )
    expected = [
        (row_no, entry_date, passport or None)
        for row_no, (entry_date, passport) in enumerate(input_rows, start=2)
    ]
    actual = rows(
        scan_blacklist_xlsx(spark, folder), "row_no", "entry_dt", "passport_num"
    )
    assert actual == [row for row in expected if any(row[1:])]


def test_reads_landing_folder_without_opening_non_loadable_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.binaryFile.maxLength": 100})
    loadable_path = "data/филиал 1+2%/transactions_01032024.txt"
    folder = write_files(
        tmp_path / "landing zone",
        [
            make_landed_file(loadable_path, b"x"),
            make_landed_file("too_long_to_open.bin", bytes(101)),
        ],
    )
    assert rows(
        loadable_files(read_landing_folder(spark, folder)), "file_path", "content"
    ) == [(loadable_path, b"x")]


@pytest.mark.parametrize("connections", [1, 4, 40])
def test_range_partitioned_jdbc_read_returns_each_row_once(
    spark, monkeypatch, connections
):
    """Stub the JDBC reader so that its queries run against a temporary view."""
    keys = [None, "", *["same"] * 9, *"abcdefgh"]
    make_df(spark, schema(id=TEXT), zip(keys)).createOrReplaceTempView("source_rows")
    jdbc_calls = []

    def stub_jdbc(
        reader, url, table, predicates=("true",), properties=None
    ) -> DataFrame:
        jdbc_calls.append(
            (len(predicates), properties["preferTimestampNTZ"], properties["user"])
        )
        return spark.sql(
            " UNION ALL ".join(
                f"SELECT * FROM {table} WHERE {predicate}" for predicate in predicates
            )
        )

    monkeypatch.setattr(type(spark.read), "jdbc", stub_jdbc)
    result_df = read_database_table(
        spark, "jdbc:made-up", "source_rows", "id", connections, {"user": "made-up"}
    )
    assert rows(result_df) == sort_rows(zip(keys))
    assert jdbc_calls[-1] == (min(connections, len(keys) - 1), "true", "made-up")


def test_range_predicates_escape_quotes_in_keys():
    assert build_range_predicates("id", ["O'Neil"]) == [
        "id < 'O''Neil' OR id IS NULL",
        "id >= 'O''Neil'",
    ]
