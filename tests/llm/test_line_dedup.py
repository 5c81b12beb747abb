import duckdb
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from fraudmart.llm.line_dedup import remove_shared_lines, find_shared_lines
from fraudmart.llm.queries import lines_deduplicated
from fraudmart.llm.statements import LINES_DEDUPLICATED
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows, values


def test_query_matches_reference_sql(spark, sample_corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(LINES_DEDUPLICATED).fetchall()
    assert sum(row[3] for row in expected) > 100
    assert_same_rows(lines_deduplicated(spark, sample_corpus).collect(), expected)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    single_site = [
        (doc_id, f"house style\nown {doc_id}", "a") for doc_id in range(10, 30)
    ]
    multi_site = [
        (1, "cookies\ntwo sites\nx\n\ncookies", "a"),
        (2, " cookies\r\ntwo sites\n", "b"),
        (3, "cookies\n", None),
    ]
    cleaned = collect_by_id(
        remove_shared_lines(documents(spark, single_site + multi_site), min_sites=3)
    )
    assert [cleaned[doc_id].text for doc_id in (1, 2, 3, 10)] == [
        "two sites\nx\n",
        "two sites\n",
        "",
        single_site[0][1],
    ]
    assert (cleaned[1].n_lines, cleaned[1].n_removed_lines) == (5, 2)


def test_counts_are_exact_near_threshold_with_low_precision_sketch(spark):
    site = explode(sequence(lit(1), "id")).alias("number")
    occurrences = (
        spark.range(1, 700)
        .select(col("id").alias("line"), site)
        .withColumn("site", xxhash64("*"))
    )
    assert values(
        find_shared_lines(occurrences, min_sites=300, sketch_bits=7), "line"
    ) == list(range(300, 700))


def test_optionally_preserves_mirrored_pages(spark):
    docs = documents(
        spark,
        [(1, "news\nfooter", "a"), (2, "news\nfooter", "b"), (3, "own\nfooter", "c")],
    )
    cleaned = remove_shared_lines(docs, min_sites=2, spare_mirrors=True)
    assert rows(cleaned, "text", "n_removed_lines") == [
        ("news\nfooter", 0),
        ("news\nfooter", 0),
        ("own", 1),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}\nad" for i in range(50_000))
    edge_cases = [
        (1, None, "a"),
        (2, "", None),
        (None, "ad\nx", "b"),
        (4, "y\nad", "c"),
        (4, "y\nad", "c"),
        (4, "ad\nz", "c"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*edge_cases, (5, long_text, "d")]), "n_lines"
    )
    result = remove_shared_lines(docs, min_sites=2).collect()
    assert_clashing_columns_preserved(result)
    expected = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (None, "x", 2, 1),
        (4, "y", 2, 1),
        (4, "y", 2, 1),
        (4, "z", 2, 1),
    ]
    expected.append((5, long_text.replace("\nad", ""), 100_000, 50_000))
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in result],
        expected,
    )


def test_handles_empty_input(spark):
    assert remove_shared_lines(documents(spark, [])).collect() == []
