from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from fraudmart.llm.tokenizing import decode
from fraudmart.storage.scratch import materialize
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_text,
    read_sample_rows,
    with_clashing_columns,
)


def make_article(seed: object, num_lines: int = 3) -> str:
    return "\n".join(
        make_text((seed, line_no), 40).capitalize() + "."
        for line_no in range(num_lines)
    )


def test_each_stage_transforms_edge_case_rows(spark, sample_corpus):
    with_footer = [
        (i, f"{make_article(i)}\nShare this page.", f"site{i}") for i in range(5)
    ]
    mirrored = [(10 + i, make_article("mirrored"), f"site{i}") for i in range(5)]
    duplicates = [
        (20, make_article("twin"), None),
        (20, make_article("twin"), None),
        (21, make_article("twin") + " Again.", "site0"),
    ]
    low_quality = [
        (30, None, "site0"),
        (31, "", None),
        (32, "buy " * 50, "site1"),
        (33, make_text(1, 50).replace(" ", " | ")),
    ]
    input_rows = [
        *with_footer,
        *mirrored,
        *duplicates,
        *low_quality,
        (None, make_article("long", 2_000), "site1"),
    ]
    docs = with_clashing_columns(
        documents(spark, input_rows), "n_chars", "kept", "size", "n_lines"
    )
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_corpus))
        outputs[name] = docs.collect()
        assert docs.columns == columns and {
            (row.kept, row.size, row.n_lines) for row in outputs[name]
        } == {("mine",) * 3}
        assert_clashing_columns_preserved(outputs[name])

    assert {row.doc_id for row in outputs["quality_rules"]} == {
        *range(5),
        *range(10, 15),
        20,
        21,
        None,
    }
    texts = {row.doc_id: row.text for row in outputs["line_dedup"]}
    assert (texts[0], texts[14]) == (make_article(0), make_article("mirrored"))
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert Counter(row.doc_id for row in outputs["minhash_near_dedup"]) == Counter(
        [*range(5), 10, 20, None]
    )
    copy_counts = Counter(row.doc_id for row in outputs["source_mixing"])
    assert [copy_counts[doc_id] for doc_id in (0, 2, 3, 4, 10, 20, None)] == [
        3,
        3,
        3,
        3,
        3,
        3,
        1,
    ]

    decoded = decode(corpus_pipeline.tokenize(spark, docs, sample_corpus)).collect()
    assert Counter(row.text for row in decoded) == Counter(
        row.text for row in outputs["source_mixing"]
    )


def test_each_stage_handles_empty_input(spark, sample_corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), sample_corpus).collect() == []


def test_deduplicates_and_tokenizes_sample_corpus(spark, sample_corpus):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_corpus, "documents")
    }
    result = (
        corpus_pipeline.run(spark, sample_corpus)
        .select("doc_id", "n_pieces", "lossless")
        .collect()
    )
    copy_counts = Counter(row.doc_id for row in result)
    assert (
        len({texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 2
    )
    assert max(copy_counts.values()) in (2, 3) and all(
        row.lossless and row.n_pieces for row in result
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_corpus, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: calls.append(condition) or docs.filter(
            condition
        )

    def run_pipeline(last_condition: str):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("a", make_filter_stage("doc_id < 3")),
                ("b", make_filter_stage(last_condition)),
            ],
        )
        return corpus_pipeline.run(spark, sample_corpus, str(tmp_path))

    with pytest.raises(SparkRuntimeException):
        run_pipeline("isnull(assert_true(doc_id > 0))")
    assert sorted(row.doc_id for row in run_pipeline("doc_id > 0").collect()) == [1, 2]
    assert calls.count("doc_id < 3") == 1
