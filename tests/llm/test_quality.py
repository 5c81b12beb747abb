import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from fraudmart.llm.crf import ChainField
from fraudmart.llm.quality import COUNT_COLUMNS, fit_line_model, assess_quality
from fraudmart.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    labels,
    make_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)

FOOTER = "Subscribe to our newsletter."


def reference_counts(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    ]


def make_paragraph(seed: object, num_words: int = 30) -> str:
    return make_text(seed, num_words).capitalize() + "."


def make_menu(seed: object, num_words: int = 8) -> str:
    return make_text(seed, num_words).replace(" ", " | ")


@pytest.fixture(scope="module")
def model(spark):
    high_quality = [
        (n, "\n".join([make_paragraph(n), make_paragraph(-n, 4), *[FOOTER] * (n % 2)]))
        for n in range(100)
    ]
    low_quality = [(n, f"{make_menu(n)}\n{make_menu(-n)}") for n in range(100, 140)]
    docs = with_clashing_columns(
        documents(
            spark, [*high_quality, *low_quality, (140, None), (141, "unlabelled")]
        )
    )
    return fit_line_model(
        docs, labels(spark, [*((n, int(n < 100)) for n in range(141)), (141, None)])
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        crf = ChainField(rng.normal(size=9), rng.normal(size=(2, 2)))
        feature_ids = rng.integers(9, size=(12, 2))
        offsets = np.array([0, 0, 1, 7, 7, 12])
        best_labels = []
        marginals = []
        transition_counts = np.zeros((2, 2))
        for start, stop in pairwise(offsets):
            paths, emissions = list(product((0, 1), repeat=stop - start)), crf.weights[
                feature_ids[start:stop]
            ].sum(axis=1)
            potentials = np.exp(
                [
                    emissions @ path
                    + sum(crf.transitions[transition] for transition in pairwise(path))
                    for path in paths
                ]
            )
            best_labels += paths[potentials.argmax()]
            marginals += list(potentials @ np.array(paths) / potentials.sum())
            for path, probability in zip(paths, potentials / potentials.sum()):
                for transition in pairwise(path):
                    transition_counts[transition] += probability
        assert crf.viterbi(feature_ids, offsets).tolist() == best_labels
        assert crf.marginals(feature_ids, offsets)[0] == pytest.approx(marginals)
        assert crf.marginals(feature_ids, offsets)[1] == pytest.approx(
            transition_counts
        )


def test_content_share_determines_whether_document_is_kept(spark, model):
    article = "\n".join(
        [make_menu("top"), "", make_paragraph("a"), make_paragraph("b"), FOOTER]
    )
    index_page = "\n".join(
        [make_menu("c"), make_menu("d"), make_menu("e"), make_paragraph("f", 20)]
    )
    results = collect_by_id(
        assess_quality(documents(spark, [(1, article), (2, index_page)]), model)
    )
    assert (
        results[1].boilerplate_lines,
        results[1].content_share,
        results[1].kept,
    ) == ([0, 4], 60 / 79, True)
    assert (results[2].boilerplate_lines, results[2].base_failed, results[2].kept) == (
        [0, 1, 2],
        False,
        False,
    )


def test_classifies_held_out_documents_accurately(spark, large_corpus):
    results = collect_by_id(quality_verdicts(spark, large_corpus))
    held_out = (
        spark.read.parquet(f"{large_corpus}/labels.parquet")
        .filter("crc32(string(doc_id)) % 5 = 0")
        .collect()
    )
    outcomes = [
        (row.quality, results[row.doc_id].kept)
        for row in held_out
        if not results[row.doc_id].base_failed
    ]
    y_true, y_pred = np.array(outcomes).T
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.1


def test_counts_match_reference_for_typical_and_edge_case_rows(
    spark, model, sample_corpus
):
    rng = random.Random(0)
    texts = [row["text"] for row in read_sample_rows(sample_corpus, "documents")] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 6,
    ]
    texts += [
        "".join(rng.choices(["a ", "é ", "<b>\n", "\n", "\r"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts.append("\n".join(make_paragraph(i % 19_000, 10) for i in range(20_000)))
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "kept"
    )
    results = assess_quality(docs, model).collect()
    assert len(results) == len(texts)
    for row in results:
        assert [
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ] == reference_counts(row.text)
        assert row.kept == (not row.base_failed and row.content_share >= 1 / 3)
    assert_clashing_columns_preserved(results)


def test_handles_empty_training_data_and_input(spark):
    untrained_model = fit_line_model(documents(spark, []), labels(spark, []))
    assert assess_quality(documents(spark, []), untrained_model).collect() == []
    assert (
        assess_quality(documents(spark, [(1, make_menu("any"))]), untrained_model)
        .first()
        .kept
    )
