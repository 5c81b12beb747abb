import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fraudmart.llm.language import (
    CharacterNGrams,
    fit_language_model,
    identify_languages,
)
from fraudmart.llm.queries import document_languages
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

TRAINING_DOCS = [
    (1, "The cat sat on the mat.", None, "en"),
    (2, "This is the other thing", None, "en"),
    (3, "Die Katze saß auf der Matte, 2 Tage", None, "de"),
    (4, "Кошка сидела на ковре", None, "ru"),
    (5, None, None, "ru"),
    (6, "the text without a language", None, None),
]


def reference_ngram_counts(text: str | None) -> Counter:
    normalized = re.sub("[^a-z\x80-\U0010ffff]+", " ", f" {text or ''} ".lower())
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(normalized) - n + 1)
    )


def test_scores_match_reference_naive_bayes(spark):
    counts = defaultdict(Counter)
    for _, text, _, lang in TRAINING_DOCS[:5]:
        counts[lang] += reference_ngram_counts(text)
    vocab = set().union(*counts.values())
    texts = ["at", "Matte!", "e", "на", "q"]
    model = fit_language_model(
        documents(spark, TRAINING_DOCS), CharacterNGrams(bits=22), smoothing=1.0
    )
    predictions = collect_by_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        ngrams = [
            ngram for ngram in reference_ngram_counts(text).elements() if ngram in vocab
        ]
        scores = {lang: sum(row[3] == lang for row in TRAINING_DOCS) for lang in counts}
        for lang, lang_counts in counts.items():
            scores[lang] *= math.prod(
                (lang_counts[ngram] + 1) / (lang_counts.total() + len(vocab))
                for ngram in ngrams
            )
        assert predictions[doc_id].lang_pred == max(scores, key=scores.get)
        assert predictions[doc_id].score == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-4
        )


def test_accuracy_on_held_out_documents(spark, sample_corpus):
    predictions = collect_by_id(document_languages(spark, sample_corpus))
    held_out = [
        row
        for row in read_sample_rows(sample_corpus, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.97
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "кошка " * 200_000),
        (None, "THE CAT"),
        (None, "THE CAT"),
    ]
    model = fit_language_model(with_clashing_columns(documents(spark, TRAINING_DOCS)))
    predictions = identify_languages(
        with_clashing_columns(documents(spark, edge_cases), "score"), model
    ).collect()
    assert sort_rows(
        (row.doc_id, row.lang_pred, round(row.score)) for row in predictions
    ) == [
        *[(None, "en", 1)] * 2,
        *[(doc_id, "und", 0) for doc_id in (1, 2, 3)],
        (4, "ru", 1),
    ]
    assert_clashing_columns_preserved(predictions)


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", None, "nn"), (2, "same", None, "nb")])
    assert (
        rows(identify_languages(docs, fit_language_model(docs)), "lang_pred", "score")
        == [("nb", 0.5)] * 2
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(documents(spark, TRAINING_DOCS), max_languages=2)


def test_handles_empty_input(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert rows(
        identify_languages(documents(spark, TRAINING_DOCS[:1]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
