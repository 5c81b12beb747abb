import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fraudmart.llm.queries import sampled_pieces
from fraudmart.llm.tokenizing import DEFAULT_MODEL, decode, encode, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    make_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import sort_rows, rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(alpha=0.1)


def enumerate_segmentations(
    tokenizer: SentencePieceProcessor, text: str
) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    splits = [
        (tokenizer.piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    ]
    return [
        (head, *tail)
        for head, suffix in splits
        if head != tokenizer.unk_id()
        for tail in enumerate_segmentations(tokenizer, suffix)
    ]


@pytest.mark.parametrize("text", ["there", "an  été"])
def test_sampled_segmentations_match_exact_distribution(library, vocabulary, text):
    segmentations = enumerate_segmentations(library, f" {text}".replace(" ", "▁"))
    weights = np.exp([vocabulary.log_weights[list(ids)].sum() for ids in segmentations])
    counts = Counter(
        map(
            tuple,
            vocabulary.sample(
                pa.array([text] * 100_000), np.arange(100_000)
            ).to_pylist(),
        )
    )
    assert set(counts) <= set(segmentations) and len(counts) > 15
    assert [counts[ids] / 100_000 for ids in segmentations] == pytest.approx(
        weights / weights.sum(), abs=0.005
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.text() | st.text(" ▁\n<s>ab"), min_size=1, max_size=6))
def test_encoding_round_trips_and_is_batch_independent(vocabulary, texts):
    ids = vocabulary.sample(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert vocabulary.decode(ids).to_pylist() == texts
    assert (
        vocabulary.sample(
            pa.array(texts[-1:], pa.string()), np.array([len(texts) - 1])
        )[0]
        == ids[-1]
    )


def test_sentencepiece_decodes_query_output(spark, sample_corpus, library):
    encoded = collect_by_id(sampled_pieces(spark, sample_corpus))
    for document in read_sample_rows(sample_corpus, "documents"):
        row = encoded[document["doc_id"]]
        assert library.decode(row.piece_ids) == document["text"]
        assert row.n_pieces == len(row.piece_ids) and row.lossless


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark):
    docs = documents(spark, [(doc_id, make_text("same", 60)) for doc_id in range(20)])
    baseline = rows(encode(docs), "doc_id", "piece_ids")
    assert len({tuple(ids) for _, ids in baseline}) == 20
    assert rows(encode(docs.repartition(3)), "doc_id", "piece_ids") == baseline
    assert rows(encode(docs, seed=1), "doc_id", "piece_ids") != baseline


def test_edge_case_rows_round_trip(spark):
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, make_text("long", 200_000), "a" * 30_000]),
        (None, "no key"),
        (None, "no key"),
    ]
    encoded = encode(with_clashing_columns(documents(spark, edge_cases), "piece_ids"))
    decoded = decode(encoded.drop("text")).collect()
    assert sort_rows((row.doc_id, row.text) for row in decoded) == sort_rows(edge_cases)
    assert sort_rows(
        (row.piece_ids, row.n_pieces) for row in decoded if not row.text
    ) == [(None, 0), ([], 0)]
    assert len({tuple(row.piece_ids) for row in decoded if row.doc_id is None}) == 1
    assert all(row.lossless for row in decoded)
    assert_clashing_columns_preserved(decoded)


def test_decode_skips_control_ids_and_replaces_invalid_utf8(library, vocabulary):
    ids = [
        library.bos_id(),
        *library.encode("ok"),
        None,
        library.piece_to_id("<0xFF>"),
        library.eos_id(),
    ]
    assert vocabulary.decode(pa.array([ids])).to_pylist() == ["ok�"]


def test_handles_empty_input(spark):
    assert decode(encode(documents(spark, []))).collect() == []
