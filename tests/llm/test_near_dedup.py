import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudmart.llm import near_dedup
from fraudmart.llm.alignment import banded_distance, is_similar
from fraudmart.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from fraudmart.llm.order_minhash import OrderMinHash
from fraudmart.llm.queries import near_duplicates
from fraudmart.llm.rare_kmers import select_rarest_kmers
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    make_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def edit_distance(first: list, second: list) -> int:
    second, columns = np.array(second), np.arange(len(second) + 1)
    row = columns
    for i, item in enumerate(first, 1):
        without_insertions = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (second != item))
        )
        row = np.minimum.accumulate(without_insertions - columns) + columns
    return row[-1]


def brute_force_clusters(texts: dict[int, str], min_jaccard: float) -> dict[int, int]:
    """Return connected components, linking pairs with edit similarity >= 0.8 and k-mer Jaccard >= ``min_jaccard``."""
    words = {doc_id: split_words(text.lower()) for doc_id, text in texts.items()}
    kmers = {
        doc_id: Counter(zip(*(tokens[offset:] for offset in range(5))))
        for doc_id, tokens in words.items()
    }
    inverted_index = defaultdict(list)
    for doc_id in sorted(texts):
        for kmer in kmers[doc_id] or [texts[doc_id]]:
            inverted_index[kmer].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }:
        if (kmers[a] & kmers[b]).total() >= min_jaccard * (kmers[a] | kmers[b]).total():
            if 5 * edit_distance(words[a], words[b]) <= max(
                len(words[a]), len(words[b])
            ):
                low, high = sorted((clusters[a], clusters[b]))
                clusters = {
                    doc_id: low if label == high else label
                    for doc_id, label in clusters.items()
                }
    return clusters


def assert_refines(finer: dict, coarser: dict) -> None:
    assert all(coarser[doc_id] == coarser[label] for doc_id, label in finer.items())


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{seed}-{edit}"]
    return " ".join(words)


@settings(deadline=None, max_examples=400)
@given(SEQUENCES, SEQUENCES, st.integers(0, 12), st.integers(1, 9))
def test_banded_distance_is_exact_within_band(first, second, band, tile):
    short, long = sorted((first, second), key=len)
    distance = edit_distance(short, long)
    banded = banded_distance(short, long, band, tile)
    assert (
        banded == distance
        if distance <= len(long) - len(short) + 2 * band + 1
        else banded >= distance
    )
    assert is_similar(np.array(first), np.array(second), 0.6) == (
        5 * distance <= 2 * len(long)
    )


def test_band_widens_for_long_shifted_text():
    tokens = np.arange(20_000)
    assert is_similar(tokens, np.roll(tokens, 2_000), 0.8)
    assert not is_similar(tokens, np.roll(tokens, 2_001), 0.8)


def test_sketches_depend_on_order_and_repetition_but_not_case_or_batch():
    parts = [make_text(seed, 300) for seed in range(8)]
    text = " ".join(parts)
    hasher = OrderMinHash(sketches=200)
    texts = [
        text,
        text.upper().replace(" ", "\n "),
        " ".join(reversed(parts)),
        f"{text} {text} {text}",
    ]
    sketches = hasher.sketch(hasher.words(pa.array(texts)))
    reformatted, reordered, repeated = (sketches[1:] == sketches[0]).mean(axis=1)
    assert reformatted == 1 and reordered < 0.1 and repeated < 0.1
    assert (hasher.sketch(hasher.words(pa.array(texts[3:]))) == sketches[3]).all()


def test_query_links_all_similar_pairs_and_no_dissimilar_pairs(spark, sample_corpus):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_corpus, "documents")
    }
    result = collect_by_id(near_duplicates(spark, sample_corpus))
    clusters = {doc_id: row.class_id for doc_id, row in result.items()}
    assert_refines(brute_force_clusters(texts, 0.7), clusters)
    assert_refines(clusters, brute_force_clusters(texts, 0.1))
    assert (
        sum(row.kept for row in result.values())
        == len(set(clusters.values()))
        < len(set(texts.values()))
    )


def test_finds_duplicates_in_buckets_skewed_by_shared_passage(spark, monkeypatch):
    """Near-duplicate pairs get their own bucket only by chance, and none matches the shared bucket's shortest text."""
    monkeypatch.setattr(near_dedup, "FIRST_PIVOTS", 1)
    passage = make_text("passage", 100)
    page = make_text("page", 200)
    texts = {0: passage}
    for doc_id in range(1, 41):
        texts[doc_id] = f"{passage} {make_text(doc_id, 40)}"
        texts[100 + doc_id] = f"{texts[doc_id]} postscript"
    texts |= {200 + i: apply_random_edits(page, i, 1) for i in range(40)}
    hasher = OrderMinHash(picks=1, sketches=3)
    clusters = dict(
        rows(
            near_duplicate_classes(documents(spark, texts.items()), hashing=hasher),
            "doc_id",
            "class_id",
        )
    )
    assert clusters == {
        doc_id: 200 if doc_id >= 200 else doc_id % 100 for doc_id in texts
    }


def test_ranks_rarest_kmers_by_document_frequency_across_blocks(spark):
    hasher = OrderMinHash()
    texts = [
        f"{make_text('all', 40)} {make_text(i % 5, 12)} {make_text((i, 'own'), 3)}"
        for i in range(30)
    ]
    texts += [make_text("alone", 900), "too short", None]
    kmers = [
        hasher.kmers(hasher.words(pa.array([text], pa.string())))[0] for text in texts
    ]
    doc_freq = Counter(np.concatenate(kmers))
    expected = [
        (int(kmer.view(np.int64)), i, len(doc_kmers), rank)
        for i, doc_kmers in enumerate(kmers)
        for rank, kmer in enumerate(
            sorted(doc_kmers, key=lambda kmer: (-doc_freq[kmer], kmer)), 1
        )
        if doc_freq[kmer] > 1 and 5 * rank >= 4 * len(doc_kmers)
    ]
    nodes = spark.createDataFrame(
        pa.table({"node": [bytes([i]) for i in range(len(texts))], "text": texts})
    )
    result = select_rarest_kmers(nodes, hasher, 0.8, block_bytes=1_000).collect()
    assert (
        sorted((row.kmer, row.node[0], row.kmers, row.rest) for row in result)
        == sorted(expected)
        != []
    )


def test_handles_edge_case_rows(spark):
    long_text = make_text("long", 150_000)
    text = make_text("a", 80)
    other = make_text("b", 80)
    halves_swapped = " ".join(text.split()[40:] + text.split()[:40])
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "two words"),
        (5, "two others"),
        (6, text),
        (6, text),
        (6, other),
    ]
    edge_cases += [
        (None, apply_random_edits(text, 1, 1)),
        (7, halves_swapped),
        (8, long_text),
        (9, apply_random_edits(long_text, 2, 300)),
    ]
    docs = with_clashing_columns(documents(spark, edge_cases), "class_id")
    assert rows(near_duplicate_classes(docs)) == sort_rows(
        [
            (1, 1, 2),
            (2, 1, 2),
            (3, 3, 2),
            (4, 3, 2),
            (5, 5, 1),
            (6, 6, 3),
            (6, 6, 3),
            (6, 6, 1),
            (None, 6, 3),
        ]
        + [(7, 7, 1), (8, 8, 2), (9, 8, 2)]
    )
    deduped = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduped) == [1, 3, 5, 6, 6, 7, 8]
    assert_clashing_columns_preserved(deduped)


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
