"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a latent vector, and each pair of terms in a text contributes the dot product of their
vectors. The model can therefore learn that a slur and a group name are harmless separately but toxic together, an
interaction that a linear model cannot express.

A term is a word or stem at one of three *frequency levels*: present, repeated, or frequent relative to text length.
The higher levels distinguish a text that uses a word heavily from a long text that contains it incidentally.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    log,
    struct,
    when,
)

from fraudmart.llm.arrays import sizes_to_offsets, run_lengths
from fraudmart.llm.frames import (
    sample_labelled_docs,
    apply_text_udf,
    slice_text_batches,
    with_struct_fields,
)
from fraudmart.llm.learning import Adam, sigmoid
from fraudmart.llm.texts import WordBatch, byte_class, hash_spans
from fraudmart.storage.scratch import materialize

TERM_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
# Punctuation and spaces from the Latin-1, General Punctuation and CJK Symbols Unicode blocks.
WIDE_PUNCTUATION = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]"
# Word prefixes of these byte lengths are also used as terms, to match other inflections.
STEM_BYTES = (4, 5, 6, 7)
# A word is dense in a text if it occurs more than once per this many words.
DENSE_WORDS = 200
FREQUENCY_LEVELS = 3
# The bits of a term's hash that store its frequency level.
FREQUENCY_LEVEL_MASK = 0b11
COUNT_COLUMNS = [
    f"{label}{level}"
    for level in range(FREQUENCY_LEVELS)
    for label in ("toxic", "clean")
]

# G-test critical values for p = 0.001 and p = 0.05.
CHI2_STRONG_THRESHOLD = 10.8
CHI2_WEAK_THRESHOLD = 3.8
BATCH_ROWS = 256
WEIGHT_PENALTY = 0.15
FACTOR_PENALTY = 0.5


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``weights`` and the rows of ``factors`` align with the hashed ``terms``; ``bias`` has size 1."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute log-odds for a binary document-term matrix. Pairwise interactions are summed in linear time."""
        interactions = ((features @ self.factors) ** 2).sum(axis=1) - features @ (
            self.factors**2
        ).sum(axis=1)
        return self.bias + features @ self.weights + interactions / 2

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss with respect to the bias, weights and factors."""
        errors = (sigmoid(self.logits(features)) - labels) / len(labels)
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (errors[:, None] * (features @ self.factors))
            - weight_grad[:, None] * self.factors
        )
        return errors.sum(keepdims=True), weight_grad, factor_grad


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    *,
    informative_terms: int = 1_536,
    common_terms: int = 512,
    rank: int = 8,
    steps: int = 800,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorizationMachine:
    """Fit a model on the full text of up to ``max_rows`` documents that have a 0/1 ``label`` in ``labels``.

    Terms are counted on the executors. Feature selection keeps those most associated with the label, plus the most
    common ones, which may only matter in interactions. The driver collects one bit per sampled row and selected term,
    10 MB by default. A ``rank`` of 0 gives a linear model. With no labels, every text scores as unlikely to be toxic.
    """
    sample = materialize(sample_labelled_docs(docs, labels, max_rows, id_col, text_col))
    terms = _select_terms(sample, informative_terms, common_terms)

    def pack_features(texts: pa.Array) -> dict:
        return {
            "bits": [
                row.tobytes()
                for row in np.packbits(_build_presence_matrix(texts, terms), axis=1)
            ]
        }

    packed = sample.select(
        "id",
        "label",
        apply_text_udf(pack_features, {"bits": pa.binary()}, "text")["bits"].alias(
            "bits"
        ),
    )
    rows = materialize(packed).orderBy("id", "bits").limit(max_rows).toArrow()
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(
        len(rows), (len(terms) + 7) // 8
    )
    return _train(
        terms, bits, rows["label"].to_numpy().astype(np.float32), rank, steps, seed
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score`` >= 0.5.

    Texts are scored in full, and a term's position does not affect its weight. Null or empty text scores like a text
    with no known terms. Duplicate rows get the same score, and empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> dict:
        scores = sigmoid(
            model.logits(_build_presence_matrix(texts, model.terms).astype(np.float64))
        ).round(12)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs,
        apply_text_udf(
            score_batch, {"score": pa.float64(), "predicted": pa.int32()}, text_col
        ),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each lowercased word or stem's row index and hash, and the minimum count per text and frequency level."""
    lowered = pc.utf8_lower(texts)
    words = WordBatch(
        pc.replace_substring_regex(lowered, WIDE_PUNCTUATION, " "), TERM_BYTES
    )
    doc_indices = [words.owners]
    hashes = [words.hashes()]
    for size in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        doc_indices.append(words.owners[long_words])
        hashes.append(
            ~hash_spans(
                words.data, words.starts[long_words], np.full(len(long_words), size)
            )
        )
    min_counts = np.column_stack(
        np.broadcast_arrays(1, 2, 1 + words.counts // DENSE_WORDS)
    )
    return (
        np.concatenate(doc_indices),
        pa.array(np.concatenate(hashes).view(np.int64) & ~FREQUENCY_LEVEL_MASK),
        min_counts,
    )


def _build_presence_matrix(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Build a boolean document-term matrix."""
    doc_indices, hashes, min_counts = _hash_words(texts)
    vocabulary, columns = np.unique(terms & ~FREQUENCY_LEVEL_MASK, return_inverse=True)
    codes = (
        pc.index_in(hashes, pa.array(vocabulary)).fill_null(len(vocabulary)).to_numpy()
    )
    width = len(vocabulary) + 1
    counts = np.bincount(
        doc_indices * width + codes, minlength=len(texts) * width
    ).reshape(len(texts), width)
    return counts[:, columns] >= min_counts[:, terms & FREQUENCY_LEVEL_MASK]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each word or stem at each frequency level."""
    for rows in slice_text_batches(batches):
        doc_indices, hashes, min_counts = _hash_words(rows["text"])
        encoded = hashes.dictionary_encode()
        word_doc_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * len(rows) + doc_indices
        )
        counts = run_lengths(word_doc_keys)
        codes, doc_indices = np.divmod(
            word_doc_keys[sizes_to_offsets(counts)[:-1]], len(rows)
        )
        is_toxic = rows["label"].to_numpy()[doc_indices] == 1
        masks = (
            class_mask & (counts >= min_count[doc_indices])
            for min_count in min_counts.T
            for class_mask in (is_toxic, ~is_toxic)
        )
        doc_freqs = [
            np.bincount(codes[mask], minlength=len(encoded.dictionary))
            for mask in masks
        ]
        yield pa.record_batch(
            [encoded.dictionary, *doc_freqs], ["word", *COUNT_COLUMNS]
        )


def _select_terms(
    sample: DataFrame, informative_terms: int, common_terms: int
) -> np.ndarray:
    """Select the most informative terms by G-test, plus the most common terms.

    A higher frequency level must also be significant among documents containing the word, so that it does not dilute
    the weight of a word that is toxic in a single occurrence.
    """
    num_rows, num_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    counts = sample.mapInArrow(
        _count_words, ", ".join(f"{name} long" for name in ("word", *COUNT_COLUMNS))
    )
    doc_freq = col("toxic0") + col("clean0")
    totals = materialize(
        counts.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .filter(doc_freq > 1)
    )

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        """Compute the Bernoulli log-likelihood of the counts at their observed rate."""
        return sum(
            when(count > 0, count * log(count / (positives + negatives))).otherwise(0.0)
            for count in (positives, negatives)
        )

    def g_statistic(level: int, total_toxic: Column, total_clean: Column) -> Column:
        toxic = col(f"toxic{level}")
        clean = col(f"clean{level}")
        return 2 * (
            log_likelihood(toxic, clean)
            + log_likelihood(total_toxic - toxic, total_clean - clean)
            - log_likelihood(total_toxic, total_clean)
        )

    def score_term(level: int) -> Column:
        statistic = g_statistic(level, lit(num_toxic), lit(num_rows - num_toxic))
        if level:
            statistic = when(
                g_statistic(level, col("toxic0"), col("clean0")) >= CHI2_WEAK_THRESHOLD,
                statistic,
            )
        return struct(
            (col("word") + level).alias("term"), statistic.alias("g_statistic")
        )

    significant = totals.select(
        inline(array(*map(score_term, range(FREQUENCY_LEVELS))))
    ).filter(col("g_statistic") >= CHI2_STRONG_THRESHOLD)
    most_informative = (
        significant.orderBy(desc("g_statistic"), "term")
        .limit(informative_terms)
        .select("term")
    )
    most_common = (
        totals.orderBy(doc_freq.desc(), "word").limit(common_terms).select("word")
    )
    return np.unique(most_informative.union(most_common).toArrow()["term"].to_numpy())


def _train(
    terms: np.ndarray,
    bits: np.ndarray,
    labels: np.ndarray,
    rank: int,
    steps: int,
    seed: int,
) -> FactorizationMachine:
    rng = np.random.default_rng(seed)
    num_rows = len(labels)
    prior = np.log(
        [(labels.sum() + 0.1) / (num_rows - labels.sum() + 0.9)], dtype=np.float32
    )
    factors = rng.normal(0, 0.01, (len(terms), rank)).astype(np.float32)
    model = FactorizationMachine(
        terms, prior, np.zeros(len(terms), np.float32), factors
    )
    if not num_rows:
        return model

    l1_penalty, l2_penalty = _compute_penalties(bits, labels, len(terms))
    bias = Adam(model.bias, 0.05, steps)
    weights = Adam(model.weights, 0.1, steps)
    factors = Adam(factors, 0.02, steps)
    for _ in range(steps):
        batch = rng.choice(num_rows, min(num_rows, BATCH_ROWS), replace=False)
        bias_grad, weight_grad, factor_grad = model.gradients(
            _unpack_bits(bits[batch], len(terms)), labels[batch]
        )
        bias.step(bias_grad)
        weights.step(weight_grad, l1_penalty)
        factors.step(factor_grad + l2_penalty[:, None] * model.factors)
    return model


def _compute_penalties(
    bits: np.ndarray, labels: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-term L1 penalties for the weights and L2 penalties for the latent vectors.

    To avoid overfitting, both scale with the term's gradient noise: the square root of its row count or pair count.
    Terms more strongly associated with one class get a smaller L1 penalty (Zou's adaptive lasso).
    """
    sums = np.zeros((3, width), np.float32)
    for start in range(0, len(labels), BATCH_ROWS):
        features = _unpack_bits(bits[start : start + BATCH_ROWS], width)
        batch_labels = labels[start : start + BATCH_ROWS]
        sums += (
            np.stack([batch_labels, 1 - batch_labels, features.sum(axis=1)]) @ features
        )
    toxic_counts, clean_counts, pair_counts = sums
    squared_log_ratio = (
        np.log(
            (toxic_counts + 0.5)
            / (labels.sum() + 1)
            * ((1 - labels).sum() + 1)
            / (clean_counts + 0.5)
        )
        ** 2
    )
    l1_penalty = (
        WEIGHT_PENALTY
        * np.sqrt(toxic_counts + clean_counts)
        / (0.25 + squared_log_ratio / 4)
    )
    return l1_penalty / len(labels), FACTOR_PENALTY * np.sqrt(pair_counts) / len(labels)


def _unpack_bits(bits: np.ndarray, width: int) -> np.ndarray:
    return np.unpackbits(bits, axis=1, count=width).astype(np.float32)
