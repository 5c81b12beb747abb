"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudmart.llm.arrays import sizes_to_offsets, row_sums
from fraudmart.llm.frames import (
    apply_text_udf,
    slice_text_batches,
    sanitize_utf8,
    with_struct_fields,
)
from fraudmart.llm.texts import binary_array, wrap_texts, flatten_bytes

UNDETERMINED = "und"
SPACE = ord(" ")
# Map ASCII digits, punctuation and whitespace to spaces, since they carry little signal about the language.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else SPACE
    for byte in range(256)
)
# The prime nearest to 2 ** 32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class CharacterNGrams:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    @property
    def spare_cell(self) -> int:
        """Index of the padding bucket, used for positions too close to the end of a text to start an n-gram."""
        return 1 << self.bits

    def cells(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the column indices and row offsets of a text-by-bucket CSR matrix of ones."""
        code_points, offsets = _code_points(texts)
        hashes = np.ones(len(code_points), np.uint32)
        for shift in range(self.longest):
            hashes[: max(0, len(code_points) - shift)] += code_points[shift:]
            hashes *= HASH_MULTIPLIER
            bucket_ids = (hashes >> np.uint32(32 - self.bits)).astype(np.int64)
            for distance_from_end in range(1, shift + 1):
                bucket_ids[
                    np.maximum(offsets[1:] - distance_from_end, offsets[:-1])
                ] = self.spare_cell
            yield bucket_ids, offsets


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``log_likelihoods`` has one row per language and one column per hash bucket."""

    grams: CharacterNGrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_model(
    docs: DataFrame,
    ngrams: CharacterNGrams = CharacterNGrams(),
    smoothing: float = 0.05,
    max_languages: int = 256,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit the model on the full text of all labelled documents. Each task emits one count per language and bucket.

    The model uses four bytes per language and bucket regardless of corpus size. To bound its size, a
    ``ValueError`` is raised if there are more than ``max_languages`` languages.
    """
    labelled = docs.select(
        sanitize_utf8(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
    )
    labelled = labelled.filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")
    languages = list(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(ngrams.spare_cell + 1, np.int64))
        for batch in slice_text_batches(batches):
            for language in batch["lang"].unique():
                for bucket_ids, _ in ngrams.cells(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    np.add.at(counts[language.as_py()], bucket_ids, 1)
        for language, totals in counts.items():
            bucket_ids = np.flatnonzero(totals[:-1])
            language_ids = np.full(len(bucket_ids), languages.index(language))
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "cell": bucket_ids,
                    "count": totals[bucket_ids],
                }
            )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "language long, cell long, count long"
    )
    totals = partial_counts.groupBy("language", "cell").agg(
        F.sum("count").alias("count")
    )
    totals = totals.selectExpr(
        "smallint(language)", "int(cell)", "float(count)"
    ).toArrow()
    counts = np.zeros((len(languages), ngrams.spare_cell + 1), np.float32)
    counts[totals["language"].to_numpy(), totals["cell"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    # Ignore n-grams unseen in training; with smoothing they would favour the language with the least text.
    is_seen = counts.any(axis=0)
    smoothed_totals = counts.sum(axis=1, keepdims=True) + smoothing * max(
        1, int(is_seen.sum())
    )
    log_likelihoods = np.log((counts + smoothing) / smoothed_totals) * is_seen
    return LanguageModel(
        ngrams, languages, np.log(list(doc_counts.values())), log_likelihoods
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties resolve to the first language by name. Duplicate rows get the same prediction, and empty input
    produces empty output.
    """
    broadcast_log_likelihoods = docs.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )
    ngrams = model.grams
    languages = model.languages
    log_priors = model.log_priors

    def predict(texts: pa.Array) -> dict:
        if not languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_scores = np.repeat(log_priors[:, None], len(texts), axis=1)
        for bucket_ids, offsets in ngrams.cells(texts):
            for language_id, log_likelihoods in enumerate(
                broadcast_log_likelihoods.value
            ):
                log_scores[language_id] += row_sums(
                    log_likelihoods.take(bucket_ids), offsets, np.float32
                )
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(languages).take(log_scores.argmax(axis=0)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }

    return with_struct_fields(
        docs,
        apply_text_udf(
            predict, {"lang_pred": pa.string(), "score": pa.float64()}, text_col
        ),
    )


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, lowercased and with a single space around each word."""
    data, offsets = flatten_bytes(wrap_texts(pc.utf8_lower(texts), " ", " "))
    data = np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8)
    is_extra_space = (data == SPACE) & (np.roll(data, 1) == SPACE)
    is_extra_space[offsets[:-1]] = False
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    lengths = pc.utf8_length(
        binary_array(data, offsets).view(pa.large_string())
    ).to_numpy()
    return np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), "<u4"
    ), sizes_to_offsets(lengths)
