"""Quality filtering by content share, with a conditional random field (CRF) labelling lines as content or boilerplate.

The CRF uses line features such as length, symbols, capitalization and repetition, along with the labels of adjacent
lines. It is trained on document-level labels because line-level labels are not available.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from fraudmart.llm.arrays import (
    factorize,
    list_array,
    sizes_to_offsets,
    row_indices,
    positions_in_row,
    flag_duplicates,
    row_sums,
    salt_hashes,
)
from fraudmart.llm.crf import ChainField
from fraudmart.llm.frames import (
    sample_labelled_docs,
    apply_text_udf,
    with_struct_fields,
)
from fraudmart.llm.texts import (
    WordBatch,
    binary_array,
    byte_class,
    hash_spans,
    in_byte_class,
    window_hashes,
)
from fraudmart.storage.scratch import materialize

SYMBOLS = byte_class(b"#*$%&|<>")
PUNCTUATION = byte_class(string.punctuation.encode())
CAPITALS = byte_class(string.ascii_uppercase.encode())
DIGITS = byte_class(string.digits.encode())
SENTENCE_ENDS = byte_class(b".?\"'")
CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
REPEAT_WINDOW = 5

# Bin edges for each line feature. Each edge is the inclusive lower bound of the next bin.
FEATURE_BINS = {
    "words": (2, 4, 8, 16, 32, 64),
    "symbols_per_word": (0.01, 0.1, 0.25, 0.5),
    "punctuation_share": (0.02, 0.08, 0.15, 0.25),
    "capital_share": (0.1, 0.25, 0.45),
    "digit_share": (0.01, 0.1, 0.3),
    "stutter_share": (0.05, 0.2, 0.4),
    "repeat_share": (0.01, 0.5, 0.99),
    "ends_sentence": (1,),
    "is_duplicate": (1,),
    "first_and_last": (1, 2, 3),
}
# An extra binary feature (two codes) indicates whether the line is a known common line.
COMMON_LINE_FEATURE_CODE = sum(len(bins) + 1 for bins in FEATURE_BINS.values())
COMMON_LINE_MIN_DOCS = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_FIELDS = {
    **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "content_share": pa.float64(),
    "boilerplate_lines": pa.list_(pa.int64()),
}


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF (label 1 is boilerplate) and the hashes of the common lines found during training."""

    field: ChainField
    stock_lines: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_lines: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LineModel:
    """Fit the model on at most ``max_rows`` documents whose ``label`` in ``labels`` is 1 (good) or 0 (low quality).

    Documents longer than ``max_lines`` lines are skipped to bound the data collected to the driver. All lines of
    low-quality documents are labelled boilerplate, as are common lines: those that recur across several mostly unique
    documents, so duplicate documents do not count. All other lines are labelled content. With no labels, the model
    classifies every line as content.
    """

    def extract_features(texts: pa.Array) -> dict:
        lines = LineBatch(texts)
        return {
            "codes": list_array(
                lines.codes().ravel(), lines.offsets * len(FEATURE_BINS)
            ),
            "hashes": list_array(lines.hashes(), lines.offsets),
            "sizes": list_array(lines.sizes, lines.offsets),
        }

    fields = {
        "codes": pa.list_(pa.int8()),
        "hashes": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
    }
    sample = sample_labelled_docs(docs, labels, max_rows, id_col, text_col)
    features_df = with_struct_fields(
        sample, apply_text_udf(extract_features, fields, "text")
    )
    training_df = materialize(features_df.drop("text")).filter(
        size("sizes") <= max_lines
    )
    table = training_df.orderBy("id", "hashes").limit(max_rows).toArrow()

    codes, hashes, sizes = (
        table[name].combine_chunks().flatten().to_numpy() for name in fields
    )
    line_counts = table["sizes"].combine_chunks().value_lengths().to_numpy()
    common_lines = _find_common_lines(hashes, sizes, line_counts)
    is_common = np.isin(hashes, common_lines)
    is_boilerplate = is_common | np.repeat(table["label"].to_numpy() == 0, line_counts)
    codes = np.column_stack(
        [codes.reshape(-1, len(FEATURE_BINS)), COMMON_LINE_FEATURE_CODE + is_common]
    )
    return LineModel(
        ChainField.fit(
            codes,
            is_boilerplate,
            sizes_to_offsets(line_counts),
            COMMON_LINE_FEATURE_CODE + 2,
        ),
        common_lines,
    )


def assess_quality(
    docs: DataFrame,
    model: LineModel,
    min_content_share: float = 1 / 3,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """Add a document-level ``kept`` flag and the supporting quality metrics.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
      (non-blank lines equal to an earlier line) and ``n_repeat_words`` (words in 5-grams repeated within the text).
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    - ``boilerplate_lines``: 0-based numbers of the lines that Viterbi decoding labels as boilerplate.
    - ``content_share``: the fraction of words in non-boilerplate lines.

    A text is kept if it passes the base checks and its content share is at least ``min_content_share``. Null, empty
    or blank text gets 0 for all counts and the share. Duplicate rows get the same result, and empty input returns
    an empty result.
    """

    def assess_batch(texts: pa.Array) -> dict:
        lines = LineBatch(texts)
        codes = np.column_stack(
            [
                lines.codes(),
                COMMON_LINE_FEATURE_CODE + np.isin(lines.hashes(), model.stock_lines),
            ]
        )
        is_boilerplate = model.field.viterbi(codes, lines.offsets)

        line_metrics = (
            lines.sizes,
            lines.characters,
            lines.symbols,
            lines.seen_before,
            lines.repeat_words,
        )
        counts = {
            name: row_sums(values, lines.offsets)
            for name, values in zip(COUNT_COLUMNS, line_metrics)
        }
        word_counts = counts["n_words"]
        failed = (word_counts < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
        )
        content_share = row_sums(
            lines.sizes * ~is_boilerplate, lines.offsets
        ) / np.maximum(word_counts, 1)
        line_numbers = list_array(
            lines.numbers[is_boilerplate],
            sizes_to_offsets(row_sums(is_boilerplate, lines.offsets)),
        )
        kept = ~failed & (content_share >= min_content_share)
        return counts | {
            "base_failed": failed,
            "kept": kept,
            "content_share": content_share,
            "boilerplate_lines": line_numbers,
        }

    return with_struct_fields(
        docs, apply_text_udf(assess_batch, VERDICT_FIELDS, text_col)
    )


class LineBatch:
    """The non-blank lines in a batch of texts, with per-line counts. ``offsets`` delimits each text's lines."""

    def __init__(self, texts: pa.Array):
        words = self._words = WordBatch(texts)
        boundaries = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
        words_per_line = np.diff(np.searchsorted(words.starts, boundaries))
        non_blank = np.flatnonzero(words_per_line)
        first_lines = np.searchsorted(boundaries, words.byte_offsets)

        self.sizes = words_per_line[non_blank]
        self.offsets = np.searchsorted(non_blank, first_lines)
        self._word_offsets = sizes_to_offsets(self.sizes)
        self._byte_offsets = np.append(boundaries[non_blank], boundaries[-1])
        text_indices = row_indices(np.diff(self.offsets))
        self.numbers = non_blank - first_lines[text_indices]

        self.symbols = self._count(SYMBOLS)
        self.characters = row_sums(
            words.ends - words.starts, self._word_offsets
        ) - self._count(CONTINUATION_BYTES)
        line_ids = factorize(binary_array(words.data, boundaries))[non_blank]
        self.is_duplicate, self.seen_before = flag_duplicates(
            text_indices * len(boundaries) + line_ids
        )

        self._word_hashes = words.hashes()
        starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
        ngram_hashes = salt_hashes(
            window_hashes(self._word_hashes, REPEAT_WINDOW), words.owners
        )[starts]
        in_repeated_ngram = np.zeros(len(words), bool)
        in_repeated_ngram[
            starts[flag_duplicates(ngram_hashes)[0]][:, None] + np.arange(REPEAT_WINDOW)
        ] = True
        self.repeat_words = row_sums(in_repeated_ngram, self._word_offsets)

    def hashes(self) -> np.ndarray:
        """Hash each line, excluding leading and trailing whitespace."""
        starts = self._words.starts[self._word_offsets[:-1]]
        ends = self._words.ends[self._word_offsets[1:] - 1]
        return hash_spans(self._words.data, starts, ends - starts).view(np.int64)

    def codes(self) -> np.ndarray:
        """Return a (lines, features) matrix of ``FEATURE_BINS`` bin indices, offset to be unique across features."""
        repeats_previous = self._word_hashes == np.roll(self._word_hashes, 1)
        repeats_previous[self._word_offsets[:-1]] = False
        line_counts = np.diff(self.offsets)
        positions = positions_in_row(line_counts)
        last_bytes = self._words.data[self._words.ends[self._word_offsets[1:] - 1] - 1]
        features = {
            "words": self.sizes,
            "symbols_per_word": self.symbols / self.sizes,
            "punctuation_share": self._count(PUNCTUATION) / self.characters,
            "capital_share": self._count(CAPITALS) / self.characters,
            "digit_share": self._count(DIGITS) / self.characters,
            "stutter_share": row_sums(repeats_previous, self._word_offsets)
            / self.sizes,
            "repeat_share": self.repeat_words / self.sizes,
            "ends_sentence": in_byte_class(last_bytes, SENTENCE_ENDS),
            "is_duplicate": self.is_duplicate,
            "first_and_last": (positions == 0)
            + 2 * (positions == np.repeat(line_counts - 1, line_counts)),
        }
        bins = np.column_stack(
            [np.digitize(features[name], edges) for name, edges in FEATURE_BINS.items()]
        )
        return (
            bins
            + sizes_to_offsets([len(edges) + 1 for edges in FEATURE_BINS.values()])[:-1]
        ).astype(np.int8)

    def _count(self, lookup_table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(in_byte_class(self._words.data, lookup_table)),
                self._byte_offsets,
            )
        )


def _find_common_lines(
    hashes: np.ndarray, word_counts: np.ndarray, lines_per_text: np.ndarray
) -> np.ndarray:
    text_indices = row_indices(lines_per_text)
    offsets = sizes_to_offsets(lines_per_text)
    line_ids = factorize(hashes)
    is_first_in_text = ~flag_duplicates(text_indices * len(line_ids) + line_ids)[1]
    is_unique_to_text = np.bincount(line_ids[is_first_in_text])[line_ids] == 1
    is_mostly_unique = 2 * row_sums(
        word_counts * is_unique_to_text, offsets
    ) > row_sums(word_counts, offsets)
    line_hashes, doc_counts = np.unique(
        hashes[is_first_in_text & is_mostly_unique[text_indices]], return_counts=True
    )
    return line_hashes[doc_counts >= COMMON_LINE_MIN_DOCS]
