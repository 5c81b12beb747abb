"""Sampled SentencePiece segmentations for subword regularization (Kudo, 2018), with lossless decoding.

The sentencepiece library is only used to read the model file. Its sampler uses one random generator per process, so
a retried task would produce different ids. Here sampling is seeded by the row key to keep it deterministic.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from fraudmart.llm.frames import apply_text_udf, with_struct_fields
from fraudmart.llm.piece_lattice import Vocabulary
from fraudmart.llm.texts import slices

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"
# Low enough that byte fallback is only sampled for characters that no piece covers.
BYTE_LOG_WEIGHT = -1_000.0


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
    *,
    key_cols: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, adding ``piece_ids``, ``n_pieces`` and ``lossless`` (whether the ids decode to the input).

    Segmentations are drawn by forward filtering and backward sampling, in proportion to the product of their piece
    probabilities raised to ``alpha``. An ``alpha`` of 0 samples uniformly, and values near 20 select only the best
    segmentation. Sampling depends only on the text, ``key_cols`` and ``seed``; include the epoch in the key or seed
    to vary the segmentations. The model defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.

    Texts are neither truncated nor normalized. Null text gives null ids and empty text an empty list; both count 0
    pieces. Null keys are valid, and duplicate rows get the same ids. Empty input returns an empty result.
    """
    vocabulary = load_vocabulary(model_path, alpha)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> dict:
        ids = vocabulary.sample(texts, seeds.to_numpy())
        lossless = pc.equal(vocabulary.decode(ids), texts).fill_null(True)
        return {
            "piece_ids": ids,
            "n_pieces": pc.list_value_length(ids).fill_null(0),
            "lossless": lossless,
        }

    fields = {
        "piece_ids": pa.list_(pa.int32()),
        "n_pieces": pa.int64(),
        "lossless": pa.bool_(),
    }
    return with_struct_fields(
        docs,
        apply_text_udf(encode_batch, fields, text_col, xxhash64(lit(seed), *key_cols)),
    )


def decode(
    df: DataFrame,
    model_path: str | None = None,
    *,
    ids_col: str = "piece_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode piece ids into ``text_col``. Ids produced by :func:`encode` round-trip to the original text.

    A null id list gives null text. Control ids and null elements are skipped, and invalid UTF-8 is replaced with
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    vocabulary = load_vocabulary(model_path)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                vocabulary.decode(ids[row_slice])
                for row_slice in slices(pc.list_value_length(ids))
            )

    return df.withColumn(text_col, decode_batches(ids_col))


def load_vocabulary(model_path: str | None = None, alpha: float = 1.0) -> Vocabulary:
    """Load a SentencePiece vocabulary. The model must use byte fallback, and its pieces must not span words."""
    if not 0 <= alpha <= 20:
        raise ValueError("alpha must lie between 0 and 20")
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    id_to_bytes, byte_ids, piece_ids = [], {}, {}
    for piece_id in range(model.get_piece_size()):
        piece, piece_bytes = model.id_to_piece(piece_id), b""
        if model.is_byte(piece_id):
            byte_ids[piece_bytes := bytes.fromhex(piece[3:5])] = piece_id
        elif not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_ids[piece_bytes := piece.replace(SPACE_MARK, " ").encode()] = piece_id
        id_to_bytes.append(piece_bytes)
    if len(byte_ids) < 256 or any(
        re.search(b"[^ ] ", piece_bytes) for piece_bytes in piece_ids
    ):
        raise ValueError(
            "the model needs byte fallback, and its pieces must not span words"
        )

    regular_ids = list(piece_ids.values())
    log_weights = np.full(len(id_to_bytes), BYTE_LOG_WEIGHT)
    log_weights[regular_ids] = alpha * _log_probabilities(
        np.array(model.get_score(regular_ids))
    )
    return Vocabulary.of(id_to_bytes, log_weights, byte_ids | piece_ids)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. BPE scores are integer ranks, so use a Zipf distribution over piece order."""
    if np.any(scores % 1):
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf_weights / zipf_weights.sum())
