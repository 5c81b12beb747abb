"""Text preprocessing pipeline: quality filtering, line and document deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``. Empty input
produces empty output at every stage. See each operator for its handling of nulls, ties and duplicate rows.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fraudmart.llm.frames import pack_row
from fraudmart.llm.line_dedup import remove_shared_lines
from fraudmart.llm.mixing import assign_cyclic_weights, plan_mix, explode_copies
from fraudmart.llm.near_dedup import drop_near_duplicates
from fraudmart.llm.quality import assess_quality
from fraudmart.llm.queries import SOURCE_WEIGHT_CYCLE, fit_corpus_line_model
from fraudmart.llm.tokenizing import encode
from fraudmart.sources.tables import read_export
from fraudmart.storage.folders import Folder
from fraudmart.storage.scratch import new_scratch_path, short_lived_scratch
from fraudmart.storage.table import COMMIT_MARKER


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text. Fits the line model on ``sf_dir``."""
    return _unpack_columns(
        assess_quality(
            _pack_columns(docs), fit_corpus_line_model(spark, sf_dir)
        ).filter("kept"),
        docs,
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate and recompute ``n_chars``. Mirrored pages are handled by the next stage."""
    cleaned = _unpack_columns(
        remove_shared_lines(_pack_columns(docs), spare_mirrors=True), docs
    )
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source proportions. Each document appears zero to three times with its original id."""
    return _unpack_columns(
        explode_copies(
            plan_mix(
                _pack_columns(docs), assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
            )
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled subword token ids, a token count and a round-trip decoding flag."""
    return encode(docs).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to Parquet on shared storage.

    If ``work_dir`` is set, checkpoints persist there and a rerun resumes after the last committed stage, so use
    a separate directory for each corpus. A stage's intermediate data is freed as soon as its output is written.
    """
    docs = read_export(spark, sf_dir, "documents")
    work_dir = work_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        stage_dir = Folder(spark.sparkContext, f"{work_dir}/{name}")
        if not stage_dir.glob(f"*/{COMMIT_MARKER}"):
            attempt_id = uuid4().hex
            with short_lived_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{stage_dir.url}/{attempt_id}"
                )
            stage_dir.touch(f"{attempt_id}/{COMMIT_MARKER}")
        committed_attempt = stage_dir.glob(f"*/{COMMIT_MARKER}")[0].removesuffix(
            COMMIT_MARKER
        )
        docs = spark.read.parquet(f"{stage_dir.url}/{committed_attempt}")
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns except ``text`` into ``row`` so outputs cannot overwrite them."""
    return docs.select("doc_id", "source", "text", pack_row()).withColumn(
        "row", col("row").dropFields("text")
    )


def _unpack_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(
        *(
            "text" if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )
