"""Run each operator with production parameters on a directory containing ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from fraudmart.llm.language import fit_language_model, identify_languages
from fraudmart.llm.line_dedup import remove_shared_lines
from fraudmart.llm.mixing import assign_cyclic_weights, plan_mix
from fraudmart.llm.near_dedup import near_duplicate_classes
from fraudmart.llm.neighbours import nearest_neighbours
from fraudmart.llm.quality import (
    VERDICT_FIELDS,
    LineModel,
    fit_line_model,
    assess_quality,
)
from fraudmart.llm.secret_scan import BASE_RULES, scan_for_secrets
from fraudmart.llm.substring_dedup import remove_repeated_passages
from fraudmart.llm.tokenizing import encode
from fraudmart.llm.toxicity import fit_toxicity_model, score_toxicity
from fraudmart.sources.tables import read_export

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
FOLDS = 5
QUERY_ID_STRIDE = 20
# Matches any whitespace between words other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def lines_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document."""
    cleaned = remove_shared_lines(_read_documents(spark, sf_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    clusters = near_duplicate_classes(_read_documents(spark, sf_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of the base-rule findings."""
    scanned = scan_for_secrets(_read_documents(spark, sf_dir))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_export(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = _read_documents(spark, sf_dir)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each document into sampled piece ids and flag whether they decode back to the original text."""
    return encode(_read_documents(spark, sf_dir)).select(
        "doc_id", "piece_ids", "n_pieces", "lossless"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained without the held-out labels."""
    docs = _read_documents(spark, sf_dir)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, _read_training_labels(spark, sf_dir, "toxic"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and whether it passes the quality filter."""
    return assess_quality(
        _read_documents(spark, sf_dir), fit_corpus_line_model(spark, sf_dir)
    ).select("doc_id", *VERDICT_FIELDS)


def passages_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans removed from each document as repeats of earlier 20-word passages, and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, sf_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on all documents outside the held-out set."""
    docs = _read_documents(spark, sf_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fit_corpus_line_model(spark: SparkSession, corpus_dir: str) -> LineModel:
    """Fit the line model on a corpus's quality labels, excluding the held-out set."""
    return fit_line_model(
        _read_documents(spark, corpus_dir),
        _read_training_labels(spark, corpus_dir, "quality"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold, the 20% of documents excluded from all training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_export(spark, corpus_dir, "documents")


def _read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    return (
        read_export(spark, corpus_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )
