"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is identified by its SHA-256 (*blob* id) and each rule by a hash of its definition (*version*). A ledger
records the result for every scanned (blob, rule version) pair. Duplicate content is skipped, new history only scans
new blobs, and changing a rule only reruns that rule. The ledger stores offsets, never the secrets themselves.

Uses only built-in Spark functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    element_at,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from fraudmart.llm.frames import unpack_row, pack_row
from fraudmart.operators.joins import skew_aware_join
from fraudmart.storage.scratch import materialize, new_scratch_path
from fraudmart.storage.table import Table


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule that reports leftmost non-overlapping matches.

    A match is reported only if ``group`` has at least ``min_length`` characters. The pattern must not match empty text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", "Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
# A row with a null start marks the (blob, rule version) pair as scanned, whether or not it has findings.
LEDGER_SCHEMA = (
    StructType()
    .add("blob", "binary")
    .add("rule_version", "string")
    .add("start", "long")
    .add("end", "long")
)


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``findings`` array of (kind, start, end) to every row, sorted by start and then rule.

    Offsets are zero-based code points, end exclusive. Each row is one version of one file, and its columns are
    passed through. New results are appended to the ledger in ``ledger_dir`` in a single commit, so an interrupted
    scan is safe to rerun. Without ``ledger_dir``, an empty ledger is created in scratch space.

    Null text is treated as empty and has no findings. Texts are never truncated. Duplicate rows each get their
    findings. Empty input returns an empty result.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("a scan needs at least one rule")
    ledger = open_ledger(
        file_versions.sparkSession,
        ledger_dir or new_scratch_path(file_versions.sparkSession),
    )
    text = coalesce(text_col, lit(""))
    blob_id = unhex(sha2(text, 256)).alias("blob")

    blobs = file_versions.select(blob_id, text.alias("text")).dropDuplicates(["blob"])
    if ledger.parts():
        blobs = find_unscanned_blobs(blobs, ledger.read(), rules)
    ledger.append(_scan(_with_pending_rules(blobs, ledger.read(), rules), rules))

    joined = skew_aware_join(
        file_versions.select(blob_id, pack_row()),
        _findings_by_blob(ledger.read(), rules),
        "blob",
        "left",
    )
    return unpack_row(
        joined, {"findings": coalesce("findings", array().cast(FINDINGS_TYPE))}
    )


def open_ledger(spark: SparkSession, ledger_dir: str) -> Table:
    """Open the ledger table, which has one part per scan."""
    return Table(spark, ledger_dir, LEDGER_SCHEMA)


def find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the ``blobs`` with at least one pending rule.

    Their ids are computed and materialized without the text. If the ids fit under Spark's broadcast threshold,
    previously scanned texts are filtered out on read and never shuffled.
    """
    unscanned_ids = materialize(
        _with_pending_rules(blobs.select("blob"), ledger, rules).select("blob")
    )
    return blobs.join(unscanned_ids, "blob", "left_semi")


def _with_pending_rules(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    scanned = (
        ledger.filter("start IS NULL")
        .groupBy("blob")
        .agg(collect_set("rule_version").alias("scanned"))
    )
    pending = array_except(
        lit([rule.version for rule in rules]), coalesce("scanned", array())
    )
    return (
        blobs.join(scanned, "blob", "left")
        .withColumn("pending", pending)
        .filter(size("pending") > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the pending (blob, rule version) pairs and return their ledger rows.

    Spark returns regex matches without their offsets. Since a text alternates between gaps and matches, a cumulative
    sum of their lengths recovers the offsets. The final gap has no match and becomes the null-start marker row.
    """
    rule_results = [
        when(array_contains("pending", rule.version), _gaps_and_matches(rule))
        for rule in rules
    ]
    pairs = blobs.select("blob", inline(array(*rule_results))).filter(
        "rule_version IS NOT NULL"
    )
    segments = pairs.select(
        "blob", "rule_version", posexplode("steps").alias("place", "step")
    )

    cumulative_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = segments.withColumn(
        "end", F.sum(col("step.gap") + col("step.length")).over(cumulative_window)
    )
    start = col("end") - col("step.length")
    return with_offsets.filter("step.passes OR step.length IS NULL").select(
        "blob",
        "rule_version",
        start.alias("start"),
        (start + col("step.length")).alias("end"),
    )


def _gaps_and_matches(rule: SecretRule) -> Column:
    def extract_matches(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    segments = arrays_zip(
        transform(split("text", rule.pattern), length).alias("gap"),
        transform(extract_matches(0), length).alias("length"),
        transform(
            extract_matches(rule.group), lambda value: length(value) >= rule.min_length
        ).alias("passes"),
    )
    segments_or_marker = when(col("text").rlike(rule.pattern), segments).otherwise(
        array(lit(None))
    )
    return struct(
        lit(rule.version).alias("rule_version"), segments_or_marker.alias("steps")
    )


def _findings_by_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rule_no = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    current_findings = ledger.withColumn("rule_no", rule_no).filter(
        "rule_no > 0 AND start IS NOT NULL"
    )
    sorted_findings = sort_array(collect_set(struct("start", "rule_no", "end")))

    def format_finding(finding: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), finding["rule_no"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return current_findings.groupBy("blob").agg(
        transform(sorted_findings, format_finding).alias("findings")
    )
