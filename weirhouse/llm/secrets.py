"""Incrementally scan every version of every file for secrets, deduplicating by content.

Each text is a blob identified by its SHA-256, and each rule is versioned by a hash of its
definition. A ledger records which rule versions have scanned which blobs, and stores findings as
offsets, never the secrets themselves. An update scans only the (blob, rule) pairs missing from the
ledger: new or edited rules on existing blobs, and all rules on new blobs. Findings are then joined
back to every row with that blob.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.llm.bloom import BloomFilter
from weirhouse.llm.corpus import read_table, text_or_empty
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.tables import Table
from weirhouse.sources.workspace import materialize, scratch_store
from weirhouse.sources.zones import create_temp_table

LEDGER_SCHEMA = (
    "blob_id string, rules array<string>, "
    "findings array<struct<rule: string, start: long, end: long>>"
)


class SecretRule(NamedTuple):
    """A Java regex whose leftmost matches are secrets of one kind. It must not match empty text.

    A match is dropped if its capture `group` has fewer than `least_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _blob_id() -> Column:
    return F.sha2(text_or_empty(), 256)


def _versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _measure_matches(rule: SecretRule, matches: Column) -> Column:
    """Return the length of each match and of the gap before it. Most texts have no matches."""
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    captured = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    parts = F.arrays_zip(
        gaps.alias("gap"), matches.alias("match"), captured.alias("captured")
    )
    match_lengths = F.transform(
        parts,
        lambda part: F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["captured"]) >= rule.least_length).alias("counts"),
        ),
    )
    return F.when(F.size(matches) > 0, match_lengths).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each distinct blob with the rules in its `rules` column and return ledger entries."""
    matches = {
        f"matches{index}": F.when(
            F.array_contains("rules", rule.version),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        )
        for index, rule in enumerate(rules)
    }
    match_lengths = F.concat(
        *(_measure_matches(rule, F.col(name)) for rule, name in zip(rules, matches))
    )
    # Spark's regex functions don't return match offsets, so derive them from cumulative lengths.
    running_window = Window.partitionBy("blob_id", "rule").orderBy("number")
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return (
        blobs.withColumns(matches)
        .select(
            "blob_id",
            "rules",
            F.posexplode_outer(match_lengths).alias("number", "match"),
        )
        .select("blob_id", "rules", "number", "match.*")
        .repartition("blob_id")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .groupBy("blob_id", "rules")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )


def update_ledger(
    versions: DataFrame, ledger: Table, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan the (blob, rule) pairs missing from `ledger` and return the number of pairs scanned.

    Each blob is the full `text` of a row in `versions`; null is treated as empty. Entries are
    appended atomically, so an interrupted update is safe to rerun.
    """
    if len({rule.kind for rule in rules}) < max(len(rules), 1):
        raise ValueError("give at least one rule, and each a kind of its own")
    ledger.create_if_missing(LEDGER_SCHEMA)
    blobs = versions.select(_blob_id().alias("blob_id"), text_or_empty().alias("text"))
    applied_rules = (
        ledger.read()
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_list("rules")).alias("seen"))
    )
    pending_rules = F.array_except(
        _versions(rules), F.coalesce("seen", F.array())
    ).alias("rules")
    is_duplicate = ((F.col("count") > 1) | F.col("seen").isNotNull()).alias(
        "met_before"
    )
    with scratch_store(versions.sparkSession) as store:
        status = blobs.groupBy("blob_id").count().join(applied_rules, "blob_id", "left")
        status = store(status.select("blob_id", pending_rules, is_duplicate))
        pending = status.filter(F.size("rules") > 0).drop("met_before")
        num_pairs = pending.agg(F.sum(F.size("rules"))).first()[0]
        if not num_pairs:
            return 0
        # New, unique blobs are scanned without a shuffle. The rest are shuffled only if they have
        # pending rules, and are deduplicated within each task first.
        duplicate_filter = BloomFilter(status.filter("met_before").select("blob_id"))
        new_blobs, candidates = duplicate_filter.screen(blobs, "blob_id")
        candidates = (
            BloomFilter(pending.select("blob_id"))
            .screen(candidates, "blob_id")
            .possible
        )
        candidates = candidates.dropDuplicates(["blob_id"]).join(pending, "blob_id")
        ledger.append(
            _scan_blobs(
                new_blobs.withColumn("rules", _versions(rules)).unionByName(candidates),
                rules,
            )
        )
    return num_pairs


def join_findings(
    versions: DataFrame, ledger: Table, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return each row of `versions` with `blob_id` and `findings` in place of `text`.

    A finding has a `kind`, and the `start` and `end` (exclusive) of the full match in code points.
    Findings are sorted by start, then by rule order. Those from other rule versions are ignored.
    Duplicate rows and rows with null paths or ids are treated like any other.
    """
    ranked = (
        ledger.read()
        .select("blob_id", F.inline("findings"))
        .withColumn(
            "rank", F.array_position(_versions(rules), F.col("rule")).cast("int")
        )
        .filter(F.col("rank") > 0)
        .withColumn(
            "kind", F.get(F.lit([rule.kind for rule in rules]), F.col("rank") - 1)
        )
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind"))
    )
    findings = F.transform(sorted_findings, lambda finding: finding.dropFields("rank"))
    findings_by_blob = ranked.groupBy("blob_id").agg(findings.alias("findings"))
    metadata = materialize(
        versions.withColumn("blob_id", _blob_id()).drop("text", "findings")
    )
    joined = lookup_join(metadata, findings_by_blob, "blob_id")
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of generic ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    docs = read_table(spark, data_dir, "documents")
    ledger = create_temp_table(spark, "secret_ledger")
    update_ledger(docs, ledger)
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return join_findings(docs.select("doc_id", "text"), ledger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )
