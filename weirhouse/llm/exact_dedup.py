"""Exact deduplication of documents, within a batch and against previously processed history.

The history is indexed once with a minimal perfect hash of its distinct digests, in small buckets
that are built and probed independently. Each slot holds the full digest and the id of the canonical
row for that text (`winner_id`). Digests only identify candidates: a row is dropped only after a
byte-for-byte comparison with the retained row. Only candidate texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.bloom import BloomFilter
from weirhouse.llm.corpus import text_or_empty
from weirhouse.llm.perfect_hash import NO_SLOT, build_levels, find_slots
from weirhouse.llm.verdicts import filter_and_deduplicate
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import Store, materialize, materialized, scratch_store

DigestFunction = Callable[[Column], Column]

DIGESTS_PER_BUCKET = 1_000
PROBES_PER_GROUP = 50_000
INDEX_SCHEMA = (
    "bucket long, levels array<binary>, digests array<binary>, winner_ids array<long>"
)
PROBE_RESULT_SCHEMA = (
    "digest binary, copies long, last_id long, is_member boolean, winner_id long"
)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_digest(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Keep the digest non-nullable, or joining on it makes Spark hash every text for a null check.
    return rows.withColumn("digest", F.coalesce(digest(F.col("text")), F.lit(b"")))


def _with_digest_for_ids(
    docs: DataFrame, ids: DataFrame, digest: DigestFunction
) -> DataFrame:
    """Compute digests only for rows that pass a Bloom filter on `ids`, which may include null."""
    return _with_digest(BloomFilter(ids).screen(docs, "doc_id").possible, digest)


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_buckets))


def _build_bucket_index(canonical_ids: DataFrame) -> DataFrame:
    def build_bucket(entries: pa.Table) -> pa.Table:
        levels = build_levels(entries["digest"])
        by_slot = entries.take(find_slots(levels, entries["digest"]).argsort())
        digests, ids = (
            by_slot[name].combine_chunks() for name in ("digest", "winner_id")
        )
        list_arrays = [
            pa.ListArray.from_arrays([0, len(entries)], values)
            for values in (digests, ids)
        ]
        names = ["bucket", "levels", "digests", "winner_ids"]
        return pa.table([entries["bucket"][:1], [levels], *list_arrays], names)

    with materialized(canonical_ids) as canonical_ids:
        num_buckets = canonical_ids.count() // DIGESTS_PER_BUCKET + 1
        by_bucket = canonical_ids.withColumn("bucket", _bucket(num_buckets)).groupBy(
            "bucket"
        )
        index = by_bucket.applyInArrow(build_bucket, INDEX_SCHEMA)
        return materialize(index.withColumn("buckets", F.lit(num_buckets)))


def _select_canonical_ids(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    return (
        _with_digest(docs, digest)
        .groupBy("digest")
        .agg(F.max("doc_id").alias("winner_id"))
    )


def build_index(history: DataFrame, digest: DigestFunction = sha256) -> DataFrame:
    """Index the distinct texts of `history`, using the largest id of each as its canonical id.

    The result has one row per bucket, and can be stored and read back like any other table.
    """
    return _build_bucket_index(_select_canonical_ids(history, digest))


def extend_index(
    index: DataFrame, docs: DataFrame, digest: DigestFunction = sha256
) -> DataFrame:
    """Return the index with `docs` added. Existing entries are kept and history is not re-read."""
    existing = index.select(F.inline(F.arrays_zip("digests", "winner_ids")))
    existing = existing.toDF("digest", "winner_id")
    return _build_bucket_index(
        existing.union(
            _select_canonical_ids(docs, digest).join(existing, "digest", "left_anti")
        )
    )


def _probe_index(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Look up distinct digests in the index. A slot is a hit only if its full digest matches."""

    def probe_bucket(groups: pa.Table, bucket: pa.Table) -> pa.Table:
        levels, digests, canonical_ids = (
            pc.list_flatten(bucket[name])
            for name in ("levels", "digests", "winner_ids")
        )
        slots = find_slots(levels.to_pylist(), groups["digest"])
        slots = pa.array(slots, mask=slots == NO_SLOT)
        is_member = pc.equal(digests.take(slots), groups["digest"]).fill_null(False)
        result = groups.drop_columns(["bucket", "share"]).append_column(
            "is_member", is_member
        )
        return result.append_column(
            "winner_id", pc.if_else(is_member, canonical_ids.take(slots), None)
        )

    num_buckets = index.agg(F.max("buckets")).first()[0] or 1
    # If the history is small relative to the batch, salt the key to replicate buckets across tasks.
    num_salts = max(ceil(groups.count() / num_buckets / PROBES_PER_GROUP), 1)
    salted_keys = {
        "bucket": _bucket(num_buckets),
        "share": F.pmod(F.hash("digest"), F.lit(num_salts)),
    }
    replicated_index = index.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = (
        groups.withColumns(salted_keys)
        .groupBy(*salted_keys)
        .cogroup(replicated_index.groupBy(*salted_keys))
    )
    return cogrouped.applyInArrow(probe_bucket, PROBE_RESULT_SCHEMA)


def _join_text_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row to its text group by digest, also comparing texts if any digests collide."""
    if groups.groupBy("digest").count().filter(F.col("count") > 1).isEmpty():
        return lookup_join(rows.drop("text"), groups, "digest", "inner")
    texts = rows.selectExpr("row_number AS last_row", "text AS group_text")
    groups = groups.join(texts, F.col("last.row_number") == F.col("last_row"))
    return lookup_join(rows, groups, "digest", "inner").filter(
        F.col("text") == F.col("group_text")
    )


def _resolve_digest_collisions(
    rows: DataFrame, canonical_texts: DataFrame, store: Store
) -> DataFrame:
    """Group materialized rows by exact text and mark the row to keep.

    A group that matches none of `canonical_texts` keeps its own row with the largest id.
    """
    is_canonical = F.col("is_member") & F.col("doc_id").eqNullSafe(F.col("winner_id"))
    groups = store(
        rows.groupBy("digest", "text")
        .agg(
            F.count("*").alias("group_size"),
            F.max(F.struct("doc_id", "row_number")).alias("last"),
            F.max(F.when(is_canonical, F.col("row_number"))).alias("winner_row"),
        )
        .join(
            canonical_texts.withColumn("in_history", F.lit(True)),
            ["digest", "text"],
            "left",
        )
        .fillna({"in_history": False})
        .drop("text")
    )
    canonical_row = F.struct(
        F.col("winner_id").alias("doc_id"), F.col("winner_row").alias("row_number")
    )
    retained_row = F.when(F.col("in_history"), canonical_row).otherwise(F.col("last"))
    return (
        _join_text_groups(rows, groups)
        .withColumn("keep_id", retained_row["doc_id"])
        .withColumn("kept", F.col("row_number").eqNullSafe(retained_row["row_number"]))
    )


def find_exact_duplicates(
    docs: DataFrame,
    history: DataFrame,
    index: DataFrame,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Mark each row of `docs` as kept or duplicate, given `history` and its `index`.

    A text already in the history keeps its canonical row, which may also appear in `docs`. Any
    other text keeps the row with the largest id. The output columns are `doc_id`, `keep_id` (the
    canonical id), `group_size` (the number of rows in `docs` with that text), `kept`, `digest`
    (in hex) and `in_history`.

    Texts are compared in full without normalization, and null equals the empty string. Null ids
    have the lowest priority. If the canonical row is duplicated, one copy is kept. Other columns
    are ignored.
    """
    hex_digest = F.lower(F.hex("digest")).alias("digest")
    columns = ["doc_id", "keep_id", "group_size", "kept", hex_digest, "in_history"]
    with scratch_store(docs.sparkSession) as store:
        digests = store(_with_digest(docs, digest).drop("text"))
        aggregations = F.count("*").alias("copies"), F.max("doc_id").alias("last_id")
        groups = store(
            _probe_index(store(digests.groupBy("digest").agg(*aggregations)), index)
        )

        has_other_canonical_id = F.col("is_member") & ~F.col("winner_id").eqNullSafe(
            F.col("last_id")
        )
        is_candidate = (F.col("copies") > 1) | has_other_canonical_id
        candidate_groups = store(
            groups.filter(is_candidate).select("digest", "is_member", "winner_id")
        )
        column_renames = {
            "last_id": "doc_id",
            "copies": "group_size",
            "is_member": "in_history",
        }
        unique_rows = groups.filter(~is_candidate).withColumnsRenamed(column_renames)
        unique_rows = unique_rows.withColumns(
            {"keep_id": F.col("doc_id"), "kept": F.lit(True)}
        )

        bloom = BloomFilter(candidate_groups.select("digest"))
        candidate_digests = store(bloom.screen(digests, "digest").possible)
        candidates = _with_digest_for_ids(
            docs, candidate_digests.select("doc_id"), digest
        )
        candidates = bloom.screen(candidates, "digest").possible
        candidates = lookup_join(
            candidates,
            candidate_groups,
            "digest",
            "inner",
            measured_on=candidate_digests,
        )
        candidates = store(
            candidates.withColumn("row_number", F.monotonically_increasing_id())
        )

        index_hits = candidate_groups.filter("is_member")
        lookup_keys = index_hits.select(F.struct("digest", "winner_id").alias("at"))
        history_rows = _with_digest_for_ids(
            history, index_hits.select("winner_id"), digest
        )
        history_rows = bloom.screen(history_rows, "digest").possible
        canonical_rows = history_rows.join(
            lookup_keys, F.struct("digest", "doc_id") == F.col("at"), "left_semi"
        )
        resolved_rows = _resolve_digest_collisions(
            candidates, canonical_rows.select("digest", "text").distinct(), store
        )
        return materialize(
            unique_rows.select(*columns).unionByName(resolved_rows.select(*columns))
        )


def drop_exact_duplicates(
    docs: DataFrame, history: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` keeps, preserving all columns."""
    keep_flags = find_exact_duplicates(docs, history, index).select(
        F.struct("doc_id", "digest"), "kept"
    )
    doc_id = F.col("doc_id").cast("long")
    digest = F.sha2(text_or_empty(), 256)
    key = F.struct(doc_id.alias("doc_id"), digest.alias("digest"))
    return filter_and_deduplicate(docs, key, keep_flags)
