from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_dicts
from weirhouse.llm.sharding import assign_shards, document_shards, write_shards

ROWS = [
    (doc_id, generate_text(doc_id, 5 if doc_id % 10 else 300)) for doc_id in range(1500)
]


def brute_force_shards(rows, max_bytes, prefix=""):
    """Return (doc_id, shard, prefix length) for each (doc_id, hash bits, size) row."""
    if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
        return [(doc_id, f"h{prefix}", len(prefix)) for doc_id, _, _ in rows]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        r
        for bit in "01"
        for r in brute_force_shards(buckets[bit], max_bytes, prefix + bit)
    ]


def collect_shard_assignments(docs, max_bytes):
    return dict(assign_shards(docs, max_bytes).select("doc_id", "shard").collect())


def test_splits_only_oversized_buckets(spark, at_scale):
    docs = documents(spark, ROWS)
    bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    hashed = docs.select("doc_id", bits, F.octet_length("text")).collect()
    sharded = assign_shards(docs, 1500)
    assert_no_python_udfs(sharded)
    assert_same_rows(sharded.drop("text"), brute_force_shards(hashed, 1500))


def test_adding_rows_splits_only_shards_over_size_limit(spark):
    before, after = (
        collect_shard_assignments(documents(spark, rows), 9000)
        for rows in (ROWS[:1100], ROWS)
    )
    new_sizes = {
        shard: sum(
            len(text) for doc_id, text in ROWS if after[doc_id].startswith(shard)
        )
        for shard in set(before.values())
    }
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    split_shards = {shard for doc_id, shard in before.items() if after[doc_id] != shard}
    assert (
        set()
        < split_shards
        == {shard for shard, size in new_sizes.items() if size > 9000}
        < set(new_sizes)
    )


def test_writes_all_edge_case_rows_within_shard_size_limit(spark, tmp_path):
    rows = make_edge_case_rows() + ROWS[:20] + [(7, "é" * 50)] * 95
    sharded = assign_shards(with_conflicting_columns(documents(spark, rows)), 2000)
    stored = write_shards(sharded, str(tmp_path / "s")).toArrow()
    assert_extra_columns_preserved(stored)
    assert_same_rows(stored.select(["doc_id", "text"]), rows)
    sizes = Counter()
    counts = Counter(stored["shard"].to_pylist())
    for row in stored.to_pylist():
        sizes[row["shard"]] += len((row["text"] or "").encode())
    assert all(size <= 2000 or counts[shard] == 1 for shard, size in sizes.items())
    assert sorted(count for shard, count in counts.items() if "-" in shard) == [
        15,
        20,
        20,
        20,
        20,
    ]
    assert len(list(tmp_path.glob("s/shard=*/*.parquet"))) == len(counts)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(assign_shards(documents(spark, [])), str(tmp_path / "s")).count()
        == 0
    )


def test_sample_corpus_is_sharded_without_data_loss(spark, sample_shop):
    docs = read_dicts(sample_shop, "documents")
    sizes = [(doc["doc_id"], len(doc["text"].encode())) for doc in docs]
    assert_same_rows(
        document_shards(spark, sample_shop).select("doc_id", "text_bytes"), sizes
    )
