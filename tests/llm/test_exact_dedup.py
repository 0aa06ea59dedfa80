import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, plan_of, collect_sorted_rows
from weirhouse.llm import exact_dedup
from weirhouse.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    extend_index,
    find_exact_duplicates,
    sha256,
)
from weirhouse.llm.perfect_hash import build_levels, find_slots


def digest_of_length(text):
    """Hash only the text length, to force collisions between different texts."""
    return sha256(F.length(text).cast("string"))


def get_canonical_ids(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    return {text or "": doc_id for doc_id, text in sorted_rows}


def brute_force_duplicates(rows, history):
    history_ids = get_canonical_ids(history)
    group_sizes = Counter(text or "" for _, text in rows)
    results = []
    canonical_ids = get_canonical_ids(rows) | history_ids
    unseen_canonical = set(canonical_ids.items())
    for doc_id, text in rows:
        text = text or ""
        is_canonical = (text, doc_id) in unseen_canonical
        results.append(
            (
                doc_id,
                canonical_ids[text],
                group_sizes[text],
                is_canonical,
                text in history_ids,
            )
        )
        unseen_canonical.discard((text, doc_id))
    return results


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_hash_is_minimal_and_perfect(count):
    digests = pa.array(
        [hashlib.sha256(b"%d" % n).digest() for n in range(count)], pa.binary()
    )
    levels = build_levels(digests)
    assert sorted(find_slots(levels, digests)) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 4 * count + 32


@pytest.mark.parametrize("history_size", [0, 2500])
def test_duplicate_detection_matches_brute_force(
    spark, at_scale, monkeypatch, history_size
):
    monkeypatch.setattr(exact_dedup, "PROBES_PER_GROUP", 300)
    history = [(n, f"text {n % 2400}") for n in range(history_size)]
    rows = [
        (3000 + n, f"text {2000 + n % 900}" if n % 3 else "hot") for n in range(1800)
    ]
    rows += history[:50] + history[-150:] + make_edge_case_rows()
    history_df = documents(spark, history)
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_exact_duplicates(docs, history_df, build_index(history_df))
    assert_same_rows(result.drop("digest"), brute_force_duplicates(rows, history))


def test_hash_collisions_do_not_drop_distinct_texts(spark):
    history = [(1, "aa"), (2, "bbb")]
    rows = [(3, "aa"), (4, "ab"), (5, "ab"), (6, "ccc"), (7, "ba")]
    history_df = documents(spark, history)
    index = build_index(history_df, digest_of_length)
    result = find_exact_duplicates(
        documents(spark, rows), history_df, index, digest_of_length
    )
    assert_same_rows(result.drop("digest"), brute_force_duplicates(rows, history))


def test_handles_null_and_duplicate_ids_in_batch_and_history(spark):
    history = [
        *make_edge_case_rows(),
        (None, "only without an id"),
        (1, "first"),
        (1, "second"),
    ]
    rows = make_edge_case_rows() * 2 + [
        (2, "only without an id"),
        (1, "third"),
        (None, "second"),
    ]
    history_df = documents(spark, history)
    result = find_exact_duplicates(
        documents(spark, rows), history_df, build_index(history_df)
    )
    assert_same_rows(result.drop("digest"), brute_force_duplicates(rows, history))


def test_rehashes_only_candidate_duplicates(spark):
    hash_calls = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counting_digest(text):
        hash_calls.add(1)
        return hashlib.sha256(text.encode()).digest()

    history = [(n, f"text {n}") for n in range(500)]
    rows = [(1000 + n, f"text {495 + n % 995}") for n in range(1000)]
    history_df = documents(spark, history)
    result = find_exact_duplicates(
        documents(spark, rows), history_df, build_index(history_df), counting_digest
    )
    assert_same_rows(result.drop("digest"), brute_force_duplicates(rows, history))
    assert len(rows) < hash_calls.value < 1.1 * len(rows)


def test_final_plan_excludes_text_column(spark, at_scale, monkeypatch):
    history_df = documents(spark, [(1, "a")])
    index = build_index(history_df)
    monkeypatch.setattr(exact_dedup, "materialize", plan_of)
    plan = find_exact_duplicates(
        documents(spark, [(2, "a"), (3, "b"), (4, "b")]), history_df, index
    )
    assert "text#" not in plan


def test_persisted_index_deduplicates_later_batch(spark, tmp_path):
    history_df = documents(spark, [(1, "é"), (2, "é")])
    build_index(history_df).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    result = find_exact_duplicates(documents(spark, [(7, "é")]), history_df, index)
    assert collect_sorted_rows(result) == [
        (7, 2, 1, False, hashlib.sha256("é".encode()).hexdigest(), True)
    ]
    assert find_exact_duplicates(documents(spark, []), history_df, index).count() == 0


def test_extended_index_deduplicates_against_all_previous_batches(spark):
    first_batch = documents(spark, [(1, "a")])
    second_batch = documents(spark, [(2, "a"), (3, "b")])
    index = extend_index(build_index(first_batch), second_batch)
    history_df = documents(spark, [(1, "a"), (3, "b")])
    third_batch = [
        (4, "a"),
        (5, "b"),
        (6, "c"),
        (6, "c"),
        (None, "d"),
        (7, None),
        (8, ""),
    ]
    result = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, third_batch)), history_df, index
    ).toArrow()
    assert_extra_columns_preserved(result)
    assert collect_sorted_rows(result.select(["doc_id", "text"])) == [
        (6, "c"),
        (8, ""),
        (None, "d"),
    ]
