import re

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)
from tests.support import assert_same_rows, read_dicts
from weirhouse.llm.decontamination import (
    MatchTolerance,
    benchmark_contamination,
    drop_contaminated,
    with_benchmark_matches,
)

BENCHMARK_ITEMS = [(i, generate_text(f"item {i}", 10 + 3 * i)) for i in range(30)]


def benchmark(spark, items):
    return documents(spark, items, "item_id bigint, text string")


def collect_matches(spark, rows, items, **options):
    result = with_benchmark_matches(
        documents(spark, rows), benchmark(spark, items), **options
    )
    return {
        row.doc_id: list(map(tuple, row.matches))
        for row in result.collect()
        if row.matches
    }


def min_edit_distance(item, text):
    """Return the minimum word-level edit distance between `item` and any span of `text`."""
    words = text.split()
    costs = [0] * (len(words) + 1)
    for item_word in item.split():
        prev_costs, costs = costs, [costs[0] + 1]
        for i, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[i] + (word != item_word),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(0.1, 0.99), MatchTolerance(0.3, 0.9)]
)
def test_meets_target_recall_at_max_edit_rate(spark, tolerance):
    rows, expected = [], {}
    for doc_id in range(450):
        item_id, item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        edited_item = apply_random_edits(
            item, int(len(item.split()) * tolerance.edit_rate), doc_id
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 40)} {edited_item} {generate_text(-doc_id, doc_id % 7)}",
            )
        )
        expected[doc_id] = [(min_edit_distance(item, rows[-1][1]), item_id)]
    matches = collect_matches(spark, rows, BENCHMARK_ITEMS, tolerance=tolerance)
    assert len(matches) >= tolerance.recall * len(rows)
    assert all(
        [match[:2] for match in matches[doc_id]] == expected[doc_id]
        for doc_id in matches
    )


def test_ignores_matches_above_max_edit_rate(spark):
    item = " ".join(f"w{i}" for i in range(20))
    at_limit, over_limit = (
        re.sub(rf"w1[0-{max_digit}]\b", "other", item) for max_digit in (3, 4)
    )
    assert collect_matches(spark, [(1, at_limit), (2, over_limit)], [(7, item)]) == {
        1: [(4, 7, 0, 20)]
    }


def test_matches_regardless_of_case_punctuation_and_position(spark):
    items = [
        (1, "Où est la gare, s’il vous plaît?"),
        (2, "今天天气很好"),
        (3, "Singular"),
    ]
    rows = [
        (1, f"{generate_text(1, 70_000)}\n«OÙ est  la gare — s'il vous PLAÎT»"),
        (2, "他说今天天气很好。 A singular day"),
    ]
    expected = {1: [(0, 1, 70_000, 70_008)], 2: [(0, 2, 2, 8), (0, 3, 9, 10)]}
    assert collect_matches(spark, rows, items) == expected


def test_does_not_match_across_document_boundaries(spark):
    words = BENCHMARK_ITEMS[10][1].split()
    docs = documents(spark, [(1, " ".join(words[:20])), (2, " ".join(words[20:]))])
    sorted_docs = docs.coalesce(1).sortWithinPartitions("doc_id")
    assert (
        drop_contaminated(sorted_docs, benchmark(spark, BENCHMARK_ITEMS)).count() == 2
    )


def test_matches_are_independent_of_benchmark_block_size(spark):
    rows = [
        (item_id, f"{text} {BENCHMARK_ITEMS[0][1]}")
        for item_id, text in BENCHMARK_ITEMS
    ]
    assert collect_matches(
        spark, rows, BENCHMARK_ITEMS, block_bytes=2000
    ) == collect_matches(spark, rows, BENCHMARK_ITEMS)


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text("no id")),
        *[(4, generate_text("reused id"))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = drop_contaminated(docs, benchmark(spark, items)).toArrow()
    assert_extra_columns_preserved(result)
    expected = [
        row
        for row in make_edge_case_rows()
        if row[1] not in (generate_text("no id"), generate_text("reused id"))
    ]
    assert_same_rows(result.select(["doc_id", "text"]), expected)


def test_empty_tables(spark):
    assert (
        collect_matches(spark, [], BENCHMARK_ITEMS)
        == collect_matches(spark, BENCHMARK_ITEMS, [])
        == {}
    )


def test_flags_all_verbatim_matches_in_sample_corpus(spark, sample_shop):
    items = [item["text"] for item in read_dicts(sample_shop, "benchmark")]
    docs = read_dicts(sample_shop, "documents")
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    result = benchmark_contamination(spark, sample_shop).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(docs)
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )
