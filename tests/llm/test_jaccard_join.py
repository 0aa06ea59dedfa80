import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)
from tests.support import (
    assert_same_rows,
    plan_of,
    collect_sorted_rows,
    run_sql,
    collect_first_column,
)
from weirhouse.jobs import get_equivalent_sql
from weirhouse.llm import voronoi
from weirhouse.llm.islands import (
    find_candidate_groups,
    build_task_candidate_groups,
    drop_isolated_sets,
)
from weirhouse.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
    find_similarity_components,
)
from weirhouse.llm.regions import MIN_SET_WEIGHT, partition_into_regions
from weirhouse.llm.shingles import SimilarityConfig, shingle_set
from weirhouse.llm.witnesses import SignatureScheme
from weirhouse.sources.workspace import materialize

SMALL_TASK_CAPACITY = 60 * MIN_SET_WEIGHT


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and 100 * len(left & right) >= round(100 * threshold) * len(
        left | right
    )


def brute_force_components(rows, similarity):
    sets = [get_shingles(text, similarity.width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(sets[i], sets[j], similarity.threshold):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (rows[i][0], len(sets[i]), component_ids[i], degrees[i])
        for i in range(len(rows))
    ]


def make_sliding_window_texts(count):
    """Return overlapping word windows that form a long similarity chain pivots can partition."""
    words = generate_text("chain", 4 * count + 100, vocabulary=10**9).split()
    return [" ".join(words[4 * step : 4 * step + 100]) for step in range(count)]


def make_varied_rows():
    texts = make_sliding_window_texts(200)
    texts += [
        apply_random_edits(generate_text("star", 150), i % 6, i) for i in range(90)
    ]
    texts += [
        f"{generate_text('boilerplate', 70)} {generate_text(i, i)}" for i in range(40)
    ]
    texts += [generate_text(i, 1 + i % 7, vocabulary=4) for i in range(60)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def materialize_shingle_sets(spark, texts):
    sets = documents(spark, enumerate(texts)).select(
        "doc_id", shingle_set(3).alias("set")
    )
    return materialize(
        sets.select(F.col("doc_id").alias("set_id"), "set.size", "set.shingles")
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8), SimilarityConfig(1, 0.4)],
)
def test_components_and_degrees_match_brute_force(spark, at_scale, similarity):
    rows = make_varied_rows() + make_edge_case_rows()
    result = find_similarity_components(
        documents(spark, rows), similarity, SMALL_TASK_CAPACITY
    )
    assert_same_rows(result, brute_force_components(rows, similarity))


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows, first_id_by_set = make_varied_rows(), {}
    members = [
        (i, first_id_by_set.setdefault(get_shingles(text, 5), i)) for i, text in rows
    ]
    pairs = combinations(first_id_by_set.items(), 2)
    result = find_similar_pairs(
        documents(spark, rows), task_shingles=SMALL_TASK_CAPACITY
    )
    assert_same_rows(
        result.pairs,
        [(i, j) for (a, i), (b, j) in pairs if meets_jaccard_threshold(a, b, 0.8)],
    )
    assert_same_rows(result.members, members)


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = enumerate(map(make_numbered_words, "aabb", [1000, 900, 1000, 899]))
    result = find_similarity_components(
        documents(spark, rows), SimilarityConfig(1, 0.9)
    )
    assert collect_sorted_rows(result) == [
        (0, 1000, 0, 1),
        (1, 900, 0, 1),
        (2, 1000, 2, 0),
        (3, 899, 3, 0),
    ]


def test_sets_exceeding_task_capacity_are_still_compared(spark):
    rows = [
        (i, apply_random_edits(generate_text("huge", 50_000), 100, i)) for i in range(6)
    ]
    result = find_similarity_components(
        documents(spark, rows), task_shingles=SMALL_TASK_CAPACITY
    )
    assert collect_sorted_rows(result.select("component_id", "n_links")) == [(0, 5)] * 6


def test_matches_equivalent_sql_on_sample_corpus(spark, sample_shop):
    expected = run_sql(get_equivalent_sql(near_duplicate_classes), sample_shop)
    assert_same_rows(near_duplicate_classes(spark, sample_shop), expected)


@pytest.mark.parametrize("seed", range(20))
def test_task_local_partitioning_finds_all_similar_pairs(seed):
    rng = random.Random(seed)
    radius = Fraction(rng.choice([0, 10, 20, 35, 60]), 100)
    starts = (rng.randrange(rng.choice([20, 400])) for _ in range(150))
    sets = [
        set(rng.sample(range(start, start + 40), rng.randint(34, 40)))
        for start in starts
    ]
    all_pairs_mask = np.ones((len(sets), len(sets)), bool)
    result = voronoi.links(
        voronoi.ShingleSets(pa.array(map(sorted, sets))), all_pairs_mask, radius
    )
    pairs = combinations(range(len(sets)), 2)
    expected = [
        [i, j]
        for i, j in pairs
        if meets_jaccard_threshold(sets[i], sets[j], 1 - radius)
    ]
    assert sorted(map(sorted, zip(*result))) == expected


def test_pivot_partitioning_prunes_most_comparisons_in_chain(spark):
    sets = materialize_shingle_sets(spark, make_sliding_window_texts(240))
    single_group = sets.select("set_id", F.lit(0).alias("island"))
    members, _ = partition_into_regions(
        single_group, sets, Fraction(1, 10), SMALL_TASK_CAPACITY, materialize
    )
    sizes = [size for _, size in members.groupBy("region").count().collect()]
    assert max(sizes) <= 80 and sum(size**2 for size in sizes) < 0.5 * 240**2


def test_close_variants_form_core_without_pairwise_comparison(spark):
    original = generate_text("original", 300, vocabulary=10**9)
    texts = [apply_random_edits(original, 1, i) for i in range(400)]
    sets = materialize_shingle_sets(
        spark, [*texts, apply_random_edits(original, 5, "further out")]
    )
    single_group = sets.select("set_id", F.lit(0).alias("island"))
    members, cores = partition_into_regions(
        single_group,
        sets,
        Fraction(1, 10),
        SMALL_TASK_CAPACITY,
        materialize,
        find_cores=True,
    )
    assert sorted(row.set_id for row in cores.collect()) == list(range(400))
    # Each core member is assigned to one task, for comparison with the only set outside the core.
    assert members.filter("set_id < 400").count() == 400


def make_near_duplicates(originals, count):
    return [
        apply_random_edits(text, 1 + n % 4 // 2, n)
        for text in originals
        for n in range(count)
    ]


def test_cores_with_boundary_sets_and_duplicates_match_brute_force(spark):
    variants = make_near_duplicates(
        [*make_sliding_window_texts(2), generate_text("elsewhere", 200)], 70
    )
    rows = list(enumerate(variants + variants[::7]))
    result = find_similarity_components(
        documents(spark, rows), SimilarityConfig(), SMALL_TASK_CAPACITY
    )
    assert_same_rows(result, brute_force_components(rows, SimilarityConfig()))


def test_similar_pairs_not_sharing_core_are_compared_in_exactly_one_region(spark):
    chain = make_sliding_window_texts(150)
    texts = chain + make_near_duplicates(chain[15::30], 70)
    sets = materialize_shingle_sets(spark, texts)
    single_group = sets.select("set_id", F.lit(0).alias("island"))
    members, cores = partition_into_regions(
        single_group,
        sets,
        Fraction(1, 5),
        SMALL_TASK_CAPACITY,
        materialize,
        find_cores=True,
    )
    core_by_set_id = dict(cores.collect())
    members_by_region = defaultdict(list)
    for member in sorted(members.collect(), key=lambda member: member.set_id):
        members_by_region[member.region].append(member)
    comparison_counts = Counter(
        (left.set_id, right.set_id)
        for region in members_by_region.values()
        for left, right in combinations(region, 2)
        if not left.guest_levels & right.guest_levels
    )
    shingles = [get_shingles(text, 3) for text in texts]
    assert len(set(core_by_set_id.values())) > 1
    for i, j in combinations(range(len(texts)), 2):
        if core_by_set_id.get(i, i) == core_by_set_id.get(j, j):
            assert meets_jaccard_threshold(shingles[i], shingles[j], 0.8)
        elif meets_jaccard_threshold(shingles[i], shingles[j], 0.8):
            assert comparison_counts[i, j] == 1


@pytest.mark.parametrize("seed", range(20))
def test_all_pairs_within_core_meet_threshold(seed):
    rng = random.Random(seed)
    radius = Fraction(rng.choice([0, 10, 20, 35, 90]), 100)
    sets = [set(rng.sample(range(40), rng.randint(33, 40))) for _ in range(100)]
    shingles = pa.array(map(sorted, sets))
    core = np.flatnonzero(
        voronoi.in_core(shingles, shingles[: voronoi.NUM_PIVOTS], radius)
    )
    assert all(
        meets_jaccard_threshold(sets[i], sets[j], 1 - radius)
        for i, j in combinations(core, 2)
    )


def test_drop_isolated_sets_uses_one_python_worker_per_task(spark):
    text = generate_text("original", 300, vocabulary=10**9)
    texts = [
        text,
        f"{text} more",
        generate_text("alone", 300, vocabulary=10**9),
        "",
        None,
    ]
    docs = materialize(documents(spark, enumerate(texts)))
    set_summaries = docs.withColumn("set", shingle_set(3)).select(
        "doc_id", "set.size", "set.digest"
    )
    candidates = drop_isolated_sets(
        materialize(set_summaries).filter("size > 0"), docs, SimilarityConfig(3, 0.9)
    )
    assert collect_first_column(candidates) == [0, 1]
    assert plan_of(candidates).count("ArrowEvalPython") == 1


def test_shared_boilerplate_does_not_create_candidate_group(spark):
    texts = [
        f"{generate_text('boilerplate', 150)} {generate_text(i, 50, 10**9)}"
        for i in range(30)
    ]
    result = find_candidate_groups(
        materialize_shingle_sets(spark, [*texts, f"{texts[0]} more"]),
        SimilarityConfig(3, 0.9),
    )
    assert sorted(row.set_id for row in result.collect()) == [0, 30]


def test_unrelated_texts_with_frequent_shingles_are_isolated(spark):
    # The vocabulary is so small that every shingle appears in many texts.
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefghijkl", k=250)) for _ in range(100)]
    docs = materialize(documents(spark, enumerate([*texts, f"{texts[0]} more"])))
    set_summaries = docs.withColumn("set", shingle_set(3)).select(
        "doc_id", "set.size", "set.digest"
    )
    assert collect_first_column(
        drop_isolated_sets(materialize(set_summaries), docs, SimilarityConfig(3, 0.9))
    ) == [0, 100]


def test_only_oversized_candidate_groups_are_split_by_full_shingle_sets(spark):
    similarity = SimilarityConfig(3, 0.9)
    template = generate_text("template", 200, 10**9)
    texts = [f"{template} {generate_text(i, 24, 10**9)}" for i in range(100)]
    texts += [
        f"{texts[0]} more",
        generate_text("other", 200),
        generate_text("other", 201),
    ]
    set_column = shingle_set(3, witnesses=SignatureScheme(similarity).of).alias("set")
    sets = documents(spark, enumerate(texts)).select(
        F.col("doc_id").alias("set_id"), set_column
    )
    sets = materialize(sets.select("set_id", "set.*"))
    assert (
        build_task_candidate_groups(
            sets, similarity, 2 * SMALL_TASK_CAPACITY, materialize
        ).count()
        > 60
    )
    result = build_task_candidate_groups(
        sets, similarity, SMALL_TASK_CAPACITY, materialize
    )
    members = result.groupBy("island").agg(F.sort_array(F.collect_list("set_id")))
    assert sorted(ids for _, ids in members.collect()) == [[0, 100], [101, 102]]


def test_recomputes_shingles_only_for_candidates(spark, monkeypatch):
    signature_calls = spark.sparkContext.accumulator(0)
    compute_signatures = SignatureScheme(SimilarityConfig()).of

    def counting_signatures(shingles):
        signature_calls.add(1)
        return compute_signatures(shingles)

    monkeypatch.setattr(SignatureScheme, "of", staticmethod(counting_signatures))
    texts = [generate_text(i, 200, 10**9) for i in range(20)]
    find_similarity_components(
        documents(spark, enumerate([*texts, f"{texts[0]} more"]))
    )
    assert signature_calls.value == 21 + 2


def test_duplicated_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows() * 2 + [(None, generate_text("repeated", 81))] * 2
    similarity = SimilarityConfig(3, 0.9)
    result = find_similarity_components(documents(spark, rows), similarity)
    assert_same_rows(result, brute_force_components(rows, similarity))


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text("original", 300)
    rows = [
        (3, text),
        (1, apply_random_edits(text, 2, 0)),
        (2, text.upper()),
        *make_edge_case_rows(),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).toArrow()
    assert_extra_columns_preserved(result)
    expected = {rows[1], *make_edge_case_rows()} - {(None, generate_text("repeated"))}
    assert_same_rows(result.select(["doc_id", "text"]), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
