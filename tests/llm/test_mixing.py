import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, plan_of, read_dicts, collect_sorted_rows
from weirhouse.llm import mixing
from weirhouse.llm.mixing import (
    sample_balanced,
    balanced_mixture,
    calibrate,
    rake,
    compute_tempered_targets,
)

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4, "absent": 0.5},
    "topic": {"0": 1, "1": 1},
}


def make_skewed_df(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 6 + ["books", "books", "forum", None])
        lang = rng.choice(
            ["en", "de"] + ["en"] * (source == "web") + ["fr"] * (doc_id % 9 == 0)
        )
        rows.append(
            (doc_id, source, lang, int(rng.random() < 0.3), rng.randint(1, 200))
        )
    return documents(spark, rows, SCHEMA)


def compute_token_shares(df, attribute, tokens):
    totals = dict(df.groupBy(attribute).agg(F.sum(tokens)).collect())
    return {
        value: total / sum(totals.values()) for value, total in totals.items() if total
    }


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    categories = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    a, b, c, d = tokens * rake(tokens, categories, np.array([[50.0, 50], [30, 70]]))
    assert (a + b, a + c, a + b + c + d, a * d / (b * c)) == pytest.approx(
        (50, 30, 100, 6)
    )


def test_raking_compensates_for_saturated_cell():
    tokens = np.array([100.0, 100, 100, 10])
    categories = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    probabilities = rake(tokens, categories, np.full((2, 2), 100.0))
    assert probabilities == pytest.approx([0.1, 0.9, 0.9, 1], abs=1e-6)


def test_sample_meets_all_targets_without_shuffle(spark):
    docs = make_skewed_df(spark)
    result = calibrate(docs, TARGETS, token_share=0.3).draw(docs, F.col("doc_id"))
    expected_tokens = F.col("n_tokens") * F.col("probability")
    sampled_tokens = F.col("n_tokens") * F.col("sampled").cast("int")
    for tokens, tolerance in ((expected_tokens, 1e-6), (sampled_tokens, 0.02)):
        assert compute_token_shares(result, "lang", tokens) == pytest.approx(
            {"en": 0.6, "de": 0.4}, abs=tolerance
        )
        assert compute_token_shares(result, "topic", tokens) == pytest.approx(
            {0: 0.5, 1: 0.5}, abs=tolerance
        )
        assert compute_token_shares(result, "source", tokens)["books"] == pytest.approx(
            0.25, abs=tolerance
        )
    assert result.agg(F.sum(expected_tokens) / F.sum("n_tokens")).first()[
        0
    ] == pytest.approx(0.3)
    assert "hashpartitioning" not in plan_of(result)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_skewed_df(spark)
    mixture = calibrate(docs, TARGETS, 0.3)
    id_col = F.col("doc_id")
    baseline = collect_sorted_rows(mixture.draw(docs, id_col))
    assert baseline == collect_sorted_rows(mixture.draw(docs.repartition(7), id_col))
    assert baseline != collect_sorted_rows(mixture.draw(docs, id_col, seed=1))


def test_marginals_report_infeasible_target(spark):
    rows = [
        (1, "web", "en", 0, 990),
        (2, "books", "en", 0, 10),
        (3, None, None, None, None),
    ]
    mixture = calibrate(
        documents(spark, rows, SCHEMA), {"source": {"web": 1, "books": 1}}, 0.5
    )
    expected = [
        (None, 0.0, 0.0, 0.0),
        ("web", 990.0, 250.0, 250.0),
        ("books", 10.0, 250.0, 10.0),
    ]
    assert_same_rows(mixture.marginals.drop("attribute"), expected)


def test_rare_and_null_categories_get_separate_weights(spark):
    rows = [
        (1, source, "en", 0, n)
        for source, n in [("a", 100), ("b", 9), ("c", 9), (None, 7)]
    ]
    targets = compute_tempered_targets(documents(spark, rows, SCHEMA), ["source"], 0.5)
    assert_same_rows(
        targets["source"], [("a", 10.0), ("b", 3.0), ("c", 3.0), (None, 7**0.5)]
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_skewed_high_cardinality_sources_get_square_root_shares(
    spark, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("at_scale")
        monkeypatch.setattr(mixing, "CELLS_FOR_ONE_TASK", 0)
    sources = ["hot"] * 400 + [None, *(f"site {i}" for i in range(400))]
    rows = [
        (
            2 * source_idx + lang_idx,
            source,
            lang,
            0,
            100 + source_idx % 97 + 150 * lang_idx,
        )
        for source_idx, source in enumerate(sources)
        for lang_idx, lang in enumerate([None, "en"])
    ]
    docs = documents(spark, rows, SCHEMA)
    mixture = calibrate(
        docs, compute_tempered_targets(docs, ["source", "lang"], 0.5), token_share=0.3
    )
    result = mixture.draw(docs, F.col("doc_id"))
    assert_same_rows(result.select(docs.columns), rows)
    for attribute in ("source", "lang"):
        roots = {
            value: share**0.5
            for value, share in compute_token_shares(
                docs, attribute, "n_tokens"
            ).items()
        }
        expected = {value: root / sum(roots.values()) for value, root in roots.items()}
        actual = compute_token_shares(
            result, attribute, F.col("n_tokens") * F.col("probability")
        )
        assert actual == pytest.approx(expected, rel=1e-6)


def test_balancing_keeps_all_rows_of_sources_below_target(spark):
    sources = [f"site {i}" for i in range(300)] + ["hot"] * 900
    rows = [
        (doc_id, "three short words", "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    assert_same_rows(sample_balanced(docs).filter(F.col("source") != "hot"), rows[:300])


def test_distributed_raking_matches_single_task_with_saturated_cells(
    spark, monkeypatch
):
    sizes = {"web": 900, "books": 5, "forum": 150, None: 150}
    langs = {"en": 3, "de": 2, "fr": 1}
    rows = [
        (1, source, lang, 0, sizes[source] * langs[lang])
        for source in sizes
        for lang in langs
    ]
    single_task = calibrate(documents(spark, rows, SCHEMA), TARGETS, 0.3)
    monkeypatch.setattr(mixing, "CELLS_FOR_ONE_TASK", 0)
    distributed = calibrate(documents(spark, rows, SCHEMA), TARGETS, 0.3)
    assert {0.0, 1.0} < {
        probability for _, probability in collect_sorted_rows(distributed.probabilities)
    }
    assert_same_rows(distributed.probabilities, single_task.probabilities)
    assert_same_rows(distributed.marginals, single_task.marginals)


def test_full_token_share_keeps_edge_case_rows_and_drops_zero_token_sources(spark):
    rows = [(*row, None, "web") for row in make_edge_case_rows()] + [
        (1, "", "en", "only empty texts")
    ]
    docs = documents(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    sampled = sample_balanced(
        with_conflicting_columns(docs), exponent=1, token_share=1
    ).toArrow()
    assert_extra_columns_preserved(sampled)
    assert_same_rows(
        sampled.select(docs.columns), [row for row in rows if row[3] == "web"]
    )
    assert sample_balanced(docs.limit(0)).count() == 0


def test_sample_corpus_gets_square_root_shares(spark, sample_shop):
    result = balanced_mixture(spark, sample_shop)
    docs = read_dicts(sample_shop, "documents")
    word_counts = [(doc["doc_id"], len(doc["text"].split())) for doc in docs]
    assert_same_rows(result.select("doc_id", "n_tokens"), word_counts)
    for attribute in ("source", "lang", "topic"):
        roots = {
            value: share**0.5
            for value, share in compute_token_shares(
                result, attribute, "n_tokens"
            ).items()
        }
        expected = {value: root / sum(roots.values()) for value, root in roots.items()}
        actual = compute_token_shares(
            result, attribute, F.col("n_tokens") * F.col("probability")
        )
        assert actual == pytest.approx(expected, abs=1e-4)
