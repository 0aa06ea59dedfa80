import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_dicts, collect_first_column
from weirhouse.llm.quality import (
    RIDGE,
    FourierFeatureMap,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_regression,
    quality_scores,
)
from weirhouse.llm.text_statistics import text_statistics


def example(doc_id):
    """Return a synthetic (doc_id, text) row; every fourth document is low quality."""
    text = generate_text(doc_id, 40 + doc_id % 90)
    low_quality_text = (
        text.upper().replace(" ", "!! ") if doc_id % 8 else f"{text[:9]} " * 50
    )
    return doc_id, text if doc_id % 4 else low_quality_text


def make_labels_df(spark, rows):
    return documents(spark, rows, "doc_id bigint, quality int")


EXAMPLES = [example(doc_id) for doc_id in range(400)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    features = FourierFeatureMap.draw(np.zeros(4), np.full(4, 2.0), 20_000)(points)[
        :, :-1
    ]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_pools_levels_by_weight():
    levels = fit_isotonic_regression(
        means=[0, 0.9, 0.6, 0.1, 1], counts=[5, 1, 1, 3, 2]
    )
    assert levels == pytest.approx([0, 0.36, 0.36, 0.36, 1])


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_rows() + EXAMPLES[:9]]
    unbatched = np.concatenate([text_statistics(pa.array([text])) for text in texts])
    assert np.isfinite(unbatched).all() and text_statistics(
        pa.array(texts)
    ) == pytest.approx(unbatched)


def test_summed_normal_equations_match_direct_ridge_fit(spark):
    model = fit_quality_model(documents(spark, EXAMPLES), make_labels_df(spark, LABELS))
    design = model.features(
        text_statistics(pa.array([text for _, text in EXAMPLES[:200]]))
    )
    gram = design.T @ design + RIDGE * np.eye(design.shape[1])
    targets = [q for _, q in LABELS]
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, design.T @ targets), abs=1e-8
    )
    assert (np.diff(model.levels) >= -1e-12).all()


def test_drop_low_quality_generalizes_to_unlabelled_rows_and_preserves_columns(
    spark, at_scale
):
    labels = make_labels_df(
        spark, LABELS + LABELS[:9] + [(None, 0), (201, None), (10**6, 0)]
    )
    filtered = drop_low_quality(
        with_conflicting_columns(documents(spark, EXAMPLES)), labels
    ).toArrow()
    assert_extra_columns_preserved(filtered)
    assert sorted(filtered["doc_id"].to_pylist()) == [
        doc_id for doc_id in range(400) if doc_id % 4
    ]


def test_edge_case_rows_get_valid_probabilities(spark):
    docs = documents(spark, EXAMPLES + make_edge_case_rows())
    labels = LABELS + [(9001, 0), (9008, 1), (9008, 0)]
    scored = docs.select(
        "doc_id", fit_quality_model(docs, make_labels_df(spark, labels)).score()
    )
    scores = scored.collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


def test_scores_default_to_one_half_without_training_data(spark):
    docs = documents(spark, EXAMPLES[:3])
    empty_df = documents(spark, [])
    model = fit_quality_model(docs, make_labels_df(spark, []))
    assert collect_first_column(docs.select(model.score())) == [0.5] * 3
    assert drop_low_quality(empty_df, make_labels_df(spark, LABELS)).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, larger_shop):
    labels = {
        row["doc_id"]: row["quality"] for row in read_dicts(larger_shop, "labels")
    }
    scored = quality_scores(spark, larger_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    held_out = [
        (row, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.97
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.02
