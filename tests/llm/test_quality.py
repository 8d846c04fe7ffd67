"""Test the Bradley-Terry quality ranker: fitting, thresholding and accuracy on held-out rows."""

import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    make_prose,
    with_clashing_columns,
    words,
)
from tilekin.llm import jobs, quality
from tilekin.llm.corpus import read_corpus

# Generators of synthetic, deliberately low-quality texts.
LOW_QUALITY_GENERATORS = (
    lambda seed: "!! ".join(words(80, seed)).upper(),
    lambda seed: " | ".join(words(80, seed)),
    lambda seed: " ".join(word for word in words(8, seed) for _ in range(10)),
)
TEXTS = {
    n: make_prose(40 + n, n) if n % 4 else LOW_QUALITY_GENERATORS[n % 3](n)
    for n in range(200)
}


@pytest.fixture(scope="module")
def ranker(spark) -> quality.QualityRanker:
    labels = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    labels_df = with_clashing_columns(
        spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    return quality.fit_from_labels(
        with_clashing_columns(documents(spark, TEXTS)), labels_df
    )


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = rng.normal(size=5)
    differences = np.zeros((40_000, quality.NUM_FEATURES))
    differences[:, :5] = rng.normal(size=(40_000, 5))
    flip_mask = rng.random(40_000) > 1 / (
        1 + np.exp(-differences[:, :5] @ true_weights)
    )
    differences[flip_mask] *= -1
    assert quality._fit_pairwise_logistic(differences)[:5] == pytest.approx(
        true_weights, abs=0.05
    )


def test_text_features_are_independent_of_batching():
    texts = ["a a a a a", "a a a", "", "a", *map(TEXTS.get, range(6))]
    assert np.array_equal(
        quality.extract_text_features(texts),
        np.vstack([quality.extract_text_features([t]) for t in texts]),
    )


def test_filter_removes_only_low_quality_documents_including_unlabelled(spark, ranker):
    filtered_df = quality.filter_by_quality(documents(spark, TEXTS), ranker)
    assert {row.doc_id for row in filtered_df.collect()} == {n for n in TEXTS if n % 4}
    assert quality.filter_by_quality(filtered_df, ranker, reject_share=0).count() == 150


def test_weights_scores_and_predictions_match_reference_fit(spark):
    # With one negative example, the training pairs are known: each positive is paired with it four times.
    labels_df = spark.createDataFrame(
        [(n, int(n > 0)) for n in (0, 1, 2, 3, 5)], "doc_id bigint, quality int"
    )
    docs = documents(spark, TEXTS)
    features = quality.extract_text_features(list(TEXTS.values())).astype(float)
    differences = features[[1, 2, 3, 5] * 4] - features[0]
    weights = np.zeros(quality.NUM_FEATURES)
    for _ in range(20_000):
        weights -= 0.1 * (
            0.01 * weights - differences.T @ (1 / (1 + np.exp(differences @ weights)))
        )
    strengths = features @ weights
    threshold = np.sort(strengths)[39:41].mean()

    model = quality.fit_from_labels(docs, labels_df)
    assert model.bad_share == 0.2 and model.weights == pytest.approx(weights, abs=2e-3)
    rows = quality.score_quality(docs, model).orderBy("doc_id").collect()
    assert [row.score for row in rows] == pytest.approx(
        1 / (1 + 7 / 3 * np.exp(threshold - strengths)), abs=2e-3
    )
    assert [row.predicted for row in rows] == (strengths > threshold).tolist()


def test_rejects_given_fraction_of_lowest_ranked_documents(spark, ranker):
    rows = sorted(
        quality.score_quality(documents(spark, TEXTS), ranker, 0.4).collect(),
        key=lambda r: r.strength,
    )
    assert [row.predicted for row in rows] == [
        int(row.strength >= rows[80].strength) for row in rows
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


def test_keeps_all_documents_tied_at_threshold(spark, ranker):
    assert (
        quality.filter_by_quality(
            documents(spark, dict.fromkeys(range(10), TEXTS[1])), ranker, 0.5
        ).count()
        == 10
    )


def test_fit_from_preferences_ranks_low_quality_documents_last(spark):
    pairs = [(n + 1, n) for n in range(0, 100, 4)] + [(None, 0), (1, 999)]
    preferences_df = spark.createDataFrame(pairs, "better_id bigint, worse_id bigint")
    model = quality.fit_from_preferences(documents(spark, TEXTS), preferences_df)
    strengths = quality.extract_text_features(list(TEXTS.values())) @ model.weights
    assert strengths[::4].max() < np.delete(strengths, slice(None, None, 4)).min()


def test_accuracy_on_held_out_documents(spark, sample_dir):
    rows = (
        jobs.quality_scores(spark, sample_dir)
        .join(read_corpus(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    def fit_weights(flip_held_out: bool) -> np.ndarray:
        labels = [
            (n, int((n % 4 > 0) ^ (flip_held_out and zlib.crc32(b"%d" % n) % 5 == 0)))
            for n in TEXTS
        ]
        return jobs.quality_ranker(
            documents(spark, TEXTS),
            spark.createDataFrame(labels, "doc_id long, quality int"),
        ).weights

    assert np.array_equal(fit_weights(False), fit_weights(True))


def test_edge_case_rows(spark, ranker):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = quality.score_quality(docs, ranker)
    filtered_df = quality.filter_by_quality(docs, ranker)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scored_df.count() == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[4] >= 0.3
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df.select("doc_id")) == collect_sorted(
        scored_df.filter("predicted = 1").select("doc_id")
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs = documents(spark, TEXTS)
    untrained_model = quality.fit_from_labels(
        docs, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert quality.filter_by_quality(docs, untrained_model).count() == len(TEXTS)


def test_empty_table(spark, ranker):
    assert quality.score_quality(documents(spark, []), ranker).isEmpty()
