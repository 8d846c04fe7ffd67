"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its text features, and the log-odds that one document is
preferred to another are the difference of their strengths. The weights minimise the logistic loss on
the feature differences of preference pairs. Strengths are only relative, so the cutoff is a quantile
of the strengths across the corpus, which defaults to the fraction of negative labels.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, xxhash64

from tilekin.functions.arrow import matrix_to_lists
from tilekin.llm.corpus import row_key, derive_from_text, anti_join
from tilekin.llm.words import Characters, split_words, hash_windows
from tilekin.session import materialize_as_table

PASS_THRESHOLD = 0.3
MAX_EXAMPLES = 10_000

_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~ \n"
_CHARACTER_PREDICATES = (
    str.islower,
    str.isupper,
    str.isalpha,
    str.isdigit,
    str.isspace,
    str.isprintable,
)
_NUM_CHARACTER_CLASSES = len(_MARKS) + len(_CHARACTER_PREDICATES) + 1
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 128
NUM_FEATURES = _NUM_CHARACTER_CLASSES + _MAX_WORD_LENGTH + _WORD_BUCKETS + 2

_PAIRS_PER_EXAMPLE = 4
_RIDGE_PENALTY = 0.01
# Strengths are quantised and clipped to a fixed range, so their histogram has a bounded size for any corpus.
_STEPS_PER_UNIT = 256
_MAX_STRENGTH = 200


class QualityRanker(NamedTuple):
    """Fitted feature weights and, when trained on labels, the fraction of documents labelled as bad."""

    weights: np.ndarray
    bad_share: float = 0.0

    def strength(self) -> Column:
        """Return a column with the Bradley-Terry strength of each row's `text`."""

        def compute_strengths(texts: list[str]) -> pa.Array:
            strengths = np.clip(
                extract_text_features(texts) @ self.weights,
                -_MAX_STRENGTH,
                _MAX_STRENGTH,
            )
            return pa.array(np.round(strengths * _STEPS_PER_UNIT) / _STEPS_PER_UNIT)

        return derive_from_text(compute_strengths, "double")


def fit_from_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> QualityRanker:
    """Fit a ranker on up to `max_pairs` (`better_id`, `worse_id`) pairs, sampled by hash.

    Pairs with a null or unknown id are ignored. If no pairs remain, all documents get the same strength.
    """
    pairs = preferences.select("better_id", "worse_id")
    for id_column in pairs.columns:
        pairs = pairs.join(
            docs.select(col("doc_id").alias("known")),
            col(id_column) == col("known"),
            "semi",
        )
    sampled_pairs = (
        pairs.orderBy(xxhash64("better_id", "worse_id")).limit(max_pairs).toArrow()
    )
    better_ids, worse_ids = (
        sampled_pairs[id_column].to_numpy() for id_column in pairs.columns
    )
    ids = np.union1d(better_ids, worse_ids)
    features = _collect_features(docs, ids)
    return QualityRanker(
        _fit_pairwise_logistic(
            features[np.searchsorted(ids, better_ids)]
            - features[np.searchsorted(ids, worse_ids)]
        )
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityRanker:
    """Fit a ranker on binary labels, treating documents with `quality` 1 as preferred to those with 0.

    The weights are fitted on up to `max_examples` documents per label, sampled by hash, while `bad_share`
    is computed from all labels. Null labels, conflicting labels and unknown ids are ignored. Unless both
    classes are present, all documents get the same strength.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    valid_labels = materialize_as_table(
        consistent_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    label_counts = dict(valid_labels.groupBy("quality").count().collect())
    if len(label_counts) < 2:
        return QualityRanker(np.zeros(NUM_FEATURES))
    shuffled_by_label = (
        valid_labels.filter(col("quality") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    negative_ids, positive_ids = (
        df.limit(max_examples).toArrow()["doc_id"].to_numpy()
        for df in shuffled_by_label
    )
    ids = np.union1d(positive_ids, negative_ids)
    features = _collect_features(docs, ids)
    positives = features[np.searchsorted(ids, positive_ids)]
    negatives = features[np.searchsorted(ids, negative_ids)]

    num_pairs = _PAIRS_PER_EXAMPLE * max(len(positives), len(negatives))
    permute = np.random.default_rng(0).permutation
    weights = _fit_pairwise_logistic(
        positives[permute(num_pairs) % len(positives)]
        - negatives[permute(num_pairs) % len(negatives)]
    )
    return QualityRanker(weights, label_counts[0] / (label_counts[0] + label_counts[1]))


def score_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_share: float | None = None,
    pass_threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id`, `strength`, `score` (0 to 1) and `predicted` label (1 if it passes).

    The cutoff is the exact `reject_share` quantile of all strengths, taken midway between the adjacent values;
    rows tied at the quantile all pass. `reject_share` defaults to the ranker's `bad_share`, which assumes the
    labels are a representative sample of these documents. The score is the probability of being preferred to
    an anchor document, calibrated so that the cutoff scores `pass_threshold`.

    Texts are not truncated, and null is treated as empty. Rows with a null or duplicate id are scored like
    any other, extra columns are ignored, and empty input gives an empty result.
    """
    ranked, cutoff = _compute_strengths_and_cutoff(
        docs, col("doc_id"), ranker, reject_share
    )
    anchor_strength = cutoff - math.log(pass_threshold / (1 - pass_threshold))
    scored = ranked.withColumn(
        "score", 1 / (1 + exp(anchor_strength - col("strength")))
    )
    return scored.withColumn("predicted", (col("score") >= pass_threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows that pass `score_quality`, with all their columns. Each text is scored once."""
    ranked, cutoff = _compute_strengths_and_cutoff(
        docs, row_key().alias("key"), ranker, reject_share
    )
    return anti_join(
        docs, row_key(), ranked.filter(col("strength") < cutoff).select("key")
    )


def extract_text_features(texts: list[str]) -> np.ndarray:
    """Return one feature row per text: character class, word length and hashed word frequencies, and repetition rates.

    All features are normalised by text length, so length itself is not a signal. Smoothing shrinks the values
    for very short texts.
    """

    def compute_frequencies(
        doc_indices: np.ndarray,
        bins: np.ndarray | int,
        num_bins: int,
        totals: np.ndarray,
    ) -> np.ndarray:
        counts = np.bincount(
            doc_indices * num_bins + bins, minlength=len(texts) * num_bins
        )
        return counts.reshape(-1, num_bins) / totals[:, None]

    characters = Characters.of(texts)
    words = split_words(characters, ~characters.each(str.isspace), str.lower)
    doc_indices = words.owners()
    text_lengths = np.diff(characters.bounds)
    word_totals = np.diff(words.bounds) + 8
    salted_hashes = words.hashes + doc_indices.astype(np.uint64)
    trigrams = hash_windows(salted_hashes, 3)
    order = np.argsort(trigrams)
    repeated_trigram_indices = order[1:][trigrams[order[1:]] == trigrams[order[:-1]]]

    character_doc_indices = np.repeat(np.arange(len(texts)), text_lengths)
    character_classes = characters.each(_classify_character, np.uint8)
    feature_groups = [
        np.sqrt(
            compute_frequencies(
                character_doc_indices,
                character_classes,
                _NUM_CHARACTER_CLASSES,
                text_lengths + 40,
            )
        ),
        compute_frequencies(
            doc_indices,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
            word_totals,
        ),
        compute_frequencies(
            doc_indices,
            (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.intp),
            _WORD_BUCKETS,
            word_totals,
        ),
        compute_frequencies(
            doc_indices[1:][salted_hashes[1:] == salted_hashes[:-1]], 0, 1, word_totals
        ),
        compute_frequencies(doc_indices[repeated_trigram_indices], 0, 1, word_totals),
    ]
    return np.hstack(feature_groups).astype(np.float32)


def _compute_strengths_and_cutoff(
    docs: DataFrame, key: Column, ranker: QualityRanker, quantile: float | None
) -> tuple[DataFrame, float]:
    """Return a materialised table of each row's `key` and `strength`, and the cutoff strength at `quantile`."""
    quantile = ranker.bad_share if quantile is None else quantile
    if not 0 <= quantile < 1:
        raise ValueError("the share to reject must be at least 0 and below 1")
    ranked = materialize_as_table(docs.select(key, ranker.strength().alias("strength")))
    histogram = ranked.groupBy("strength").count()
    strengths, counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("strength").columns
    )
    if not len(strengths):
        return ranked, 0.0
    cutoff_index = np.searchsorted(
        np.cumsum(counts) / counts.sum(), quantile, side="right"
    )
    padded = np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
    return ranked, float(padded[cutoff_index : cutoff_index + 2].mean())


def _classify_character(character: str) -> int:
    if character in _MARKS:
        return _MARKS.index(character)
    return len(_MARKS) + [
        *(predicate(character) for predicate in _CHARACTER_PREDICATES),
        True,
    ].index(True)


def _collect_features(docs: DataFrame, ids: np.ndarray) -> np.ndarray:
    """Collect the features of the sampled documents to the driver, in the order of the sorted `ids`."""
    sample_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())})
    )
    sample = docs.select("doc_id", "text").join(broadcast(sample_ids), "doc_id", "semi")
    sample_features = sample.select(
        "doc_id",
        derive_from_text(
            lambda texts: matrix_to_lists(extract_text_features(texts)), "array<float>"
        ).alias("features"),
    )
    table = (
        sample_features.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )


def _fit_pairwise_logistic(differences: np.ndarray) -> np.ndarray:
    """Minimise the sum of log(1 + exp(-difference . weights)) plus a ridge penalty, using damped Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        logistic_loss = sum(
            np.logaddexp(0, -batch @ weights).sum() for batch in batches
        )
        return logistic_loss + _RIDGE_PENALTY / 2 * weights @ weights

    batches, weights = np.array_split(
        differences, len(differences) // 4096 + 1
    ), np.zeros(NUM_FEATURES)
    while True:
        gradient = _RIDGE_PENALTY * weights
        hessian = _RIDGE_PENALTY * np.eye(NUM_FEATURES)
        for batch in batches:
            error_probs = np.exp(-np.logaddexp(0, batch @ weights))
            gradient -= error_probs @ batch
            hessian += (batch.T * (error_probs * (1 - error_probs))) @ batch
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-8 * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
