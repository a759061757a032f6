"""A quality classifier: ordinal cumulative-link regression on hashed text features.

All grades share one weight vector and are separated by ordered thresholds: P(grade > k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_bytes,
    split_words,
)
from tickloom.llm.blocks import is_sampled, materialize, sanitize_utf8

_SLICE_BYTES = 2**21
# Word prefixes of these lengths are also features, so rare inflections share a weight.
_STEM_LENGTHS = (4, 6)
# Word shape: each run of uppercase letters, other letters or digits collapses to one character.
_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{N}+", "0"))
# A text has few shape features; together they carry the weight of this many words.
_SHAPE_WEIGHT = 8.0
# A feature is selected if its distribution over grades is more than this many standard deviations from chance.
_SIGNIFICANCE_THRESHOLD = 4
# Per-row overhead added to each text's size when sampling. It limits the number of very short texts in the sample.
_ROW_BYTES = 256


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending `grades`, a weight for each hashed feature, and ascending thresholds between adjacent grades."""

    grades: tuple[int, ...]
    weights: np.ndarray
    thresholds: np.ndarray


def fit_ordinal_model(
    documents_df: DataFrame,
    ratings_df: DataFrame,
    feature_bits: int = 20,
    sample_bytes: int = 2**25,
    penalty: float = 1.0,
    iterations: int = 60,
) -> OrdinalModel:
    """Fit the model by penalized maximum likelihood to `ratings_df`, which has `doc_id` and an integer `grade`.

    Trains on about `sample_bytes` of rated text, sampled by a hash of the id. Features are extracted on the executors,
    so no text is collected to the driver. Null grades are skipped, null text is treated as empty, and examples are
    deduplicated. With one distinct grade the model always predicts that grade; with none it predicts nulls.
    """
    texts_df = documents_df.select("doc_id", sanitize_utf8())
    ratings_df = ratings_df.select("doc_id", F.col("grade").cast("int")).dropna()
    sizes_df = texts_df.select(
        "doc_id", (F.octet_length("text") + _ROW_BYTES).alias("bytes")
    )
    (total_bytes,) = sizes_df.join(ratings_df, "doc_id").agg(F.sum("bytes")).first()
    sampled_df = texts_df.filter(
        is_sampled(sample_bytes / (total_bytes or 1), "doc_id")
    )
    training_df = (
        sampled_df.join(ratings_df, "doc_id").select("text", "grade").distinct()
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", _SLICE_BYTES):
            counts, features, values = hashed_features(batch["text"], feature_bits)
            offsets = lengths_to_offsets(counts)
            feature_columns = {
                "features": list_array(features, offsets),
                "values": list_array(values, offsets),
            }
            yield pa.record_batch({"grade": batch["grade"], **feature_columns})

    table = materialize(
        training_df.mapInArrow(
            featurize, "grade int, features array<int>, values array<float>"
        )
    ).toArrow()
    grades, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(2**feature_bits, np.float32)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        counts = pc.list_value_length(table["features"]).to_numpy()
        features, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        del table
        scales = _feature_scales(
            features,
            np.repeat(ranks.astype(np.int16), counts),
            np.bincount(ranks),
            len(weights),
        )
        selected_features = np.flatnonzero(scales)
        selected_entries = np.flatnonzero((scales > 0)[features])
        row_indices, features = (
            lengths_to_parent_indices(counts)[selected_entries],
            features[selected_entries],
        )
        objective = _NegativeLogLikelihood(
            ranks,
            row_indices,
            np.searchsorted(selected_features, features),
            values[selected_entries] * scales[features],
            penalty,
        )
        fitted_weights, thresholds = objective.split(
            _minimize_lbfgs(
                objective,
                np.zeros(len(selected_features) + len(grades) - 1),
                iterations,
            )
        )
        weights[selected_features] = fitted_weights * scales[selected_features]
    return OrdinalModel(tuple(grades.tolist()), weights, thresholds)


def predict_grades(
    documents_df: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept`.

    A document is kept when that probability is at least `min_probability`. The full text is scored; null or empty text
    has no features, so its prediction depends only on the thresholds. Every row is scored, including duplicates and
    rows with a null id. A model trained without grades predicts nulls and keeps every row.
    """
    broadcast_weights = documents_df.sparkSession.sparkContext.broadcast(model.weights)
    grades = np.array(model.grades, float)
    thresholds = model.thresholds

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", _SLICE_BYTES):
            counts, features, values = hashed_features(
                batch["text"], len(broadcast_weights.value).bit_length() - 1
            )
            scores = np.bincount(
                lengths_to_parent_indices(counts),
                broadcast_weights.value[features] * values,
                len(batch),
            )
            tail_probs = _sigmoid(scores[:, None] - np.r_[-np.inf, thresholds, np.inf])
            expected_grade = -np.diff(tail_probs) @ grades
            min_grade_prob = tail_probs[:, np.searchsorted(grades, min_grade)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": expected_grade,
                    "tail_probability": min_grade_prob,
                }
            )

    texts_df = documents_df.select(F.col("doc_id").cast("long"), sanitize_utf8())
    if model.grades:
        scored_df = texts_df.mapInArrow(
            score_batches, "doc_id long, expected_grade double, tail_probability double"
        )
    else:
        null_double = F.lit(None).cast("double")
        scored_df = texts_df.select(
            "doc_id",
            null_double.alias("expected_grade"),
            null_double.alias("tail_probability"),
        )
    return scored_df.withColumn(
        "kept", F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    )


def hashed_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature count of each text, and the flattened feature indices and values.

    Lowercased words and stems are binary features, so a few informative words are not diluted in a long text. Word
    shapes are weighted by their relative frequency in the text.
    """
    words, lengths = split_words(texts)
    row_offsets = lengths_to_parent_indices(lengths).astype(np.int64) << bits
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS),
    ]
    word_keys = np.sort(
        np.concatenate(
            [
                row_offsets + _hash_to_indices(form, seed, bits)[word_ids]
                for seed, form in enumerate(forms)
            ]
        )
    )
    word_keys = word_keys[np.diff(word_keys, prepend=-1) > 0]
    for pattern, replacement in _SHAPE_RULES:
        vocabulary = pc.replace_substring_regex(vocabulary, pattern, replacement)
    # A word that ends a trigram already seen in the same text gets a different shape feature.
    trigram_hashes = mix64(row_offsets.astype(np.uint64))
    positions = concat_ranges(np.zeros(len(lengths), np.int64), lengths)
    for lag in range(3):
        trigram_hashes = mix64(
            trigram_hashes
            + np.where(positions >= lag, np.roll(word_ids, lag) + 1, 0).astype(
                np.uint64
            )
        )
    is_repeat = np.ones(len(trigram_hashes), bool)
    is_repeat[np.unique(trigram_hashes, return_index=True)[1]] = False
    shape_keys, shape_counts = np.unique(
        row_offsets
        + (_hash_to_indices(vocabulary, len(forms), bits)[word_ids] ^ is_repeat),
        return_counts=True,
    )
    keys = np.concatenate([word_keys, shape_keys])
    values = np.concatenate(
        [
            np.ones(len(word_keys)),
            _SHAPE_WEIGHT * shape_counts / lengths[shape_keys >> bits],
        ]
    )
    order = np.argsort(keys, kind="stable")
    features = (keys[order] & (2**bits - 1)).astype(np.int32)
    return (
        np.bincount(keys >> bits, minlength=len(texts)),
        features,
        values[order].astype(np.float32),
    )


@dataclass(frozen=True)
class _NegativeLogLikelihood:
    """The penalized negative log-likelihood of sparse rows, as a function of weights and unconstrained thresholds."""

    ranks: np.ndarray
    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray
    penalty: float

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split `parameters` into weights and thresholds. Gaps are exponentiated to keep the thresholds ordered."""
        weights, raw_thresholds = np.split(
            parameters, [len(parameters) - self.ranks.max()]
        )
        return weights, np.cumsum(np.r_[raw_thresholds[0], np.exp(raw_thresholds[1:])])

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = self.split(parameters)
        scores = np.bincount(
            self.owners, weights[self.features] * self.values, len(self.ranks)
        )
        cutpoints = np.r_[-np.inf, thresholds, np.inf]
        prob_at_least = _sigmoid(scores - cutpoints[self.ranks])
        prob_above = _sigmoid(scores - cutpoints[self.ranks + 1])
        probability = np.maximum(prob_at_least - prob_above, 1e-12)
        grad_lower = prob_at_least * (1 - prob_at_least) / probability
        grad_upper = -prob_above * (1 - prob_above) / probability
        grad_scores = prob_at_least + prob_above - 1
        grad_unpenalized = np.bincount(
            self.features, grad_scores[self.owners] * self.values, len(weights)
        )
        grad_weights = grad_unpenalized + self.penalty * weights
        grad_thresholds = (
            np.bincount(self.ranks, grad_lower)[1:]
            + np.bincount(self.ranks, grad_upper)[:-1]
        )
        grad_raw_thresholds = (
            np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, np.diff(thresholds)]
        )
        return self.penalty * weights @ weights / 2 - np.log(
            probability
        ).sum(), np.concatenate([grad_weights, grad_raw_thresholds])


def _feature_scales(
    features: np.ndarray, ranks: np.ndarray, rank_counts: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's largest statistically significant absolute log-count ratio across grade thresholds.

    Scaling by this ratio, following Wang and Manning (2012), regularizes the many weakly predictive words most
    strongly. Uninformative features get a scale of 0 and are dropped.
    """
    scales = np.zeros(num_features)
    total_counts = np.bincount(features, minlength=num_features)
    for split_rank in range(1, len(rank_counts)):
        counts_below = np.bincount(features[ranks < split_rank], minlength=num_features)
        prior = rank_counts[:split_rank].sum() / rank_counts.sum()
        smoothed_below = counts_below + 2 * prior
        smoothed_above = total_counts - counts_below + 2 * (1 - prior)
        z_scores = np.abs(counts_below - prior * total_counts) / np.sqrt(
            prior * (1 - prior) * total_counts + 1
        )
        scales = np.maximum(
            scales,
            np.abs(np.log(smoothed_below / prior * (1 - prior) / smoothed_above))
            * (z_scores > _SIGNIFICANCE_THRESHOLD),
        )
    return scales


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize `objective` using limited-memory BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history = deque(maxlen=8)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        delta_x, delta_grad = history[-1] if history else (None, None)
        direction = direction * (
            delta_x @ delta_grad / (delta_grad @ delta_grad)
            if history
            else 1 / max(np.linalg.norm(gradient), 1)
        )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )
        for step in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step * direction)
            if new_value < value + 1e-4 * step * (gradient @ direction):
                break
        else:
            break
        if direction @ (new_gradient - gradient) > 1e-12:
            history.append((step * direction, new_gradient - gradient))
        x = x + step * direction
        value = new_value
        gradient = new_gradient
    return x


def _hash_to_indices(strings: pa.Array, seed: int, bits: int) -> np.ndarray:
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (xxhash.xxh32_intdigest(value, seed) for value in distinct),
        np.int64,
        len(distinct),
    )
    return (hashes & (2**bits - 1))[encoded.indices.to_numpy()]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
