"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled clean texts.

Unlabelled text is a mixture in which a fraction `prior` is toxic. The loss on clean text is therefore the loss on
unlabelled text minus `prior` times the loss on toxic text. A flexible model can drive that estimate below zero by
overfitting, so it is constrained to be non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import Postings, count_distinct_pairs
from starmart.llm.frames import (
    as_bytes,
    deterministic_rand,
    map_batches,
    make_text_udf,
    settle,
    slice_batches,
    with_struct_fields,
)
from starmart.llm.words import Words

MAX_CONFIRMED = 4000

# Whole words (length 0), plus character n-grams that generalize to other forms of a word.
_FEATURE_LENGTHS = (0, 5, 7)
# Feature counts are normalized to a typical text length. The added words smooth the rates of short texts.
_TYPICAL_WORDS, _ADDED_WORDS = 400, 100
# Log-likelihood ratio above which a feature is significantly overrepresented in the confirmed texts.
_MIN_DEVIANCE = 3
# The L2 penalty is divided by the number of confirmed texts, so regularization weakens with more data.
_L2_PENALTY = 0.1
# Width of the softplus that clamps the negative-class risk at zero, as a fraction of the prior.
_SMOOTHING_WIDTH = 0.004
# Training stops after this many passes over the examples, or once the relative improvement falls below this tolerance.
_PASSES, _LEAST_GAIN = 60, 1e-4
_LBFGS_HISTORY_SIZE = 20
# Maximum number of features to broadcast.
_BROADCAST_FEATURES = 4_000_000
_SPARSE_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])


class CooMatrix(NamedTuple):
    """A sparse matrix with `height` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over word and n-gram frequencies. `features` holds the hashes of those words and n-grams."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: list[bytes]) -> list[tuple[float, int]]:
        scores = _sigmoid(
            _build_feature_matrix(pd.Index(self.features), texts).times(self.weights)
            + self.bias
        )
        return [(score, int(score >= 0.5)) for score in scores.tolist()]


@dataclass(frozen=True)
class Mixture:
    """The counts of `confirmed` and `unlabelled` examples, and the fraction of the latter that is toxic."""

    confirmed: int
    unlabelled: int
    prior: float

    def risks(
        self, examples: CooMatrix, is_positive: np.ndarray, parameters: np.ndarray
    ) -> np.ndarray:
        """Return a batch's contribution to the logistic risks of the positive (toxic) and negative (clean) classes.

        Each of the two rows holds the gradient with respect to the weights and the bias, followed by the risk itself.
        """
        positive_weights = self.prior * is_positive / self.confirmed
        negative_weights = ~is_positive / self.unlabelled - positive_weights
        margins = examples.times(parameters) + parameters[-1]
        terms = []
        for sample_weights, sign in ((positive_weights, -1), (negative_weights, 1)):
            margin_grads = sign * sample_weights * _sigmoid(sign * margins)
            weight_grads = np.bincount(
                examples.columns,
                examples.values * margin_grads[examples.rows],
                len(parameters) - 1,
            )
            terms.append(
                np.append(
                    weight_grads,
                    [
                        margin_grads.sum(),
                        np.sum(sample_weights * np.logaddexp(0, sign * margins)),
                    ],
                )
            )
        return np.array(terms)


def train_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_confirmed: int = MAX_CONFIRMED,
    text_col: str = "text",
) -> ToxicityModel:
    """Train on all distinct unlabelled texts and a deterministic sample of up to about `max_confirmed` confirmed ones.

    `prior` is the fraction of unlabelled texts that are toxic. The model uses every word and n-gram that is
    overrepresented in the confirmed texts. Feature vectors are materialized once, and each iteration aggregates the
    risk and its gradient over that table. Null texts are treated as empty. If either input is empty, no feature is
    selected, or the prior is 0 or 1, every text scores the prior. Raises ValueError if the model is too large to
    broadcast.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, from 0 to 1")
    toxic, corpus = (
        df.select(as_bytes(text_col).alias("data")) for df in (confirmed, unlabelled)
    )
    toxic = settle(toxic.distinct(), "confirmed")
    toxic = toxic.where(deterministic_rand("data") * toxic.count() < max_confirmed)
    is_degenerate = prior in (0, 1) or toxic.isEmpty() or corpus.isEmpty()
    features = (
        np.empty(0, np.int64)
        if is_degenerate
        else _select_features(toxic, corpus.distinct(), prior)
    )
    if not len(features):
        return ToxicityModel(features, np.empty(0), _logit(prior))

    encode_udf = make_text_udf(
        toxic.sparkSession, partial(_encode_features, features), "entries binary"
    )
    texts = toxic.withColumn("toxic", F.lit(True)).union(
        corpus.withColumn("toxic", F.lit(False))
    )
    encoded = texts.select(
        "toxic",
        F.xxhash64("data").alias("hash"),
        encode_udf("data")["entries"].alias("entries"),
    )
    examples = settle(encoded.distinct().drop("hash"), "examples")
    mixture = Mixture(
        *examples.selectExpr("count_if(toxic)", "count_if(NOT toxic)").first(), prior
    )
    weights_and_bias = fit_non_negative_risk(
        partial(_aggregate_risks, examples, mixture), len(features), mixture
    )
    return ToxicityModel(features, *weights_and_bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add `score_col`, a score from 0 to 1 based only on the full text, and `predicted`, 1 if the score is >= 0.5.

    Null and empty texts score the same as a text with no model features, and texts may have any length. Rows are
    scored independently, so duplicates get equal results and empty input gives empty output. Existing columns with
    either name are overwritten.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, model.predict, f"`{score_col}` double, predicted int"
    )
    return with_struct_fields(docs, predict_udf(as_bytes(text_col)))


def fit_non_negative_risk(
    compute_risks: Callable[[np.ndarray], np.ndarray], width: int, mixture: Mixture
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the non-negative risk, given `Mixture.risks` over all examples.

    The risk is convex under the logistic loss, so L-BFGS needs few evaluations.
    """
    smoothing = _SMOOTHING_WIDTH * mixture.prior
    weight_decay = np.append(np.full(width, _L2_PENALTY / mixture.confirmed), 0)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        positive_risk, negative_risk = compute_risks(parameters)
        loss = (
            positive_risk[-1]
            + smoothing * np.logaddexp(0, negative_risk[-1] / smoothing)
            + weight_decay @ parameters**2 / 2
        )
        return (
            loss,
            (positive_risk + _sigmoid(negative_risk[-1] / smoothing) * negative_risk)[
                :-1
            ]
            + weight_decay * parameters,
        )

    parameters, history = np.append(np.zeros(width), _logit(mixture.prior)), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    loss, gradient = objective(parameters)
    step = -gradient
    for _ in range(_PASSES - 1):
        new_loss, new_gradient = objective(parameters + step)
        if new_loss > loss + 1e-4 * (gradient @ step):
            step = step / 4
            continue
        improvement = loss - new_loss
        grad_delta = new_gradient - gradient
        parameters, loss, gradient = parameters + step, new_loss, new_gradient
        if improvement < _LEAST_GAIN * loss or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
        step = _lbfgs_direction(gradient, history)
    return parameters[:-1], float(parameters[-1])


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by the L-BFGS two-loop recursion over past (step, gradient change) pairs."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _aggregate_risks(
    examples: DataFrame, mixture: Mixture, parameters: np.ndarray
) -> np.ndarray:
    partial_sums = map_batches(
        examples,
        partial(_sum_partition_risks, mixture, parameters),
        "place int, toxic double, clean double",
    )
    sums = (
        partial_sums.groupBy("place").sum("toxic", "clean").toArrow().sort_by("place")
    )
    return np.array([column.to_numpy() for column in sums.columns[1:]])


def _sum_partition_risks(
    mixture: Mixture, parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    sums = np.zeros((2, len(parameters) + 1))
    for batch in batches:
        entries = np.frombuffer(
            b"".join(batch["entries"].to_numpy(zero_copy_only=False)),
            _SPARSE_ENTRY_DTYPE,
        )
        rows = np.repeat(
            np.arange(len(batch)),
            pc.binary_length(batch["entries"]).to_numpy()
            // _SPARSE_ENTRY_DTYPE.itemsize,
        )
        examples = CooMatrix(
            rows, entries["column"].astype(np.intp), entries["value"], len(batch)
        )
        sums += mixture.risks(
            examples, batch["toxic"].to_numpy(zero_copy_only=False), parameters
        )
    yield [np.arange(sums.shape[1]), *sums]


def _select_features(
    confirmed: DataFrame, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    """Return the features with a significantly higher document frequency in confirmed than in unlabelled texts."""
    confirmed_counts = map_batches(
        confirmed, _count_document_frequencies, "feature long, found long"
    ).dropna()
    # Even a toxic-only feature occurs in unlabelled texts at `prior` times its confirmed rate. Less is sampling noise.
    min_expected = F.col("found") * prior
    candidates = (
        confirmed_counts.groupBy("feature")
        .agg(F.sum("found").alias("found"))
        .where(_poisson_deviance(min_expected) > _MIN_DEVIANCE)
    )
    candidates = settle(candidates, "candidates")
    count_fn = _count_document_frequencies
    if candidates.count() <= _BROADCAST_FEATURES:
        hashes = pd.Index(candidates.select("feature").toArrow()["feature"].to_numpy())
        count_fn = partial(
            _count_candidate_frequencies,
            confirmed.sparkSession.sparkContext.broadcast(hashes),
        )
    unlabelled_counts = map_batches(
        unlabelled, count_fn, "feature long, elsewhere long"
    )
    totals = settle(
        unlabelled_counts.groupBy("feature").agg(F.sum("elsewhere").alias("elsewhere")),
        "holders",
    )
    scale = confirmed.count() / totals.where("feature IS NULL").first().elsewhere
    expected = F.greatest(F.col("elsewhere") * scale, min_expected)
    doubles_odds = F.col("found") * (1 + prior) > 2 * expected
    selected = candidates.join(totals, "feature", "left").where(
        doubles_odds & (_poisson_deviance(expected) > _MIN_DEVIANCE)
    )
    selected = settle(selected.select("feature"), "features")
    if selected.count() > _BROADCAST_FEATURES:
        raise ValueError(
            "The confirmed texts have too many telling features for one model; lower max_confirmed"
        )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _poisson_deviance(expected: Column) -> Column:
    observed = F.col("found")
    return observed * F.ln(observed / expected) - observed + expected


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count the texts containing each feature. The total number of texts is emitted under the null feature."""
    for batch in slice_batches(batches, "data"):
        texts = batch["data"].to_pylist()
        yield [[None], [len(texts)]]
        chunk_features = [
            pd.unique(_extract_features(words)[2])
            for words in Words.in_parts(texts, digits=True)
        ]
        features = pd.unique(np.concatenate(chunk_features))
        yield [
            features,
            np.bincount(
                _build_feature_matrix(pd.Index(features), texts).columns,
                minlength=len(features),
            ),
        ]


def _count_candidate_frequencies(
    candidates: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Like `_count_document_frequencies`, but restricted to `candidates`."""
    features = candidates.value
    doc_freqs = np.zeros(len(features), np.int64)
    num_texts = 0
    for batch in slice_batches(batches, "data"):
        np.add.at(
            doc_freqs,
            _build_feature_matrix(features, batch["data"].to_pylist()).columns,
            1,
        )
        num_texts += len(batch)
    yield [features.to_numpy()[doc_freqs > 0], doc_freqs[doc_freqs > 0]]
    yield [[None], [num_texts]]


def _extract_features(words: Words) -> tuple[np.ndarray, ...]:
    """Return each word's vocabulary ID, then the word ID and hash of each feature of the distinct words."""
    word_ids, positions = words.distinct()
    return word_ids, *map(
        np.concatenate,
        zip(*(words.ngrams(positions, length) for length in _FEATURE_LENGTHS)),
    )


def _build_feature_matrix(features: pd.Index, texts: list[bytes]) -> CooMatrix:
    """Build a sparse matrix of log-scaled, length-normalized counts, with a row per text and a column per feature."""
    chunk_counts, text_lengths = [], 0
    for words in Words.in_parts(texts, digits=True):
        word_ids, feature_word_ids, hashes = _extract_features(words)
        columns = features.get_indexer(hashes)
        matched = np.flatnonzero(columns >= 0)
        postings = Postings(
            feature_word_ids[matched], columns[matched], np.ones(len(matched), np.int8)
        )
        rows = postings.rows(word_ids)
        entries, columns, _ = postings.entries(rows[rows >= 0])
        chunk_counts.append(
            count_distinct_pairs(words.text[rows >= 0][entries], columns)
        )
        text_lengths += words.counts
    rows, columns, counts = map(np.concatenate, zip(*chunk_counts))
    cells, first_indices, inverse = np.unique(
        rows << 32 | columns, return_index=True, return_inverse=True
    )
    scaled = (
        np.bincount(inverse, counts, len(cells))
        * _TYPICAL_WORDS
        / (text_lengths[rows[first_indices]] + _ADDED_WORDS)
    )
    return CooMatrix(
        rows[first_indices], columns[first_indices], np.log1p(scaled), len(texts)
    )


def _encode_features(features: np.ndarray, texts: list[bytes]) -> list[tuple]:
    matrix = _build_feature_matrix(pd.Index(features), texts)
    entries = np.empty(len(matrix.rows), _SPARSE_ENTRY_DTYPE)
    entries["column"], entries["value"] = matrix.columns, matrix.values
    return [
        (row.tobytes(),)
        for row in np.split(
            entries, np.searchsorted(matrix.rows, np.arange(1, len(texts)))
        )
    ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(prob: float) -> float:
    return (
        math.log(prob / (1 - prob))
        if 0 < prob < 1
        else math.copysign(math.inf, prob - 0.5)
    )
