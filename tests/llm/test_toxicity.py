"""Tests for the toxicity classifier. The "insults" are made-up nonsense words."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest

from starmart.llm import toxicity
from starmart.llm.toxicity import (
    Mixture,
    CooMatrix,
    fit_non_negative_risk,
    score_toxicity,
    train_toxicity_model,
)
from starmart.llm.words import Words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_extra_columns,
    random_text,
    add_extra_columns,
)
from tests.support import rows

INSULTS = ["grumblex", "snarflax", "blorphyx", "quixjerq"]


def random_document(rng, is_toxic):
    words = random_text(rng, rng.randint(30, 200)).split() + rng.choices(
        INSULTS, k=3 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(table):
    rng = random.Random(1)
    positives = [(1, random_document(rng, True)) for _ in range(60)]
    unlabelled = [(n, random_document(rng, n % 5 < 2)) for n in range(400)] + [
        (None, None),
        (None, ""),
    ]
    model = train_toxicity_model(
        table(DOCUMENT_SCHEMA, positives * 2),
        add_extra_columns(table(DOCUMENT_SCHEMA, unlabelled)),
        prior=0.4,
    )

    held_out = [(n % 2, random_document(rng, n % 2)) for n in range(200)]
    assert rows(
        score_toxicity(table(DOCUMENT_SCHEMA, held_out), model),
        "count_if(doc_id = predicted) >= 196",
    ) == [(True,)]
    long_text = random_text(rng, 200_000)
    edge_cases = [
        (0, None),
        (0, ""),
        (0, "?!"),
        (0, long_text),
        (1, long_text + " GRUMBLEX snarflax" * 3000),
        held_out[1],
        held_out[1],
    ]
    edge_cases.append((0, "水" * 400_000))
    scored_df = score_toxicity(
        add_extra_columns(table(DOCUMENT_SCHEMA, edge_cases), "score"), model
    )
    assert rows(scored_df, "doc_id = predicted AND score BETWEEN 0 AND 1") == [
        (True,)
    ] * len(edge_cases)
    assert preserves_extra_columns(scored_df)
    assert rows(score_toxicity(table(DOCUMENT_SCHEMA, []), model)) == []


def dense_feature_rates(texts, features):
    matrix = []
    for text in texts:
        words = Words([text.encode()], digits=True)
        hashes = np.concatenate(
            [
                words.ngrams(np.arange(len(words.hash)), length)[1]
                for length in (0, 5, 7)
            ]
        )
        matrix.append(
            [
                *np.log1p(
                    (hashes[:, None] == features).sum(axis=0)
                    * 400
                    / (len(words.hash) + 100)
                ),
                1,
            ]
        )
    return np.array(matrix)


def test_fitted_risk_matches_gradient_descent_on_deduplicated_texts(table):
    rng = random.Random(2)
    positives = [random_document(rng, n % 10 > 0) for n in range(60)]
    unlabelled = [random_document(rng, n % 10 == 0) for n in range(600)]
    with_duplicates_df = table(
        DOCUMENT_SCHEMA, enumerate(unlabelled + unlabelled[:1] * 20_000)
    ).repartition(3)
    model = train_toxicity_model(
        table(DOCUMENT_SCHEMA, enumerate(positives)), with_duplicates_df, prior=0.1
    )
    x_positive, x_unlabelled = (
        dense_feature_rates(texts, model.features) for texts in (positives, unlabelled)
    )

    def compute_risk(weights):
        negative_risk = (
            np.logaddexp(0, x_unlabelled @ weights).mean()
            - 0.1 * np.logaddexp(0, x_positive @ weights).mean()
        )
        return (
            0.1 * np.logaddexp(0, -x_positive @ weights).mean()
            + max(negative_risk, 0)
            + weights[:-1] @ weights[:-1] / 1200
        )

    weights, min_risk = np.zeros(x_positive.shape[1]), np.inf
    for _ in range(20_000):
        p_positive, p_unlabelled = (
            1 / (1 + np.exp(-examples @ weights))
            for examples in (x_positive, x_unlabelled)
        )
        is_unclipped = (
            0.1 * np.log1p(-p_positive * (1 - 1e-15)).mean()
            > np.log1p(-p_unlabelled * (1 - 1e-15)).mean()
        )
        gradient = (
            0.1 * (p_positive - 1 - is_unclipped * p_positive) @ x_positive / 60
            + is_unclipped * p_unlabelled @ x_unlabelled / 600
        )
        weights = weights - 0.1 * (gradient + np.append(weights[:-1], 0) / 600)
        min_risk = min(min_risk, compute_risk(weights))
    assert compute_risk(np.append(model.weights, model.bias)) == pytest.approx(
        min_risk, rel=0.03
    )


def test_falls_back_to_join_when_candidate_features_exceed_broadcast_limit(
    table, monkeypatch
):
    rng = random.Random(3)
    positives_df = table(
        DOCUMENT_SCHEMA, [(1, random_document(rng, True)) for _ in range(40)]
    )
    unlabelled_df = table(
        DOCUMENT_SCHEMA, [(n, random_document(rng, n % 10 == 0)) for n in range(200)]
    )
    monkeypatch.setattr(toxicity, "_PASSES", 2)
    features = train_toxicity_model(
        positives_df, unlabelled_df, prior=0.1
    ).features.tolist()
    monkeypatch.setattr(toxicity, "_BROADCAST_FEATURES", len(features))
    assert (
        train_toxicity_model(positives_df, unlabelled_df, prior=0.1).features.tolist()
        == features
        != []
    )


def test_score_equals_prior_without_informative_features(table):
    docs_df = table(DOCUMENT_SCHEMA, [(1, "ka lo"), (2, None)])
    scored_df = score_toxicity(docs_df, train_toxicity_model(docs_df, docs_df, 0.25))
    assert rows(scored_df, "round(score, 2)", "predicted") == [(0.25, 0)] * 2


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    is_positive = np.arange(200) < 50
    indices = np.arange(200)
    mixture = Mixture(50, 150, 0.4)
    examples = CooMatrix(indices, indices, np.full(200, 5.0), 200)
    weights, bias = fit_non_negative_risk(
        partial(mixture.risks, examples, is_positive), 200, mixture
    )
    losses = np.logaddexp(0, 5 * weights + bias)
    assert losses[~is_positive].mean() - 0.4 * losses[is_positive].mean() > -0.01


def test_score_equals_prior_with_no_positives_or_zero_prior(table):
    docs_df = table(DOCUMENT_SCHEMA, [(1, "ka lo"), (2, None)])
    for positives_df, prior in ((table(DOCUMENT_SCHEMA, []), 0.25), (docs_df, 0.0)):
        scored_df = score_toxicity(
            docs_df, train_toxicity_model(positives_df, docs_df, prior)
        )
        assert rows(scored_df, "round(score, 9)", "predicted") == [(prior, 0)] * 2
