"""Tests for the linear-chain CRF against brute-force enumeration, and for quality scoring on synthetic text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.llm.crf import LinearChainCRF
from segmentry.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from tests.llm.made_up import (
    evaluate_column,
    documents,
    junk,
    prose,
    with_clashing_columns,
)

LENGTHS = np.array([4, 0, 1, 6, 2])


def enumerate_labellings(crf, features):
    """Return the probability of every possible label sequence for one chain."""
    potentials = {
        labels: np.exp(
            features @ crf.weights @ labels
            + sum(crf.transitions[pair] for pair in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {
        labels: potential / sum(potentials.values())
        for labels, potential in potentials.items()
    }


def split_into_chains(values):
    return [chain for chain in np.split(values, np.cumsum(LENGTHS)) if len(chain)]


@pytest.fixture
def random_field():
    rng = np.random.default_rng(1)
    return LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(
        size=(LENGTHS.sum(), 3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [(prose if n % 3 else junk)(rng, rng.randint(1, 6)) for n in range(240)] + [
        None,
        "",
        " ",
    ]
    labels_df = create_small_df(
        spark,
        [(n, int(n % 3 > 0)) for n in range(len(texts))],
        "doc_id bigint, quality int",
    )
    return fit_quality_model(with_clashing_columns(documents(spark, texts)), labels_df)


def test_marginals_match_brute_force(random_field):
    crf, features = random_field
    expected = [
        sum(
            np.array(labels) * p
            for labels, p in enumerate_labellings(crf, chain).items()
        )
        for chain in split_into_chains(features)
    ]
    assert crf.marginals(features, LENGTHS) == pytest.approx(np.concatenate(expected))


def test_marginals_are_numerically_stable_on_long_chains(random_field):
    crf, features = random_field
    period = len(features)
    short_marginals, long_marginals = (
        crf.marginals(np.tile(features, (n, 1)), np.array([n * period]))
        for n in (21, 50_000)
    )
    assert np.allclose(
        long_marginals.reshape(-1, period)[10:-10],
        short_marginals.reshape(-1, period)[10],
        rtol=0,
        atol=1e-12,
    )


def test_gradients_match_finite_differences(random_field):
    crf, features = random_field
    rng = np.random.default_rng(2)
    labels = rng.integers(2, size=len(features))

    def compute_loss():
        pairs = zip(split_into_chains(features), split_into_chains(labels))
        return -sum(
            np.log(enumerate_labellings(crf, chain)[tuple(chain_labels)])
            for chain, chain_labels in pairs
        ) / len(labels)

    for params, gradient in zip(
        [crf.weights, crf.transitions], crf.gradients(features, labels, LENGTHS)
    ):
        direction = rng.normal(size=params.shape)
        base_loss = compute_loss()
        params += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_generalizes_to_unseen_texts_and_scripts(spark, model):
    rng = random.Random(2)
    texts = [prose(rng, lang=lang) for lang in ["aa", "cc"] * 25] + [
        junk(rng) for _ in range(50)
    ]
    assert [
        score >= QUALITY_THRESHOLD
        for score in evaluate_column(spark, model.score(), texts)
    ] == [True] * 50 + [False] * 50


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(3)
    text = f"{prose(rng, 6)}\n\n \n{junk(rng, 6)}\n"
    (lines,), (score,) = evaluate_column(
        spark, model.label_lines(), [text]
    ), evaluate_column(spark, model.score(), [text])
    assert [line.line for line in lines] == [
        line for line in text.split("\n") if line.strip()
    ]
    assert all(line.good > 0.9 for line in lines[:4]) and all(
        line.good < 0.1 for line in lines[-4:]
    )
    assert score == pytest.approx(
        np.average(
            [line.good for line in lines], weights=[len(line.line) for line in lines]
        )
    )


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(4)
    prose_text = (prose(rng, 100) + "\n") * 100
    junk_text = (junk(rng, 100) + "\n") * 150
    assert evaluate_column(spark, model.score(), [prose_text + junk_text]) == [
        pytest.approx(len(prose_text) / len(prose_text + junk_text), abs=0.01)
    ]


def test_null_and_blank_texts_score_zero(spark, model):
    assert evaluate_column(spark, model.score(), [None, "", " \n\t \x1f"]) == [0.0] * 3
    assert evaluate_column(spark, model.label_lines(), [None]) == [[]]
    assert evaluate_column(spark, model.score(), []) == []


def test_model_fit_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), create_small_df(spark, [], "doc_id bigint, quality int")
    )
    assert evaluate_column(spark, model.score(), ["Some text.\nMore.", None]) == [
        0.5,
        0.0,
    ]
