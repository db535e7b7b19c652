"""Tests for language identification, using synthetic languages."""

import random

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.llm.language import WINDOW_BYTES, ByteCNN, fit_language_identifier
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    evaluate_column,
    documents,
    prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (None, prose(rng, lang=lang), lang, None)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    rows += [
        rows[0],
        (1, None, "zz", "web"),
        (2, "123", "zz", "web"),
        (3, "no language", None, "web"),
    ]
    return fit_language_identifier(
        with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA)), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    filters = [rng.normal(size=(width, 256, 2)) for width in (1, 3)]
    network = ByteCNN(filters, rng.normal(size=(4, 3)), rng.normal(size=3))
    windows = rng.integers(97, 105, (5, WINDOW_BYTES)).astype(np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        direction = rng.normal(size=param.shape)
        baseline_loss = compute_loss()
        param += 1e-7 * direction
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_identifies_unseen_texts_regardless_of_case(spark, identifier):
    rng = random.Random(2)
    expected = [*SYLLABLES] * 20
    texts = [rng.choice([str, str.upper])(prose(rng, 1, lang)) for lang in expected]
    predictions = evaluate_column(spark, identifier.identify(), texts)
    assert identifier.languages == list(SYLLABLES)
    assert [row.lang for row in predictions] == expected and all(
        0.5 < row.score <= 1 for row in predictions
    )


def test_scores_long_text_without_truncation(spark, identifier):
    rng = random.Random(3)
    (prediction,) = evaluate_column(
        spark,
        identifier.identify(),
        [prose(rng, 100, "aa") * 100 + prose(rng, 100, "bb") * 200],
    )
    assert prediction.lang == "bb" and 0.6 < prediction.score < 0.8


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = evaluate_column(
        spark, identifier.identify(), [None, "", " \n", "12 + 3 = 15 € 😀", "語", "ª"]
    )
    assert predictions[:4] == [("und", 0.0)] * 4 and all(
        row.lang in SYLLABLES for row in predictions[4:]
    )
    assert evaluate_column(spark, identifier.identify(), [None]) == [("und", 0.0)]
    assert evaluate_column(spark, identifier.identify(), []) == []


@pytest.mark.parametrize(
    ("texts", "expected"), [([], ("und", 0.0)), (["only one"], ("aa", 1.0))]
)
def test_fits_with_fewer_than_two_languages(spark, texts, expected):
    assert evaluate_column(
        spark, fit_language_identifier(documents(spark, texts)).identify(), ["text"]
    ) == [expected]
