"""Tests for the subsequence kernel and the toxicity model. The insults and their obfuscations are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from segmentry.bounded import create_small_df
from segmentry.llm import string_kernel
from segmentry.llm.string_kernel import SubsequenceKernel, fit_string_svm
from segmentry.llm.toxicity import (
    MAX_SPAN_LENGTH,
    TOXICITY_THRESHOLD,
    fit_toxicity,
    label_sentences,
    extract_spans,
)
from tests.llm.made_up import (
    INSULTS,
    evaluate_column,
    documents,
    replace_random_words,
    insert_passage,
    prose,
    with_clashing_columns,
)


def reference_kernel(kernel, left, right):
    def feature_vector(string):
        padded, weights = [None, *string, None], Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    weights[tuple(padded[index] for index in indices)] += (
                        kernel.decay**gaps
                    )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    right_vector = feature_vector(right)
    return sum(
        weight * right_vector.get(key, 0)
        for key, weight in feature_vector(left).items()
    )


def fitted(spark, texts, labels):
    labels_df = create_small_df(spark, enumerate(labels), "doc_id bigint, toxic int")
    return fit_toxicity(with_clashing_columns(documents(spark, texts)), labels_df)


def predict_toxic(spark, model, texts):
    return [
        score >= TOXICITY_THRESHOLD
        for score in evaluate_column(spark, model.score(), texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic = [insert_passage(rng, prose(rng), rng.choice(INSULTS)) for _ in range(60)]
    clean = [prose(rng) for _ in range(240)]
    # Add label noise: five clean texts are labelled toxic.
    return fitted(spark, [*toxic, *clean, None, ""], [1] * 65 + [0] * 235 + [1, 1])


def test_kernel_matches_reference_implementation(monkeypatch):
    monkeypatch.setattr(string_kernel, "PORTION_BYTES", 12)
    kernel = SubsequenceKernel()
    strings = ["cart", "cat", "", "a", "banana", "aaaaaaa", "bañaña", "😀cat😀"]
    expected = [
        [reference_kernel(kernel, left, right) for right in strings[1:]]
        for left in strings
    ]
    assert kernel.gram(pa.array(strings), pa.array(strings[1:])) == pytest.approx(
        np.array(expected)
    )


def test_svm_is_exact_when_all_strings_are_landmarks():
    kernel = SubsequenceKernel()
    strings = pa.array(["fool", "fools", "foolish", "tool", "food", "cool", "river"])
    signs = np.array([1.0, 1, 1, -1, -1, -1, -1])
    costs = np.full(7, 5.0)
    margins = fit_string_svm(kernel, strings, signs, costs, strings).margins(strings)
    duals = costs * signs * np.maximum(0, 1 - signs * margins)
    assert margins == pytest.approx(kernel.gram(strings, strings) @ duals - 1, abs=0.02)


def test_only_sentences_with_insults_are_labelled_toxic():
    rng = random.Random(2)
    texts = [f"{prose(rng, 1)} You {INSULTS[0]}." for _ in range(20)] + [
        prose(rng, 1) + " You." for _ in range(60)
    ]
    sentences = label_sentences(pa.array(texts), np.arange(80) < 20)
    assert sentences.toxic.tolist() == [False, False, True] * 20 + [False] * 180
    assert sentences.clean.tolist() == [False] * 60 + [True] * 180


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(3)
    texts = [insert_passage(rng, prose(rng), insult) for insult in INSULTS * 10] + [
        prose(rng) for _ in range(300)
    ]
    assert predict_toxic(spark, model, texts) == [True] * 30 + [False] * 300


def test_detects_unseen_obfuscations(spark, model):
    obfuscated = [
        "DUNDERHEAD!",
        "dunxderhead",
        "nincompooop",
        "block-head",
        "b.l.o.c.k.h.e.a.d",
        "ta,blockhead",
    ]
    obfuscated += ["d u n d e r h e a d", "ninxcomypoop", "blockheads"]
    assert predict_toxic(
        spark, model, [f"Tane {insult} riso." for insult in obfuscated]
    ) == [True] * len(obfuscated)


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = prose(random.Random(4), 200) * 120
    assert predict_toxic(
        spark, model, [long_text, f"{long_text} {INSULTS[0]}", "ab" * 50_000]
    ) == [False, True, False]


def test_long_word_is_fully_covered_by_bounded_spans():
    long_word = "".join(random.Random(6).choices("abcdefgé0123", k=5001))
    spans = extract_spans(pa.array([f"before {long_word} after", "", "short"]))
    first, second, third = np.split(
        np.array(spans.vocabulary.to_pylist())[spans.codes],
        np.cumsum(spans.counts)[:-1],
    )
    assert (first[0], first[-1], list(second), list(third)) == (
        "before",
        "after",
        [],
        ["short"],
    )
    assert max(map(len, spans.vocabulary.to_pylist())) == MAX_SPAN_LENGTH
    covered = " ".join(first)
    assert all(
        long_word[start : start + 30] in covered for start in range(len(long_word))
    )


def test_ambiguous_insult_requires_second_match(spark, model):
    rng = random.Random(7)

    def make_text(*words):
        return " ".join(
            [
                prose(rng, 1),
                *(insert_passage(rng, prose(rng, 1), word) for word in words),
            ]
        )

    ambiguous_words = ["donkey", "weasel", "vulture"]
    toxic = [make_text(*rng.sample(ambiguous_words, 2)) for _ in range(90)] + [
        make_text(*[INSULTS[0]] * 2) for _ in range(60)
    ]
    clean = [make_text(word) for word in ambiguous_words * 5] + [
        make_text() for _ in range(600)
    ]
    ambiguous_model = fitted(spark, toxic + clean, [1] * len(toxic) + [0] * len(clean))
    texts = [
        make_text("donkey"),
        make_text("donkey", "weasel"),
        make_text("weasel", "weasel"),
        make_text(INSULTS[0]),
        make_text(),
        None,
    ]
    assert predict_toxic(spark, ambiguous_model, texts) == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert model.pooling.doubt == 0


def test_texts_without_words_score_zero(spark, model):
    assert evaluate_column(spark, model.score(), [None, "", " \n", "?!"]) == [0.0] * 4
    assert evaluate_column(spark, model.score(), []) == []


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    rng = random.Random(5)
    rare_words = prose(rng, 5, "bb").split()
    toxic = [
        f"{' '.join(replace_random_words(rng, rare_words, 1))} {INSULTS[0]}"
        for _ in range(40)
    ]
    toxic += [insert_passage(rng, prose(rng), INSULTS[0]) for _ in range(20)]
    model = fitted(
        spark, toxic + [prose(rng) for _ in range(140)], [1] * 60 + [0] * 140
    )
    assert predict_toxic(spark, model, [" ".join(rare_words), INSULTS[0]]) == [
        False,
        True,
    ]


def test_fits_on_few_labelled_sentences(spark):
    sentences = [
        "you are a blockhead",
        "what a dunderhead",
        "you are a friend",
        "what a day",
    ]
    model = fitted(spark, sentences, [1, 1, 0, 0])
    assert predict_toxic(
        spark, model, ["hello, blockhead", "dunderhead", "you are what you eat"]
    ) == [True, True, False]


@pytest.mark.parametrize(
    ("texts", "marks"),
    [([], []), (["a", "b"], [0, 0]), (["a"], [1]), (["?", "!"], [1, 0])],
)
def test_degenerate_training_data_yields_zero_scores(spark, texts, marks):
    assert evaluate_column(spark, fitted(spark, texts, marks).score(), ["a", None]) == [
        0.0,
        0.0,
    ]
