"""Tests for source mixing against a pure Python reference implementation."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from segmentry.bounded import create_small_df
from segmentry.llm import mixing
from segmentry.llm.mixing import SourceMixture, round_robin_weights, word_count
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    evaluate_column,
    documents,
    with_clashing_columns,
)

SIZED_SCHEMA = "doc_id bigint, source string, tokens int"


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        shares = {
            source: Fraction(
                budget * weights[source], sum(weights[other] for other in uncapped)
            )
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, uncapped, budget = (
            targets | capped,
            uncapped - set(capped),
            budget - sum(capped.values()),
        )
    return targets


def make_mixture(spark, rows, weights, num_partitions=3, **options):
    weights_df = create_small_df(spark, weights.items(), "source string, weight int")
    return SourceMixture(
        create_small_df(spark, rows, SIZED_SCHEMA).repartition(num_partitions),
        weights_df,
        col("tokens"),
        **options,
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    assert evaluate_column(
        spark, word_count(), [None, "", " \t", "a b\x0bc\rd  ", "w " * 300_000]
    ) == [0, 0, 0, 3, 300_000]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sorted_sources = ["", "B", "a", "src10", "src2", "ｚ", "😀", None]
    sources_df = create_small_df(
        spark, zip(sorted_sources[::-1] * 2), "source string"
    ).repartition(3)
    assert dict(round_robin_weights(sources_df).collect()) == dict(
        zip(sorted_sources, [1, 2, 3] * 3)
    )


@pytest.mark.usefixtures("either_join")
def test_targets_match_reference_and_are_met_within_half_a_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_BITS", 2)
    rng = random.Random(1)
    doc_counts = {
        "hot": 600,
        "tiny": 2,
        "small": 40,
        "middle": 150,
        None: 200,
        "unweighted": 30,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.choice([None, 0, *range(1, 30)]))
        for doc_id, source in enumerate(sources)
    ] + [(-1, "void", 0)]
    weights = {
        "hot": 1,
        "tiny": 9,
        "small": 1,
        "middle": 2,
        None: 3,
        "void": 2,
        "absent": 5,
    }
    actual = make_mixture(spark, rows, weights).repetitions().collect()

    sizes = Counter()
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    for row in actual:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        copy_counts[row.source].add(row.copies)
    targets = reference_targets(sizes, weights, sizes.total(), 3)
    assert sorted((row.doc_id, row.size) for row in actual) == sorted(
        (doc_id, size or 0) for doc_id, _, size in rows
    )
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in actual
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 29 / 2
        for source, target in targets.items()
    )
    assert (
        copy_counts["tiny"] == copy_counts["small"] == {3}
        and copy_counts["unweighted"] == {0}
        and copy_counts["hot"] == {0, 1}
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    rows = [(doc_id, "web", 1) for doc_id in range(200)]

    def sample_doc_ids(num_partitions, seed):
        mixed_df = make_mixture(
            spark, rows, {"web": 1}, num_partitions, budget=50, seed=seed
        ).documents()
        return sorted(row.doc_id for row in mixed_df.collect())

    baseline = sample_doc_ids(1, seed=1)
    assert len(baseline) == 50 and baseline == sample_doc_ids(
        5, seed=1
    ) != sample_doc_ids(1, seed=2)


def test_budget_above_all_caps_repeats_every_row_for_max_epochs(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, None, "aa", "web"),
        (2, "c", "aa", "web"),
    ]
    docs_df = with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    mixed_df = SourceMixture(
        docs_df, round_robin_weights(docs_df), budget=1000, max_epochs=2
    ).documents()
    actual = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and {
        row["copies"] for row in actual
    } == {"mine"}
    assert Counter((row[:4], row.epoch) for row in actual) == Counter(
        (row, epoch) for row in rows for epoch in (0, 1)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_empty_mixture(spark, texts):
    docs_df = documents(spark, texts)
    mixture = SourceMixture(docs_df, round_robin_weights(docs_df))
    assert mixture.repetitions().select("size", "target", "copies").collect() == [
        (0, 0.0, 0)
    ] * len(texts)
    assert mixture.documents().isEmpty()
