"""Tests for near-duplicate detection against a brute-force pairwise comparison of synthetic documents."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.llm import near_duplicates, shingle_weights
from segmentry.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    find_duplicate_classes,
)
from segmentry.llm.shingle_weights import build_shingle_vectors
from segmentry.llm.weighted_minhash import consistent_samples
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    with_clashing_columns,
    words,
)

# LSH bands tuned so that no pair at the similarity threshold is missed.
HIGH_RECALL_OPTIONS = SimilarityOptions(bands=30, rows_per_band=3)


def ceiling(idfs):
    """Return the IDF cap: the mean of the values between the 64th and 80th percentiles."""
    return np.repeat(sorted(idfs), 25)[16 * len(idfs) : 20 * len(idfs)].mean()


def reference_vectors(texts, cap_fn=max):
    term_freqs = {}
    for text in set(texts):
        tokens = re.sub(r"[^\w\s]", "", text.lower()).split()
        term_freqs[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
    doc_freqs = Counter(
        shingle for shingles in term_freqs.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log((1 + len(term_freqs)) / (1 + n))
        for shingle, n in doc_freqs.items()
    }
    idf_caps = {
        text: float(cap_fn([idf[shingle] for shingle in shingles]))
        for text, shingles in term_freqs.items()
        if shingles
    }
    vectors = [
        {
            shingle: n * min(idf[shingle], idf_caps[text])
            for shingle, n in term_freqs[text].items()
        }
        for text in texts
    ]
    return vectors, doc_freqs


def reference_classes(texts):
    vectors, class_ids = reference_vectors(texts, ceiling)[0], list(range(len(texts)))
    total_weights = [sum(vector.values()) for vector in vectors]
    for a, b in combinations(range(len(texts)), 2):
        if class_ids[a] != class_ids[b]:
            intersection = sum(
                min(vectors[a][shingle], vectors[b][shingle])
                for shingle in vectors[a].keys() & vectors[b]
            )
            if intersection >= 0.8 * (
                total_weights[a] + total_weights[b] - intersection
            ):
                min_id, max_id = sorted([class_ids[a], class_ids[b]])
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return class_ids


def make_near_duplicate_texts(seed):
    """Generate clusters of varying similarity, chains with only neighbors similar, exact duplicates and unique texts."""
    rng = random.Random(seed)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(30)]
    for cluster_size, max_edits in [(90, 3), (25, 2), (4, 4), (2, 1)]:
        original = words(rng, 200)
        texts += [
            replace_random_words(rng, original, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    for stride in (4, 9, 13):
        base_words = words(rng, 400)
        texts += [
            base_words[start : start + 110] for start in range(0, 20 * stride, stride)
        ]
    texts += [
        replace_random_words(rng, text, 1) for text in rng.sample(texts, 30)
    ] + rng.sample(texts, 15)
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


def collect_class_ids(spark, texts):
    return [
        row.class_id
        for row in sorted(
            find_duplicate_classes(
                documents(spark, texts), HIGH_RECALL_OPTIONS
            ).collect()
        )
    ]


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    base = rng.uniform(0.1, 9, 30)
    vectors = [
        base,
        base,
        base * 0.8,
        base * rng.uniform(0.3, 2, 30),
        np.where(np.arange(30) < 8, base, 1e-9),
    ]
    samples = consistent_samples(
        np.tile(np.arange(30), 5), np.concatenate(vectors), np.full(5, 30), 4000, seed=7
    )
    expected = [
        np.minimum(base, vector).sum() / np.maximum(base, vector).sum()
        for vector in vectors
    ]
    assert (samples == samples[0]).mean(axis=1) == pytest.approx(expected, abs=0.025)


def test_weights_match_tf_idf_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 20_000)
    texts = sorted(set(make_near_duplicate_texts(1))) + [
        "la la la la la la la",
        "La, la la la la!",
    ]
    texts_df = create_small_df(spark, enumerate(texts), "id bigint, text string")
    actual = {
        row.id: row
        for row in build_shingle_vectors(
            texts_df, len(texts), sum(map(len, texts)), 5
        ).collect()
    }
    vectors, doc_freqs = reference_vectors(texts)
    for text_id, vector in enumerate(vectors):
        shared_weights = sorted(
            weight for shingle, weight in vector.items() if doc_freqs[shingle] > 1
        )
        assert (text_id in actual) == bool(shared_weights)
        if shared_weights:
            assert sorted(actual[text_id].weights) == pytest.approx(shared_weights)
            assert actual[text_id].private == pytest.approx(
                sum(vector.values()) - sum(shared_weights), abs=1e-9
            )


def test_classes_match_brute_force(spark):
    texts = make_near_duplicate_texts(2)
    assert collect_class_ids(spark, texts) == reference_classes(texts)


@pytest.mark.usefixtures("nothing_is_small")
def test_classes_match_brute_force_when_clusters_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_LOAD", 3000)
    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 20_000)
    texts = make_near_duplicate_texts(3)
    assert collect_class_ids(spark, texts) == reference_classes(texts)


def test_large_cluster_takes_linear_work_with_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_LOAD", 20_000)
    rows_per_task = Counter()
    find_links = near_duplicates._links

    def spy_on_links(assignments_df, *args):
        rows_per_task.update(row.task for row in assignments_df.collect())
        return find_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    rng = random.Random(4)
    original = words(rng, 400)
    assert set(
        collect_class_ids(
            spark,
            [" ".join(replace_random_words(rng, original, 1)) for _ in range(600)],
        )
    ) == {0}
    assert rows_per_task.total() < 2 * 600 and max(rows_per_task.values()) < 70


def test_detects_near_duplicates_regardless_of_cluster_size(spark):
    rng = random.Random(6)
    texts = []
    for cluster_size in (3, 150):
        original = words(rng, 64)
        texts += [original] + [
            replace_random_words(rng, original, 1) for _ in range(cluster_size - 1)
        ]
    assert (
        collect_class_ids(spark, [" ".join(text) for text in texts])
        == [0] * 3 + [3] * 150
    )


def test_boilerplate_does_not_merge_or_split_classes(spark):
    rng = random.Random(7)
    footer, article = words(rng, 40), words(rng, 100)
    texts = [article, article + footer] + [words(rng, 15) + footer for _ in range(100)]
    assert collect_class_ids(spark, [" ".join(text) for text in texts]) == [
        0,
        0,
        *range(2, 102),
    ]


def test_handles_null_empty_duplicate_and_long_documents(spark):
    rng = random.Random(5)
    long_doc = words(rng, 60_000)
    other_doc = words(rng, 60_000)
    cases = {
        "kept": [
            (1, None),
            (2, None),
            (3, ""),
            (5, "?!"),
            (6, "Two words"),
            (None, "Two words"),
            (8, "again"),
        ],
        "dropped": [
            (4, ""),
            (7, "two, WORDS."),
            (8, "again"),
            (10, " ".join(replace_random_words(rng, long_doc, 50))),
        ],
    }
    cases["kept"] += [
        (-9, " ".join(long_doc)),
        (11, " ".join(long_doc[:30_000] + other_doc)),
    ]
    rows = [
        (doc_id, text, None, outcome)
        for outcome, records in cases.items()
        for doc_id, text in records
    ]
    docs_df = with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and Counter(
        row[:2] for row in deduped_df.collect()
    ) == Counter(cases["kept"])


@pytest.mark.parametrize(
    "texts", [[], [None, "?"], ["nothing here is like anything else", "at all"]]
)
def test_unique_documents_get_distinct_classes(spark, texts):
    assert collect_class_ids(spark, texts) == list(range(len(texts)))
