"""End-to-end pipeline tests on a synthetic corpus with known cases for each filtering stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from segmentry.bounded import create_small_df
from segmentry.workspace import checkpoint_to_parquet
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    INSULTS,
    insert_passage,
    junk,
    prose,
    with_clashing_columns,
    words,
)


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    create_small_df(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus and return its directory, row counts by ``lang``, and each stage's expected removals by ``lang``.

    The ``lang`` column tags each row with the stage it targets. The last row duplicates another, so it is removed
    by deduplication instead.
    """
    rng = random.Random(1)
    benchmark_item = " ".join(words(rng, 25))
    clean_texts = [prose(rng, 12) for _ in range(150)] + [prose(rng, 5000)]
    texts_by_stage = {
        None: clean_texts,
        "toxicity": [
            insert_passage(rng, prose(rng, 12), insult) for insult in INSULTS * 20
        ],
        "quality": [junk(rng, 6) for _ in range(50)] + [None, ""],
        "near_duplicates": [clean_texts[0]] * 30
        + [insert_passage(rng, text, "new") for text in clean_texts[1:20]],
        "decontamination": [
            insert_passage(rng, prose(rng, 12), benchmark_item) for _ in range(10)
        ],
    }
    tagged_texts = [
        (text, stage) for stage, texts in texts_by_stage.items() for text in texts
    ]
    rows = [
        (doc_id, text, stage, rng.choice(["web", "web", "books", None]))
        for doc_id, (text, stage) in enumerate(tagged_texts)
    ]
    labels = [
        (doc_id, int(stage != "quality"), int(stage == "toxicity"))
        for doc_id, _, stage, _ in rows
    ] + [(None, None, None)]
    rows += [(None, prose(rng, 12), None, None), rows[-1]]
    expected_removals = {
        stage: Counter({stage: len(texts)}) for stage, texts in texts_by_stage.items()
    }
    expected_removals["near_duplicates"]["decontamination"] = 1
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [benchmark_item]
    )
    return corpus_dir, Counter(lang for _, _, lang, _ in rows), expected_removals


def test_each_stage_removes_only_expected_rows(spark, planted):
    corpus_dir, expected_counts, expected_removals = planted
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = checkpoint_to_parquet(stage(spark, docs_df, corpus_dir))
        expected_counts = expected_counts - expected_removals[name]
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and dict(filtered_df.groupBy("lang").count().collect()) == expected_counts
        )
        docs_df = filtered_df
    mixed_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .select("doc_id", "epoch", "lang")
        .collect()
    )
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row.lang for row in mixed_rows
    } == {None}
    assert 1 <= max(row.epoch for row in mixed_rows) <= 2


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
