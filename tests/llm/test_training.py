"""Tests for fold assignment and bounded sampling of labelled texts."""

import zlib

from segmentry.bounded import create_small_df
from segmentry.llm.training import SampleBound, in_fold, sample_labelled_texts
from tests.llm.made_up import documents, with_clashing_columns


def test_folds_are_assigned_by_id_checksum(spark):
    ids = [None, -7, *range(20)]
    actual = (
        create_small_df(spark, zip(ids), "doc_id bigint")
        .select(in_fold(1, 3))
        .collect()
    )
    assert [row[0] for row in actual] == [
        n is not None and zlib.crc32(str(n).encode()) % 3 == 1 for n in ids
    ]


def test_sample_deduplicates_texts_and_drops_invalid_rows(spark):
    docs_df = documents(
        spark, ["same", "same", "same", None, "", "unlabelled", "no value", "other"]
    )
    labels_df = create_small_df(
        spark,
        zip([0, 1, 2, 3, 4, None, 6, 7], [0, 1, 1, 1, 1, 1, None, 0]),
        "doc_id bigint, bad int",
    )
    texts, labels = sample_labelled_texts(
        with_clashing_columns(docs_df.union(docs_df)),
        labels_df.union(labels_df),
        "bad",
        SampleBound(),
    )
    assert sorted(zip(texts.to_pylist(), labels)) == [("other", False), ("same", True)]


def test_sample_respects_row_and_byte_limits_per_label(spark):
    docs_df = documents(spark, [f"{n:03}" * (1 + 9 * (n % 2)) for n in range(200)])
    labels_df = create_small_df(
        spark, [(n, n % 2) for n in range(200)], "doc_id bigint, long int"
    )
    _, labels = sample_labelled_texts(
        docs_df, labels_df, "long", SampleBound(texts=20, total_bytes=100)
    )
    assert ((~labels).sum(), labels.sum()) == (20, 3)
