"""Tests for vectorized text operations against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from segmentry.llm import texts as texts_module
from segmentry.llm.ragged import slice_by_size, concat_ranges, reduce_runs
from segmentry.llm.texts import (
    StringCache,
    EncodedWords,
    byte_lengths,
    code_points,
    map_text_slices,
    string_hashes,
)

any_texts = st.lists(
    st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\tab"), max_size=30),
    max_size=6,
)


@settings(deadline=None)
@given(any_texts)
def test_words_code_points_and_hashes_of_sliced_array(texts):
    array = pa.array(["skipped", *texts])[1:]
    encoded = EncodedWords.split(array)
    assert encoded.vocabulary.take(encoded.codes).to_pylist() == [
        word for text in texts for word in text.split()
    ]
    assert encoded.counts.tolist() == [len(text.split()) for text in texts]
    assert code_points(array)[0].tolist() == list(map(ord, "".join(texts)))
    assert len(set(string_hashes(array))) == len(set(texts))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", "ba"]), max_size=8), max_size=8)
)
def test_shingle_hashes_match_iff_words_match(texts):
    hashes, counts = EncodedWords.split(
        pa.array(map(" ".join, texts), pa.string())
    ).shingles(3)
    expected_shingles = [
        [tuple(text[i : i + 3]) for i in range(max(len(text) - 2, bool(text)))]
        for text in texts
    ]
    assert counts.tolist() == list(map(len, expected_shingles))
    assert (
        len(set(zip(hashes, sum(expected_shingles, []))))
        == len(set(hashes))
        == len(set(sum(expected_shingles, [])))
    )


def test_normalization_lowercases_and_strips_punctuation():
    normalized = EncodedWords.split(pa.array(["Él, -- él! l'Été", "", "?"])).plain()
    assert normalized.vocabulary.take(normalized.codes).to_pylist() == [
        "él",
        "él",
        "lété",
    ]
    assert normalized.counts.tolist() == [3, 0, 0]


def test_ragged_helpers_handle_empty_and_oversized_runs():
    lengths = np.array([0, 2, 0, 1, 0])
    assert reduce_runs(np.maximum, np.array([4, 7, 5]), lengths, empty=-1).tolist() == [
        -1,
        7,
        -1,
        5,
        -1,
    ]
    assert concat_ranges(np.array([9, 3, 9, 0, 9]), lengths).tolist() == [3, 4, 0]
    assert slice_by_size(np.array([3, 3, 50, 1, 1]), 5) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_string_cache_reuses_results_until_full(monkeypatch):
    cache_misses = []
    cache = StringCache(
        lambda strings: cache_misses.extend(strings.to_pylist())
        or byte_lengths(strings)
    )
    assert cache(pa.array(["a", "bb"])).tolist() == [1, 2]
    assert cache(pa.array(["ccc", "a"])).tolist() == [3, 1]
    monkeypatch.setattr(texts_module, "MEMO_BYTES", 1)
    assert cache(pa.array(["bb"])).tolist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_udf_receives_complete_valid_texts_in_bounded_slices(spark, monkeypatch):
    monkeypatch.setattr(texts_module, "SLICE_BYTES", 4)
    # The last value is intentionally invalid UTF-8.
    raw_df = spark.range(1).select(
        explode(F.array(*map(lit, [b"long text", None, b"a", b"\xff"]))).alias("raw")
    )
    slice_col = map_text_slices(
        col("raw").cast("string"),
        lambda: lambda texts: pa.array([texts.to_pylist()] * len(texts)),
        "array<string>",
    )
    assert [row[0] for row in raw_df.select(slice_col).collect()] == [
        ["long text"],
        ["", "a"],
        ["", "a"],
        ["�"],
    ]
