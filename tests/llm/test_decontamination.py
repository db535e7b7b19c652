"""Tests for decontamination against a brute-force reference implementation, using a synthetic benchmark."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from segmentry.bounded import create_small_df
from segmentry.llm.decontamination import (
    OverlapRule,
    flag_contaminated,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
    words,
)

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen"


def make_benchmark(spark, *items):
    return with_clashing_columns(
        create_small_df(spark, enumerate(items), "item_id bigint, text string")
    )


def reference_overlaps(text, item):
    """Yield the offset and longest match length in words for each alignment that has an overlap."""
    doc_words = re.findall(r"\w+", text.lower())
    item_words = re.findall(r"\w+", item.lower())
    max_mismatches = 2 if len(item_words) >= 13 else 0
    for offset in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 7 else []
    ):
        mismatches = [
            doc_words[i + offset] != word
            for i, word in enumerate(item_words)
            if 0 <= i + offset < len(doc_words)
        ]
        if mismatches.count(False) >= 7:
            longest = max(
                b - a
                for a, b in combinations(range(len(mismatches) + 1), 2)
                if sum(mismatches[a:b]) <= max_mismatches
            )
            if longest >= min(13, len(item_words)):
                yield offset, longest


@pytest.mark.usefixtures("either_join")
def test_overlaps_match_brute_force_reference(spark):
    rng = random.Random(1)
    items = [words(rng, size) for size in (5, 7, 9, 12, 13, 14, 20, 30, 45)] + [
        ["ha"] * 15
    ]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        passage = replace_random_words(rng, item, rng.choice([0, 0, 1, 2, 3, 4]))[
            rng.choice([0, 0, 2]) :
        ]
        texts.append(
            " ".join(
                words(rng, rng.choice([0, 9]))
                + passage
                + words(rng, rng.choice([0, 9]))
            )
        )
    items = list(map(" ".join, items))
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text, item)
    ]
    actual = find_overlaps(
        documents(spark, texts), make_benchmark(spark, *items)
    ).collect()
    assert (
        sorted(
            (row.doc_id, row.item_id, row.doc_start - row.item_start, row.n_words)
            for row in actual
        )
        == expected
    )
    assert 40 < len({row.doc_id for row in actual}) < 110
    for row in actual:
        pairs = list(
            zip(
                texts[row.doc_id].split()[row.doc_start :],
                items[row.item_id].split()[row.item_start :],
            )
        )
        assert (
            len(pairs) >= row.n_words
            and sum(a != b for a, b in pairs[: row.n_words]) <= 2
        )


def test_flags_any_two_word_substitutions_but_not_three(spark):
    position_sets = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(ITEM.split()))
        for positions in position_sets
    ]
    actual = sorted(
        flag_contaminated(
            documents(spark, texts), make_benchmark(spark, ITEM)
        ).collect()
    )
    assert [row.contaminated for row in actual] == [
        len(positions) == 2 for positions in position_sets
    ]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("1111111",))


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(2), 100) * 100
    reformatted_item = "« " + ITEM.upper().replace(" ", ",\n") + "! »"
    clean = [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (2, "", "aa", "web"),
        (3, long_text, "aa", "web"),
    ]
    contaminated = [
        (None, ITEM, None, None),
        (4, reformatted_item, "aa", "web"),
        *[(5, f"{long_text} {ITEM}", "aa", "web")] * 2,
    ]
    docs_df = with_clashing_columns(
        create_small_df(spark, clean + contaminated, DOCUMENT_SCHEMA)
    )
    benchmark_df = make_benchmark(spark, None, "", ITEM, ITEM.title())
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and Counter(
        row[:4] for row in clean_df.collect()
    ) == Counter(clean)
    expected = [(row[0], False, 0, 0) for row in clean] + [
        (row[0], True, 1, 13) for row in contaminated
    ]
    assert Counter(
        map(tuple, flag_contaminated(docs_df, benchmark_df).collect())
    ) == Counter(expected)


def test_handles_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), make_benchmark(spark, ITEM)
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [ITEM]), make_benchmark(spark)).count() == 1
    )
