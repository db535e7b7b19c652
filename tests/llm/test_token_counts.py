"""Tests for token counting against the ``tokenizers`` library."""

import json
import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segmentry.llm.token_counts import TokenCounter
from tests.llm.made_up import evaluate_column, prose

EDGE_CASE_TEXTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|end 's 'LL don't aaaaaaa ......... 1234 ΟΔΟΣ İ ß ﬁ 😀 語 the".split(),
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        "　",
        "\x85",
        "\x1f",
        "\x00",
        "é",
        "́",
        "​",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    reference_tokenizer = Tokenizer.from_file(path)

    def count_reference_tokens(texts):
        return [
            len(reference_tokenizer.encode(text or "", add_special_tokens=False))
            for text in texts
        ]

    return TokenCounter.from_file(path), count_reference_tokens


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("aeht '"), max_size=40),
        max_size=5,
    )
)
def test_counts_match_reference_on_arbitrary_strings(both, texts):
    counter, count_reference_tokens = both
    assert counter.count_strings(
        pa.array(texts, pa.string())
    ).tolist() == count_reference_tokens(texts)


def test_spark_counts_match_reference_on_edge_cases(spark, both):
    counter, count_reference_tokens = both
    rng = random.Random(1)
    texts = [
        None,
        "",
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(EDGE_CASE_TEXTS, k=12)) for _ in range(1500)],
    ] * 2
    texts += [
        prose(rng, 3000, "bb"),
        "a" * 30_001,
        "".join(rng.choices(string.ascii_lowercase, k=5000)),
    ]
    assert evaluate_column(spark, counter.count(), texts) == count_reference_tokens(
        texts
    )


def test_handles_empty_input_and_null_text(spark, both):
    assert evaluate_column(spark, both[0].count(), []) == []
    assert evaluate_column(spark, both[0].count(), [None]) == [0]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        TokenCounter.from_file(tmp_path / "other.json")
