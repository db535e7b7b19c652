"""Tests for each query on the sample corpus against SQL, a reference implementation or held-out labels."""

import html
import os
import re
import zlib

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from segmentry.llm import queries
from tests.llm.test_near_duplicates import reference_classes


@pytest.fixture(scope="module")
def read(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def beside_documents(spark, sample_dir, read):
    def run_and_join(query):
        result_df = query(spark, sample_dir).toArrow().to_pandas()
        docs_df = read("documents")
        assert sorted(result_df.doc_id) == sorted(docs_df.doc_id)
        return (
            result_df.merge(docs_df)
            .merge(read("labels"), how="left")
            .sort_values("doc_id", ignore_index=True)
        )

    return run_and_join


def held_out(result_df, fold, num_folds):
    assert result_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold
        for doc_id in result_df.doc_id
    ]
    assert result_df.score.between(0, 1).all()
    return result_df[result_df.held_out]


def test_held_out_language_id_accuracy(beside_documents):
    test_df = held_out(beside_documents(queries.language_id), 2, 4)
    assert (test_df.lang_pred == test_df.lang).mean() >= 0.98


def test_held_out_toxicity_precision_and_recall(beside_documents):
    test_df = held_out(beside_documents(queries.toxicity), 1, 3).dropna(subset="toxic")
    assert (test_df.predicted == (test_df.score >= 0.7)).all()
    assert (
        test_df.toxic[test_df.predicted == 1].mean() >= 0.85
        and test_df.predicted[test_df.toxic == 1].mean() >= 0.7
    )


def test_held_out_quality_accuracy(beside_documents):
    test_df = held_out(beside_documents(queries.quality), 0, 5).dropna(subset="quality")
    assert (test_df.predicted == (test_df.score >= 0.3)).all()
    assert (test_df.predicted == test_df.quality).mean() >= 0.98


@pytest.mark.parametrize(
    ("query", "table", "column", "fold"),
    [
        ("language_id", "documents", "lang", (2, 4)),
        ("toxicity", "labels", "toxic", (1, 3)),
    ]
    + [("quality", "labels", "quality", (0, 5))],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, read, tmp_path, query, table, column, fold
):
    tables = {"documents": read("documents")[:250], "labels": read("labels")}
    results = []
    for corpus_dir in (tmp_path / "true", tmp_path / "reversed"):
        corpus_dir.mkdir()
        for name, df in tables.items():
            df.to_parquet(corpus_dir / f"{name}.parquet")
        results.append(
            sorted(getattr(queries, query)(spark, str(corpus_dir)).collect())
        )
        df = tables[table] = tables[table].copy()
        is_held_out = [
            zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
            for doc_id in df.doc_id
        ]
        df.loc[is_held_out, column] = df.loc[is_held_out, column].to_numpy()[::-1]
    assert results[0] == results[1]


def test_html_extraction_returns_article_text(spark, sample_dir, read):
    def extract_article(page):
        blocks = re.split("<h1>|<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in read("pages").to_numpy()
    ]
    assert sorted(
        row[:4] for row in queries.html_extraction(spark, sample_dir).collect()
    ) == sorted(expected)


def test_source_mixing_meets_targets_within_tolerance(beside_documents):
    result_df = beside_documents(queries.source_mixing)
    sources_df = result_df.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert result_df["size"].tolist() == [
        len(text.encode().split()) for text in result_df.text
    ]
    assert sources_df.target.sum() == pytest.approx(result_df["size"].sum())
    assert (
        (sources_df.taken - sources_df.target).abs() <= sources_df.largest / 2
    ).all() and result_df.copies.max() <= 3


def test_decontamination_flags_benchmark_ngram_overlap(beside_documents, read):
    result_df = beside_documents(queries.decontamination)
    benchmark_items = [text.split() for text in read("benchmark").text]
    ngrams = {
        tuple(item[i : i + 13])
        for item in benchmark_items
        for i in range(len(item) - 12)
    }
    expected = [
        any(tuple(tokens[i : i + 13]) in ngrams for i in range(len(tokens)))
        for tokens in result_df.text.str.split()
    ]
    assert any(expected) and result_df.contaminated.tolist() == expected


def test_token_counts_match_tokenizers_library(beside_documents):
    result_df = beside_documents(queries.token_counts)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    assert result_df.n_tokens.tolist() == list(
        map(len, tokenizer.encode_batch(list(result_df.text), add_special_tokens=False))
    )
    assert result_df.n_bytes.tolist() == [len(text.encode()) for text in result_df.text]
    assert (result_df.over_limit == (result_df.n_tokens > 2048)).all()


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_near_duplicates_match_brute_force(beside_documents):
    result_df = beside_documents(queries.near_duplicates)
    assert (
        result_df.class_id.tolist()
        == result_df.doc_id[reference_classes(result_df.text.tolist())].tolist()
    )
    assert (
        result_df.keep == (result_df.class_id == result_df.doc_id)
    ).all() and result_df.keep.sum() < result_df.text.nunique()


def test_license_scan_detects_notices(beside_documents):
    result_df = beside_documents(queries.license_scan)
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    expected = [
        {name for name, notice in notices.items() if notice in text}
        for text in result_df.text
    ]
    assert [
        set(filter(None, names.split(","))) for names in result_df.licenses
    ] == expected
