"""Queries that run each operator with its production settings on a full table in a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, length, lit, octet_length

from segmentry.llm.corpus import LANGUAGE_FOLD, QUALITY_FOLD, TOXICITY_FOLD, Corpus
from segmentry.llm.decontamination import flag_contaminated
from segmentry.llm.licenses import scan_licenses
from segmentry.llm.mixing import SourceMixture, round_robin_weights
from segmentry.llm.near_duplicates import find_duplicate_classes
from segmentry.llm.quality import QUALITY_THRESHOLD
from segmentry.llm.site_templates import extract_main_text
from segmentry.llm.token_counts import TokenCounter
from segmentry.llm.toxicity import TOXICITY_THRESHOLD
from segmentry.llm.training import in_fold
from segmentry.llm.voronoi_search import quantize, top_inner_products

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Brute-force DuckDB reference query for nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    corpus = Corpus(spark, folder)
    predictions = _select_predictions(
        corpus, LANGUAGE_FOLD, corpus.language_identifier().identify().alias("best")
    )
    return predictions.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    corpus = Corpus(spark, folder)
    scored = _select_predictions(
        corpus, TOXICITY_FOLD, corpus.toxicity_model().score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by the expected fraction of its text in high-quality lines."""
    corpus = Corpus(spark, folder)
    scored = _select_predictions(
        corpus, QUALITY_FOLD, corpus.quality_model().score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(Corpus(spark, folder).table("pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "template_chars",
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, with round-robin source weights of 1, 2, 3 and at most three epochs."""
    documents = Corpus(spark, folder).table("documents")
    repetitions = SourceMixture(documents, round_robin_weights(documents)).repetitions()
    sampled_words = col("size") * col("copies")
    return repetitions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    corpus = Corpus(spark, folder)
    return flag_contaminated(corpus.table("documents"), corpus.table("benchmark"))


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. By default, the tokenizer is loaded from ``TOKENIZER_DIR``."""
    counter = TokenCounter.from_file(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    documents = Corpus(spark, folder).table("documents")
    counts = documents.select(
        "doc_id", n_bytes.alias("n_bytes"), counter.count().alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors = (
        Corpus(spark, folder)
        .table("embeddings")
        .select("vec_id", quantize("embedding", 64).alias("vector"))
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_classes(Corpus(spark, folder).table("documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category and the matching sentences."""
    scanned = scan_licenses(Corpus(spark, folder).table("documents"))
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentences")}
    )


def _select_predictions(
    corpus: Corpus, fold: tuple[int, int], prediction: Column
) -> DataFrame:
    return corpus.table("documents").select(
        "doc_id", in_fold(*fold).alias("held_out"), prediction
    )
