"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two texts share an edge if their sketches match in an LSH band and their exact weighted Jaccard similarity meets the
threshold. Each connected component is a duplicate class. Candidate pairs are never materialized. Instead, texts are
partitioned into tiles of bounded size, and each task finds the edges within one tile or between two:

1. Each text is assigned to a tile of its leader, the lowest-rarity text in its largest LSH bucket. The leader is
   replicated to all its tiles, so even a huge group of near duplicates is merged with one comparison per text.
2. Buckets that still span multiple classes and multiple tiles are resolved exactly by comparing tiles pairwise. Tiles
   of the same class are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from segmentry.functions.chance import DEFAULT_SEED
from segmentry.llm.rows import left_join_as_struct, text_digest
from segmentry.llm.shingle_weights import build_shingle_vectors
from segmentry.llm.texts import sanitize_text
from segmentry.llm.weighted_minhash import band_hashes, find_spanning_edges
from segmentry.operators.components import connected_components
from segmentry.operators.skew import skew_join, salted_join
from segmentry.workspace import checkpoint_to_parquet

# A text's load is its shared shingle count plus a fixed overhead, which also bounds the number of texts per tile.
TILE_LOAD = 1 << 18
BASE_LOAD_PER_TEXT = 128


@dataclass(frozen=True)
class SimilarityOptions:
    """Options for near-duplicate matching. The default bands give 99.96% recall for pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    rows_per_band: int = 5
    seed: int = DEFAULT_SEED


def find_duplicate_classes(
    documents: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``keep`` (whether they are equal).

    Case and punctuation are ignored, and a text shorter than a shingle becomes a single shingle. Identical texts always
    share a class, even if they have no words, and count once in document frequencies. Rows with a null text or id never
    match and are kept. Rows that share an id are treated as one document, and only one of their texts is compared.
    """
    key = when(col("doc_id").isNotNull(), text_digest("text"))
    keyed = documents.select(col("doc_id").cast("bigint"), key.alias("key"), "text")
    fingerprints = checkpoint_to_parquet(
        keyed.select("doc_id", "key", octet_length("text").alias("size"))
    )
    unique_keys = checkpoint_to_parquet(
        fingerprints.dropna()
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("id"),
            F.max("size").alias("size"),
            count("*").alias("copies"),
        )
    )
    n_texts, n_bytes = unique_keys.agg(count("*"), F.sum("size")).first()
    with_canonical_id = skew_join(
        keyed.dropna(subset=["doc_id", "text"]),
        unique_keys.filter("copies > 1").select("key", "id"),
        "key",
    )
    texts = (
        with_canonical_id.filter("id IS NULL OR id = doc_id")
        .select("doc_id", sanitize_text("text"))
        .toDF("id", "text")
    )

    vectors = checkpoint_to_parquet(
        build_shingle_vectors(
            texts, n_texts, n_bytes or 0, options.shingle_words, options.threshold
        )
    )
    sketches = checkpoint_to_parquet(_build_sketches(vectors, options))
    components = _find_components(
        sketches, vectors.join(sketches.select("id", "bands"), "id"), options.threshold
    )

    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    node_classes = salted_join(components, class_ids, "component").select(
        col("node").alias("id"), "class_id"
    )
    doc_classes = salted_join(
        fingerprints,
        unique_keys.join(node_classes, "id", "left").select("key", "id", "class_id"),
        "key",
    )
    class_id = coalesce("class_id", "id", "doc_id")
    return doc_classes.select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("doc_id")).alias("keep"),
    )


def drop_near_duplicates(
    documents: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each class from ``find_duplicate_classes``, with all its columns."""
    classes_by_doc = (
        find_duplicate_classes(documents, options)
        .dropna()
        .groupBy(col("doc_id").alias("key"))
    )
    duplicate_ids = classes_by_doc.agg(
        F.max("keep").alias("keep"), count("*").alias("n")
    ).filter("NOT keep OR n > 1")
    flagged = left_join_as_struct(
        documents,
        col("doc_id").cast("bigint"),
        checkpoint_to_parquet(duplicate_ids.drop("n")),
    )
    deduplicated = flagged.filter("keep").dropDuplicates(["key"])
    return flagged.filter("keep IS NULL").unionByName(deduplicated).select("row.*")


def _build_sketches(vectors: DataFrame, options: SimilarityOptions) -> DataFrame:
    """Build a sketch of each text with the columns used for partitioning: ``id``, ``rarity``, ``load``, ``bands``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = band_hashes(
                batch, options.bands, options.rows_per_band, options.seed
            )
            yield batch.select(["id", "rarity", "load"]).append_column("bands", bands)

    with_load = vectors.withColumn("load", size("weights") + BASE_LOAD_PER_TEXT)
    return with_load.mapInArrow(
        sketch_batches, "id bigint, rarity double, load int, bands array<bigint>"
    )


def _find_components(
    sketches: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the connected ``component`` of each ``node``, a text with at least one edge."""
    bucket_members = sketches.select(
        "id", "rarity", "load", explode("bands").alias("bucket")
    )
    bucket_stats = struct(
        count("*").alias("n"), F.min(struct("rarity", "id"))["id"].alias("leader")
    )
    candidate_buckets = (
        bucket_members.groupBy("bucket")
        .agg(bucket_stats.alias("head"))
        .filter("head.n > 1")
    )
    candidates = checkpoint_to_parquet(
        salted_join(bucket_members, candidate_buckets, "bucket", "inner")
        .groupBy("id", "load")
        .agg(
            F.max("head")["leader"].alias("leader"),
            collect_list("bucket").alias("buckets"),
        )
    )
    tiled = _tiled(candidates, col("leader"))
    visitors = tiled.select(
        explode(array("id", "leader")).alias("id"), col("tile").alias("task")
    ).distinct()
    edges = _links(
        visitors.selectExpr("*", "id AS side", "id AS known"), vectors, threshold
    )
    components = connected_components(edges)

    with_component = tiled.join(components.toDF("id", "known"), "id", "left")
    unresolved = _filter_unresolved(
        with_component.withColumn("known", coalesce("known", "id"))
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        edges.union(_links(_assign_comparison_tasks(unresolved), vectors, threshold))
    )


def _tiled(texts: DataFrame, group_key: Column) -> DataFrame:
    """Hash-partition each group into tiles based on its load, adding ``group``, ``parts`` (tile count) and ``tile``."""
    with_group = texts.withColumn("group", group_key)
    tile_counts = with_group.groupBy("group").agg(
        ceil(F.sum("load") / TILE_LOAD).alias("parts")
    )
    with_tile_count = skew_join(
        with_group, checkpoint_to_parquet(tile_counts.filter("parts > 1")), "group"
    ).fillna({"parts": 1})
    return with_tile_count.withColumn(
        "tile", xxhash64("group", pmod(xxhash64("id"), col("parts")))
    )


def _filter_unresolved(texts: DataFrame) -> DataFrame:
    """Keep only the ``buckets`` that span multiple classes and multiple tiles, and the texts in them."""
    bucket_members = texts.select(
        "id", "load", "leader", "known", "tile", explode("buckets").alias("bucket")
    )
    is_mixed = (F.min("known") != F.max("known")) & (F.min("tile") != F.max("tile"))
    mixed_buckets = (
        bucket_members.groupBy("bucket")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
    )
    return checkpoint_to_parquet(
        salted_join(bucket_members, mixed_buckets, "bucket", "inner")
        .groupBy("id", "load", "leader", "known", col("tile").alias("first_tile"))
        .agg(collect_list("bucket").alias("buckets"))
    )


def _assign_comparison_tasks(unresolved: DataFrame) -> DataFrame:
    """Assign each text to one ``task`` per tile of every group it shares a bucket with.

    Each large class forms its own group. Small classes are grouped by leader, and only those groups are compared with
    themselves.
    """
    class_loads = unresolved.groupBy("known").agg(
        (F.sum("load") > TILE_LOAD / 4).alias("is_large")
    )
    flagged = skew_join(
        unresolved, checkpoint_to_parquet(class_loads.filter("is_large")), "known"
    ).fillna({"is_large": False})
    tiled = _tiled(flagged, xxhash64("is_large", expr("IF(is_large, known, leader)")))
    bucket_members = tiled.withColumn("bucket", explode("buckets")).drop("buckets")
    bucket_groups = bucket_members.selectExpr(
        "bucket", "group AS other", "parts AS other_parts"
    ).distinct()
    comparisons = (
        salted_join(bucket_members, bucket_groups, "bucket", "inner")
        .filter("NOT is_large OR group != other")
        .select("id", "known", "first_tile", "tile", "other", "other_parts")
        .distinct()
        .withColumn("part", explode(sequence(lit(0), col("other_parts") - 1)))
    )
    other_tile = xxhash64("other", "part")
    task_id = xxhash64(least("tile", other_tile), greatest("tile", other_tile))
    side = when(col("tile") == other_tile, col("first_tile")).otherwise(col("tile"))
    return comparisons.select("id", task_id.alias("task"), side.alias("side"), "known")


def _links(visitors: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Run ``find_spanning_edges`` on the texts that ``visitors`` assigns to each ``task``."""
    vectors_by_task = vectors.join(visitors, "id").groupBy("task")
    return checkpoint_to_parquet(
        vectors_by_task.applyInArrow(
            lambda table: find_spanning_edges(table, threshold), "a bigint, b bigint"
        )
    )
