"""Detect benchmark contamination in training documents using spaced-seed hashing in pure Spark SQL.

A mask such as ``1110100111`` hashes the words at its 1 positions and ignores the rest, so substitutions at its 0
positions do not change the hash. Every position of every document is hashed with each mask and joined to the
benchmark's hashes. Candidate matches are then verified by comparing the two texts word by word around the hits.

Words are lowercased runs of letters and digits. Null or empty texts have no words and never match. Benchmark items with
the same word sequence are deduplicated, keeping the smallest ``item_id``. Results depend only on the text, so duplicate
rows and rows with a null id are handled like any other row.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    concat,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from segmentry.llm.rows import left_join_as_struct, text_digest
from segmentry.llm.texts import NON_WORD_PATTERN
from segmentry.operators.columns import with_columns_evaluated_once
from segmentry.operators.skew import skew_join
from segmentry.workspace import checkpoint_to_parquet


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words that match with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than every mask are ignored.
    The ``masks`` must be lossless (Kucherov et al., 2005): for any set of substituted positions, some mask placement
    avoids all of them. The masks therefore affect performance but not which overlaps are found.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {start + i for i in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss a window in which the words {substituted} are replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the longest overlap for each alignment of a ``doc_id`` with an ``item_id``.

    ``doc_start`` and ``item_start`` are the overlap's zero-based word offsets, and ``n_words`` is its length.
    """
    doc_keys = documents.select("doc_id", text_digest("text").alias("key"))
    return skew_join(
        doc_keys, _find_verified_overlaps(documents, benchmark, rule), "key", "inner"
    ).drop("key", "item")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and ``longest_overlap`` in words."""
    overlaps_by_key = _find_verified_overlaps(documents, benchmark, rule).groupBy("key")
    summary = overlaps_by_key.agg(
        count_distinct("item").alias("n_items"),
        F.max("n_words").alias("longest_overlap"),
    )
    doc_stats = skew_join(
        documents.select("doc_id", text_digest("text").alias("key")),
        checkpoint_to_parquet(summary),
        "key",
    )
    doc_stats = doc_stats.fillna({"n_items": 0, "longest_overlap": 0})
    return doc_stats.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "longest_overlap",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item, preserving all columns."""
    contaminated_keys = (
        _find_verified_overlaps(documents, benchmark, rule)
        .select("key", lit(True).alias("found"))
        .distinct()
    )
    return (
        left_join_as_struct(
            documents, text_digest("text"), checkpoint_to_parquet(contaminated_keys)
        )
        .filter("found IS NULL")
        .select("row.*")
    )


def _find_verified_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find the overlaps of each distinct text, identified by its digest ``key``. Only texts with a hit are shuffled."""
    items = benchmark.groupBy(_word_hashes("text").alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = checkpoint_to_parquet(items.withColumn("item", xxhash64("words")))
    seed_index = _explode_seeds(
        items.select("item", "words", size("words").alias("item_size")), rule
    )
    seed_index = checkpoint_to_parquet(
        seed_index.filter("seed IS NOT NULL").withColumnRenamed("place", "item_place")
    )

    texts = documents.select(text_digest("text").alias("key"), "text")
    hits = checkpoint_to_parquet(
        skew_join(
            _explode_seeds(
                texts.select("key", _word_hashes("text").alias("words")), rule
            ),
            seed_index,
            "seed",
            "inner",
        )
        .groupBy(
            "key",
            "item",
            "item_size",
            (col("place") - col("item_place")).alias("shift"),
        )
        .agg(
            F.min("item_place").alias("first_hit"),
            F.max("item_place").alias("last_hit"),
        )
    )

    candidates = skew_join(
        texts, checkpoint_to_parquet(hits.select("key").distinct()), "key", "inner"
    ).dropDuplicates(["key"])
    start = greatest(col("first_hit") - rule.window, -col("shift"), lit(0))
    stop = least(
        col("last_hit") + rule.window, size("words") - col("shift"), "item_size"
    )
    candidate_spans = (
        candidates.select("key", _word_hashes("text").alias("words"))
        .join(hits, "key")
        .withColumns(
            {
                "start": start,
                "ours": F.slice("words", start + col("shift") + 1, stop - start),
            }
        )
        .drop("words")
    )
    is_short_item = col("item_size") < rule.window
    longest_match = _longest_match(when(is_short_item, 0).otherwise(rule.substitutions))
    aligned = skew_join(candidate_spans, items, "item", "inner")
    matches = with_columns_evaluated_once(
        with_columns_evaluated_once(aligned, {"breaks": _mismatch_positions()}),
        {"stretch": longest_match},
    )
    item_start = col("start") + col("stretch.start")
    return checkpoint_to_parquet(
        matches.filter(
            col("stretch.n_words") >= least("item_size", lit(rule.window))
        ).select(
            "key",
            "item",
            "item_id",
            (item_start + col("shift")).alias("doc_start"),
            item_start.alias("item_start"),
            "stretch.n_words",
        )
    )


def _word_hashes(text_col: str) -> Column:
    """Tokenize a text column into lowercase words and hash each word."""
    return transform(
        array_remove(split(lower(text_col), NON_WORD_PATTERN), ""),
        lambda word: xxhash64(word),
    )


def _explode_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and mask. ``seed`` is null if the mask does not fit."""
    words, position = col("words"), col("place")
    seeds = [
        when(
            position + offsets[-1] < size(words),
            xxhash64(lit(mask_index), *[words[position + i] for i in offsets]),
        )
        for mask_index, offsets in enumerate(rule.offsets)
    ]
    # Use an outer explode: with an inner one, Spark adds a filter that tokenizes every text a second time.
    exploded = texts.select("*", posexplode_outer(words).alias("place", "word"))
    return exploded.withColumn("seed", explode(array(*seeds))).drop("words", "word")


def _mismatch_positions() -> Column:
    """Return the positions where the document span ``ours`` differs from the item's ``words``, offset by ``start``.

    The result is wrapped in two sentinels: -1 and the span's length.
    """
    doc_words = col("ours")
    positions = sequence(lit(0), size(doc_words) - 1)
    mismatches = F.filter(
        positions,
        lambda position: doc_words[position] != col("words")[col("start") + position],
    )
    return concat(array(lit(-1)), mismatches, array(size(doc_words)))


def _longest_match(max_substitutions: Column) -> Column:
    """Return ``n_words`` and ``start`` of the longest span with at most ``max_substitutions`` mismatches.

    Mismatch positions are read from ``breaks``. Ties go to the last span.
    """
    mismatches = col("breaks")

    def span_after_mismatch(position: Column, index: Column) -> Column:
        end = mismatches[least(index + max_substitutions + 1, size(mismatches) - 1)]
        return struct(
            (end - position - 1).alias("n_words"), (position + 1).alias("start")
        )

    return array_max(transform(mismatches, span_after_mismatch))
