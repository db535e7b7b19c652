"""Mix data sources according to target weights, with a cap on the number of epochs per source.

The budget is allocated to sources in proportion to their weights. When a source reaches its cap, the excess is
redistributed to the others by weight. Each document is then included once per full epoch of its source. For the
remaining partial epoch, documents are sampled in a seeded random order until the target is met to within half a
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from segmentry.functions.chance import DEFAULT_SEED
from segmentry.llm.rows import left_join_as_struct
from segmentry.operators.ranks import value_distribution
from segmentry.operators.skew import skew_join
from segmentry.workspace import checkpoint_to_parquet

# Sampling hashes are split into 2 ** SLOT_BITS buckets (slots). Only the slot containing a source's cutoff is sorted.
SLOT_BITS = 12


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def round_robin_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = documents.select(
        struct(col("source").isNull(), "source").alias("value")
    ).distinct()
    weight = lit(list(cycle))[(col("below") % len(cycle)).cast("int")]
    ranked = value_distribution(sources.withColumn("column", lit("source")), ["column"])
    return ranked.select("value.source", weight.alias("weight"))


class SourceMixture:
    """A sampling plan that sets the number of copies of each document. Requires ``doc_id`` and ``source`` columns.

    ``weights`` gives a ``weight`` per ``source``; null is a valid source. Sources with no positive weight or with zero
    size are excluded. ``size`` is an integer column that defaults to the word count of ``text``, with nulls treated
    as 0. ``budget`` defaults to the total size of all documents; if it exceeds the sum of the caps, every weighted
    source is repeated up to its cap. Rows with the same source and id, including a null id, are sampled together.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        size: Column | None = None,
        budget: float | None = None,
        max_epochs: int = 3,
        seed: int = DEFAULT_SEED,
    ):
        self._documents = documents
        self._seed = seed
        size = word_count() if size is None else coalesce(size.cast("bigint"), lit(0))
        self._sizes = checkpoint_to_parquet(
            documents.select("doc_id", "source", size.alias("size"))
        )
        sources = checkpoint_to_parquet(
            self._sizes.unionByName(
                weights.select("source", col("weight").cast("double")),
                allowMissingColumns=True,
            )
            .groupBy(_source_key().alias("key"))
            .agg(
                F.sum("size").alias("source_size"),
                greatest(F.max("weight"), lit(0.0)).alias("weight"),
            )
            .filter("source_size IS NOT NULL")
        )
        targets = _allocate_budget(sources, budget, max_epochs)
        self._plan = checkpoint_to_parquet(
            targets.join(self._last_draws(targets), "key", "left")
        )

    def repetitions(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and number of ``copies``."""
        with_plan = left_join_as_struct(self._sizes, _source_key(), self._plan)
        return with_plan.select(
            "row.*", "source_size", "target", self._copies().alias("copies")
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per copy. Adds or overwrites ``epoch``, the zero-based copy index."""
        with_plan = left_join_as_struct(
            self._documents, _source_key(), self._plan
        ).filter(self._copies() > 0)
        repeated = with_plan.select(
            "row", explode(sequence(lit(0), self._copies() - 1)).alias("epoch")
        )
        return repeated.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")

    def _draw(self) -> Column:
        return xxhash64(lit(self._seed), "row.doc_id")

    def _slot(self) -> Column:
        return shiftright(self._draw(), 64 - SLOT_BITS)

    def _copies(self) -> Column:
        in_partial_epoch = (self._slot() < col("last_slot")) | (
            self._draw() <= col("last_draw")
        )
        return col("epochs") + when(in_partial_epoch, 1).otherwise(0)

    def _last_draws(self, targets: DataFrame) -> DataFrame:
        """Find the sampling cutoff for each source with a partial epoch (``rest`` > 0).

        ``last_slot`` is the slot containing the cutoff, and ``last_draw`` is the largest hash sampled from it, if any.
        """

        def sum_preceding_sizes(order_col: str) -> Column:
            return F.sum("size").over(
                Window.partitionBy("key").orderBy(order_col)
            ) - col("size")

        def sum_sizes_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
            return df.groupBy("key", "rest", *group_cols).agg(
                F.sum("row.size").alias("size")
            )

        slots = sum_sizes_by(
            left_join_as_struct(self._sizes, _source_key(), targets),
            self._slot().alias("last_slot"),
        )
        slots = slots.withColumn("rest", col("rest") - sum_preceding_sizes("last_slot"))
        cutoff_slots = checkpoint_to_parquet(
            slots.filter("rest > 0 AND rest <= size").drop("size")
        )
        cutoff_slot_rows = left_join_as_struct(
            self._sizes, _source_key(), cutoff_slots
        ).filter(self._slot() == col("last_slot"))
        sizes_by_hash = sum_sizes_by(
            cutoff_slot_rows, "last_slot", self._draw().alias("draw")
        )
        sizes_by_hash = sizes_by_hash.withColumn(
            "is_taken", sum_preceding_sizes("draw") + col("size") / 2 < col("rest")
        )
        return sizes_by_hash.groupBy("key", "last_slot").agg(
            F.max(when(col("is_taken"), col("draw"))).alias("last_draw")
        )


def _source_key() -> Column:
    """Build a null-safe join key from ``source``. Null fields inside structs compare equal in a join."""
    return struct("source")


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` size, split into full ``epochs`` and a remainder, ``rest``.

    Uses water-filling: the size allocated per unit of weight never decreases, so a capped source stays capped.
    """
    size = col("source_size")
    weight = col("weight")
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= size * max_epochs
        aggregates = [
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            *aggregates
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        remaining_budget = (total_size if budget is None else budget) - max_epochs * (
            capped_size or 0
        )
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
    target = least(weight * size_per_weight, size * max_epochs)
    epochs = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )
