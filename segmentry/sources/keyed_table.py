"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from segmentry.operators.skew import latest_per_key, filter_by_keys
from segmentry.sources.journal import Journal

SNAPSHOT_PREFIX = "snapshot-"
MERGES_PER_SNAPSHOT = 16


class KeyedTable:
    """A table with one current row per key: the row with the highest ``version`` values (NULL sorts lowest).

    A merge only appends its batch, so its cost scales with batch size rather than table size. Reads deduplicate
    to the latest row per key, and periodic snapshots limit the number of rows to deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str],
    ):
        self.schema = schema
        self.keys = list(keys)
        self.version = list(version)
        self._journal = Journal(spark, path)

    def batches(self) -> list[str]:
        """Return the names of the merged batches, in merge order."""
        return [
            name
            for name in self._journal.entries
            if not name.startswith(SNAPSHOT_PREFIX)
        ]

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Upsert a batch with at most one row per key. Idempotent for a given batch name."""
        self._journal.write(batch_name, df.to(StructType.fromDDL(self.schema)))
        if len(self._live_entries()) > MERGES_PER_SNAPSHOT:
            self._journal.write(
                f"{SNAPSHOT_PREFIX}{len(self._journal.entries)}", self.read()
            )

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, keeping the latest row for each key."""
        return latest_per_key(df, self.keys, struct(*self.version))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.newest(self._stored())

    def versions_of(self, wanted: DataFrame) -> DataFrame:
        """Return current and possibly older rows for the keys in ``wanted``. Scans the table without shuffling it."""
        return filter_by_keys(self._stored(), wanted.select(*self.keys))

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._journal.read(self.schema, batch_name)

    def _stored(self) -> DataFrame:
        return self._journal.read(self.schema, *self._live_entries())

    def _live_entries(self) -> list[str]:
        names = list(self._journal.entries)
        return names[
            max(
                (
                    index
                    for index, name in enumerate(names)
                    if name.startswith(SNAPSHOT_PREFIX)
                ),
                default=0,
            ) :
        ]
