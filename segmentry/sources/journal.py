"""Crash-safe, append-only output using commit markers."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from segmentry.sources.files import create_marker, exists, list_subfolders

COMPLETE_MARKER = "_COMPLETE"
ENTRY_FOLDER_PATTERN = re.compile(r"(?P<number>\d{8})-(?P<name>.+)")


class Journal:
    """A directory of named entries, such as models or batches, that become visible only once committed.

    Each attempt writes to its own directory and creates a commit marker last. Nothing is renamed, overwritten or
    deleted, so commits are also safe on object stores, and a partial write can simply be retried. A journal
    supports one writer application at a time, and an instance sees only the entries committed before it was
    opened plus its own.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        attempts = [
            match
            for dir_name in list_subfolders(spark, path)
            if (match := ENTRY_FOLDER_PATTERN.fullmatch(dir_name))
        ]
        self._attempts = max(
            (int(attempt["number"]) for attempt in attempts), default=0
        )
        self._lock = threading.Lock()
        self.entries: dict[str, str] = {
            attempt["name"]: f"{path}/{attempt[0]}"
            for attempt in attempts
            if exists(spark, f"{path}/{attempt[0]}/{COMPLETE_MARKER}")
        }
        """Directories of committed entries, keyed by name and ordered oldest first."""

    @contextmanager
    def add(self, name: str) -> Iterator[str]:
        """Yield a new directory path to write to, and commit the entry if the ``with`` block exits without error."""
        with self._lock:
            self._attempts += 1
            entry_dir = f"{self.path}/{self._attempts:08d}-{name}"
        yield entry_dir
        create_marker(self.spark, f"{entry_dir}/{COMPLETE_MARKER}")
        self.entries[name] = entry_dir

    def write(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as an entry, unless an entry with that name is already committed."""
        if name not in self.entries:
            with self.add(name) as entry_dir:
                df.write.parquet(entry_dir)

    def read(self, schema: str, *names: str) -> DataFrame:
        """Read the named entries into a single DataFrame."""
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[self.entries[name] for name in names]
        )

    def read_latest(self, schema: str) -> DataFrame:
        """Read the latest entry, or return an empty DataFrame if the journal is empty."""
        return self.read(schema, *list(self.entries)[-1:])
