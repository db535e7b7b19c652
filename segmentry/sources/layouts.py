"""Text and Parquet storage layouts for segmentation models, with one model per (mask, k)."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    split,
    split_part,
    struct,
    substring,
    substring_index,
    when,
)

from segmentry.bounded import collect_with_limit, create_small_df
from segmentry.functions.masks import ModelName
from segmentry.sources.files import (
    read_json,
    fail_if_exists,
    list_subfolders,
    write_json,
)
from segmentry.sources.journal import Journal

ASSIGNMENT_SCHEMA = (
    "mask string, k int, cluster int, user_id string, features array<double>"
)
CENTROID_SCHEMA = "mask string, k int, cluster int, centroid array<double>"
# Spark readers ignore files whose names start with an underscore.
ORIGIN_FILE = "_origin.json"
# The mask is part of a folder name, which file systems limit to 255 bytes.
MAX_MASK_LENGTH = 240


class Layout(Protocol):
    """Storage interface for the models produced by a run."""

    resumes: bool
    """Whether a run using this layout resumes from previously saved models."""

    def pending(self, models: Sequence[ModelName]) -> list[ModelName]:
        """Return the models that still need to be fitted and saved."""

    def models(self) -> list[ModelName]:
        """List the saved models."""

    def save(
        self,
        mask: str,
        k: int,
        assignments_df: DataFrame,
        centroids: np.ndarray,
        origin: Mapping | None = None,
    ) -> None:
        """Save a model and its provenance. ``assignments_df`` has ``cluster``, ``user_id`` and ``features``."""

    def read_origin(self, mask: str, k: int) -> dict:
        """Return a saved model's provenance metadata, or an empty dict if none was recorded."""

    def read_assignments(self) -> DataFrame:
        """Read the assignments of all saved models, using ``ASSIGNMENT_SCHEMA``."""

    def read_centroids(self) -> DataFrame:
        """Read the centroids of all saved models, using ``CENTROID_SCHEMA``."""


class TextLayout:
    """Stores each model as text in two folders, which must not already exist.

    ``<base>/<mask>/<k>`` has one ``(cluster,user_id,f0,f1,...)`` line per point, and ``<base>/Centroid<mask>/<k>``
    has one coordinate per line, ordered by cluster. Values round-trip without loss of precision.
    """

    resumes = False

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def assignment_folder(self, mask: str, k: int) -> str:
        """Return the path to a model's assignments."""
        return f"{self.base}/{mask}/{k}"

    def centroid_folder(self, mask: str, k: int) -> str:
        """Return the path to a model's centroids."""
        return f"{self.base}/Centroid{mask}/{k}"

    def models(self) -> list[ModelName]:
        """List the saved models from their folder names. Masks remain strings to preserve leading zeros."""
        masks = [
            name
            for name in list_subfolders(self.spark, self.base)
            if re.fullmatch("[01]+", name)
        ]
        subfolders = [
            (mask, name)
            for mask in masks
            for name in list_subfolders(self.spark, f"{self.base}/{mask}")
        ]
        saved_models = [
            (mask, int(name)) for mask, name in subfolders if name.isdecimal()
        ]
        if not saved_models:
            raise FileNotFoundError(f"no saved models under {self.base}")
        return saved_models

    def pending(self, models: Sequence[ModelName]) -> list[ModelName]:
        _validate_mask_lengths(models)
        for model in models:
            fail_if_exists(
                self.spark, self.assignment_folder(*model), self.centroid_folder(*model)
            )
        return list(models)

    def save(
        self,
        mask: str,
        k: int,
        assignments_df: DataFrame,
        centroids: np.ndarray,
        origin: Mapping | None = None,
    ) -> None:
        fields = concat_ws(
            ",", "cluster", "user_id", col("features").cast("array<string>")
        )
        assignments_df.select(concat(lit("("), fields, lit(")"))).write.text(
            self.assignment_folder(mask, k)
        )
        coordinates_df = create_small_df(
            self.spark, centroids.reshape(-1, 1), "number double"
        )
        coordinates_df.select(col("number").cast("string")).write.text(
            self.centroid_folder(mask, k)
        )
        if origin:
            write_json(
                self.spark, f"{self.centroid_folder(mask, k)}/{ORIGIN_FILE}", origin
            )

    def read_origin(self, mask: str, k: int) -> dict:
        return read_json(self.spark, f"{self.centroid_folder(mask, k)}/{ORIGIN_FILE}")

    def read_assignments(self) -> DataFrame:
        folders_by_dim = defaultdict(list)
        for mask, k in self.models():
            folders_by_dim[mask.count("1")].append(self.assignment_folder(mask, k))
        dfs = [
            _parse_assignments(self._read_text(folders), dim)
            for dim, folders in folders_by_dim.items()
        ]
        return reduce(DataFrame.unionByName, dfs)

    def read_centroids(self) -> DataFrame:
        coordinates_by_model = {model: [] for model in self.models()}
        text_df = self._read_text(
            [self.centroid_folder(*model) for model in coordinates_by_model]
        )
        sort_key = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        lines = collect_with_limit(
            text_df.select(sort_key, *_model_columns_from_path(), "value"),
            "centroid coordinates",
        )
        for _, mask, k, value in sorted(lines):
            coordinates_by_model[mask, k].append(float(value))
        rows = []
        for (mask, k), values in coordinates_by_model.items():
            expected = k * mask.count("1")
            if len(values) != expected:
                raise ValueError(
                    f"{self.centroid_folder(mask, k)} holds {len(values)} numbers instead of {expected}"
                )
            rows += _centroid_rows(mask, k, np.reshape(values, (k, -1)))
        return create_small_df(self.spark, rows, CENTROID_SCHEMA)

    def _read_text(self, folders: list[str]) -> DataFrame:
        return self.spark.read.text(folders, lineSep="\n")


class ParquetLayout:
    """Typed, resumable Parquet output: completed models are skipped and partially written ones are recomputed."""

    resumes = True

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self._journal = Journal(spark, base)

    def models(self) -> list[ModelName]:
        return [
            (mask, int(k))
            for mask, k in (name.split("-k") for name in self._journal.entries)
        ]

    def pending(self, models: Sequence[ModelName]) -> list[ModelName]:
        _validate_mask_lengths(models)
        return [model for model in models if model not in self.models()]

    def save(
        self,
        mask: str,
        k: int,
        assignments_df: DataFrame,
        centroids: np.ndarray,
        origin: Mapping | None = None,
    ) -> None:
        keyed_df = assignments_df.select(
            lit(mask).alias("mask"), lit(k).alias("k"), "cluster", "user_id", "features"
        )
        centroids_df = create_small_df(
            self.spark, _centroid_rows(mask, k, centroids), CENTROID_SCHEMA
        )
        with self._journal.add(f"{mask}-k{k}") as folder:
            centroids_df.write.parquet(f"{folder}/centroids")
            keyed_df.write.parquet(f"{folder}/assignments")
            if origin:
                write_json(self.spark, f"{folder}/{ORIGIN_FILE}", origin)

    def read_origin(self, mask: str, k: int) -> dict:
        return read_json(
            self.spark, f"{self._journal.entries[f'{mask}-k{k}']}/{ORIGIN_FILE}"
        )

    def read_assignments(self) -> DataFrame:
        return self._read("assignments", ASSIGNMENT_SCHEMA)

    def read_centroids(self) -> DataFrame:
        return self._read("centroids", CENTROID_SCHEMA)

    def _read(self, subfolder: str, schema: str) -> DataFrame:
        if not self._journal.entries:
            raise FileNotFoundError(f"no saved models under {self._journal.path}")
        folders = [f"{folder}/{subfolder}" for folder in self._journal.entries.values()]
        return self.spark.read.schema(schema).parquet(*folders)


LAYOUTS = {"text": TextLayout, "parquet": ParquetLayout}


def read_clusters(layout: Layout) -> DataFrame:
    """Return every cluster of the saved models with its ``centroid`` and point count ``n`` (0 if empty)."""
    join_keys = ["mask", "k", "cluster"]
    sizes_df = layout.read_assignments().groupBy(*join_keys).agg(count("*").alias("n"))
    return layout.read_centroids().join(sizes_df, join_keys, "left").fillna({"n": 0})


def read_model(layout: Layout, mask: str, k: int) -> np.ndarray:
    """Return the centroids of a saved model, one row per cluster."""
    rows = collect_with_limit(
        layout.read_centroids().filter((col("mask") == mask) & (col("k") == k)),
        "centroids",
        k,
    )
    if not rows:
        raise FileNotFoundError(f"no saved model for mask {mask} with k = {k}")
    return np.array([row.centroid for row in sorted(rows)])


def _validate_mask_lengths(models: Sequence[ModelName]) -> None:
    if any(len(mask) > MAX_MASK_LENGTH for mask, _ in models):
        raise ValueError(
            f"a mask names a folder, so a vocabulary can have at most {MAX_MASK_LENGTH} tags"
        )


def _centroid_rows(mask: str, k: int, centroids: np.ndarray) -> list[tuple]:
    return [
        (mask, k, cluster, centroid)
        for cluster, centroid in enumerate(centroids.tolist())
    ]


def _model_columns_from_path() -> list[Column]:
    """Extract ``mask`` and ``k`` from the last two folders in each row's source file path."""
    path_suffix = substring_index("_metadata.file_path", "/", -3)
    mask = substring_index(substring_index(path_suffix, "/", 1), "Centroid", -1)
    return [
        mask.alias("mask"),
        split_part(path_suffix, lit("/"), lit(2)).cast("int").alias("k"),
    ]


def _parse_assignments(text_df: DataFrame, dim: int) -> DataFrame:
    """Parse assignment lines, indexing features from the right because IDs may contain commas and parentheses."""
    line = col("value")
    validated_line = when(
        line.rlike(rf"(?s)\A\(\d+,.*(?:,[^,]+){{{dim}}}\)\z"), line
    ).otherwise(raise_error(concat(lit("not an assignment: "), line)))
    fields_df = text_df.select(
        *_model_columns_from_path(),
        split(substring(validated_line, 2, length(line) - 2), ",").alias("fields"),
    )
    return fields_df.select(
        "mask",
        "k",
        col("fields")[0].cast("int").alias("cluster"),
        array_join(F.slice("fields", 2, size("fields") - dim - 1), ",").alias(
            "user_id"
        ),
        F.slice("fields", -dim, dim).cast("array<double>").alias("features"),
    )
