"""Slow and obvious versions of what the library does, without Spark."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

ATTRIBUTES = (
    "Reputation",
    "CreationDate",
    "LastAccessDate",
    "Views",
    "UpVotes",
    "DownVotes",
)
LANGUAGES = ("scala", "java", "php")


def attributes(line: str | None) -> dict[str, str]:
    """Read a line character by character."""
    found, name, place, line = {}, "", 0, line or ""
    while place < len(line):
        if (
            name
            and line.startswith('="', place)
            and (end := line.find('"', place + 2)) >= 0
        ):
            found[name], place = line[place + 2 : end], end
        name = "" if line[place] in ' \t\n\v\f\r="' else name + line[place]
        place += 1
    return found


def parse_number(text: str) -> float | None:
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE ") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def parse_date(text: str) -> date | None:
    try:
        found = date.fromisoformat(text[:10])
    except ValueError:
        return None
    return found if found.isoformat() == text[:10] else None


def parse_feature(record: dict[str, str], attribute: str) -> float | None:
    if not (text := record.get(attribute)):
        return 0.0
    if attribute.endswith("Date"):
        return parse_date(text) and float((date(2016, 12, 25) - parse_date(text)).days)
    return parse_number(text)


def parse_tags(record: dict[str, str]) -> list[str]:
    return [
        tag.lower()
        for tag in re.findall("&lt;(.*?)&gt", record.get("Tags", ""), re.DOTALL)
    ]


def percentages(counts: Sequence[float]) -> list[float]:
    total = 0.0
    for count in counts:
        total += count
    return [count / (total or 1) * 100 for count in counts]


def fold(flags: Sequence[Sequence[float]]) -> list[float]:
    """The legacy profile of one asker's questions."""
    profile = list(flags[0])
    for scala, java, _ in flags[1:]:
        profile = percentages([profile[0] + scala, profile[1] + java, 2 * profile[2]])
    return profile


class Users(NamedTuple):
    """Kept user lines: each table row merged with its attributes, and the unscaled and scaled vectors."""

    records: list[dict]
    raw: np.ndarray
    vectors: np.ndarray

    def column(self, name: str) -> list:
        return [record.get(name) for record in self.records]


class Tables:
    """An export, read into memory."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def records(self, table: str) -> list[dict]:
        key = "line_no" if table.endswith("dump") else "feed_no"
        unique = {row[key]: row for row in self.rows(table)}
        return [attributes(row["raw_line"]) | row for _, row in sorted(unique.items())]

    def users(self, mask: str = "100110", table: str = "users_dump") -> Users:
        names = [name for bit, name in zip(mask, ATTRIBUTES) if bit == "1"]
        parsed = [
            (record, [parse_feature(record, name) for name in names])
            for record in self.records(table)
        ]
        records, values = zip(
            *[
                (record, row)
                for record, row in parsed
                if record.get("AccountId") and None not in row
            ]
        )
        raw = np.array(values)
        in_dump = raw if table == "users_dump" else self.users(mask).raw
        low = in_dump.min(axis=0)
        high = in_dump.max(axis=0)
        return Users(
            list(records),
            raw,
            np.where(high == 0, 0, (raw - low) / np.where(high == 0, 1, high)),
        )

    def questions(self) -> list[dict]:
        owned = [post for post in self.records("posts_dump") if post.get("OwnerUserId")]
        return [post for post in owned if post.get("PostTypeId", "1") == "1"]

    def points(self) -> tuple[list[int], np.ndarray]:
        rows = [
            row for row in self.rows("user_points") if len(row["features"] or []) == 16
        ]
        vectors = {row["point_id"]: np.array(row["features"], float) for row in rows}
        valid = {
            point_id: vector
            for point_id, vector in vectors.items()
            if np.isfinite(vector).all()
        }
        return (
            sorted(valid),
            np.array([valid[point_id] for point_id in sorted(valid)]) + 0.0,
        )

    def centroids(self, feature_set: str, k: int) -> np.ndarray:
        rows = [
            row
            for row in self.rows("start_centroids")
            if (row["feature_set"], row["k"]) == (feature_set, k)
        ]
        return np.array(
            [row["centroid"] for row in sorted(rows, key=lambda row: row["cluster_no"])]
        )


def flags_by_asker(
    questions: Iterable[dict], vocabulary: Sequence[str] = LANGUAGES
) -> dict[str, list[list[float]]]:
    flags = defaultdict(list)
    for question in questions:
        flags[question["OwnerUserId"]].append(
            [float(entry in parse_tags(question)) for entry in vocabulary]
        )
    return dict(flags)


def profiles(
    questions: Iterable[dict], vocabulary: Sequence[str] = LANGUAGES
) -> tuple[list[str], np.ndarray]:
    flags = flags_by_asker(questions, vocabulary)
    return list(flags), np.array(
        [percentages(np.sum(asked, axis=0)) for asked in flags.values()]
    )


def distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Between all pairs, with the squares added from left to right."""
    return np.sqrt(
        sum(
            np.square(vectors[:, [dim]] - others[:, dim])
            for dim in range(vectors.shape[1])
        )
    )


def labels(vectors: np.ndarray, centroids: np.ndarray, tie: float = 0.0) -> np.ndarray:
    apart = distances(vectors, centroids)
    return (apart <= apart.min(axis=1, keepdims=True) + tie).argmax(axis=1)


def sizes(vectors: np.ndarray, centroids: np.ndarray, tie: float = 0.0) -> list[int]:
    return np.bincount(
        labels(vectors, centroids, tie), minlength=len(centroids)
    ).tolist()


def cost(vectors: np.ndarray, centroids: np.ndarray) -> float:
    return float(np.square(distances(vectors, centroids).min(axis=1)).sum())


def within_cluster_cost(vectors: np.ndarray, groups: Sequence) -> float:
    members = [vectors[np.asarray(groups) == group] for group in set(groups)]
    return float(
        sum(np.square(inside - inside.mean(axis=0)).sum() for inside in members)
    )


def means(
    vectors: np.ndarray, groups: np.ndarray, k: int, weights: np.ndarray | None = None
) -> np.ndarray:
    weights = np.ones(len(vectors)) if weights is None else weights
    found = np.zeros((k, vectors.shape[1]))
    for group in set(groups):
        found[group] = np.average(
            vectors[groups == group], axis=0, weights=weights[groups == group]
        )
    return found


class FitResult(NamedTuple):
    centroids: np.ndarray
    passes: int
    converged: bool


def passes(
    vectors: np.ndarray,
    start: np.ndarray,
    weights: np.ndarray | None = None,
    tie: float = 0.0,
    sequential: bool = False,
) -> Iterator[FitResult]:
    """The model after each k-means pass."""
    old = np.array(start, dtype=float)
    for pass_no in range(1, 301):
        new = old.copy()
        for place in np.ndindex(new.shape) if sequential else [...]:
            new[place] = means(vectors, labels(vectors, new, tie), len(new), weights)[
                place
            ]
        converged = bool(np.square(new - old).sum() < 1e-8)
        yield FitResult(new, pass_no, converged)
        if converged:
            return
        old = new


def kmeans(vectors: np.ndarray, start: np.ndarray, **options: object) -> FitResult:
    return list(passes(vectors, start, **options))[-1]


def dbscan(
    ids: Sequence[int], vectors: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    """Each id with its role and segment."""
    near = np.array(
        [distances(vectors, vector[None])[:, 0] <= radius for vector in vectors]
    )
    core = near.sum(axis=1) >= min_points
    segments = np.zeros(len(ids), dtype=np.int64)
    unvisited = core.copy()
    for first in np.argsort(ids):
        reached = (np.arange(len(ids)) == first) & unvisited
        while reached.any():
            segments[reached], unvisited[reached] = ids[first], False
            reached = near[reached].any(axis=0) & unvisited
    found = []
    for place, point_id in enumerate(ids):
        around = segments[near[place] & core]
        role = "core" if core[place] else "border" if len(around) else "noise"
        found.append((point_id, role, int(around.min()) if len(around) else None))
    return found


def pass_log(
    vectors: np.ndarray, start: np.ndarray
) -> list[tuple[int, float, int, float]]:
    """For each k-means pass its number, the cost before it, the points that changed cluster and the shift."""
    log, old, before = [], start, -1
    for new, pass_no, converged in passes(vectors, start):
        now = labels(vectors, old)
        shift = 0.0 if converged else np.square(new - old).sum()
        log.append((pass_no, cost(vectors, old), (now != before).sum(), shift))
        old, before = new, now
    return log


def streaming_kmeans(
    vectors: np.ndarray, batches: Sequence[int], start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Streaming k-means: the final centroids and how many points each has received."""
    centroids = start.copy()
    received = np.full(len(vectors), -1)
    for batch in sorted(set(batches)):
        arrived = np.array(batches) == batch
        received[arrived] = labels(vectors[arrived], centroids)
        for cluster in set(received) - {-1}:
            centroids[cluster] = vectors[received == cluster].mean(axis=0)
    return centroids, np.bincount(received, minlength=len(centroids))
