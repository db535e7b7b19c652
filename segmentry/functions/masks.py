"""Bit masks such as ``100110`` that select from a fixed list of features or tags."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import TypeVar

T = TypeVar("T")

ModelName = tuple[str, int]
"""A model's mask and its number of clusters."""


def apply_mask(mask: str, items: Sequence[T]) -> tuple[T, ...]:
    """Return the items whose mask bit is 1, preserving order."""
    if len(mask) != len(items) or set(mask) - {"0", "1"} or "1" not in mask:
        raise ValueError(
            f"a mask has {len(items)} digits, each 0 or 1 and at least one of them 1, not {mask!r}"
        )
    return tuple(item for bit, item in zip(mask, items) if bit == "1")


def mask_combinations(num_selected: int, length: int) -> list[str]:
    """Return all masks of ``length`` bits with exactly ``num_selected`` bits set."""
    return [
        "".join("1" if idx in selected else "0" for idx in range(length))
        for selected in combinations(range(length), num_selected)
    ]
