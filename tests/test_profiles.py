"""Tests for order-independent and legacy language profiles."""

import random

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.operators.legacy_profiles import folded_profiles
from segmentry.operators.posts import question_flags, questions
from segmentry.operators.profiles import tag_profiles
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.made_up import dump, make_dump_line, format_tags

# Maps a user's ordered tag history (one tag per question) to the expected (order-independent, legacy) profiles.
EXPECTED_BY_TAG_HISTORY = {
    "java": ([0, 100, 0], [0, 1, 0]),
    "java php": ([0, 50, 50], [0, 100, 0]),
    "php java": ([0, 50, 50], [0, 33.333, 66.667]),
    "java java scala": ([33.333, 66.667, 0], [0.990, 99.010, 0]),
    "scala java java": ([33.333, 66.667, 0], [49.505, 50.495, 0]),
    "other other": ([0, 0, 0], [0, 0, 0]),
}


def test_order_independent_and_legacy_profiles_for_short_histories(spark):
    lines_df = dump(
        spark,
        *[
            make_dump_line(OwnerUserId=history, Tags=format_tags(tag))
            for history in EXPECTED_BY_TAG_HISTORY
            for tag in history.split()
        ],
    )
    for i, profiles_df in enumerate(
        [tag_profiles(questions(lines_df)), folded_profiles(question_flags(lines_df))]
    ):
        actual = dict(profiles_df.select("user_id", "features").collect())
        assert actual == {
            history: pytest.approx(expected[i], abs=1e-3)
            for history, expected in EXPECTED_BY_TAG_HISTORY.items()
        }


@pytest.mark.parametrize(("group_bits", "spacing"), [(3, 1), (9, 10**11)])
def test_chunked_fold_matches_sequential_fold_for_long_histories(
    spark, group_bits, spacing
):
    rng = random.Random(5)

    def sample_flags(count):
        return [[float(rng.random() < 0.3) for _ in range(3)] for _ in range(count)]

    zeros, php = [0.0, 0.0, 0.0], [0.0, 0.0, 1.0]
    histories = {
        f"starts {first}": [list(map(float, first)), *sample_flags(1500)]
        for first in np.ndindex(2, 2, 2)
    }
    histories |= {
        f"{count} after php": [php, *sample_flags(count)] for count in (0, 1, 7, 8, 12)
    }
    histories |= {
        "never": [zeros, php] * 400,
        "late": [zeros, php] * 700 + sample_flags(5),
        "early": sample_flags(5) + [zeros] * 1500,
    }
    user_ids = [user_id for user_id, history in histories.items() for _ in history]
    rng.shuffle(user_ids)
    history_iters = {user_id: iter(history) for user_id, history in histories.items()}
    rows = [
        ((i - 5000) * spacing, user_id, next(history_iters[user_id]))
        for i, user_id in enumerate(user_ids)
    ]
    flags_df = create_small_df(
        spark, rows, "line_no bigint, user_id string, flags array<double>"
    ).repartition(5)

    expected = [
        (
            user_id,
            len(history),
            np.sum(history, axis=0).tolist(),
            brute_force.fold(history),
        )
        for user_id, history in histories.items()
    ]
    assert_same_rows(folded_profiles(flags_df, group_bits), expected)
