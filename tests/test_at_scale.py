"""Tests that force the code paths for large or skewed data to run on small inputs."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
)

from segmentry.bounded import collect_with_limit, create_small_df
from segmentry.operators import components, skew
from segmentry.operators.components import connected_components
from segmentry.operators.feature_stats import correlations, rank_scale
from segmentry.operators.ranks import value_distribution, median
from segmentry.plans import catalogue, tags
from tests.support.compare import assert_same_rows

BROADCAST_ALLOWED_PLANS = [
    "activity_language_clustering",
    "density_segments",
    "feature_correlations",
    "feature_rank_scale",
    "posts_table_load",
    "segment_crosstab",
    "segment_top_tags",
    "similar_users",
    "tag_cooccurrence",
    "tag_cosine_clustering",
    "tag_profile_fold",
    "tag_profile_refresh",
    "tag_topic_profiles",
    "wide_tag_profile",
]


@pytest.mark.parametrize("name", BROADCAST_ALLOWED_PLANS)
def test_plan_returns_same_rows_without_broadcasts(
    spark, messy_dir, monkeypatch, request, name
):
    monkeypatch.setattr(
        tags, "folded_profiles", partial(tags.folded_profiles, group_bits=7)
    )
    expected = catalogue()[name](spark, messy_dir).collect()
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(catalogue()[name](spark, messy_dir), expected)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("hot", ["hot", None])
def test_skew_join_spreads_hot_key_across_partitions_without_losing_rows(spark, hot):
    keys = [hot] * 1000 + [str(n) for n in range(200)]
    lookup = {"hot": -1} | {str(n): n for n in range(100)}
    skewed_df = create_small_df(
        spark, enumerate(keys), "id int, key string"
    ).repartition(4)
    lookup_df = create_small_df(
        spark, lookup.items(), "key string, value int"
    ).repartition(2)
    joined = (
        skew.skew_join(skewed_df, lookup_df, "key")
        .select("id", "value", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in joined],
        [(n, lookup.get(key)) for n, key in enumerate(keys)],
    )
    assert max(Counter(row[2] for row in joined).values()) < 400


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_handles_large_table_without_hot_keys(spark):
    lookup_df = spark.range(0, 20, 2).withColumn("half", col("id") / 2)
    assert_same_rows(
        skew.skew_join(spark.range(5), lookup_df, "id", "inner"),
        [(0, 0.0), (2, 1.0), (4, 2.0)],
    )


def test_fits_broadcast_checks_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    schema = "key string, tags array<string>"
    assert skew.fits_broadcast(
        create_small_df(spark, [("a", ["b", None]), (None, None)], schema)
    )
    assert not skew.fits_broadcast(create_small_df(spark, [("a" * 1000, [])], schema))
    assert not skew.fits_broadcast(
        create_small_df(spark, [("a", ["b" * 1000])], schema)
    )


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(5), "rows", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_with_limit(spark.range(6), "rows", limit=5)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_returns_top_n_rows(spark, count):
    df = spark.range(4000).withColumn("small", col("id") < 2)
    top_df = skew.top_per_group(df, ["small"], [desc("id")], count)
    assert_same_rows(
        top_df,
        [(1, True, 1), (0, True, 2), *[(3999 - n, False, n + 1) for n in range(count)]],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_ranks_and_medians_across_many_ranges(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(1, 1, (500, 2)) * (rng.random((500, 2)) > 0.4)
    df = create_small_df(
        spark, zip(range(500), *values.T), "id int, a double, b double"
    ).repartition(5)
    expected = [
        (n, *((values < pair).sum(axis=0) / 499)) for n, pair in enumerate(values)
    ]
    assert_same_rows(rank_scale(df, ["a", "b"]), expected)

    keyed_df = df.select(
        (col("id") < 101).alias("early"), col("a").alias("value")
    ).filter("id < 499")
    medians_df = value_distribution(keyed_df, ["early"]).groupBy("early").agg(median())
    assert_same_rows(
        medians_df,
        [(True, np.median(values[:101, 0])), (False, np.median(values[101:499, 0]))],
    )


def test_constant_feature_has_null_correlation_and_single_row_has_rank_zero(spark):
    users_df = create_small_df(
        spark, [(0.1, float(n)) for n in range(7)], "reputation double, views double"
    )
    assert correlations(users_df, "100100").collect() == [
        ("Reputation", "Views", 7, None, None)
    ]
    assert rank_scale(users_df.filter("views = 3"), ["views"]).collect() == [(0.1, 0.0)]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("portion", [60, 1000])
def test_connected_components_of_long_chains_and_star_graph(
    spark, monkeypatch, portion
):
    monkeypatch.setattr(components, "EDGES_PER_PORTION", portion)
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 300)
    groups = [sorted(nodes[:80]), nodes[80:160], nodes[160:299], nodes[299:]]
    edges = [edge for chain in groups[:2] for edge in zip(chain, chain[1:])]
    edges += [(group[0], node) for group in groups[2:] for node in group]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint").repartition(4)
    )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in actual) == sorted(map(sorted, groups))
