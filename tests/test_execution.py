"""Spark execution tests for the core steps: scans, shuffles, codegen, and recovery from executor loss."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name, lit

from segmentry import (
    Export,
    FitOptions,
    ModelKey,
    StopRule,
    TrainingSet,
    fit,
    read_dump,
)
from segmentry.clustering import training as training_module
from segmentry.clustering.kmeans import compute_totals
from segmentry.clustering.training import ClusterTotals
from segmentry.functions.masks import mask_combinations
from segmentry.functions.vectors import can_unroll
from segmentry.jobs import loading
from segmentry.jobs.segmentation import (
    ACTIVITY_KS,
    ACTIVITY_MASKS,
    build_activity_points,
    fit_and_save,
    model_names,
)
from segmentry.operators.users import user_features
from segmentry.plans import catalogue
from segmentry.plans.inputs import standard_model
from segmentry.sources.keyed_table import KeyedTable
from tests.support.made_up import points, make_dump_line, write_text

JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def longest_method(explain):
    def get_max_method_size(df):
        df.collect()
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen")))
        )

    return get_max_method_size


def test_scoring_parses_each_line_once_without_python_udfs_or_shuffles(
    spark, messy_dir, explain
):
    export = Export(spark, messy_dir)
    plan = explain(
        standard_model(export)
        .score(export.table("users_feed"))
        .filter("cluster > 0")
        .select("distance")
    )
    assert (
        plan.count("regexp_replace") == 1
        and "ReadSchema: struct<raw_line:string>" in plan
    )
    assert not re.search("Python|Arrow|Exchange|Join", plan)


def test_profiles_are_partially_aggregated_before_single_shuffle(
    spark, messy_dir, explain
):
    plan = explain(catalogue()["tag_profile"](spark, messy_dir))
    assert (
        plan.count("Exchange") == plan.count("FileScan") == 1
        and "partial_count" in plan
    )


@pytest.mark.parametrize(
    "name", ["segment_exemplars", "segment_sample", "segment_top_tags"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, messy_dir, explain, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(catalogue()[name](spark, messy_dir))
    )


@pytest.mark.parametrize("width", [1, 2, 3, 6, 15, 30, 38])
def test_multi_model_pass_is_single_aggregate_within_jit_limit(
    spark, explain, longest_method, monkeypatch, width
):
    monkeypatch.setattr(training_module, "MIN_VALUES_PER_TASK", 1)
    vectors = np.random.default_rng(1).normal(size=(60, width))
    max_k = max(k for k in range(1, 40) if can_unroll(k, width))
    models = {ModelKey(name=run): vectors[run : run + max_k] for run in range(20)}
    with TrainingSet(points(spark, vectors), width) as training:
        totals_df = (
            training.labelled(models)
            .groupBy("model", "cluster")
            .agg(ClusterTotals.aggregate(training.values, "weight"))
        )
        plan = explain(totals_df)
        assert (
            plan.count("Exchange") <= 1
            and "partial_sum" in plan
            and not re.search("Python|Arrow|Join", plan)
        )
        assert longest_method(totals_df) < JIT_HUGE_METHOD_LIMIT


def test_later_passes_reuse_generated_code(spark):
    compilations = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    vectors = np.random.default_rng(2).normal(size=(30, 3))
    with TrainingSet(points(spark, vectors), 3) as training:
        compute_totals(training, vectors[:4])
        count_after_first_pass = compilations.getCount()
        compute_totals(training, vectors[4:8])
    assert compilations.getCount() == count_after_first_pass


def test_feature_parsing_and_mask_sweep_stay_within_jit_limit(
    spark, messy_dir, longest_method
):
    dump_df = Export(spark, messy_dir).table("users_dump")
    assert (
        longest_method(user_features(dump_df, on_error="drop")) < JIT_HUGE_METHOD_LIMIT
    )
    masks = [mask for count in range(1, 7) for mask in mask_combinations(count, 6)]
    assert (
        longest_method(
            build_activity_points(dump_df, masks).groupBy("mask", "features").count()
        )
        < JIT_HUGE_METHOD_LIMIT
    )


def test_fit_survives_cache_and_source_loss_and_leaves_nothing_cached(spark, tmp_path):
    dump_path = write_text(
        tmp_path / "users.xml",
        [make_dump_line(AccountId=views, Views=views) for views in (0, 1, 2, 9, 10)],
    )
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    with TrainingSet(
        build_activity_points(read_dump(spark, dump_path), ["000100"]), 1
    ) as training:
        partial_model = fit(training, [[0.0], [0.1]], StopRule(max_passes=1))
        (tmp_path / "users.xml").unlink()
        (cached_rdd,) = get_cached_rdds().values()
        cached_rdd.unpersist(True)
        assert fit(training, partial_model.centroids).centroids == pytest.approx(
            np.array([[0.1], [0.95]])
        )
    assert not get_cached_rdds()


def test_all_models_are_labelled_in_one_scan_and_saved_with_partition_pruning(
    spark, messy_dir, explain
):
    input_files = []

    def save(mask, k, assignments, centroids, origin):
        input_files.extend(assignments.select(input_file_name()).distinct().collect())
        assert (
            "PartitionFilters: [isnotnull(model"
            in assignments._jdf.queryExecution().simpleString()
        )

    users_df = build_activity_points(
        Export(spark, messy_dir).table("users_dump"), ACTIVITY_MASKS
    )
    names = model_names(ACTIVITY_MASKS, ACTIVITY_KS)
    options = FitOptions(stop=StopRule(max_passes=1))
    plan = explain(
        fit_and_save(users_df, names, SimpleNamespace(save=save), options).assignments()
    )
    assert plan.count("Scan") == 1 and not re.search("Python|Arrow|Exchange|Join", plan)
    assert len(input_files) == len(set(input_files)) >= 8


@pytest.mark.parametrize(
    "name", ["centroid_shift", "cluster_separation", "cluster_silhouette"]
)
def test_model_evaluation_never_groups_by_vector(spark, messy_dir, monkeypatch, name):
    df_class, group_keys = type(spark.range(0)), []
    group_by = df_class.groupBy
    monkeypatch.setattr(
        df_class,
        "groupBy",
        lambda df, *columns: group_keys.extend(columns) or group_by(df, *columns),
    )
    catalogue()[name](spark, messy_dir)
    assert {"k", "cluster"} <= set(group_keys) <= {"k", "cluster", "n"}


def test_post_bodies_are_neither_aggregated_nor_shuffled(
    spark, messy_dir, tmp_path, monkeypatch, explain
):
    stored_dfs = {}
    monkeypatch.setattr(
        loading,
        "store",
        lambda df, path, *_: stored_dfs.update({path.rpartition("/")[2]: df}),
    )
    loading.load_posts(Export(spark, messy_dir).table("posts_dump"), str(tmp_path))
    assert not re.search(
        "Aggregate|Sort|hashpartitioning", explain(stored_dfs["posts"])
    )
    assert "Body" not in explain(stored_dfs["quarantine"])


@pytest.mark.usefixtures("either_join")
def test_keyed_table_is_filtered_by_broadcast_semi_join_before_shuffle(
    spark, tmp_path, explain
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], ["version"]
    )
    table.merge("all", spark.range(5000).withColumn("version", lit(1)))
    versions_df = table.versions_of(spark.range(-70, 5000, 70))
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*Filter.*\n)?.*FileScan",
        explain(versions_df),
    )
    assert sorted(versions_df.collect()) == [(n, 1) for n in range(0, 5000, 70)]
