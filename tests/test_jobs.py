"""End-to-end tests for the batch jobs and their stored output. Partial writes are simulated."""

from datetime import date

import numpy as np
import pytest

from segmentry import Export, FitOptions, StopRule, cluster_askers, cluster_users
from segmentry.functions.tags import LANGUAGES
from segmentry.functions.vectors import unpack_vector
from segmentry.jobs import loading
from segmentry.jobs.incremental import CurrentProfiles, CurrentUsers
from segmentry.jobs.segmentation import flat_assignment_columns
from segmentry.plans import sql
from segmentry.sources.layouts import ParquetLayout, read_clusters
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.made_up import dump, make_dump_line, format_tags, write_text
from tests.support.models import (
    load_and_validate_model,
    read_assignments,
    read_centroids,
)


def write_xml_dump(tables, name, output_dir):
    return write_text(
        output_dir / f"{name}.xml",
        [record["raw_line"] for record in tables.records(name)],
    )


def test_cluster_users_saves_eight_models_from_xml(spark, tables, tmp_path):
    run = cluster_users(
        spark,
        write_xml_dump(tables, "users_dump", tmp_path),
        str(tmp_path),
        on_error="drop",
    )
    assert sorted(run.models) == [
        (mask, k) for mask in ("100011", "100110") for k in range(3, 7)
    ]
    expected = []
    for (mask, k), model in run.models.items():
        users = tables.users(mask)
        ids = users.column("AccountId")
        labels, centroids = load_and_validate_model(
            tmp_path, mask, k, ids, users.vectors
        )
        rows = zip(ids, *users.vectors.T, labels, *centroids[labels].T)
        expected += [(mask, k, *assignment, model.passes, True) for assignment in rows]
    actual_df = run.assignments().select(
        "mask", "k", "user_id", *flat_assignment_columns(3), "passes", "converged"
    )
    assert_same_rows(actual_df, expected)


def test_cluster_askers_saves_model_from_xml(spark, tables, tmp_path):
    cluster_askers(spark, write_xml_dump(tables, "posts_dump", tmp_path), str(tmp_path))
    load_and_validate_model(
        tmp_path, "111", 3, *brute_force.profiles(tables.questions())
    )


def test_legacy_mode_matches_brute_force(spark, tables, tmp_path):
    initial_centroids = tables.centroids("language", 3)
    options = FitOptions(lambda mask, k: initial_centroids, sequential=True)
    posts_path = write_xml_dump(tables, "posts_dump", tmp_path)
    cluster_askers(
        spark, posts_path, str(tmp_path), legacy_profiles=True, options=options
    )
    flags = brute_force.flags_by_asker(tables.questions())
    vectors = np.array(
        [brute_force.fold(asker_flags) for asker_flags in flags.values()]
    )
    centroids = brute_force.kmeans(
        vectors, initial_centroids, sequential=True
    ).centroids
    assert read_centroids(tmp_path, "111", 3) == pytest.approx(centroids)
    expected = zip(brute_force.labels(vectors, centroids), flags, *vectors.T)
    assert_same_rows(read_assignments(tmp_path, "111", 3), expected)


def test_masks_of_different_widths_in_one_run(spark, messy_dir, tmp_path):
    tables = brute_force.Tables(messy_dir)
    masks = ["000001", "011000", "111111"]
    cluster_users(
        spark,
        write_xml_dump(tables, "users_dump", tmp_path),
        str(tmp_path),
        masks,
        [6],
        on_error="drop",
    )
    for mask in masks:
        load_and_validate_model(
            tmp_path,
            mask,
            6,
            tables.users(mask).column("AccountId"),
            tables.users(mask).vectors,
        )


def test_invalid_run_fails_fast_without_writing_output(spark, tmp_path):
    lines = [
        make_dump_line(AccountId=account_id, Views=views)
        for account_id, views in enumerate([1, 1, 2, "n/a"])
    ]
    users_path = write_text(tmp_path / "users.xml", lines)
    output_dir = tmp_path / "output"
    with pytest.raises(Exception, match="bad Views value 'n/a'"):
        cluster_users(spark, users_path, str(output_dir))
    with pytest.raises(
        ValueError, match="3 clusters need 3 distinct vectors, but there are only 2"
    ):
        cluster_users(
            spark, users_path, str(output_dir), ["100110"], [3], on_error="drop"
        )
    with pytest.raises(ValueError, match="legacy profiles"):
        cluster_askers(
            spark, users_path, str(output_dir), ["110"], legacy_profiles=True
        )
    assert not output_dir.exists()

    (output_dir / "Centroid100011" / "6").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="Centroid100011/6"):
        cluster_users(spark, "never read", str(output_dir))


def test_resumed_run_matches_uninterrupted_run_and_skips_completed_models(
    spark, messy_dir, tmp_path
):
    users_path = write_xml_dump(brute_force.Tables(messy_dir), "users_dump", tmp_path)
    interrupted_dir = tmp_path / "broken"
    settings = {"on_error": "drop", "layout": "parquet"}
    cluster_users(spark, users_path, f"{tmp_path}/unbroken", ks=[3, 4], **settings)

    cluster_users(
        spark, users_path, str(interrupted_dir), ["100011"], [3, 4], **settings
    )
    partial_write_dir = interrupted_dir / "00000003-100110-k3" / "assignments"
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-00000.parquet").write_text("PAR1")
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in interrupted_dir.rglob("*")
    }

    refitted_models = cluster_users(
        spark, users_path, str(interrupted_dir), ks=[3, 4], **settings
    ).models
    assert sorted(refitted_models) == [("100110", 3), ("100110", 4)]
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    resumed_df, expected_df = (
        read_clusters(ParquetLayout(spark, f"{tmp_path}/{run}"))
        for run in ("broken", "unbroken")
    )
    assert_same_rows(resumed_df, expected_df.collect())
    assert not cluster_users(
        spark, users_path, str(interrupted_dir), ks=[3, 4], **settings
    ).models


def test_resume_rejects_changed_input_or_settings(spark, tmp_path):
    lines = [make_dump_line(AccountId=views, Views=views) for views in range(10)]
    run_kwargs = {
        "input_path": write_text(tmp_path / "a.xml", lines),
        "output_path": f"{tmp_path}/models",
    }
    run_kwargs |= {"masks": ["000100"], "layout": "parquet"}
    cluster_users(spark, ks=[2], **run_kwargs)
    cases = [
        ("dump", {"input_path": write_text(tmp_path / "b.xml", lines * 2)}),
        ("as_of", {"as_of": date(2020, 1, 1)}),
        ("on_error", {"on_error": "drop"}),
        ("start", {"options": FitOptions(seed=7)}),
        (
            "start",
            {"options": FitOptions(lambda mask, k: [[0.1 * n] for n in range(k)])},
        ),
        ("max_passes", {"options": FitOptions(stop=StopRule(max_passes=1))}),
        ("sequential", {"options": FitOptions(sequential=True)}),
    ]
    for setting, overrides in cases:
        with pytest.raises(
            ValueError, match=f"cannot resume: model 000100/2 has {setting}"
        ):
            cluster_users(spark, ks=[3], **run_kwargs | overrides)
    assert list(cluster_users(spark, ks=[2, 3], **run_kwargs).models) == [("000100", 3)]
    write_text(tmp_path / "a.xml", lines[1:])
    with pytest.raises(ValueError, match="has dump"):
        cluster_users(spark, ks=[2, 3], **run_kwargs)


@pytest.mark.parametrize("layout", ["text", "parquet"])
def test_vocabulary_too_long_for_directory_name_fails_fast(spark, tmp_path, layout):
    with pytest.raises(ValueError, match="at most 240 tags"):
        cluster_askers(
            spark,
            "never read",
            str(tmp_path),
            vocabulary=list(map(str, range(250))),
            layout=layout,
        )


def test_load_posts_partitions_by_year_and_quarantines_lines_without_valid_id(
    spark, tmp_path
):
    lines = [
        make_dump_line(Id=7, CreationDate="2011-01-01", Title="replaced"),
        make_dump_line(
            Id="007",
            CreationDate="2012-05-05",
            Body="😀&amp;",
            Tags=format_tags("A", "a", "b"),
        ),
        make_dump_line(Id=8, CreationDate="soon"),
        make_dump_line(Id="#9"),
        "</posts>",
    ]
    posts_df = loading.load_posts(dump(spark, *lines), str(tmp_path)).select(
        "post_id", "year", "title", "body", "tags"
    )
    assert_same_rows(
        posts_df, [(7, 2012, None, "😀&amp;", ["a", "b"]), (8, None, None, None, [])]
    )
    assert len(list(tmp_path.glob("posts/year=*"))) == 2
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), [(4, lines[3]), (5, lines[4])]
    )


def test_validate_users_routes_each_user_line_once_and_unchanged(spark, tmp_path):
    lines = [
        "<users>",
        make_dump_line(AccountId=1, Views=3),
        make_dump_line(AccountId=2, Views="x", CreationDate="2016"),
    ]
    errors_df = loading.validate_users(dump(spark, *lines), f"{tmp_path}/lines")
    assert_same_rows(
        errors_df,
        [
            (3, "Views", "2", "x", "bad_number"),
            (3, "CreationDate", "2", "2016", "bad_date"),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/lines/status=clean").collect() == [
        (2, lines[1])
    ]
    assert spark.read.parquet(f"{tmp_path}/lines/status=quarantine").collect() == [
        (3, lines[2])
    ]
    with pytest.raises(Exception, match="bad CreationDate value '2016'"):
        loading.validate_users(dump(spark, *lines), f"{tmp_path}/strict", strict=True)


def test_validate_points_accounts_for_every_row(spark, messy_dir, tmp_path):
    points_df = Export(spark, messy_dir).table("user_points")
    rejected_df = loading.validate_points(points_df, 16, str(tmp_path))
    valid_ids = sorted(
        row.point_id for row in spark.read.parquet(f"{tmp_path}/clean").collect()
    )
    assert valid_ids == brute_force.Tables(messy_dir).points()[0]
    assert len(valid_ids) + rejected_df.count() == points_df.count()


def test_derived_vocabulary_is_usable_in_export(spark, tmp_path):
    dump_df = dump(
        spark,
        make_dump_line(OwnerUserId=1, Tags=format_tags("b", ".net")),
        make_dump_line(OwnerUserId=2, Tags=format_tags("c", "B")),
    )
    loading.derive_vocabulary(dump_df, f"{tmp_path}/tag_vocabulary.parquet", size=2)
    vocabulary = Export(spark, str(tmp_path)).vocabulary()
    assert vocabulary == ["b", ".net"]
    questions_df = loading.load_questions(dump_df, f"{tmp_path}/questions", vocabulary)
    assert questions_df.collect() == [(1, None, "1", 1, 1), (2, None, "2", 1, 0)]


def test_user_upsert_handles_out_of_order_partial_and_replayed_batches(
    spark, messy_dir, tmp_path
):
    export = Export(spark, messy_dir)
    CurrentUsers(spark, str(tmp_path)).update(
        export.table("users_feed").filter("batch_no > 2 AND exported_at IS NULL")
    )
    for _ in range(2):
        users = CurrentUsers(spark, str(tmp_path))
        users.build(export.table("users_dump"))
        users.update(export.table("users_feed"))
    assert_matches_sql(
        users.read().drop("exported_at", "line_no"),
        sql.load_statement("users_upsert"),
        messy_dir,
    )


def test_profiles_recover_from_interruption_between_table_writes(
    spark, messy_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    export = Export(spark, messy_dir)
    interrupted_job = CurrentProfiles(spark, str(tmp_path))
    interrupted_job.build(export.table("posts_dump"))
    monkeypatch.setattr(interrupted_job.profiles, "merge", raise_interrupted)
    with pytest.raises(InterruptedError):
        interrupted_job.update(
            export.table("posts_feed").filter(
                "batch_no = 5 AND exported_at IS NOT NULL"
            )
        )

    for _ in range(2):
        restarted_job = CurrentProfiles(spark, str(tmp_path))
        restarted_job.update(export.table("posts_feed"))
    actual_df = restarted_job.read().select(
        "user_id", "n_questions", *unpack_vector("features", LANGUAGES)
    )
    assert_matches_sql(actual_df, sql.load_statement("tag_profile_refresh"), messy_dir)
