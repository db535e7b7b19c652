"""End-to-end tests that chain CLI commands into typical workflows."""

from datetime import date

import pytest

from segmentry.bounded import create_small_df
from segmentry.cli import main
from segmentry.sources.models import ActivityModel
from segmentry.sources.tables import FEED_SCHEMA
from segmentry.streaming.posts import QuestionLog
from segmentry.streaming.users import LiveSegments
from tests.support.made_up import make_dump_line, format_tags, write_text
from tests.support.models import read_assignments


def test_cluster_publish_score_and_stream_users(spark, tmp_path, capsys):
    dump = write_text(
        tmp_path / "users.xml",
        [make_dump_line(AccountId=views, Views=views) for views in (0, 2, 98, 100)],
    )
    models, model, feed = (f"{tmp_path}/{name}" for name in ("models", "model", "feed"))
    create_small_df(
        spark, [(1, 1, None, make_dump_line(AccountId="new", Views=199))], FEED_SCHEMA
    ).write.parquet(feed)

    main(["cluster-users", dump, models, "--masks", "000100", "--k", "2"])
    assert "mask 000100, k 2: converged" in capsys.readouterr().out
    main(["import-models", models, f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/table").count() == 4
    main(["publish", models, model, "--mask", "000100", "--k", "2"])
    main(["score", model, feed, f"{tmp_path}/scores"])
    scored = spark.read.parquet(f"{tmp_path}/scores").first()
    assert (scored.distance, scored.out_of_range) == (pytest.approx(1.0), True)

    main(["stream-users", model, feed, f"{tmp_path}/live"])
    live_segments = LiveSegments(
        spark, f"{tmp_path}/live", ActivityModel.load(spark, model)
    )
    assert live_segments.read().first().cluster == scored.cluster
    main(["stream-drift", model, dump, feed, f"{tmp_path}/drift"])
    report_df = spark.read.parquet(f"{tmp_path}/drift/report/*")
    assert sorted(report_df.select("share", "dump_share").collect()) == [
        (0, 0.5),
        (1, 0.5),
    ]


@pytest.mark.parametrize("layout", ["text", "parquet"])
def test_publish_uses_scaling_from_training_run(spark, tmp_path, layout):
    dump = write_text(
        tmp_path / "users.xml",
        [make_dump_line(AccountId=views, Views=views) for views in (1, 2, 8)],
    )
    models = f"{tmp_path}/models"
    common_args = ["--k", "2", "--layout", layout]
    main(
        [
            "cluster-users",
            dump,
            models,
            "--masks",
            "000100",
            "--as-of",
            "2020-02-29",
            *common_args,
        ]
    )
    write_text(tmp_path / "users.xml", [make_dump_line(AccountId=1, Views=500)])

    def publish_and_load_scaling(name, *options):
        main(
            [
                "publish",
                models,
                f"{tmp_path}/{name}",
                "--mask",
                "000100",
                *common_args,
                *options,
            ]
        )
        model = ActivityModel.load(spark, f"{tmp_path}/{name}")
        return model.space.bounds.high, model.as_of

    assert publish_and_load_scaling("recorded") == ((8.0,), date(2020, 2, 29))
    next(tmp_path.rglob("_origin.json")).unlink()
    with pytest.raises(SystemExit, match="give the --dump"):
        publish_and_load_scaling("refused")
    assert publish_and_load_scaling("measured", "--dump", dump) == (
        (500.0,),
        date(2016, 12, 25),
    )


def test_streaming_centroids_rejects_files_per_trigger(spark):
    with pytest.raises(SystemExit, match="--files-per-trigger"):
        main(
            [
                "stream-users",
                "model",
                "inbox",
                "output",
                "--result",
                "centroids",
                "--files-per-trigger",
                "1",
            ]
        )


def test_cluster_and_stream_askers(spark, sample_dir, tmp_path):
    lines = [
        make_dump_line(OwnerUserId=tag, Tags=format_tags(tag))
        for tag in ("scala", "java", "php")
    ]
    (tmp_path / "posts").mkdir()
    write_text(tmp_path / "posts" / "all.xml", lines)
    centroid_args = [
        "--starts",
        f"{sample_dir}/start_centroids.parquet",
        "--feature-set",
        "language",
    ]
    main(["cluster-askers", f"{tmp_path}/posts", f"{tmp_path}/models", *centroid_args])
    assignments = sorted(
        row[:2] for row in read_assignments(tmp_path / "models", "111", 3)
    )
    assert assignments == [(0, "scala"), (1, "java"), (2, "php")]

    main(
        [
            "stream-profiles",
            f"{tmp_path}/models",
            f"{tmp_path}/posts",
            f"{tmp_path}/live",
        ]
    )
    assert (
        sorted(
            spark.read.parquet(f"{tmp_path}/live/profiles/*")
            .select("cluster", "user_id")
            .collect()
        )
        == assignments
    )
    create_small_df(spark, [(1, 1, None, lines[0])], FEED_SCHEMA).write.parquet(
        f"{tmp_path}/feed"
    )
    main(["stream-posts", f"{tmp_path}/feed", f"{tmp_path}/log"])
    assert QuestionLog(spark, f"{tmp_path}/log").read().count() == 1


def test_lists_and_runs_plans_by_name(spark, messy_dir, tmp_path, capsys):
    main(["plans"])
    assert "dump_line_audit: Account for every line" in capsys.readouterr().out
    main(["plan", "dump_line_audit", messy_dir])
    assert "not_question" in capsys.readouterr().out
    main(
        [
            "plan",
            "vector_validation",
            messy_dir,
            "--output",
            str(tmp_path),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{tmp_path}/quarantine").count()
        > 0
    )
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["plan", "tag_profile", messy_dir, "--output", str(tmp_path)])


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--masks", "1001"], "a mask has 6 digits"),
        (["--k", "0"], "at least 1"),
        (["--max-passes", "0"], "one pass"),
    ],
)
def test_invalid_options_exit_with_one_line_error(spark, tmp_path, options, complaint):
    dump = write_text(tmp_path / "users.xml", [make_dump_line(AccountId=1)])
    with pytest.raises(SystemExit, match=f"segmentry: .*{complaint}"):
        main(["cluster-users", dump, f"{tmp_path}/models", *options])
