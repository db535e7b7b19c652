"""Tests for dump reading, model persistence and table storage. Truncated and malformed files are synthetic."""

import gzip
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.jobs.loading import import_text_models
from segmentry.operators.scaling import ActivitySpace, Bounds
from segmentry.sources import keyed_table
from segmentry.sources.dumps import read_dump
from segmentry.sources.journal import Journal
from segmentry.sources.layouts import LAYOUTS, TextLayout, read_clusters, read_model
from segmentry.sources.models import ActivityModel, write_centroids
from segmentry.sources.tables import StartCentroids
from segmentry.workspace import shared_folder
from tests.support.compare import assert_same_rows
from tests.support.made_up import ODD_IDS
from tests.support.models import read_text_lines

ASSIGNMENTS_SCHEMA = "cluster int, user_id string, features array<double>"


def write_files(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n} " + "é" * (n % 40) for n in range(900)] + ["", "a\rb", "last"]
    (tmp_path / "a.xml").write_bytes("\r\n".join(lines[:10]).encode())
    (tmp_path / "b.xml").write_bytes("\n".join(lines[10:850]).encode() + b"\n")
    (tmp_path / "c.xml.gz").write_bytes(gzip.compress("\n".join(lines[850:]).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert_same_rows(
            read_dump(spark, str(tmp_path), numbered=True), enumerate(lines, start=1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_dump(spark, f"{tmp_path}/a.xml").collect() == [
        (line,) for line in lines[:10]
    ]


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    names = ["part-00009", "part-10", "part-99999", "part-100000", "rest"]
    write_files(tmp_path, dict(zip(names, names)))
    assert_same_rows(
        read_dump(spark, str(tmp_path), numbered=True), enumerate(names, start=1)
    )


def test_text_layout_writes_expected_lines(spark, tmp_path):
    assignments_df = create_small_df(
        spark, [(1, "42", [0.5, 100.0, 1e-5])], ASSIGNMENTS_SCHEMA
    )
    TextLayout(spark, str(tmp_path)).save(
        "100110", 2, assignments_df, np.arange(6.0).reshape(2, 3)
    )
    assert read_text_lines(tmp_path / "100110" / "2") == ["(1,42,0.5,100.0,1.0E-5)"]
    assert read_text_lines(tmp_path / "Centroid100110" / "2") == [
        "0.0",
        "1.0",
        "2.0",
        "3.0",
        "4.0",
        "5.0",
    ]


@pytest.mark.parametrize("kind", LAYOUTS)
def test_saved_models_round_trip_exactly(spark, tmp_path, kind):
    rng = np.random.default_rng(1)
    layout = LAYOUTS[kind](spark, f"{tmp_path}/with space")
    models = {
        ("011001", 2): rng.normal(size=(2, 3)),
        ("010", 11): rng.normal(size=(11, 1)) * 1e-300,
    }
    expected = []
    for (mask, k), centroids in models.items():
        rows = [
            (1, user_id, (centroids[0] * rng.normal()).tolist())
            for user_id in [*ODD_IDS, "a\rb", ","]
        ]
        layout.save(
            mask, k, create_small_df(spark, rows, ASSIGNMENTS_SCHEMA), centroids
        )
        expected += [(mask, k, *row) for row in rows]

    reopened = LAYOUTS[kind](spark, f"{tmp_path}/with space")
    assert sorted(reopened.read_assignments().collect()) == sorted(expected)
    assert all(
        (read_model(reopened, *model_key) == centroids).all()
        for model_key, centroids in models.items()
    )
    assert_same_rows(
        read_clusters(reopened).filter("k = 2").select("cluster", "n"),
        [(0, 0), (1, len(rows))],
    )


def test_import_reads_centroids_from_multiple_part_files(spark, tmp_path):
    write_files(tmp_path, {"011/2/part-00000": "(1,a,3.0,4.5)\n"})
    write_files(
        tmp_path / "Centroid011" / "2",
        {"part-00000": "1.0\n", "part-00001": "2.0\n3.0\n4.0\n"},
    )
    actual = import_text_models(spark, str(tmp_path), f"{tmp_path}/table")
    assert actual.collect() == [("011", 2, 1, "a", [3.0, 4.5], [3.0, 4.0])]
    assert (tmp_path / "table" / "mask=011" / "k=2").is_dir()


@pytest.mark.parametrize(
    ("assignment", "numbers", "complaint"),
    [
        ("(0,a,1.0,2.0)", 3, "holds 3 numbers instead of 4"),
        ("(0,a,1.0", 4, "not an assignment"),
        ("(2,a,1.0,2.0)", 4, "no cluster 2"),
    ],
)
def test_import_rejects_malformed_models(
    spark, tmp_path, assignment, numbers, complaint
):
    write_files(
        tmp_path,
        {"11/2/part-00000": assignment, "Centroid11/2/part-00000": "1.0\n" * numbers},
    )
    with pytest.raises(Exception, match=complaint):
        import_text_models(spark, str(tmp_path), f"{tmp_path}/table")


def test_activity_model_round_trip_preserves_scaling(spark, tmp_path):
    model = ActivityModel(
        ActivitySpace("010100", Bounds((-1.0, 0.1), (5.0, 0.3))),
        np.eye(2) / 3,
        date(2020, 2, 29),
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = ActivityModel.load(spark, f"{tmp_path}/model")
    assert (loaded.space, loaded.as_of) == (model.space, model.as_of)
    assert (loaded.centroids == model.centroids).all()


def test_saved_centroids_load_as_initial_centroids(spark, tmp_path):
    write_centroids(
        spark, f"{tmp_path}/centroids", "points", [np.eye(2), np.ones((3, 2))]
    )
    initial_centroids = StartCentroids(spark, f"{tmp_path}/centroids")
    assert initial_centroids("points", 2).tolist() == [[1, 0], [0, 1]]
    with pytest.raises(ValueError, match="no complete model"):
        initial_centroids("points", 4)


def test_journal_ignores_uncommitted_entry_without_deleting_it(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.read_latest("id bigint").count() == 0
    with pytest.raises(InterruptedError), journal.add("first") as entry_dir:
        spark.range(99).write.parquet(entry_dir)
        raise InterruptedError
    reopened = Journal(spark, str(tmp_path))
    assert not reopened.entries
    reopened.write("first", spark.range(2))
    reopened.write("first", spark.range(99))
    assert Journal(spark, str(tmp_path)).read_latest("id bigint").count() == 2
    assert len(list(tmp_path.iterdir())) == 2


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGES_PER_SNAPSHOT", 2)
    schema = "key string, version int, value string"
    batches = {
        "a": [("x", 5, "kept"), ("y", None, "old")],
        "b": [("y", 1, "new")],
        "c": [("z", 1, "old")],
        "d": [("x", 4, "late"), ("z", 2, "new")],
    }
    for batch_id in "abcdb":
        table = keyed_table.KeyedTable(
            spark, str(tmp_path), schema, ["key"], ["version"]
        )
        table.merge(batch_id, create_small_df(spark, batches[batch_id], schema))
    assert table.batches() == list("abcd")
    assert_same_rows(table.read(), [("x", 5, "kept"), ("y", 1, "new"), ("z", 2, "new")])
    assert not any("-a/" in file for file in table.read().inputFiles())


@pytest.mark.parametrize(
    ("master", "named"),
    [("yarn", "hdfs:///shared"), ("local[2]", None), ("yarn", None)],
)
def test_checkpoint_dir_is_required_unless_session_is_local(master, named):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": named}
    )
    if master == "yarn" and not named:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(session)
    else:
        assert [shared_folder(session)] == checkpoint_dirs and named in (
            None,
            *checkpoint_dirs,
        )
