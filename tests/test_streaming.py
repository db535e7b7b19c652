"""Streaming tests covering restarts, replays, and late or duplicate messages, using synthetic data."""

from datetime import date, datetime
from functools import partial

import numpy as np
import pytest

from segmentry.bounded import create_small_df
from segmentry.operators.scaling import ActivitySpace, Bounds
from segmentry.sources.dumps import stream_dump, stream_feed
from segmentry.sources.models import ActivityModel
from segmentry.sources.tables import FEED_SCHEMA
from segmentry.streaming.posts import DailyActivity, LiveProfiles, QuestionLog
from segmentry.streaming.users import DriftMonitor, FollowingCentroids, LiveSegments
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_dump_line, format_tags, write_text

EARLY = datetime(2017, 1, 2, 23, 59)
LATE = datetime(2017, 3, 1)
MODEL = ActivityModel(
    ActivitySpace("000100", Bounds((0.0,), (100.0,))), np.array([[0.0], [1.0], [9.0]])
)


def ask(user_id, *tags, **attributes):
    return make_dump_line(OwnerUserId=user_id, Tags=format_tags(*tags), **attributes)


def make_user_row(account_id, views):
    return make_dump_line(AccountId=account_id, Views=views)


@pytest.fixture
def play(spark, tmp_path):
    """Run a job on successive batches of lines or messages, replaying each to simulate a crash before commit."""
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"

    def run_with_replay(job_factory, *batches):
        input_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            if isinstance(batch[0], str):
                write_text(input_dir / f"{batch_id}.xml", batch)
                stream = stream_dump(spark, str(input_dir))
            else:
                create_small_df(spark, batch, FEED_SCHEMA).write.mode("append").parquet(
                    str(input_dir)
                )
                stream = stream_feed(spark, str(input_dir))
            job_factory(spark, str(job_dir)).catch_up(stream)
            for commit_file in (job_dir / "progress" / "commits").glob(f"*{batch_id}*"):
                commit_file.unlink()
            job_factory(spark, str(job_dir)).catch_up(stream)
        return job_factory(spark, str(job_dir)).read()

    return run_with_replay


def test_question_log_deduplicates_messages(play):
    first = [
        (1, 1, LATE, ask(7, "Java", Id=3)),
        (2, 1, None, ask(8)),
        (3, 1, LATE, None),
    ]
    second = [
        first[0],
        (4, 2, EARLY, ask(7, "php", Id=3)),
        (5, 2, LATE, ask(7, "php", PostTypeId=2)),
    ]
    expected = [
        (1, 1, "3", "7", 0.0, 1.0, 0.0),
        (2, 1, None, "8", 0.0, 0.0, 0.0),
        (4, 2, "3", "7", 0.0, 0.0, 1.0),
    ]
    assert_same_rows(play(QuestionLog, first + first, second), expected)


def test_live_profiles_update_as_files_arrive(play):
    batches = ["<posts>", ask(7, "java"), ask(8, "scala")], [ask(7, "php")] * 3 + [
        ask(7)
    ]
    actual = play(partial(LiveProfiles, centroids=100 * np.eye(3)), *batches)
    assert_same_rows(actual, [("7", 5, [0, 25, 75], 2), ("8", 1, [100, 0, 0], 0)])


def test_late_message_updates_daily_activity_for_its_event_date(play):
    first = [
        (1, 1, EARLY, ask(7, "java", "JAVA", "php")),
        (2, 1, LATE, ask(7, "java")),
        (3, 1, None, ask(9, "java")),
    ]
    second = [
        first[0],
        (4, 2, EARLY, ask(7, "java")),
        (5, 2, EARLY, ask(8, "java", "sql")),
    ]
    event_date = date(2017, 1, 2)
    expected = [
        (event_date, "java", 3, 2),
        (event_date, "php", 1, 1),
        (LATE.date(), "java", 1, 1),
    ]
    assert_same_rows(play(DailyActivity, first, second), expected)


def test_late_message_does_not_overwrite_newer_segment(play):
    first = [
        (5, 1, LATE, make_user_row("a", 90)),
        (6, 1, None, make_user_row("b", 90)),
        (7, 1, LATE, make_user_row("c", 90)),
    ]
    second = [
        (8, 2, EARLY, make_user_row("a", 0)),
        (1, 2, EARLY, make_user_row("b", 25)),
        (9, 2, LATE, make_user_row("c", 0)),
        (10, 2, LATE, make_user_row("c", "?")),
    ]
    actual = play(partial(LiveSegments, model=MODEL), first, second).drop("exported_at")
    assert_same_rows(actual, [("a", 5, 1, 0.1), ("b", 1, 0, 0.25), ("c", 9, 0, 0.0)])


def test_drift_monitor_handles_feed_batch_split_across_micro_batches(play):
    first = [
        (1, 1, LATE, make_user_row("a", 10)),
        (2, 1, LATE, make_user_row("b", 150)),
        (3, 2, LATE, make_user_row("c", "?")),
    ]
    second = [
        first[0],
        (4, 1, None, make_user_row("a", 20)),
        (5, 1, None, make_user_row("d", 30)),
    ]
    actual = play(
        partial(DriftMonitor, model=MODEL, expected_shares=[0.5, 0.5, 0.0]),
        first,
        second,
    )
    assert_same_rows(
        actual,
        [
            (1, 0, 3, 0.75, 0.2, 0.5),
            (1, 1, 1, 0.25, 0.5, 0.5),
            (1, 2, 0, 0.0, None, 0.0),
        ],
    )


def test_streaming_kmeans_applies_batches_exactly_once_in_order(play):
    first = [
        (2, 2, None, make_user_row("b", 60)),
        (1, 1, None, make_user_row("a", 40)),
        (1, 1, None, make_user_row("a", 40)),
    ]
    second = [first[0], (3, 3, None, make_user_row("c", 200))]
    actual = play(partial(FollowingCentroids, model=MODEL), first, second)
    assert_same_rows(actual, [(0, [0.5], 2), (1, [2.0], 1), (2, [9.0], 0)])


def test_streaming_kmeans_handles_feed_batch_split_across_micro_batches(play):
    first = [(1, 1, None, make_user_row("a", 40))]
    actual = play(
        partial(FollowingCentroids, model=MODEL),
        first,
        [*first, (2, 1, None, make_user_row("b", 10))],
    )
    assert actual.first() == (0, [0.25], 2)


def test_polling_job_processes_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = LiveProfiles(spark, f"{tmp_path}/job", 100 * np.eye(3))
    query = job.start(
        stream_dump(spark, f"{tmp_path}/inbox", files_per_trigger=1),
        interval="100 milliseconds",
    )
    try:
        for count in (1, 2):
            write_text(tmp_path / "next.xml", [ask(7, "java")])
            (tmp_path / "next.xml").rename(tmp_path / "inbox" / f"{count}.xml")
            query.processAllAvailable()
            assert job.read().first().n_questions == count
    finally:
        query.stop()


def test_state_store_config_is_scoped_to_streaming_query(spark, tmp_path):
    create_small_df(spark, [(1, 1, None, ask(7))], FEED_SCHEMA).write.parquet(
        f"{tmp_path}/inbox"
    )
    original_conf = spark.conf.getAll
    query = QuestionLog(spark, f"{tmp_path}/job").start(
        stream_feed(spark, f"{tmp_path}/inbox"), partitions=3
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 3 and any(
        metric.startswith("rocksdb") for metric in state.customMetrics
    )
    assert spark.conf.getAll == original_conf
