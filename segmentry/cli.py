"""Segment the users of a question-and-answer community."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from segmentry.clustering.kmeans import DEFAULT_STOP, StopRule
from segmentry.functions.chance import DEFAULT_SEED
from segmentry.functions.tags import LANGUAGES
from segmentry.jobs.loading import import_text_models
from segmentry.jobs.scoring import score_feed
from segmentry.jobs.segmentation import (
    ACTIVITY_KS,
    ACTIVITY_MASKS,
    ALL_LANGUAGES,
    FitOptions,
    Segmentation,
    cluster_askers,
    cluster_users,
    load_activity_model,
)
from segmentry.operators.users import AS_OF
from segmentry.plans import catalogue
from segmentry.session import create_session
from segmentry.sources.dumps import read_dump, stream_dump, stream_feed
from segmentry.sources.layouts import LAYOUTS, read_model
from segmentry.sources.models import ActivityModel
from segmentry.sources.tables import StartCentroids, read_table
from segmentry.streaming.job import StreamingJob
from segmentry.streaming.posts import DailyActivity, LiveProfiles, QuestionLog
from segmentry.streaming.users import DriftMonitor, FollowingCentroids, LiveSegments

POST_STREAMS = {"questions": QuestionLog, "daily-activity": DailyActivity}
USER_STREAMS = {"segments": LiveSegments, "centroids": FollowingCentroids}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    if args.command is _plans:
        _plans()
        return
    try:
        args.command(create_session(), args)
    except (ValueError, FileExistsError, FileNotFoundError) as mistake:
        raise SystemExit(f"segmentry: {mistake}") from mistake


def _cluster_users(spark: SparkSession, args: Namespace) -> None:
    """Segment the users of a text dump by activity."""
    settings = {"as_of": args.as_of, "on_error": args.on_error, "layout": args.layout}
    _print_run_summary(
        cluster_users(
            spark,
            args.dump,
            args.output,
            args.masks,
            args.k,
            **settings,
            options=_build_fit_options(spark, args),
        )
    )


def _cluster_askers(spark: SparkSession, args: Namespace) -> None:
    """Segment the askers of a text dump of posts by their tags."""
    settings = {
        "vocabulary": args.vocabulary,
        "legacy_profiles": args.legacy_profiles,
        "layout": args.layout,
    }
    _print_run_summary(
        cluster_askers(
            spark,
            args.dump,
            args.output,
            args.masks,
            args.k,
            **settings,
            options=_build_fit_options(spark, args),
        )
    )


def _import_models(spark: SparkSession, args: Namespace) -> None:
    """Load the models of a text layout into one Parquet table."""
    import_text_models(spark, args.models, args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Bundle one saved activity model with the scaling that it was fitted under, for scoring and streaming."""
    layout = LAYOUTS[args.layout](spark, args.models)
    model = load_activity_model(layout, args.mask, args.k)
    if model is None:
        if not args.dump:
            raise ValueError(
                "this model was saved without its scaling; give the --dump that it was fitted to"
            )
        centroids = read_model(layout, args.mask, args.k)
        model = ActivityModel.scaled_to(
            read_dump(spark, args.dump), args.mask, centroids, args.as_of
        )
    model.save(spark, args.output)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Label the messages of a users feed with a published model."""
    score_feed(read_table(spark, "users_feed", args.feed), args.model, args.output)


def _stream_posts(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of questions, or of daily activity, current from a posts feed."""
    job = POST_STREAMS[args.result](spark, args.output)
    _run_stream(job, stream_feed, args)


def _stream_users(spark: SparkSession, args: Namespace) -> None:
    """Keep each account's segment, or the centroids themselves, current from a users feed."""
    if args.result == "centroids" and args.files_per_trigger:
        raise ValueError(
            "--files-per-trigger could cut a batch into several updates, which changes the centroids"
        )
    job = USER_STREAMS[args.result](
        spark, args.output, ActivityModel.load(spark, args.model)
    )
    _run_stream(job, stream_feed, args)


def _stream_drift(spark: SparkSession, args: Namespace) -> None:
    """Compare the segment mix of each batch of a users feed with that of the dump."""
    model = ActivityModel.load(spark, args.model)
    job = DriftMonitor(
        spark, args.output, model, model.shares(read_dump(spark, args.dump))
    )
    _run_stream(job, stream_feed, args)


def _stream_profiles(spark: SparkSession, args: Namespace) -> None:
    """Keep language profiles and segments current while the files of a posts dump arrive."""
    job = LiveProfiles(
        spark,
        args.output,
        read_model(LAYOUTS[args.layout](spark, args.models), ALL_LANGUAGES, args.k),
    )
    _run_stream(job, stream_dump, args)


def _plans() -> None:
    """List the ready-made analyses."""
    lines = [
        f"{name}: {inspect.getdoc(plan).splitlines()[0]}\n"
        for name, plan in catalogue().items()
    ]
    print("".join(lines), end="")


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made analysis of an export folder."""
    plan = catalogue()[args.name]
    if args.output and "output" not in inspect.signature(plan).parameters:
        raise ValueError(
            f"{args.name} stores nothing of its own; use --result to keep its rows"
        )
    result = plan(
        spark, args.export, **({"output": args.output} if args.output else {})
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.show, truncate=False)


def _run_stream(
    job: StreamingJob, source: Callable[..., DataFrame], args: Namespace
) -> None:
    stream = source(job.spark, args.inbox, args.files_per_trigger)
    job.start(stream, args.interval, args.partitions).awaitTermination()


def _build_fit_options(spark: SparkSession, args: Namespace) -> FitOptions:
    table = args.starts and StartCentroids(spark, args.starts)
    starts = (lambda mask, k: table(args.feature_set or mask, k)) if table else None
    return FitOptions(
        starts, args.seed, StopRule(args.tolerance, args.max_passes), args.sequential
    )


def _print_run_summary(run: Segmentation) -> None:
    for (mask, k), model in sorted(run.models.items()):
        print(
            f"mask {mask}, k {k}: {'converged' if model.converged else 'stopped'} after {model.passes} passes"
        )
    if not run.models:
        print("all models were already saved")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="segmentry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "dump": "a text dump: one file or a folder",
        "feed": "a Parquet table of feed messages",
        "inbox": "the folder in which files arrive",
        "models": "the output folder of a clustering run",
        "model": "a model that the publish command wrote",
        "output": "where to write",
    }

    def command(
        run: Callable[..., None], positional: str, *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(command=run)
        for argument in positional.split():
            added.add_argument(argument, help=paths[argument])
        return added

    layout, as_of, fit, stream = _build_parent_parsers()

    users = command(_cluster_users, "dump output", layout, as_of, fit)
    users.add_argument(
        "--masks",
        nargs="+",
        default=ACTIVITY_MASKS,
        help="which of the six features to use",
    )
    users.add_argument(
        "--k", nargs="+", type=int, default=ACTIVITY_KS, help="the numbers of clusters"
    )
    users.add_argument(
        "--on-error",
        choices=["fail", "drop"],
        default="fail",
        help="what a bad value does to its line",
    )

    askers = command(_cluster_askers, "dump output", layout, fit)
    askers.add_argument(
        "--vocabulary",
        nargs="+",
        type=str.lower,
        default=LANGUAGES,
        help="the tags of a profile",
    )
    askers.add_argument(
        "--masks", nargs="+", help="which of the tags to use (default: all)"
    )
    askers.add_argument(
        "--k", nargs="+", type=int, default=[3], help="the numbers of clusters"
    )
    askers.add_argument(
        "--legacy-profiles",
        action="store_true",
        help="merge questions the order-dependent way",
    )

    command(_import_models, "models output")
    publish = command(_publish, "models output", layout, as_of)
    publish.add_argument(
        "--dump",
        help="with --as-of, gives the scaling of a model that was saved without one",
    )
    publish.add_argument("--mask", required=True)
    publish.add_argument("--k", type=int, required=True)
    command(_score, "model feed output")

    command(_stream_posts, "inbox output", stream).add_argument(
        "--result", choices=POST_STREAMS, default="questions"
    )
    user_stream = command(_stream_users, "model inbox output", stream)
    user_stream.add_argument("--result", choices=USER_STREAMS, default="segments")
    command(_stream_drift, "model dump inbox output", stream)
    command(_stream_profiles, "models inbox output", layout, stream).add_argument(
        "--k", type=int, default=3
    )

    command(_plans, "")
    plan = command(_plan, "")
    plan.add_argument(
        "name",
        choices=catalogue(),
        metavar="name",
        help="a name that the plans command lists",
    )
    plan.add_argument("export", help="the folder with the exported Parquet tables")
    plan.add_argument(
        "--output",
        help="where the plan stores its tables or models (default: the shared folder)",
    )
    plan.add_argument(
        "--result",
        help="write the resulting rows here as Parquet instead of printing some",
    )
    plan.add_argument("--show", type=int, default=20, help="how many rows to print")
    return parser


def _build_parent_parsers() -> list[ArgumentParser]:
    layout, as_of, fit, stream = groups = [
        ArgumentParser(add_help=False) for _ in range(4)
    ]
    layout.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="text",
        help="how models are saved; parquet can resume",
    )
    as_of.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=AS_OF,
        help="the day to count dates back from",
    )
    fit.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the random starts"
    )
    fit.add_argument("--starts", help="a start_centroids table to start from instead")
    fit.add_argument(
        "--feature-set", help="which of its feature sets to take (default: the mask)"
    )
    fit.add_argument(
        "--tolerance",
        type=float,
        default=DEFAULT_STOP.tolerance,
        help="squared movement that ends a fit",
    )
    fit.add_argument(
        "--max-passes",
        type=int,
        default=DEFAULT_STOP.max_passes,
        help="the pass limit of each model",
    )
    fit.add_argument(
        "--sequential", action="store_true", help="use the legacy update order"
    )
    stream.add_argument(
        "--interval",
        help="keep polling, as in '5 minutes' (default: catch up and stop)",
    )
    stream.add_argument(
        "--files-per-trigger", type=int, help="the most files in one micro-batch"
    )
    stream.add_argument(
        "--partitions",
        type=int,
        help="the parts of the state; fixed at the first start",
    )
    return groups
