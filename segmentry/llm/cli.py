"""Apply one corpus operator to the whole of its table, and store the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from segmentry.llm import queries
from segmentry.session import create_session
from segmentry.sources.files import fail_if_exists

JOBS = (
    queries.html_extraction,
    queries.language_id,
    queries.toxicity,
    queries.quality,
    queries.near_duplicates,
    queries.decontamination,
    queries.license_scan,
    queries.token_counts,
    queries.nearest_embeddings,
    queries.source_mixing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Fails fast if the output already exists."""
    args = _build_parser().parse_args(argv)
    spark = create_session()
    try:
        fail_if_exists(spark, args.output)
    except FileExistsError as error:
        raise SystemExit(f"segmentry.llm: {error}") from error
    args.job(spark, args.corpus).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m segmentry.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.add_argument("corpus", help="the folder with the corpus's tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(job=job)
    return parser
