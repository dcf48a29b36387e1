"""Command-line interface for listing jobs, running a job and querying stored tables."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from playlens import questions
from playlens.jobs import (
    answers,
    deliveries,
    exploration,
    facts,
    handover,
    ingest,
    loads,
    new_games,
    pages,
    pricing,
    rebuild,
    recommender,
    sentiment,
    serving,
    similar_games,
)
from playlens.session import build_session
from playlens.sources.tables import Tables
from playlens.streaming import jobs as streams
from playlens.streaming.arrivals import FileSource

_MODULES = (
    ingest,
    rebuild,
    handover,
    pages,
    loads,
    deliveries,
    facts,
    answers,
    exploration,
    pricing,
    sentiment,
    similar_games,
    recommender,
    new_games,
    serving,
    streams,
)

# A job is any public function in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        {"list": _list_jobs, "run": _run, "ask": _run_query}[args.command](args)
    except FileNotFoundError as error:
        sys.exit(f"playlens: {error}")


def _list_jobs(given: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0].replace("``", "")
        for name, job in JOBS.items()
    }
    sys.stdout.write(
        "".join(f"{name:30} {summary}\n" for name, summary in summaries.items())
    )


def _run(given: argparse.Namespace) -> None:
    job, options = JOBS[given.job], dict(given.set)
    signature = inspect.signature(job)
    job_writes_output = "out_dir" in signature.parameters
    if job_writes_output:
        options["out_dir"] = given.out
    if given.arrivals:
        options["arrivals"] = FileSource(given.arrivals, interval=given.every)
    try:
        signature.bind(None, given.data, **options)
    except TypeError as error:
        sys.exit(f"playlens: {given.job}: {error}")

    spark = build_session()
    result_df = job(spark, given.data, **options)
    if given.out and not job_writes_output:
        result_df = Tables(spark, given.out).write(given.job, result_df)
    result_df.show(given.show, truncate=60)


def _run_query(given: argparse.Namespace) -> None:
    response_df = questions.ask(
        build_session(), given.tables, given.question, given.argument
    )
    print(json.dumps(response_df.first().asDict(recursive=True), ensure_ascii=False))


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playlens", description="Spark jobs for a game store's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument("--out", help="the folder for output tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a job's option",
    )
    run_parser.add_argument(
        "--arrivals", help="for a stream, the folder where new files land"
    )
    run_parser.add_argument(
        "--every",
        help="for a stream, keep watching at this interval, such as '1 minute'",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to show"
    )

    ask_parser = subparsers.add_parser(
        "ask", help="answer one question from stored tables, as JSON"
    )
    ask_parser.add_argument("question", choices=questions.QUESTIONS)
    ask_parser.add_argument(
        "argument", help="a genre, a year, a user, or a game's id or title"
    )
    ask_parser.add_argument(
        "--tables", required=True, help="the folder of stored answers and models"
    )
    return parser
