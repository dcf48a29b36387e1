"""Run one corpus report: ``python -m playlens.llm REPORT --data TABLES [--out FOLDER]``."""

import argparse

from playlens.llm import jobs
from playlens.session import build_session
from playlens.sources.tables import Tables

REPORTS = {
    report.__name__: report
    for report in (
        jobs.quality_scores,
        jobs.repeated_lines,
        jobs.repeated_passages,
        jobs.shingle_components,
        jobs.shingle_links,
        jobs.embedding_duplicates,
        jobs.benchmark_leaks,
        jobs.unchecked_benchmark_items,
        jobs.url_verdicts,
        jobs.token_counts,
        jobs.source_mix,
        jobs.formatted_chats,
        jobs.spelling_variants,
        jobs.embedding_clusters,
        jobs.stored_token_ids,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Run a report, write it to ``--out`` if provided, and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="playlens.llm", description="Reports on a training corpus."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--out", help="the folder in which to store the report as a table of its name"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a path that a report takes",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    result = REPORTS[args.report](
        spark, args.data, **dict(option.split("=", 1) for option in args.set)
    )
    if args.out:
        result = Tables(spark, args.out).write(args.report, result)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
