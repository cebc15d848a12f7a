"""Command-line entry point: ``python -m footfall INPUT OUTPUT`` runs the full analysis."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from footfall.operators.funnels import PURCHASE_FUNNEL
from footfall.operators.sessions import parse_session_gap
from footfall.plans.clusters import MAX_REPORTED_CLUSTERS
from footfall.plans.full_analysis import AnalysisSettings, run_analysis
from footfall.reporting import log_summary, configure_console_logging
from footfall.session import build_session
from footfall.sources.csv_fields import CsvOptions
from footfall.sources.schema import MissingColumnsError


def alias(text: str) -> tuple[str, str]:
    source_name, standard_name = text.split("=")
    return source_name.lower(), standard_name


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "footfall", description="Analyse a CSV export of shop events."
    )
    parser.add_argument("input", help="a CSV file, or a folder of them")
    parser.add_argument(
        "output", help="the folder for the results; earlier results in it are replaced"
    )
    parser.add_argument("--encoding", default="UTF-8", help="the files' text encoding")
    parser.add_argument(
        "--alias",
        type=alias,
        action="append",
        default=[],
        metavar="NAME=STANDARD",
        help="rename a column",
    )
    parser.add_argument(
        "--text-ids",
        action="store_true",
        help="take any text as a user id, and 17.0 as user 17",
    )
    parser.add_argument(
        "--epoch-unit",
        choices=["s", "ms", "us", "ns"],
        help="read numeric times as counts since 1970",
    )
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        metavar="PATTERN",
        help="a further time form, such as yyyy-MM-dd",
    )
    parser.add_argument(
        "--steps", nargs="+", default=PURCHASE_FUNNEL, help="the funnel's event types"
    )
    parser.add_argument(
        "--gap-minutes",
        type=float,
        default=30,
        help="a longer pause starts a new session",
    )
    parser.add_argument(
        "--max-clusters",
        type=int,
        default=MAX_REPORTED_CLUSTERS,
        help="the most clusters to try",
    )
    parser.add_argument(
        "--max-fitted-users",
        type=int,
        help="fit clusters on a checked sample of this size",
    )
    parser.add_argument(
        "--master", help="the Spark master, if it isn't configured elsewhere"
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    configure_console_logging()
    settings = AnalysisSettings(
        csv=CsvOptions(
            args.encoding,
            dict(args.alias),
            text_ids=args.text_ids,
            time_formats=args.time_format,
            epoch_unit=args.epoch_unit,
        ),
        steps=args.steps,
        gap=parse_session_gap(args.gap_minutes),
        max_clusters=args.max_clusters,
        max_fitted_users=args.max_fitted_users,
    )
    spark = build_session(args.master)
    try:
        log_summary(
            "Written",
            run_analysis(spark, args.input, args.output, settings).description,
        )
    except (FileNotFoundError, FileExistsError, MissingColumnsError) as error:
        print(f"footfall: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
