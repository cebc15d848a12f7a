"""Job reporting: CSV result tables and short log summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from footfall.sources.csv_files import write_csv
from footfall.workspace import new_scratch_path

log = logging.getLogger(__name__)


def configure_console_logging() -> None:
    """Enable INFO console logging for this package, but not for its dependencies."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)


def write_report(df: DataFrame, name: str, output_dir: str | None) -> None:
    """Write ``df`` to ``output_dir/name`` as CSV with a header, overwriting existing output."""
    path = f"{output_dir or new_scratch_path(df.sparkSession, 'reports')}/{name}"
    write_csv(df, path)
    log.info("Wrote %s", path)


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Collect, log and return the rows of a small aggregate (one row per step, segment, cluster or file)."""
    rows = summary.collect()
    lines = (
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows
    )
    log.info("%s:\n  %s", title, "\n  ".join(lines) or "none")
    return rows
