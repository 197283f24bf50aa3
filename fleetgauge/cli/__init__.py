"""Command-line interface. Pass ``@file`` to read arguments from a file, one per line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from fleetgauge.cli import questions, streams, topics, upkeep
from fleetgauge.session import get_session
from fleetgauge.sources.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="fleetgauge",
        description="Sliding CPU percentiles of a device fleet, on Spark.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (streams, questions, upkeep, topics):
        module.register(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    spark = get_session(f"fleetgauge {options.command}")
    try:
        with scratch_scope(spark):
            return options.run(spark, options) or 0
    except (AnalysisException, ValueError) as exc:
        parser.error(str(exc))
