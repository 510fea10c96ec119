"""``python -m pelagos TABLES OUT``: refresh the atlas under OUT from the landed
tables. The process exits with 1 if no new catalog could be built."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pelagos.plans.jobs import exit_status, run_atlas


def main(args: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pelagos", description="Refresh the species atlas.")
    parser.add_argument("tables", help="folder of landed tables")
    parser.add_argument("out", help="shared folder for the atlas")
    given = parser.parse_args(args)
    steps = run_atlas(SparkSession.builder.appName("pelagos").getOrCreate(), given.tables, given.out)
    for name, status, detail in steps:
        print(name, status, detail)
    return exit_status(steps)


if __name__ == "__main__":
    sys.exit(main())
