"""Command line for scheduled runs (for example through spark-submit).

    python -m tapline daily-run --responses <api log> --root <layer folder> --scratch <run folder>
    python -m tapline daily-run --base-url <API endpoint> --pages <n> --root <layer folder> --scratch <run folder>
    python -m tapline report <name> --data <input folder> --out <output table>

`daily-run` runs bronze, silver, validation and gold and exits non-zero when a stage fails.
`report` runs one named report over the input folder and publishes its result.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from tapline.session import build_session
from tapline.sources.tables import publish

REPORT_MODULES = (
    "silver", "gold", "landing_checks", "api_log", "run_history", "tasks", "breweries", "run_copy", "daily_run",
    "bronze", "failure_model",
)


def find_report(name: str):
    """The report function called `name` in one of the plan modules."""
    for module in REPORT_MODULES:
        fn = getattr(importlib.import_module(f"tapline.plans.{module}"), name, None)
        if callable(fn) and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the command and return its exit code."""
    parser = argparse.ArgumentParser(prog="tapline")
    commands = parser.add_subparsers(dest="command", required=True)
    daily = commands.add_parser("daily-run", help="bronze, silver, validation and gold in one application")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="Parquet table of recorded API attempts")
    source.add_argument("--base-url", help="paged API endpoint to fetch from")
    daily.add_argument("--pages", type=int, default=1, help="pages to fetch from the endpoint")
    daily.add_argument("--root", required=True, help="folder holding the landing, silver and gold tables")
    daily.add_argument("--scratch", required=True, help="a new folder for this run's intermediate files")
    report = commands.add_parser("report", help="run one report and publish its result")
    report.add_argument("name")
    report.add_argument("--data", required=True, help="folder holding the input tables")
    report.add_argument("--out", required=True, help="folder of the published result")
    args = parser.parse_args(argv)

    spark = build_session("tapline-" + args.command)
    if args.command == "daily-run":
        from tapline.plans.daily_run import LayerPaths, fetch_and_run_chain, run_chain
        from tapline.sources.http import page_urls

        layers = LayerPaths(args.root)
        if args.base_url:
            stages = fetch_and_run_chain(spark, page_urls(spark, args.base_url, args.pages), layers, args.scratch)
        else:
            stages = run_chain(spark, spark.read.parquet(args.responses), layers, args.scratch)
        for stage, status, rows in stages:
            print(f"{stage}\t{status}\t{'' if rows is None else rows}")
        return 0 if all(status == "ok" for _, status, _ in stages) and len(stages) == 4 else 1
    publish(find_report(args.name)(spark, args.data), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
