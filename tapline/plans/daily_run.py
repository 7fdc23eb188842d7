"""The daily chain in one Spark application: bronze, silver, validation, gold.

Stages run in order and the chain stops at the first failure, so later layers keep their
previous contents. Validation runs after silver is published and before gold: when it
fails, silver already holds the new rows while gold is untouched. Each layer is published
atomically, so a rerun on the same input gives the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapline.operators.quality import QualityGateError
from tapline.plans.bronze import BronzeResult, fetch_and_land, land_responses, read_landing
from tapline.plans.gold import write_gold
from tapline.plans.silver import read_silver, validate_silver, write_silver
from tapline.session import work_dir
from tapline.sources.http import Transport
from tapline.sources.tables import read_input

STAGES = ("bronze", "silver", "validation", "gold")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerPaths:
    """Where the layers of one deployment live."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def run_chain(spark: SparkSession, responses: DataFrame, layers: LayerPaths, scratch: str) -> list[tuple[str, str, int | None]]:
    """Run the four stages over recorded `responses`; see `run_stages` for the report."""
    return run_stages(spark, lambda: land_responses(spark, responses, layers.landing, scratch), layers)


def fetch_and_run_chain(spark: SparkSession, pages: DataFrame, layers: LayerPaths, scratch: str, transport: Transport | None = None) -> list[tuple[str, str, int | None]]:
    """Fetch `pages` (url, page, per_page), then run the four stages over the answers."""
    return run_stages(spark, lambda: fetch_and_land(spark, pages, layers.landing, scratch, transport), layers)


def run_stages(spark: SparkSession, land: Callable[[], BronzeResult], layers: LayerPaths) -> list[tuple[str, str, int | None]]:
    """Land records with `land` and carry them to gold; (stage, status, rows) per stage reached.

    rows is the records landed, silver rows written, invalid rows found, or gold groups
    written; a stage that raised reports no row count.
    """
    report: list[tuple[str, str, int | None]] = []

    def stage(name, work):
        try:
            rows = work()
        except Exception as exc:  # any failure stops the chain; the report names the stage
            log.error("stage %s failed: %s", name, exc)
            report.append((name, "failed", None))
            return False
        report.append((name, "ok", rows))
        return True

    if not stage("bronze", lambda: land().landed.count()):
        return report
    if not stage("silver", lambda: write_silver(spark, read_landing(spark, layers.landing), layers.silver).count()):
        return report
    try:
        validate_silver(read_silver(spark, layers.silver), layers.silver)
    except QualityGateError as exc:
        log.error("stage validation failed: %s", exc)
        report.append(("validation", "failed", exc.rows))
        return report
    report.append(("validation", "ok", 0))
    stage("gold", lambda: write_gold(spark, read_silver(spark, layers.silver), layers.gold).count())
    return report


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain over the recorded responses in `data_dir`; one row per stage reached."""
    root = work_dir(spark, "daily")
    report = run_chain(spark, read_input(spark, data_dir, "api_responses"), LayerPaths(f"{root}/layers"), f"{root}/scratch")
    return spark.createDataFrame(report, "stage string, status string, rows bigint")
