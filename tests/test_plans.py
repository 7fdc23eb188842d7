"""Physical plans: filters reach the Parquet scan and only needed columns are read."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from tapline.plans import gold, run_history, silver
from tapline.plans.silver import read_silver, write_silver


def plan_text(df, mode: str = "simple") -> str:
    """The physical plan as `explain` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_gold_reads_only_its_columns(spark, sf_small):
    plan = plan_text(gold.gold_by_country_type(spark, sf_small))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<country:string,brewery_type:string>"


def test_state_filter_is_pushed_down(spark, sf_small):
    plan = plan_text(run_history.failed_run_list(spark, sf_small))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,failed)]" in plan


def test_partial_aggregation_before_shuffle(spark, sf_small):
    plan = plan_text(gold.gold_counts(silver.silver_rows(spark, sf_small)))
    assert "partial_count" in plan and plan.index("partial_count") > plan.index("Exchange")


def test_one_country_prunes_partitions(spark, sf_small):
    path = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp")) + "/silver"
    write_silver(spark, silver.landing_table(spark, sf_small), path)
    country = read_silver(spark, path).filter(F.col("country").isNotNull()).first()["country"]
    plan = plan_text(read_silver(spark, path).filter(F.col("country") == country), "formatted")
    pruned = plan.split("PartitionFilters: [")[1].split("\n")[0]
    assert "country#" in pruned and f"= {country})" in pruned
