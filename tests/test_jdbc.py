"""Key-range reads of a relational table, against an in-process Derby database."""

from __future__ import annotations

import pytest

from tapline.sources.jdbc import id_ranges, range_predicates, read_jdbc_ranges


@pytest.mark.parametrize("lo,hi,parts", [(1, 1, 4), (0, 99, 7), (-5, 5, 3), (10, 12, 10)])
def test_ranges_cover_every_key_once(lo, hi, parts):
    ranges = id_ranges(lo, hi, parts)
    covered = [k for start, end, closed in ranges for k in range(start, end + (1 if closed else 0))]
    assert covered == list(range(lo, hi + 1))


def test_predicates_include_both_ends():
    preds = range_predicates("id", 1, 10, 3)
    assert preds[0].startswith("id >= 1 AND") and preds[-1] == "(id >= 8 AND id <= 10) OR id IS NULL"


def test_read_jdbc_ranges_from_derby(spark):
    url = "jdbc:derby:memory:tapline_runs;create=true"
    rows = [(i, f"dag_{i % 3}", "success" if i % 4 else "failed") for i in range(1, 41)] + [(None, "dag_0", "success")]
    df = spark.createDataFrame(rows, "id long, dag_id string, state string")
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df.write.option("createTableColumnTypes", "dag_id VARCHAR(32), state VARCHAR(16)").jdbc(url, "dag_run", mode="overwrite", properties=props)
    back = read_jdbc_ranges(spark, url, "dag_run", "id", 6, props)
    assert back.rdd.getNumPartitions() == 6
    assert sorted(r.id or 0 for r in back.collect()) == list(range(0, 41))
