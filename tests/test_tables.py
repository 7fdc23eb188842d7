"""Published layer tables: round trips, atomic replacement and partition refreshes."""

from __future__ import annotations

import hashlib
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tapline.sources.tables import publish, publish_partitions, read_published

SCHEMA = StructType([StructField("country", StringType()), StructField("name", StringType()), StructField("n", LongType())])


def table_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp")) + "/table"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_partition_values_keep_their_text(spark):
    rows = [("001", "a", 1), ("2", "b", 2), (" United States", "c", 3), ("a/b", "d", 4), ("Österreich", "e", 5), (None, "f", 6)]
    path = table_dir()
    publish(spark.createDataFrame(rows, SCHEMA), path, ("country",))
    back = read_published(spark, path, SCHEMA, ("country",))
    assert back.columns == ["country", "name", "n"]
    assert sorted(rows_of(back), key=str) == sorted(rows, key=str)


def test_empty_text_null_and_marks_stay_apart(spark):
    keys = ["", None, "Italy", "=", "=x", "==", "__HIVE_DEFAULT_PARTITION__", " "]
    rows = [(k, "a", i) for i, k in enumerate(keys)]
    path = table_dir()
    publish(spark.createDataFrame(rows, SCHEMA), path, ("country",))
    back = read_published(spark, path, SCHEMA, ("country",))
    assert sorted(rows_of(back), key=str) == sorted(rows, key=str)
    # A filter on the key reads the folder of that key alone.
    for key, want in (("", 0), ("Italy", 2), ("=x", 4)):
        found = back.filter(F.col("country") == key)
        assert [r.n for r in found.collect()] == [want]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "country" in plan.split("PartitionFilters: [")[1].split("]")[0]
    publish_partitions(spark.createDataFrame([("", "new", 9)], SCHEMA), path, ("country",))
    back = {(r.country, r.n) for r in read_published(spark, path, SCHEMA, ("country",)).collect()}
    assert ("", 9) in back and (None, 1) in back and ("", 0) not in back


def test_publish_replaces_whole_table(spark):
    path = table_dir()
    publish(spark.createDataFrame([("A", "x", 1), ("B", "y", 2)], SCHEMA), path, ("country",))
    publish(spark.createDataFrame([("A", "z", 3)], SCHEMA), path, ("country",))
    assert rows_of(read_published(spark, path, SCHEMA, ("country",))) == [("A", "z", 3)]


def test_failed_write_keeps_previous(spark):
    path = table_dir()
    publish(spark.createDataFrame([("A", "x", 1)], SCHEMA), path, ("country",))
    bad = spark.createDataFrame([("A", "boom", 2)], SCHEMA).withColumn("n", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception):
        publish(bad, path, ("country",))
    assert rows_of(read_published(spark, path, SCHEMA, ("country",))) == [("A", "x", 1)]


def _digests(path: str) -> dict[str, str]:
    return {
        str(p.relative_to(path)): hashlib.sha256(p.read_bytes()).hexdigest()
        for p in Path(path).rglob("*.parquet")
        if "country=B" in str(p)
    }


def test_partition_refresh_keeps_untouched_files(spark):
    path = table_dir()
    publish(spark.createDataFrame([("A", "x", 1), ("B", "y", 2), (None, "z", 3)], SCHEMA), path, ("country",))
    before = _digests(path)
    publish_partitions(spark.createDataFrame([("A", "x2", 10), (None, "z2", 30)], SCHEMA), path, ("country",))
    after = read_published(spark, path, SCHEMA, ("country",))
    assert sorted(rows_of(after), key=str) == sorted([("A", "x2", 10), ("B", "y", 2), (None, "z2", 30)], key=str)
    assert _digests(path) == before


def test_empty_table_round_trip(spark):
    path = table_dir()
    publish(spark.createDataFrame([], SCHEMA), path, ("country",))
    assert read_published(spark, path, SCHEMA, ("country",)).count() == 0
