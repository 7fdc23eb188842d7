"""Positions and running totals in a global order, without a window over a hot key.

Reports that follow rows in order within a key (failure streaks of a pipeline, versions of a
brewery, a pipeline's history before each run) are usually written as windows partitioned by
the key. Such a window sends every row of a key to one task, so a key holding a third of the
table makes one task do a third of the work. Here the rows are instead range-partitioned on
the whole sort key, which splits a heavy key over many partitions of similar size; each
partition numbers its own rows, and the row counts and running totals of the partitions
before it (one small row per partition) are added as offsets. The result is the row's
position in the global order and its running totals, from which "the previous row" is an
equi-join on position and "the rows since the key began" is a difference of totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tapline.session import ensure_checkpoint_dir

POSITION = "pos"
_PART = "_range_part"


def global_positions(
    df: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    partitions: int | None = None,
    previous: Sequence[str] = (),
    prefix: str = "prev_",
) -> DataFrame:
    """Add `pos`, the 0-based position of each row in the order `order` (ties broken
    arbitrarily but consistently); for each `totals` entry the running sum of its expression
    over all rows up to and including this one; and for each column in `previous` its value
    in the row one position earlier, as `prev_<column>` (null for the first row).

    The range-partitioned rows are checkpointed, so partition numbers stay fixed between
    the pass that summarises the partitions and the pass that numbers their rows. A
    partition's first row takes its previous values from the last row of the partition
    before it, which the summary carries.
    """
    totals = dict(totals or {})
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumns(totals)
        .repartitionByRange(parts, *order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint()
    )
    summary = [F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in totals]]
    if previous:
        summary.append(F.max_by(F.struct(*previous), F.struct(*order)).alias("_last"))
    # One row per partition: bounded by `parts`, so it is collected and broadcast.
    stats = sorted(ranged.groupBy(_PART).agg(*summary).collect(), key=lambda r: r[_PART])
    running = {"_n": 0, **{c: 0 for c in totals}}
    last = [None] * len(previous)
    offsets = []
    for row in stats:
        offsets.append((row[_PART], running["_n"], *[running[c] for c in totals], *last))
        running["_n"] += row["_n"]
        for c in totals:
            running[c] += row[f"_s_{c}"] or 0
        if previous:
            last = list(row["_last"])
    types = {f.name: f.dataType for f in ranged.schema.fields}
    offset_schema = StructType(
        [StructField(_PART, IntegerType()), StructField("_off_n", LongType())]
        + [StructField(f"_off_{c}", LongType()) for c in totals]
        + [StructField(f"_last_{c}", types[c]) for c in previous]
    )
    offset_df = spark.createDataFrame(offsets, offset_schema)
    within = Window.partitionBy(_PART).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offset_df), _PART).withColumn("_rn", F.row_number().over(within))
    out = out.withColumn(POSITION, F.col("_off_n") + F.col("_rn") - 1)
    for c in totals:
        out = out.withColumn(c, F.col(f"_off_{c}") + F.sum(c).over(upto))
    for c in previous:
        out = out.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col(f"_last_{c}")).otherwise(F.lag(c).over(within)))
    helpers = [_PART, "_rn", "_off_n", *[f"_off_{c}" for c in totals], *[f"_last_{c}" for c in previous]]
    return out.drop(*helpers)


def with_previous(positioned: DataFrame, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach `cols` of the row one position earlier (null for the first row) to rows that
    already carry positions, by joining on position: every key is unique, so no task
    receives more than its share. When the columns are known up front, the `previous`
    argument of `global_positions` gives the same without the join."""
    prev = positioned.select((F.col(POSITION) + 1).alias(POSITION), *[F.col(c).alias(prefix + c) for c in cols])
    return positioned.join(prev, POSITION, "left")
