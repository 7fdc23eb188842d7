"""Keyed tables that small batches change in small parts.

A table is cut into buckets by a hash of its key, and merging a batch rewrites only the buckets that
hold the batch's keys. A bucket is named by its share of the hashes, "<modulus>-<remainder>". One that
grows beyond a set number of rows is split: its modulus doubles, once or more, and its rows go to the
remainders that it covered. Buckets therefore keep their size however large the table grows, and no
split touches the rest of the table. The folder names hold all there is to know about the buckets.

Merging the same batch twice gives the same table, and a row that arrives late with an older ordering
value never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapline.sources.tables import is_published, partition_folders, publish_partitions, read_published

BUCKET = "key_bucket"
BUCKET_ROWS = 1_000_000


def bucket_name(key: str, modulus: Column) -> Column:
    """The bucket of a key among `modulus` equal shares of the hashes."""
    return F.concat_ws("-", modulus, F.pmod(F.xxhash64(key), modulus))


def newest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null key: the greatest by `order`. max_by keeps one candidate per
    key and task before the shuffle, so a key with many versions is never gathered."""
    cols = rows.columns
    best = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("r")
    )
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def bucketed_schema(schema: StructType) -> StructType:
    """`schema` plus the bucket partition column."""
    return StructType(schema.fields + [StructField(BUCKET, StringType(), True)])


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Current rows of a keyed table, without the bucket column."""
    return read_published(spark, path, bucketed_schema(schema), (BUCKET,)).drop(BUCKET)


def bucket_names(spark: SparkSession, path: str) -> list[str]:
    """The buckets that a keyed table consists of; a new table is a single one. Buckets without
    rows have no folder, so they are put back from what the others leave uncovered."""
    if not is_published(spark, path):
        return ["1-0"]
    held = {tuple(map(int, f.split("=", 1)[1].split("-"))) for f in partition_folders(spark, path) if f}
    split = set()
    for modulus, rest in held:
        while modulus > 1 and (modulus // 2, rest % (modulus // 2)) not in split:
            modulus, rest = modulus // 2, rest % (modulus // 2)
            split.add((modulus, rest))
    names, open_ = [], [(1, 0)]
    while open_:
        modulus, rest = open_.pop()
        if (modulus, rest) in split:
            open_ += [(2 * modulus, rest), (2 * modulus, rest + modulus)]
        else:
            names.append(f"{modulus}-{rest}")
    return names


def in_buckets(rows: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Rows with the one bucket of `names` that covers their key."""
    moduli = sorted({int(n.split("-")[0]) for n in names})
    known = rows.sparkSession.createDataFrame([(n,) for n in names], f"{BUCKET} string")
    options = F.explode(F.array(*[bucket_name(key, F.lit(m)) for m in moduli]))
    # One short name per folder of the table, which the folder list on the driver bounds.
    return rows.withColumn(BUCKET, options).join(F.broadcast(known), BUCKET)


def merge_buckets(spark: SparkSession, batch: DataFrame, path: str, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame], bucket_rows: int) -> None:
    """Replace the buckets that `batch` touches by `combine(existing rows of these buckets, batch)`,
    both without the bucket column, splitting those that would grow beyond `bucket_rows`."""
    batch = batch.filter(F.col(key).isNotNull())
    names = bucket_names(spark, path)
    incoming = in_buckets(batch, key, names).groupBy(BUCKET).count().collect()  # a row per touched bucket
    if not incoming and is_published(spark, path):
        return
    touched = [r[BUCKET] for r in incoming]
    existing = spark.createDataFrame([], batch.schema)
    sizes = {r[BUCKET]: r["count"] for r in incoming}
    if is_published(spark, path):
        # The filter is on the partition column, so other buckets are not read.
        stored = read_published(spark, path, bucketed_schema(batch.schema), (BUCKET,)).filter(F.col(BUCKET).isin(touched))
        for r in stored.groupBy(BUCKET).count().collect():
            sizes[r[BUCKET]] += r["count"]
        existing = stored.drop(BUCKET)
    targets = []
    for name, rows in sizes.items():
        modulus, rest = map(int, name.split("-"))
        parts = 1
        while rows > parts * bucket_rows:
            parts *= 2
        targets += [f"{modulus * parts}-{rest + i * modulus}" for i in range(parts)]
    merged = in_buckets(combine(existing, batch), key, targets or names)
    publish_partitions(merged.select(*batch.columns, BUCKET), path, (BUCKET,), drop=[f"{BUCKET}={n}" for n in touched])


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: str, order: Sequence[str], bucket_rows: int = BUCKET_ROWS) -> None:
    """Merge `batch` into the keyed table at `path` (created on first use): of the rows with one key
    the greatest by `order` stays."""
    newest = lambda existing, rows: newest_per_key(existing.unionByName(rows), key, order)
    merge_buckets(spark, batch, path, key, newest, bucket_rows)


def replace_keys(spark: SparkSession, batch: DataFrame, path: str, key: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Put the rows of `batch` in the place of all rows of its keys in the keyed table at `path`."""
    replaced = lambda existing, rows: existing.join(rows.select(key).distinct(), key, "left_anti").unionByName(rows)
    merge_buckets(spark, batch, path, key, replaced, bucket_rows)
