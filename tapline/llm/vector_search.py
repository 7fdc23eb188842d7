"""Exact top-k search by inner product, by narrowing score histograms.

Vectors are packed into blocks, and every block of rows is scored against every block of
queries with one matrix product. Each pass counts the scores in a histogram per query; the
bin that holds the k-th best score becomes the range of the next pass, until the k-th score
is known exactly. A last pass keeps the scores above it and, among equal ones, the smallest
ids. No list of scores ever leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.session import ensure_checkpoint_dir

BLOCK_ROWS = 1024
BINS = 4096
EXACT_FLOAT = 2**53


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """vec_id and the components floor(scale * x). Rows whose vector is null or holds a null,
    NaN or infinite component, or whose key is null, are left out."""
    x = F.col("v")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    return rows.filter(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * F.lit(float(scale))).cast("double")).alias("v")
    )


def pack(rows: DataFrame, label: str) -> DataFrame:
    """Blocks of up to BLOCK_ROWS vectors: their ids and a row-major matrix, both as bytes.
    Shorter vectors are filled up with zeros, which adds nothing to an inner product."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                lists = batch.column(1)
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((batch.num_rows, max(1, int(sizes.max(initial=0)))))
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "m": [matrix.tobytes()]})

    packed = rows.mapInArrow(blocks, "ids binary, m binary")
    return packed.select(F.col("ids").alias(f"{label}_ids"), F.col("m").alias(f"{label}_m"))


def scores(row: dict, side: str = "row") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and the matrix of their inner products. Products that floating point
    might round are computed on whole numbers of any size and held to the range of a long."""
    q, r = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["row_ids"], np.int64)
    a = np.frombuffer(row["query_m"]).reshape(len(q), -1)
    b = np.frombuffer(row["row_m"]).reshape(len(r), -1)
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < EXACT_FLOAT:
        return q, r, (a @ b.T).astype(np.int64)
    big = np.array([[int(x) for x in v] for v in a], object) @ np.array([[int(x) for x in v] for v in b], object).T
    return q, r, np.clip(big, -(2**62), 2**62).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows of `vectors` for each row of `queries`.

    Components are floor(scale * x); the score is their inner product, equal scores go to the
    smaller vec_id. Rows with the query's own id are no candidates. Vectors that are null or
    hold null or non-finite components take no part, nor do rows without an id; queries with
    fewer than k candidates get all of them. Repeated ids are separate rows on both sides.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = pack(whole_numbers(vectors, key, vector, scale), "row").checkpoint()
    asked = whole_numbers(queries, key, vector, scale)
    # Few full blocks of queries keep the number of block pairs low.
    asked = pack(asked.repartition(max(1, -(-asked.count() // BLOCK_ROWS))), "query")
    asked = asked.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    span = bounds(rows, asked)
    low, width = -span, -(-(2 * span + 1) // BINS)
    state = None
    while True:
        found = histogram(rows, asked, state, low, width, k)
        state = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("query", "low"))).alias("lows")).checkpoint()
        if width == 1:
            break
        width = -(-width // BINS)
    return best_rows(rows, asked, state, k)


def bounds(rows: DataFrame, asked: DataFrame) -> int:
    """A whole number that no score exceeds in size."""

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = [np.linalg.norm(np.frombuffer(m.as_py()).reshape(len(i.as_py()) // 8, -1), axis=1).max(initial=0) for i, m in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_pydict({"norm": pa.array(norms, pa.float64())})

    norm = lambda df, side: df.select(f"{side}_ids", f"{side}_m").mapInArrow(largest, "norm double").agg(F.max("norm")).first()[0] or 0.0
    return int(min(norm(rows, "row") * norm(asked, "query") * 1.001 + 1, 2**62))


def pairs(rows: DataFrame, asked: DataFrame, state: DataFrame | None) -> DataFrame:
    """Every block of rows beside every block of queries, with the queries' current ranges."""
    if state is None:
        ranged = asked.withColumn("lows", F.lit(None).cast("array<struct<query:int,low:long>>"))
    else:
        ranged = asked.join(state, "block", "left")
    return rows.crossJoin(ranged)


def query_lows(row: dict, count: int, default: int) -> np.ndarray:
    lows = np.full(count, default, np.int64)
    for x in row["lows"] or []:
        lows[x["query"]] = x["low"]
    return lows


def histogram(rows: DataFrame, asked: DataFrame, state: DataFrame | None, low: int, width: int, k: int) -> DataFrame:
    """block, query and low: where the bin of `width` scores begins that holds the query's k-th
    best score. Scores above the current range are counted in its last bin plus one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        starts: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                q, r, s = scores(row)
                lows = starts.setdefault(row["block"], query_lows(row, len(q), low))
                bins = np.clip((s - lows[:, None]) // width, -1, BINS)
                bins[q[:, None] == r] = -1
                flat = (np.arange(len(q))[:, None] * (BINS + 2) + bins + 1).ravel()
                total = totals.setdefault(row["block"], np.zeros(len(q) * (BINS + 2), np.int64))
                total += np.bincount(flat, minlength=len(total))
        for block, total in totals.items():
            table = total.reshape(-1, BINS + 2)[:, 1:]
            above = table[:, ::-1].cumsum(1)[:, ::-1] - table
            # What lies below this task's own k-th score cannot hold the k-th of all.
            query, at = np.nonzero((table > 0) & (above < k))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(query), block)), "query": pa.array(query.astype(np.int32)),
                "low": pa.array(starts[block][query] + at * width), "n": pa.array(table[query, at]),
            })

    counted = pairs(rows, asked, state).mapInArrow(count, "block long, query int, low long, n long")
    counted = counted.groupBy("block", "query", "low").agg(F.sum("n").alias("n"))
    best_first = Window.partitionBy("block", "query").orderBy(F.desc("low"))
    reached = counted.withColumn("above", F.sum("n").over(best_first) - F.col("n")).filter(F.col("above") < k)
    return reached.groupBy("block", "query").agg(F.min("low").alias("low"))


def best_rows(rows: DataFrame, asked: DataFrame, state: DataFrame, k: int) -> DataFrame:
    """Rows that reach their query's k-th score, ranked."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q, r, s = scores(row)
                lows = query_lows(row, len(q), 2**62)
                reaches = (s >= lows[:, None]) & (q[:, None] != r)
                query, at = np.nonzero(reaches)
                order = np.lexsort((r[at], -s[query, at], query))
                query, at = query[order], at[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                query, at = query[place < k], at[place < k]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(np.full(len(query), row["block"])), "query": pa.array(query.astype(np.int32)),
                    "query_id": pa.array(q[query]), "vec_id": pa.array(r[at]), "score": pa.array(s[query, at]),
                })

    found = pairs(rows, asked, state).mapInArrow(select, "block long, query int, query_id long, vec_id long, score long")
    ranked = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest rows of every fiftieth embedding, a reference to measure faster and less
    exact indexes against."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
