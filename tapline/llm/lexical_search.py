"""The texts that match a query best, by reading postings from the highest impact down.

A term weighs the more the fewer texts hold it, and adds the more to a text's score the more often
it occurs there and the shorter the text is. All scores are integers, so they are exact.

Texts are searched in parts, each by the task that reads it. Within a part every term has a list of
its texts, highest impact first. All lists of a query are read side by side, in steps that grow. What
was read gives each text a lower bound of its score, and the next entry of every list it was not met
in an upper bound. Once a text not met at all can no longer reach the best ones, reading goes on for
those only that still can, until nothing is open. Queries come in blocks of bounded size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.staging import stored

# ASCII characters other than letters and digits end a term; A to Z become lower case.
NOT_IN_TERMS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
FILTER_BITS = 20  # of the checksums by which terms without a query are left out early
BLOCK_TERMS = 1 << 18  # terms of queries searched at the same time, about 20 MB
PART_ROWS = 1 << 14  # texts whose lists are read side by side
FIRST_READ, GROWTH = 64, 4  # entries read from each list at first, and how much more each time
SCALE = 1_000_000_000


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return text.encode("utf-8", "replace").translate(NOT_IN_TERMS).split()


def term_counts(texts: DataFrame, wanted: bytes | None) -> DataFrame:
    """Per row of `texts` (id, text): id, length (terms with repeats), and its distinct terms with how
    often each occurs. `wanted` is a bitmap of checksums; terms that it lacks are left out."""
    bitmap = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if bitmap is None else bitmap.value
        keep: dict[bytes, bool] = {}
        for batch in batches:
            lengths, sizes, terms, times = [], [0], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py() or "")
                lengths.append(len(found))
                for term, n in Counter(found).items():
                    held = True if bits is None else keep.get(term)
                    if held is None:
                        at = zlib.crc32(term) & ((1 << FILTER_BITS) - 1)
                        held = bool(bits[at >> 3] >> (at & 7) & 1)
                        if len(keep) < BLOCK_TERMS and len(term) < 100:
                            keep[term] = held
                    if held:
                        terms.append(term)
                        times.append(n)
                sizes.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), v) for v in (pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["id", "length", "terms", "times"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(count, f"id {kind}, length long, terms array<string>, times array<int>")


def checksum_bitmap(terms: DataFrame) -> bytes:
    """A bitmap of fixed size with a bit set for the checksum of each term."""
    held = terms.select(F.crc32("term").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("at")).distinct().toPandas()["at"]
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[held.to_numpy(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def weigh_terms(queries: DataFrame, counted: DataFrame, texts_with_terms: int) -> DataFrame:
    """Per query its terms that occur in some text: query, terms, times and weights."""
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    ratio = (2 * F.lit(texts_with_terms) + 2) / (2 * F.col("df") + 1)
    weights = held.select("term", F.floor(1000 * F.log(ratio)).alias("weight"))
    entry = F.collect_list(F.struct("term", "n", "weight")).alias("entries")
    return queries.join(weights, "term").groupBy("query").agg(entry).select("query", *[F.col(f"entries.{c}").alias(c) for c in ("term", "n", "weight")])


def query_blocks(weighted: DataFrame) -> Iterator[list]:
    """The queries in lists of at most BLOCK_TERMS terms, or of one query."""
    block, size = [], 0
    for row in weighted.toLocalIterator():
        if block and size + len(row.term) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.term)
    if block:
        yield block


class Postings:
    """The lists of a part of the texts: for each term its rows, highest impact first."""

    def __init__(self, part: pa.Table, vocabulary: pa.Array, texts_with_terms: int, all_terms: int):
        lengths = part["length"].to_numpy()
        damping = 75 + 25 * lengths * texts_with_terms // all_terms
        lists = part["terms"].combine_chunks()
        row = np.repeat(np.arange(len(lengths)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        term = pc.index_in(lists.flatten(), value_set=vocabulary)
        times = part["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        known = term.is_valid().to_numpy(zero_copy_only=False)
        term, row, times = term.fill_null(0).to_numpy()[known], row[known], times[known]
        impact = SCALE * times // (1000 * times + 12 * damping[row])
        order = np.lexsort((-impact, term))
        self.rows, self.impacts, self.size = row[order], impact[order], len(lengths)
        self.first = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the `top` best texts, and of all that tie with the last of them.
        Scores below `least` do not matter. `weights` are the terms' weights times their repeats."""
        useful = (self.first[terms + 1] > self.first[terms]) & (weights > 0)
        terms, weights = terms[useful], weights[useful]
        first, end = self.first[terms], self.first[terms + 1]
        read, step = first.copy(), FIRST_READ
        low, alive = np.zeros(self.size, np.int64), np.ones(self.size, bool)
        ceiling = weights * self.impacts[first] if len(terms) else weights
        while ceiling.any():
            for i in np.flatnonzero(ceiling):
                stop = min(read[i] + step, end[i])
                rows, impacts = self.rows[read[i] : stop], self.impacts[read[i] : stop]
                kept = alive[rows]
                low[rows[kept]] += weights[i] * impacts[kept]
                read[i] = stop
                ceiling[i] = weights[i] * self.impacts[stop] if stop < end[i] else 0
            step *= GROWTH
            if self.size > top:
                least = max(least, np.partition(low, -top)[-top])
            if ceiling.sum() < least:
                # A text not met yet can no longer reach the best ones; those met may still grow by
                # what the lists hold in which they were not met.
                more = np.full(self.size, ceiling.sum())
                for i in np.flatnonzero(ceiling):
                    more[self.rows[first[i] : read[i]]] -= ceiling[i]
                alive &= low + more >= least
                if not more[alive].any():
                    break
        best = np.flatnonzero(low >= max(least, 1))
        return best, low[best]


def parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches as tables of about `rows` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search_block(counted: DataFrame, block: list, texts_with_terms: int, all_terms: int, top: int) -> DataFrame:
    """query, id and score: the `top` best texts of each task for each query of the block."""
    vocabulary = pa.array(sorted({t for q in block for t in q.term}), pa.string())
    place = {t: i for i, t in enumerate(vocabulary.to_pylist())}
    lists = [(q.query, np.array([place[t] for t in q.term]), np.array(q.n, np.int64) * np.array(q.weight, np.int64)) for q in block]
    shared = counted.sparkSession.sparkContext.broadcast((vocabulary, lists))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lists = shared.value
        best = [pd.DataFrame({"id": [], "score": []}, dtype="int64")] * len(lists)
        for part in parts(batches, PART_ROWS):
            postings = Postings(part, vocabulary, texts_with_terms, all_terms)
            ids = part["id"].to_pandas()
            for i, (_, terms, weights) in enumerate(lists):
                least = int(best[i]["score"].iloc[-1]) if len(best[i]) == top else 0
                rows, scores = postings.search(terms, weights, top, least)
                if len(rows):
                    found = pd.concat([best[i], pd.DataFrame({"id": ids.iloc[rows].to_numpy(), "score": scores})])
                    best[i] = found.sort_values(["score", "id"], ascending=[False, True]).head(top)
        for (query, _, _), found in zip(lists, best):
            yield pa.RecordBatch.from_pydict({"query": pa.array([query] * len(found), pa.int64()), "id": pa.array(found["id"], pa.int64()), "score": pa.array(found["score"], pa.int64())})

    return counted.select("id", "length", "terms", "times").mapInArrow(search, "query long, id long, score long")


def best_texts(docs: DataFrame, items: DataFrame, top: int = 20, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """item_id, rank, doc_id and score: the `top` best rows of `docs` for each distinct row of `items`
    (id and text), as far as their score is above 0; equal scores go by the smaller doc_id.

    Null and empty texts have no terms: such documents are never found and such items find nothing.
    Rows without a doc_id count in the weights but cannot be named, so they are left out of results.
    Repeated documents are ranked side by side. doc_id must be an integer. Other columns are ignored.
    """
    items = items.select(F.col(item).alias("item_id"), F.col(text).alias("text")).distinct()
    items = stored(items.withColumn("query", F.monotonically_increasing_id()), "items")
    queries = term_counts(items.select(F.col("query").alias("id"), "text"), None)
    queries = stored(queries.select(F.col("id").alias("query"), F.explode(F.arrays_zip("terms", "times")).alias("t")).select("query", F.col("t.terms").alias("term"), F.col("t.times").alias("n")), "query-terms")

    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    counted = stored(term_counts(source, checksum_bitmap(queries)), "terms")
    totals = counted.agg(F.count(F.when(F.col("length") > 0, 1)).alias("texts"), F.sum("length").alias("terms")).first()
    weighted = stored(weigh_terms(queries, counted, totals.texts), "weights")

    named = counted.filter(F.col("id").isNotNull() & (F.size("terms") > 0))
    found = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    for block in query_blocks(weighted):
        found = found.unionByName(search_block(named, block, totals.texts, totals.terms, top))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(items.select("query", "item_id"), "query").select("item_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to look for leaks that changed wording."""
    return best_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
