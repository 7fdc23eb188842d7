"""Benchmark passages in training documents, by a prefix-filtered set join.

A benchmark item is cut into windows of ten words, and a window into shingles of three. A
document that holds a window holds all its shingles, so the rarest one in the corpus is enough
to find it: that shingle is the window's prefix. Documents are joined on prefixes only, the
position of the shingle in window and document bounds where the window must lie, and the words
there are compared one by one. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.staging import quoted, stored

WINDOW = 10
SHINGLE = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after A-Z have become lower case
BROADCAST_ROWS = 5_000_000  # of one long each, about 100 MB on an executor


def words(text: Column) -> Column:
    """The words of a text: runs of digits, a-z and characters beyond ASCII, with A-Z in lower
    case. A null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, BETWEEN_WORDS), lambda w: w != "")


def shingles(of: str, width: int) -> Column:
    """The hash of the `width` words from each position on; fewer at the end."""
    following = lambda i: [F.get(F.col(of), i + k) for k in range(1, width)]
    return F.transform(of, lambda w, i: F.xxhash64(w, *following(i)))


def if_small(hashes: DataFrame) -> DataFrame:
    """Ask for a broadcast of one-column hashes if their number allows it."""
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_ROWS else hashes


def item_windows(items: DataFrame, text: str, key: str) -> DataFrame:
    """Each distinct window of the items: its words and the ids, as text, of the items it is in."""
    split = items.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1)))
    each = split.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, WINDOW))).alias("window"))
    return each.groupBy("window").agg(F.collect_set("item").alias("items"))


def prefixes(windows: DataFrame, occurrences) -> DataFrame:
    """Each window with its rarest shingle and where in the window that lies. Windows with a
    shingle that no document has are left out. `occurrences(hashes)` finds shingles in documents."""
    width = F.least(F.size("window"), F.lit(SHINGLE))
    whole = F.slice(shingles("window", SHINGLE), F.lit(1), F.size("window") - width + 1)
    tokens = stored(windows.select("window", "items", F.posexplode(whole).alias("offset", "shingle")), "shingles")
    counts = occurrences(tokens.select("shingle").distinct()).groupBy("shingle").agg(F.count("*").alias("n"))
    counted = tokens.join(counts, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = F.min_by(F.struct("shingle", "offset", "n"), F.struct("n", "shingle", "offset")).alias("rarest")
    return counted.groupBy("window").agg(rarest, F.first("items").alias("items")).select("window", "items", "rarest.*").filter("n > 0")


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """doc_id, text_hash, n_words, n_hit and items for every row of `docs`.

    n_hit counts the words that lie in some occurrence of a window; items lists the ids, as text
    and in order, of the items whose windows occur. An item of fewer than ten words is one
    window, an item without words none. A null text has no words. Rows that repeat an id are
    judged each by its own text; a null item id is left out of the list, but its words count.
    """
    source = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    windows = stored(item_windows(items, item_text, item_key), "windows")
    # Items shorter than a shingle need shingles of their own length.
    short = [r["n"] for r in windows.select(F.size("window").alias("n")).filter(F.col("n") < SHINGLE).distinct().collect()]
    split = source.select("doc_id", "text_hash", words(F.col("text")).alias("words"))
    hashed = split.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.concat(*[shingles("words", w) for w in (SHINGLE, *short)]).alias("hashes"))

    def occurrences(wanted: DataFrame) -> DataFrame:
        # A plain posexplode would make the optimiser filter on the array's size first, which
        # splits the text again for every word. The join drops the rows of empty texts.
        each = hashed.select("doc_id", "text_hash", "n_words", F.posexplode_outer("hashes").alias("at", "shingle"))
        return each.join(if_small(wanted), "shingle")

    chosen = stored(prefixes(windows, occurrences), "prefixes")
    met = occurrences(stored(chosen.select("shingle").distinct(), "prefix-hashes"))
    start = F.col("at") % F.col("n_words") - F.col("offset")
    inside = (F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n_words"))
    placed = met.join(chosen, "shingle").withColumn("start", start).filter(inside)
    candidates = placed.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "window", "items")).alias("candidates"))
    candidates = stored(candidates, "candidates").withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same_row = source["doc_id"].eqNullSafe(candidates["found_id"]) & source["text_hash"].eqNullSafe(candidates["found_hash"])
    checked = source.join(candidates, same_row, "left").select("doc_id", "text_hash", words(F.col("text")).alias("words"), "candidates")
    return verified(checked)


def verified(checked: DataFrame) -> DataFrame:
    """Compare candidates with the words of their document and sum up what holds."""
    holds = lambda c: F.slice("words", c["start"] + 1, F.size(c["window"])) == c["window"]
    found = F.coalesce(F.filter("candidates", holds), F.array().cast("array<struct<start:int,window:array<string>,items:array<string>>>"))
    spans = F.array_sort(F.transform("found", lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["window"])).alias("end"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    cover = lambda total, s: F.struct(
        F.greatest(total["end"], s["end"]).alias("end"),
        (total["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(total["end"], s["start"]))).alias("hit"),
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda c: c["items"]))))
    return checked.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), found.alias("found")).select(
        "doc_id", "text_hash", "n_words", F.aggregate(spans, zero, cover)["hit"].alias("n_hit"), items.alias("items")
    )


def without_items(docs: DataFrame, items: DataFrame, shortest: int = 1) -> DataFrame:
    """The rows of `docs` (doc_id, text and any other columns) that hold no window of an item.
    Windows of fewer than `shortest` words, which only items as short have, do not count."""
    telling = items.filter(F.size(words(F.col("text"))) >= shortest)
    hit = find_items(docs, telling).filter("n_hit > 0").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    hit = stored(hit, "contaminated")
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & F.xxhash64("row.text").eqNullSafe(F.col("hash"))
    return rows.join(hit, same, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
