"""Removal of passages that repeat within or across documents, by prefix-free parsing.

A rolling hash over the bytes of a text picks triggers, and triggers cut the text into phrases
that overlap, so that every string of LENGTH bytes lies in exactly one phrase, at a fixed
distance from its trigger. Repetitive text gives few different phrases: the dictionary. The
parse says where each phrase stands. A phrase that stood earlier in the corpus is removed whole.
Different phrases can only share a string if they share their trigger, so the dictionary is dealt
out by trigger and each part gets a suffix array of its own, sorted to the depth of LENGTH
bytes. Equal strings are neighbours there, and the parse tells which of them stands first.

Texts themselves are not shuffled to find the repeats. They are read three times instead: to count
triggers, to list the phrases whose trigger occurs again, and to copy those that the suffix
arrays need. Bit tables of fixed size tell the later readings what to skip; they may let too
much through, never too little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.near_duplicates import mix
from tapline.llm.staging import stored
from tapline.operators.ordered import POSITION, global_positions
from tapline.session import ensure_checkpoint_dir

LENGTH = 100  # bytes of the shortest passage to remove
TRIGGER = 32  # bytes that the rolling hash sees
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
PIECE = 1 << 20  # bytes hashed at a time
SLOT_BITS = 28  # a bit table has 2 ** SLOT_BITS bits: 32 MB
PAGE_BITS = 15  # Spark builds bitmaps of 2 ** PAGE_BITS bits
PART = 5000  # phrases, about, of one trigger that are sorted together


def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


GROW, SHRINK = powers(BASE, PIECE + 2 * LENGTH), powers(INVERSE, PIECE + 2 * LENGTH)


class Hashes:
    """Hashes of any substring of up to PIECE + 2 * LENGTH bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * GROW[: len(data)], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * SHRINK[start] + (end - start).astype(np.uint64))


def phrases(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of one piece of text: the first and last start of their LENGTH-byte strings, the
    hash of their trigger and of all their bytes. The trigger of a string is the place in it
    with the smallest rolling hash, the leftmost of equals."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(data)
    places = np.arange(len(data) - TRIGGER + 1)
    rolled = hashes.of(places, places + TRIGGER)
    least = (rolled & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, reach = LENGTH - TRIGGER + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach : width - reach + count])
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1]))
    last = np.append(first[1:] - 1, count - 1)
    return first, last, rolled[trigger[first]], hashes.of(first, last + LENGTH)


def pieces(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """A text's bytes in pieces that together hold each of its LENGTH-byte strings once."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        yield start, data[start : start + PIECE + LENGTH - 1]


def bit_table(keys: DataFrame, key: Column) -> np.ndarray:
    """A table with one bit set for the leading bits of every key."""
    slot = F.shiftrightunsigned(key, 64 - SLOT_BITS)
    pages = keys.groupBy(F.shiftright(slot, PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << PAGE_BITS) - 1)).alias("bits"))
    table = np.zeros((1 << (SLOT_BITS - PAGE_BITS), 1 << (PAGE_BITS - 3)), np.uint8)
    for row in pages.collect():
        table[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that were certainly not put into a bit table."""
    slot = keys.view(np.uint64) >> np.uint64(64 - SLOT_BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def parse(numbered: DataFrame, triggers: np.ndarray | None = None) -> DataFrame:
    """The parse of all texts: trigger, phrase, n (the document), first and last. With a bit table
    of triggers, only phrases that have one of these."""
    wanted = None if triggers is None else numbered.sparkSession.sparkContext.broadcast(triggers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = [tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32))]
            for n, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for offset, data in pieces(text.as_py()):
                    first, last, trigger, phrase = phrases(data)
                    if wanted is not None:
                        kept = may_hold(wanted.value, trigger)
                        first, last, trigger, phrase = first[kept], last[kept], trigger[kept], phrase[kept]
                    found.append((trigger.view(np.int64), phrase.view(np.int64), np.full(len(first), n), (first + offset).astype(np.int32), (last + offset).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["trigger", "phrase", "n", "first", "last"])

    return numbered.select("n", "text").mapInArrow(cut, "trigger long, phrase long, n long, first int, last int")


def spot(phrase, n, first):
    """A key for one occurrence of a phrase, for columns and numpy arrays alike."""
    if isinstance(phrase, Column):
        return phrase.bitwiseXOR(F.shiftleft(n.bitwiseXOR(first.cast("long")), 64 - SLOT_BITS))
    return phrase ^ ((first ^ n) << (64 - SLOT_BITS))


def phrase_texts(numbered: DataFrame, spots: np.ndarray) -> DataFrame:
    """The bytes of the phrases at the spots in a bit table: trigger, n, first and data."""
    wanted = numbered.sparkSession.sparkContext.broadcast(spots)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for n, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for offset, data in pieces(text.as_py()):
                    first, last, trigger, phrase = phrases(data)
                    for i in np.flatnonzero(may_hold(wanted.value, spot(phrase.view(np.int64), np.int64(n), first + offset))):
                        rows.append((trigger[i].view(np.int64), n, first[i] + offset, data[first[i] : last[i] + LENGTH].tobytes()))
            columns = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=["trigger", "n", "first", "data"])

    return numbered.select("n", "text").mapInArrow(copy, "trigger long, n long, first int, data binary")


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut only where the trigger or the part (the first two columns) changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        trigger, part = (batch.column(i).to_numpy() for i in (0, 1))
        changes = np.flatnonzero((trigger[1:] != trigger[:-1]) | (part[1:] != part[:-1])) + 1
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held, batch = [], batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def later_equals(data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each LENGTH-byte string of the phrases: its phrase, its place there, and whether an equal
    one comes before it. The order is that of a suffix array; ties keep the order of the phrases."""
    sizes = np.array([len(d) for d in data])
    counts = sizes - LENGTH + 1
    phrase = np.repeat(np.arange(len(data)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    joined = np.frombuffer(b"".join(data), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)
    strings = windows[np.repeat(np.cumsum(sizes) - sizes, counts) + place].view(f"S{LENGTH}").ravel()
    suffixes = np.argsort(strings, kind="stable")
    ordered = strings[suffixes]
    again = np.zeros(len(strings), bool)
    again[suffixes[1:][ordered[1:] == ordered[:-1]]] = True
    return phrase, place, again


def compared(dictionary: DataFrame) -> DataFrame:
    """Repeats within each part of the dictionary (trigger, part, split, n, first, data), as n, start,
    end with `settled` true. Where a trigger has several parts, the strings that are first in
    theirs follow with `settled` false, and with their trigger and hash."""
    types = (pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64())
    names = ["n", "start", "end", "settled", "trigger", "hash"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_parts(batches):
            rows = part.sort_by([("n", "ascending"), ("first", "ascending")])
            trigger, split, n, first = (rows.column(c).to_numpy() for c in ("trigger", "split", "n", "first"))
            data = rows.column("data").to_pylist()
            phrase, place, again = later_equals(data)
            at = np.flatnonzero(again)
            edge = np.flatnonzero((np.diff(at) != 1) | (np.diff(phrase[at]) != 0))
            start, end = at[np.append(0, edge + 1)] if len(at) else at, at[np.append(edge, len(at) - 1)] if len(at) else at
            none = np.zeros(len(start), np.int64)
            found = [(n[phrase[start]], first[phrase[start]] + place[start], first[phrase[end]] + place[end] + LENGTH, none == 0, none, none)]
            for i in np.flatnonzero(split):
                low, high = np.searchsorted(phrase, [i, i + 1])
                own = place[low:high][~again[low:high]]
                hashes = Hashes(np.frombuffer(data[i], np.uint8)).of(own, own + LENGTH).view(np.int64)
                same = np.ones(len(own), np.int64)
                found.append((same * n[i], own + first[i], own + first[i] + LENGTH, same == 0, same * trigger[i], hashes))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)).cast(t) for c, t in zip(zip(*found), types)], names=names)

    return dictionary.select("trigger", "part", "split", "n", "first", "data").mapInArrow(compare, "n long, start int, end int, settled boolean, trigger long, hash long")


def numbered_documents(docs: DataFrame, text: str, key: str) -> DataFrame:
    """doc_id, text and n, which orders the documents: the id itself if every row has its own,
    else the place in the order of id (null last) and text."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    if rows.select("doc_id").dropna().distinct().count() == rows.count():
        return rows.withColumn("n", F.col("doc_id").cast("long"))
    order = {"unnamed": F.col("doc_id").isNull(), "hash": F.xxhash64("text")}
    placed = global_positions(rows.withColumns(order), ["unnamed", "doc_id", "hash"])
    return placed.select("doc_id", "text", F.col(POSITION).alias("n")).checkpoint()


def repeated_runs(numbered: DataFrame) -> DataFrame:
    """n and runs: the byte ranges of each document that repeat something earlier. Ranges may
    overlap; documents without any are left out."""
    # Most triggers occur once in the corpus, and then nothing around them repeats.
    again = parse(numbered).groupBy("trigger").agg(F.count("*").alias("times")).filter("times > 1")
    parsed = stored(parse(numbered, bit_table(again, F.col("trigger"))), "parse")

    place = F.struct("n", "first", "last")
    dictionary = stored(parsed.groupBy("trigger", "phrase").agg(F.min(place).alias("at"), F.count("*").alias("times")), "dictionary")
    copies = parsed.join(dictionary.filter("times > 1").select("trigger", "phrase", "at"), ["trigger", "phrase"])
    later = copies.filter((F.col("n") != F.col("at.n")) | (F.col("first") != F.col("at.first")))
    whole = later.select("n", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    mixed = stored(dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).filter("phrases > 1"), "mixed-triggers")
    open_ = dictionary.join(mixed, "trigger")
    texts = phrase_texts(numbered, bit_table(open_, spot(F.col("phrase"), F.col("at.n"), F.col("at.first"))))
    parts = F.ceil(F.col("phrases") / PART)
    dealt = texts.join(mixed, "trigger").withColumns({"part": F.pmod(F.xxhash64("data"), parts), "split": parts > 1})
    found = stored(compared(dealt.repartition("trigger", "part").sortWithinPartitions("trigger", "part")), "equal-strings")

    across = found.filter("not settled")
    least = stored(across.groupBy("trigger", "hash").agg(F.min(F.struct("n", "start")).alias("least"), F.count("*").alias("times")).filter("times > 1"), "first-strings")
    equal = across.join(least, ["trigger", "hash"]).filter((F.col("n") != F.col("least.n")) | (F.col("start") != F.col("least.start")))
    runs = whole.unionByName(found.filter("settled").select("n", "start", "end")).unionByName(equal.select("n", "start", "end"))
    return runs.groupBy("n").agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def merge_runs(runs: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """doc_id, n_bytes, removed (ranges of bytes) and kept (the other bytes) for every row.

    A byte is removed if it lies in a string of 100 bytes that also starts earlier, in a document
    with a smaller id or further up in the same one. Matches never cross documents. A null text
    counts as empty. Where ids are null or repeat, rows follow in order of id (null last) and
    then text, and a repeated row is a document of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    numbered = numbered_documents(docs, text, key)
    joined = numbered.join(repeated_runs(numbered), "n", "left").select("doc_id", "text", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                rows = []
                for value, runs in zip(batch.column(1), batch.column(2)):
                    data = (value.as_py() or "").encode("utf-8", "replace")
                    cut = merge_runs(runs.as_py() or [])
                    edges = [0, *(x for run in cut for x in run), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append({"n_bytes": len(data), "removed": [{"start": a, "end": b} for a, b in cut], "kept": kept})
                made = pa.RecordBatch.from_pylist(rows, schema=schema)
                yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], names=["doc_id", *schema.names])

    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("n_bytes", pa.int64()), ("removed", pa.list_(run)), ("kept", pa.binary())])
    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a hash of what stays."""
    result = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return result.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
