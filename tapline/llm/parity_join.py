"""Texts linked by the Jaccard similarity of their word sequences, found by parity sketches.

A set is folded into a sketch by XOR: each member flips bits in one part of it. Two sets differ in no
more parts than they have members that only one of them holds, and similar sets have few of those.
So some part of similar sets is the same, and sets with an equal part are the candidates. Each band
of set sizes has a sketch of its own, so that a part always stands for a few members.

* Sets of fewer than FULL members: as many parts as hashes, so each member is a part. The parts with
  the smallest hashes do, as many as leave no similar set with SPARE of them or fewer.
* Larger sets: PARTS parts of those members whose hash falls into a share of all hashes that halves
  from band to band, so that 96 to 192 members are left on average. Two sets with a similarity of
  exactly 0.8 then share SPARE parts or fewer about once in 10 billion pairs.

A second sketch of single bits, about two for each member, is compared for every candidate pair: its
Hamming distance is never above the number of members that only one set holds, so a larger distance
than similar sets can have rules a pair out. The full sets decide on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.near_duplicates import SIMILAR, SPARE, fingerprint, label_rows, linked_groups, mix, set_classes, shingle_set
from tapline.llm.staging import stored

WIDTH = 5  # words in a sequence
FULL = 96  # members from which sets are sketched by parts
PARTS = 52


def band_of(size: float) -> int:
    """0 for sets below FULL, then one more each time the size doubles."""
    return 0 if size < FULL else int(size / FULL).bit_length()


def part_keys(values: np.ndarray) -> np.ndarray:
    """One number for each part of the set's sketches that has members. The set is sketched for its
    own band and for that of the smallest sets similar to it."""
    keys = []
    for band in {band_of(len(values)), band_of(0.8 * len(values))}:
        if band == 0:
            needed = -(-len(values) * SIMILAR // 100)
            keys.append(values[: len(values) - needed + 1 + SPARE])
            continue
        hashes = mix(values + np.uint64(band))
        hashes = hashes[hashes >> np.uint64(65 - band) == 0] if band > 1 else hashes
        part = (mix(hashes) % np.uint64(PARTS)).astype(np.int64)
        order = np.argsort(part)
        held, first = np.unique(part[order], return_index=True)
        if len(held):
            folded = np.bitwise_xor.reduceat(mix(hashes ^ np.uint64(PARTS))[order], first)
            keys.append(mix(folded + held.astype(np.uint64) * np.uint64(64) + np.uint64(band)))
    return np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]))


def parity_bits(values: np.ndarray) -> np.ndarray:
    """The set's size, then its single-bit sketch: two to four bits for each member, 64 at least."""
    bits = 1 << max(6, (2 * len(values) - 1).bit_length())
    odd = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.append(np.uint64(len(values)), np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64))


def may_be_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two single-bit sketches are close enough. The longer one is folded to the length of
    the shorter: its halves together are the sketch of half the length."""
    x, y = a[1:], b[1:]
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return 9 * int(np.bitwise_count(x ^ y).sum()) <= int(a[0] + b[0])


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, text_hash, the size of its set (n_shingles), a
    128-bit id of the set, its single-bit sketch, its parts and a fingerprint (f0, f1)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bits, parts, prints = [], [], [], [], []
            for text in batch.column(2):
                values = shingle_set(text.as_py() or "", width)
                ids.append(xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None)
                sizes.append(len(values))
                bits.append(parity_bits(values).tobytes())
                parts.append(part_keys(values).view(np.int64))
                prints.append(fingerprint(values))
            flat = np.concatenate([*parts, np.zeros(0, np.int64)])
            parts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(flat))
            prints = np.array(prints, np.int64).reshape(-1, 2)
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(bits, pa.binary()), parts]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints[:, 0]), pa.array(prints[:, 1])], names=names)

    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_shingles long, set_id binary, sketch binary, parts array<long>, f0 long, f1 long"
    names = [column.split()[0] for column in schema.split(", ")]
    return source.mapInArrow(sketch, schema)


def similar_text_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs`.

    Two texts are linked if their sets of distinct sequences of `width` words have a Jaccard
    similarity of 0.8 or more; component_id is the smallest doc_id that links lead to, the row's own
    included. A shorter text is one sequence. A null text, or one without words, has an empty set and
    is linked with nothing. Repeated rows share a component. A null doc_id counts as larger than any
    other, so component_id is null only where a whole component has none. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(sketch_texts(docs, width), "sketches")
    classes = set_classes(sketches, ("sketch", "parts"))
    lists = classes.select(F.explode("parts").alias("key"), "set_id")
    groups = linked_groups(lists, classes, docs, width, may_be_similar)
    return label_rows(sketches, classes, groups).select("doc_id", "n_shingles", "component_id")


def document_similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
