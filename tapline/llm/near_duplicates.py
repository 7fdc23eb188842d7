"""Groups of near-duplicate texts, by bottom-k sketches and exact Jaccard similarity.

One hash function turns a text into a set of numbers, one for each distinct sequence of adjacent
words; the smallest of them are its sketch. Texts with equal sets are one class from the start.
Inverted lists over keys made of retained values bring similar classes together, the similarity
estimated from the union of two sketches discards chance meetings, and the full texts confirm
what is left. A list is first compared with its best connected members only: its centres.
Members that this leaves outside the groups of their lists are then compared with all others by
their differences from one centre. Differences are small sets of mostly rare values, and
similar texts have many of them in common, so a prefix-filtered join finds the pairs exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.staging import quoted, stored
from tapline.operators.components import connected_components
from tapline.operators.skew import join_one_per_key

RUN_VALUES = 50  # smallest values from which keys of adjacent values are made
RUN = 3  # values per key
SKETCH = 63  # values kept: a set of up to 62 can be as similar as 0.8 to one of 50
SPARE = 2  # keys that similar sets share beyond the one they need, so each set can do without its most common two
SIMILAR = 80  # per cent
BINS = 32  # of the range of hashes; a fingerprint holds 4 bits of the smallest value in each
EQUAL_BINS = 13  # similar sets agree in fewer bins once in 100 million pairs
CENTRES = (1, 16)  # members that a list is compared with, one step after the other
TEXT_ROWS = 500  # pairs of whole texts that are sent to Python together
NEAR, FAR = 0.4, 0.6  # similarity to the centre from, and up to, which a set is described by it, and by itself


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that sums of hashes are spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, width: int) -> np.ndarray:
    """The sorted hashes of a text's distinct word sequences of `width`. Words are runs of
    anything but ASCII white space, A to Z in lower case; a shorter text is one sequence."""
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(words):
        return hashes
    width = min(width, len(words))
    sums = hashes[: len(words) - width + 1]
    for i in range(1, width):
        sums = mix(sums) * np.uint64(31) + hashes[i : len(words) - width + 1 + i]
    return np.unique(mix(sums + np.uint64(width)))


def fingerprint(values: np.ndarray) -> np.ndarray:
    """Four bits of the smallest value in each bin of a sorted set, as two 64-bit numbers."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(59)
    at = np.searchsorted(values, edges)
    held = np.append(at[1:], len(values)) > at
    nibbles = np.where(held, np.append(values, np.uint64(0))[at] & np.uint64(15), np.uint64(0)).reshape(2, 16)
    return np.bitwise_or.reduce(nibbles << (np.arange(16, dtype=np.uint64) * np.uint64(4)), 1).view(np.int64)


def alike(a: str, b: str) -> Column:
    """Whether two members (structs of n, f0 and f1) may be similar, by size and fingerprint."""
    equal = F.lit(0)
    for part in ("f0", "f1"):
        x = F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        equal += 16 - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    sizes = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * SIMILAR
    return sizes & (equal >= EQUAL_BINS)


def sketch_texts(docs: DataFrame, text: str, key: str, width: int) -> DataFrame:
    """Per row: doc_id, text_hash, the size of its set (n_shingles), a 128-bit id of the set, the
    sketch and the fingerprint (f0, f1). Without words the size is 0 and the id null."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py() or "", width) for t in batch.column(2)]
            ids = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            sizes, low = [len(s) for s in sets], [s[:SKETCH].tobytes() for s in sets]
            prints = np.array([fingerprint(s) for s in sets], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(low, pa.binary()), pa.array(prints[:, 0]), pa.array(prints[:, 1])],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "sketch", "f0", "f1"],
            )

    source = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(sketch, f"doc_id {kind}, text_hash long, n_shingles long, set_id binary, sketch binary, f0 long, f1 long")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """key and set_id: texts that are similar share more than SPARE keys.

    Large sets use each run of three adjacent sketch values. With four of five values shared,
    fewer than three runs survive in both sketches once in 20 million pairs. Small sets have too few
    runs; they use single values, the rarest first, as many as leave no similar set with fewer of them.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for i, s in enumerate(batch.column(2)):
                v = np.frombuffer(s.as_py(), np.uint64)[:RUN_VALUES]
                if len(v) == RUN_VALUES:
                    key = v[: 1 - RUN]
                    for j in range(1, RUN):
                        key = mix(key) * np.uint64(31) + v[j : len(v) - RUN + 1 + j]
                    keys.append(mix(key))
                    owners.append(np.full(len(key), i))
            at = pa.array(np.concatenate(owners))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), batch.column(0).take(at)], names=["key", "set_id"])

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s.as_py(), np.int64) for s in batch.column(2)]
            at = pa.array(np.repeat(np.arange(len(found)), [len(v) for v in found]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)])), batch.column(0).take(at), batch.column(1).take(at)], names=["key", "set_id", "n_shingles"])

    columns = classes.select("set_id", "n_shingles", "sketch")
    small = columns.filter(F.col("n_shingles") <= SKETCH).mapInArrow(values, "key long, set_id binary, n_shingles long")
    counts = small.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    # A value that only one set holds links nothing, yet it takes its place in the order.
    ranked = join_one_per_key(small, counts, "key", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("n", "key"))
    needed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILAR / 100) + 1 + SPARE
    rare = ranked.withColumn("place", place).filter((F.col("place") <= needed) & (F.col("n") > 1)).select("key", "set_id")
    return columns.filter(F.col("n_shingles") >= RUN_VALUES).mapInArrow(runs, "key long, set_id binary").unionByName(rare)


def likely(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sketches may belong to similar sets. The estimate is the share of the union's
    smallest values that both hold; five standard deviations below the limit still pass."""
    size = min(len(a), len(b)) if max(len(a), len(b)) == SKETCH else len(a) + len(b)
    union = np.union1d(a, b)[:size]
    shared = np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)
    return shared.mean() >= SIMILAR / 100 - 5 * math.sqrt(0.16 / len(union))


@lru_cache(32)
def cached_set(text: str, width: int) -> np.ndarray:
    return shingle_set(text, width)


def similar(a: str, b: str, width: int) -> bool:
    x, y = cached_set(a, width), cached_set(b, width)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= SIMILAR * (len(x) + len(y) - shared)


def keep_pairs(pairs: DataFrame, values: DataFrame, value: str, holds) -> DataFrame:
    """The pairs for which `holds` is true of the two sides' `value`, looked up by set_id."""
    side = lambda name: values.select(F.col("set_id").alias(name), F.col(value).alias(f"{name}_value"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_value", "b_value")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = pa.array([holds(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3))], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    return both.mapInArrow(check, "a binary, b binary")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, close) -> DataFrame:
    """The pairs of classes whose full shingle sets are similar. Only those that their sketches leave
    open (`close`) are looked at in full."""
    as_sketch = lambda x: np.frombuffer(x, np.uint64)
    close = stored(keep_pairs(pairs, classes, "sketch", lambda x, y: close(as_sketch(x), as_sketch(y))), "close")
    return keep_pairs(close, class_texts(close, classes, docs), "text", lambda x, y: similar(x, y, width))


def class_texts(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """set_id and a text of each class that occurs in `pairs` (a, b)."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = classes.join(wanted, "set_id").select("set_id", F.col("first.*"))
    # Copies of a row have the same id and text; one of them is enough.
    texts = docs.join(wanted, (docs["doc_id"].eqNullSafe(wanted["doc_id"])) & (F.xxhash64(docs["text"]) == wanted["text_hash"]))
    return stored(texts.groupBy("set_id").agg(F.first(docs["text"]).alias("text")), "texts")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 2) -> DataFrame:
    """doc_id, n_shingles, component_id and set_id for every row of `docs`.

    Texts are linked if their sets of sequences of `width` words have a Jaccard similarity of 0.8
    or more; component_id is the smallest doc_id that links lead to. A text without words is
    linked with nothing. A null doc_id counts as larger than any other, so component_id is null
    only where a whole group has none. Repeated rows belong to the same group.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(sketch_texts(docs, "text", "doc_id", width), "sketches")
    classes = set_classes(sketches, ("sketch",))
    groups = linked_groups(inverted_lists(classes), classes, docs, width, likely)
    return label_rows(sketches, classes, groups)


def set_classes(sketches: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """One row per distinct set: set_id, its first text (first), its size, fingerprint and `values`."""
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = sketches.filter("n_shingles > 0").groupBy("set_id")
    return stored(classes.agg(F.min(first).alias("first"), *[F.first(c).alias(c) for c in ("n_shingles", "f0", "f1", *values)]), "classes")


def linked_groups(lists: DataFrame, classes: DataFrame, docs: DataFrame, width: int, close) -> DataFrame:
    """vertex and component: the groups that links between similar sets form, if similar sets share
    one of `lists` (key, set_id). `close` tells from two values of `sketch` whether sets may be similar."""
    members = stored(shared_lists(lists, classes), "lists")
    links, groups = None, None
    for centres in CENTRES:
        pairs = open_pairs(members, groups, centres)
        found = stored(confirmed(pairs, classes, docs, width, close).toDF("src", "dst"), "links", TEXT_ROWS)
        links = found if links is None else links.unionByName(found)
        groups = stored(connected_components(links), "groups")
    rest = stored(links_by_difference(members, groups, classes, docs, width), "links")
    return groups if rest.isEmpty() else stored(connected_components(links.unionByName(rest)), "groups")


def shared_lists(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """The lists with more than one member: key, set_id, the member's size and fingerprint (m), and
    how long its lists are together (reach), which is most for the text that others were made from.

    Each set leaves its SPARE longest lists. Similar sets still meet, in the shortest list that they
    share, while a line that many different texts hold no longer brings these together.
    """
    counts = lists.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(lists.join(stored(counts, "keys"), "key"), "shared")
    own = Window.partitionBy("set_id")
    place = F.row_number().over(own.orderBy(F.desc("size"), "key"))
    shared = shared.withColumn("place", place).withColumn("reach", F.sum("size").over(own)).filter(F.col("place") > SPARE)
    known = classes.select("set_id", F.struct(F.col("n_shingles").alias("n"), "f0", "f1").alias("m"))
    return shared.select("key", "set_id", "reach").join(known, "set_id")


def in_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The list members with their group so far; an unlinked set is a group of its own."""
    members = join_one_per_key(members, groups.withColumnRenamed("vertex", "set_id"), "set_id", "left")
    return members.withColumn("group", F.coalesce("component", "set_id")).drop("component")


def open_pairs(members: DataFrame, groups: DataFrame | None, centres: int) -> DataFrame:
    """Pairs a < b still to compare: in each list whose members lie in several groups, those
    outside its largest group with the `centres` members of the greatest reach."""
    if groups is None:
        members = members.withColumn("group", F.col("set_id"))
    else:
        members = in_groups(members, groups)
        sizes = members.groupBy("key", "group").agg(F.count("*").alias("n"))
        largest = sizes.groupBy("key").agg(F.max_by("group", "n").alias("main"), F.count("*").alias("groups"), F.sum("n").alias("size"))
        # A list of two was compared in full at the first step.
        members = join_one_per_key(members, largest.filter("groups > 1 and size > 2").select("key", "main"), "key")
        members = stored(members, "open")
    outside = members if groups is None else members.filter(F.col("group") != F.col("main"))
    best = Window.partitionBy("key").orderBy(F.desc("reach"), "set_id")
    others = members.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= centres)
    x = outside.select("key", F.col("set_id").alias("x"), F.col("m").alias("mx"), F.col("group").alias("gx"))
    y = others.select("key", F.col("set_id").alias("y"), F.col("m").alias("my"), F.col("group").alias("gy"))
    pairs = x.join(y, "key").filter((F.col("gx") != F.col("gy")) & alike("mx", "my"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def differences(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """For pairs of a set (a) and its centre (b): a, b, group, outside, far, n, base, linked
    and delta. Sets described by their own values have no delta here: it is the same for every centre.
    A set outside the centre's group that turns out to be similar to the centre is linked, and no
    longer outside.

    Two similar sets differ by 0.2 at most in their similarity to a third one. So sets with a
    similarity of NEAR or more to the centre are described by the values that only one of the two
    holds, sets with FAR or less by their own values (far), and those between in both ways: two
    similar sets then have a description of the same kind. n is the size of the set, base that of
    what it is compared with.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, group, outside, text, centre in zip(*(c.to_pylist() for c in batch.columns)):
                own, other = shingle_set(text, width), cached_set(centre, width)
                delta = np.setxor1d(own, other, assume_unique=True)
                union = (len(own) + len(other) + len(delta)) / 2
                share = 1 - len(delta) / union
                linked = outside and 100 * (union - len(delta)) >= SIMILAR * union
                if share >= NEAR:
                    rows.append((a, b, group, outside and not linked, False, len(own), len(other), linked, delta.view(np.int64)))
                if share <= FAR:
                    rows.append((a, None, group, True, True, len(own), 0, False, None))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    kinds = (pa.binary(), pa.binary(), pa.binary(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()))
    schema = pa.schema(list(zip(("a", "b", "group", "outside", "far", "n", "base", "linked", "delta"), kinds)))
    both = pairs.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "centre"), "b")
    return both.select("a", "b", "group", "outside", "text", "centre").mapInArrow(compare, "a binary, b binary, group binary, outside boolean, far boolean, n long, base long, linked boolean, delta array<long>")


def whole_sets(far: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The rows of `far`, one for each set, with all its values as delta. A set is left out if fewer
    than four fifths of its values occur in others, as none of them can be similar to it."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["a", "delta"])

    far = far.drop("delta").dropDuplicates(["a"])
    sets = stored(texts.toDF("a", "text").join(far.select("a"), "a").mapInArrow(fill, "a binary, delta array<long>"), "sets", TEXT_ROWS)
    alone = sets.select("a", F.explode("delta").alias("value")).groupBy("value").agg(F.min("a").alias("a"), F.count("*").alias("n")).filter("n = 1")
    alone = alone.groupBy("a").agg(F.count("*").alias("alone"))
    enough = (F.col("n") - F.coalesce("alone", F.lit(0))) * 100 >= F.col("n") * SIMILAR
    return far.join(sets, "a").join(alone, "a", "left").filter(enough).drop("alone")


def links_by_difference(members: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """src and dst: all similar pairs that share a list and lie in different groups.

    Lists with no more members than the centres of the last step were compared in full by then. Of
    the others, each has one centre: of the group that its best connected member is in, the best
    connected set. Members of all lists with the same centre are joined at once.
    For sets x and y with differences dx and dy from the centre, the values that only one of them
    holds number |dx| + |dy| - 2 |dx & dy|; a ninth of |x| + |y| is the most that similar sets
    can have. One of the two is not similar to the centre, so dx and dy must overlap, by a number
    that leaves only the rarest values of each to be joined on.
    """
    members = stored(in_groups(members.select("key", "set_id", "reach"), groups), "members")
    order = F.struct(-F.col("reach"), "set_id")
    centre = members.groupBy("key").agg(
        F.min_by("group", order).alias("centre_group"),
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"),
    ).filter(f"low != high and size > {CENTRES[-1]}")
    best = members.groupBy(F.col("group").alias("centre_group")).agg(F.min_by("set_id", order).alias("centre"))
    centre = join_one_per_key(centre.select("key", "centre_group"), best, "centre_group")
    open_ = join_one_per_key(members.select("key", "set_id", "group"), centre, "key")
    outside = F.col("group") != F.col("centre_group")
    described = open_.groupBy(F.col("set_id").alias("a"), F.col("centre").alias("b")).agg(F.first("group").alias("group"), F.first(outside).alias("outside"))
    described = stored(described, "described")
    texts = class_texts(described, classes, docs)
    found = stored(differences(described, texts, width), "differences", TEXT_ROWS)
    found = found.filter("not far").unionByName(whole_sets(found.filter("far"), texts, width))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "described")

    # There are many values, so their rows hold numbers only: a value's hash with its centre, and that
    # of the group. A value that only one group holds links no two groups. Of the other values,
    # `main` is the group outside the centre's that holds each most often.
    values = found.select("row", F.xxhash64("group").alias("group"), "outside", "b", "far", F.explode("delta").alias("value"))
    values = values.select("row", "group", "outside", F.xxhash64("b", "far", "value").alias("value"))
    by_group = values.groupBy("value", "group", "outside").agg(F.count("*").alias("n"))
    times = by_group.groupBy("value").agg(
        F.sum("n").alias("times"), F.count("*").alias("groups"), F.max_by("group", F.when(F.col("outside"), F.col("n"))).alias("main")
    ).filter("groups > 1").drop("groups")
    # Written first, as adaptive execution can split a hot value only between two stored tables.
    shared = values.drop("outside").join(stored(times, "times"), "value").withColumn("in_main", F.col("group").eqNullSafe(F.col("main")))
    shared = shared.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("times", "value", "in_main"))).alias("shared"))
    sets = stored(found.withColumn("d", F.size("delta")).drop("delta").join(shared, "row"), "compared")

    def side(name: str, sign: int) -> DataFrame:
        """The sets with the values to join on. Values that only one group has come first in the
        order; they take their places but are not in `shared`."""
        own = F.ceil(F.col("n") * SIMILAR / 100)
        least = F.when(F.col("far"), own).otherwise(F.greatest(F.lit(1), F.ceil((9 * F.col("d") - F.col("n") - sign * F.col("base")) / 18)))
        places = F.greatest(F.lit(0), F.size("shared") - least + 1).cast("int")
        about = F.struct(F.col("a").alias("id"), "group", "n", "d", F.col("shared.value").alias("values")).alias(name)
        return sets.select("outside", about, F.explode(F.slice("shared", F.lit(1), places)).alias("v"))

    # Members of a value's main group meet those of the centre's group only; the others meet all.
    # So the main group, which may be large, is never joined with itself.
    meets = F.when(F.col("v.in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    x = side("x", 1).filter("outside").select(F.col("v.value").alias("value"), "x", F.explode(meets).alias("outside"))
    y = side("y", -1).select(F.col("v.value").alias("value"), "y", "outside")
    needed = 9 * (F.col("x.d") + F.col("y.d")) - F.col("x.n") - F.col("y.n")
    possible = 18 * F.least(F.size("x.values"), F.size("y.values")) >= needed
    exact = 18 * F.size(F.array_intersect("x.values", "y.values")) >= needed
    pairs = x.join(y, ["value", "outside"]).filter((F.col("x.group") != F.col("y.group")) & possible & exact)
    pairs = pairs.select(F.least("x.id", "y.id").alias("src"), F.greatest("x.id", "y.id").alias("dst")).distinct()
    return pairs.unionByName(found.filter("linked").select(F.col("a").alias("src"), F.col("b").alias("dst")))


def label_rows(sketches: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every row the smallest doc_id of its group."""
    grouped = classes.select("set_id", "first").join(groups.withColumnRenamed("vertex", "set_id"), "set_id", "left")
    grouped = grouped.select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("least"))
    named = join_one_per_key(grouped.select("set_id", "component"), smallest, "component").select("set_id", "component", F.col("least.doc_id").alias("component_id"))
    rows = join_one_per_key(sketches.select("doc_id", "text_hash", "n_shingles", "set_id"), named, "set_id", "left")
    own = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "text_hash", "n_shingles", own.alias("component_id"), "component")


def keep_one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 2) -> DataFrame:
    """The rows of `docs`, one for each group of near duplicates: that with the smallest id. Texts
    are compared by their sequences of `width` words; longer ones spare texts with scattered changes.
    Of repeated rows one stays. Texts without words are in no group, and all of them stay."""
    groups = near_duplicate_groups(docs, text, key, width).filter(F.col("component").isNotNull())
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = groups.groupBy("component").agg(F.min(first).alias("first")).select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"))
    text_of, id_of = F.col(f"row.`{text}`"), F.col(f"row.`{key}`")
    worded = F.coalesce(text_of, F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    kept = rows.filter(worded).join(chosen, id_of.eqNullSafe(F.col("id")) & (F.xxhash64(text_of) == F.col("hash")))
    kept = kept.groupBy("id", "hash").agg(F.first("row").alias("row")).select("row")
    return kept.unionByName(rows.filter(~worded)).select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=2)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
