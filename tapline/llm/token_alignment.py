"""How the tokens of two vocabularies line up on the same texts.

Copies of a text are brought together first, so each distinct text is tokenised and aligned once;
what it holds then counts as often as the text occurs. A byte where a token of both vocabularies
ends closes a group, and all tokens of a group are linked with each other. Corpus-wide counts of
the linked ids are joined back to the texts, and the texts' measures to the ids of their documents.

Tokenising is the slow part. Neither vocabulary joins characters across a single space between
two words, so each word is tokenised and aligned by itself, once for many texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.staging import stored
from tapline.llm.token_counts import read_model
from tapline.llm.words import SPACE, check_borders

BORDER = re.compile(r"(?<=\S) (?=\S)")
CHUNK = 1 << 21  # characters of text that are aligned together
KNOWN_LINKS = 1 << 22  # links of words that a worker remembers, about 200 MB with their texts
FREQUENT = 1 << 18  # most frequent pairs of ids that are broadcast, a few MB


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones of Latin-1 stand
    for themselves, the others take the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TwoTokenizers:
    """Words as ids and bytes under a byte-level BPE vocabulary (a) and a SentencePiece one (b)."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_alphabet()
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode() for name in names]
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        check_borders(names)
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)
        ]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of words that begin with a space each. SentencePiece adds that space itself."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        return a, self.b.encode([w[1:] for w in words], num_threads=1)


def split_words(text: str) -> list[str]:
    """A text with a space put before it, cut before each single space between two words."""
    return [" " + w for w in BORDER.split(text)]


def spans(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def align(a: list[list[int]], b: list[list[int]], a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """For words encoded in both ways to the same bytes: the group of every a and b token, and the
    word of every group."""
    flat = [np.array(list(chain.from_iterable(side)), np.int64) for side in (a, b)]
    ends = [np.cumsum(sizes[ids]) for ids, sizes in zip(flat, (a_sizes, b_sizes))]
    common = np.intersect1d(*ends, assume_unique=True)
    group_a, group_b = (np.searchsorted(common, e) for e in ends)
    word = np.zeros(len(common), np.int64)
    word[group_a] = np.repeat(np.arange(len(a)), [len(ids) for ids in a])
    return flat[0], flat[1], group_a, group_b, word


class WordTable:
    """Alignments of the words met so far. `row` gives a word's place in the lists and arrays."""

    def __init__(self, tokenizers: TwoTokenizers):
        self.tokenizers = tokenizers
        self.sizes = [np.array([len(x) for x in table]) for table in (tokenizers.a_bytes, tokenizers.b_bytes)]
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.groups: list[bytes] = []  # a1,a2|b1;a3|b2,b3
        self.counts = np.zeros((0, 5), np.int64)  # a tokens, b tokens, groups, links, whether bytes differ
        self.links = np.zeros(0, np.int64)  # one number per linked pair of ids
        self.first = np.zeros(1, np.int64)  # where each word's links begin

    def add(self, words: set[str]) -> None:
        """Tokenise and align words that are not in the table yet."""
        new = sorted(words.difference(self.row))
        if not new:
            return
        if len(self.links) > KNOWN_LINKS:
            self.clear()
            new = sorted(words)
        t = self.tokenizers
        a, b = t.encode(new)
        same = [
            b"".join(map(t.a_bytes.__getitem__, x)) == w.encode() == b"".join(map(t.b_bytes.__getitem__, y)) for w, x, y in zip(new, a, b)
        ]
        a, b = ([ids if ok else [] for ids, ok in zip(side, same)] for side in (a, b))
        ids_a, ids_b, group_a, group_b, word = align(a, b, *self.sizes)
        in_a, in_b = (np.bincount(g, minlength=len(word)) for g in (group_a, group_b))
        # Every a token meets all b tokens of its group.
        partners = in_b[group_a]
        start = np.cumsum(in_b) - in_b
        links = np.repeat(ids_a, partners) * len(t.b_bytes) + ids_b[np.repeat(start[group_a], partners) + spans(partners)]
        per_word = [np.bincount(word, w, len(new)).astype(np.int64) for w in (in_a, in_b, np.ones(len(word)), in_a * in_b)]
        self.row.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += self.written(ids_a, ids_b, in_a, in_b, word, len(new))
        self.counts = np.vstack([self.counts, np.stack([*per_word, ~np.array(same)], 1)])
        self.links = np.append(self.links, links)
        self.first = np.append(self.first, self.first[-1] + np.cumsum(per_word[3]))

    @staticmethod
    def written(ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, word: np.ndarray, words: int) -> list[bytes]:
        """The groups of each word as text: all tokens in order, each followed by its separator."""
        end_a, end_b = np.cumsum(in_a), np.cumsum(in_b)
        ids, marks = np.zeros((2, len(ids_a) + len(ids_b)), np.int64)
        ids[spans(in_a) + np.repeat(end_a - in_a + end_b - in_b, in_a)] = ids_a
        ids[spans(in_b) + np.repeat(end_a + end_b - in_b, in_b)] = ids_b
        marks[end_a + end_b - in_b - 1] = 1
        marks[end_a + end_b - 1] = 2 + np.append(word[1:] != word[:-1], True)[: len(word)]
        text = "".join(chain.from_iterable(zip(map(str, ids.tolist()), map(",|;\n".__getitem__, marks.tolist()))))
        texts = [b""] * words
        for w, groups in zip(np.unique(word).tolist(), text.encode().split(b"\n")):
            texts[w] = groups
        return texts

    def measure(self, texts: list[str]) -> tuple[np.ndarray, list[str], list[tuple[np.ndarray, np.ndarray]]]:
        """For each text its counts (a tokens, b tokens, groups, links), the digest of its groups, and
        its distinct links with how often each occurs. A text whose bytes a vocabulary does not give
        back has no tokens."""
        words = [split_words(t) if t else [] for t in texts]
        self.add({w for ws in words for w in ws})
        counts, digests, links = np.zeros((len(texts), 4), np.int64), [], []
        for i, ws in enumerate(words):
            rows = np.array([self.row[w] for w in ws], np.int64)
            total = self.counts[rows].sum(0)
            if not ws or total[4]:
                digests.append("")
                links.append((np.zeros(0, np.int64),) * 2)
                continue
            counts[i] = total[:4]
            digests.append(hashlib.sha256(b";".join(map(self.groups.__getitem__, rows.tolist()))).hexdigest())
            size = self.first[rows + 1] - self.first[rows]
            links.append(np.unique(self.links[np.repeat(self.first[rows], size) + spans(size)], return_counts=True))
        return counts, digests, links


@lru_cache(1)
def word_table(byte_level: str, pieces: bytes) -> WordTable:
    """The worker's table, which its later tasks find filled."""
    return WordTable(TwoTokenizers(byte_level, pieces))


def chunks(texts: pa.Array, size: int) -> Iterator[list[str]]:
    """The texts in order, in lists of at most `size` characters or of one text."""
    part, held = [], 0
    for text in texts:
        text = text.as_py() or ""
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def align_texts(texts: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Per row of `texts` (text_id, copies, text): text_id, copies, n_a, n_b, n_groups, n_links,
    groups_sha256, and the distinct linked pairs (links) with how often they occur (times)."""
    shared = texts.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(*shared.value)
        for batch in batches:
            at = 0
            for part in chunks(batch.column(2), CHUNK):
                counts, digests, links = table.measure(part)
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in links)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(side).astype(kind))) for side, kind in zip(zip(*links), (np.int64, np.int32))]
                ids = [batch.column(i).slice(at, len(part)) for i in range(2)]
                at += len(part)
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, counts.T), pa.array(digests, pa.string()), *lists], names=names)

    schema = "text_id binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>"
    names = [column.split()[0] for column in schema.split(", ")]
    return texts.select("text_id", "copies", "text").mapInArrow(measure, schema)


def link_counts(aligned: DataFrame, b_ids: int) -> DataFrame:
    """link, count and best: in how many documents each pair of ids is linked, and whether no other
    pair with the same a id is in more."""
    counts = aligned.select("copies", F.explode("links").alias("link")).groupBy("link").agg(F.sum("copies").alias("count"))
    counts = stored(counts, "link-counts").withColumn("a", F.floor(F.col("link") / b_ids))
    # One row per id of the a vocabulary.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return stored(counts.join(F.broadcast(highest), "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best")), "links")


def frequent_links(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The links with the highest counts, `most` at the most: all from some power of two on."""
    power = F.floor(F.log2("count")).cast("int")
    left, least = most, 0
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            least = row["power"] + 1
            break
    return counts.filter(power >= least)


def count_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """text_id, n_best and count_sum. The most frequent links are looked up where the texts are, so
    only rare ones move. A text without links has no row."""
    links = aligned.select("text_id", F.explode(F.arrays_zip("links", "times")).alias("l")).select("text_id", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
    frequent = frequent_links(counts)
    known = links.join(F.broadcast(frequent), "link")
    rare = links.join(F.broadcast(frequent.select("link")), "link", "left_anti").join(counts, "link")
    n_best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    parts = [side.groupBy("text_id").agg(n_best, F.sum(F.col("times") * F.col("count")).alias("count_sum")) for side in (known, rare)]
    return parts[0].unionByName(parts[1]).groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 for every row.

    n_a and n_b are a text's tokens under the two vocabularies, n_links the pairs of tokens that
    share a group. A pair of ids counts once for each document that holds it linked: n_best are the
    links whose pair has the highest count of its a id, count_sum adds up the counts of all links.
    A null or empty text, or one that a vocabulary does not give back byte by byte, has no tokens:
    zeros, and an empty digest. Repeated rows count as documents of their own, and other columns
    are left out, so their names do not matter.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    text_id = F.unhex(F.sha2("text", 256)).alias("text_id")
    texts = docs.groupBy("text").agg(F.count("*").alias("copies")).select(text_id, "copies", "text")
    aligned = stored(align_texts(texts, byte_level, pieces), "aligned")
    counts = link_counts(aligned, len(TwoTokenizers(byte_level, pieces).b_bytes))
    measures = aligned.drop("links", "times", "copies").join(count_links(aligned, counts), "text_id", "left")
    found = docs.select("doc_id", text_id).join(stored(measures, "measures"), "text_id")
    return found.select("doc_id", *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES], "groups_sha256")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the tokens of a SentencePiece vocabulary can stand for those of a byte-level one,
    document by document, for moving a model or its data from one to the other."""
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer(), read_model())
