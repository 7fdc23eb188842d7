"""SentencePiece BPE encoding and decoding of whole texts with numpy.

The distinct pre-tokens of a batch are encoded together, grouped by length: a Viterbi pass
moves along all words of a length at once. At every position the substrings ending there are
looked up by hash among the sorted keys of the pieces, a candidate counts if the encoder would
keep the border between it and the piece before it, and a maximum over the candidates' lengths
is stored as the back-pointer. A prefix has exactly one last piece whose borders hold, so the
path is the encoder's own result, not merely a good segmentation.

Whether a border holds follows from the order of merges alone. The pieces on both sides grow
from single characters by merges, best score first; the border falls if at some moment the
two pieces that touch it could merge with each other before either grows on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.staging import plain_names, quoted
from tapline.llm.token_counts import read_model
from tapline.llm.words import SPACE, check_borders, pre_tokens

FILTER = np.uint64(44)  # bits of a key that its place in a filter leaves out
NEVER = np.int64(2**40)  # later than any merge
BASE = np.uint64(0x9E3779B97F4A7C15)
CACHE_WORDS = 1_000_000  # words that a worker remembers, about 200 MB
LONG_WORD = 30  # longer words are cut where they can be


def merge_tree(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The last merge that builds a piece from its characters; None if other merges win."""
    parts, last = list(piece), None
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], NEVER))
        if parts[best] + parts[best + 1] not in rank:
            return None
        last = parts[best], parts[best + 1]
        parts[best : best + 2] = ["".join(last)]
    return last


def key_filter(keys: np.ndarray) -> np.ndarray:
    """Which leading bits occur among keys. Most keys that are looked up occur nowhere, and a look here
    is faster than a search."""
    held = np.zeros(1 << (64 - int(FILTER)), bool)
    held[keys >> FILTER] = True
    return held


class PieceTable:
    """The vocabulary as arrays: keys by length, merge ranks, and each piece's edge history."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.vocab_size()
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(n)]
        self.text = [sp.id_to_piece(i) for i in range(n)]
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(self.text) if sp.is_byte(i)}
        self.bytes = [b"" if s else p.encode() for s, p in zip(special, self.text)]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        ids = {p: i for i, p in enumerate(self.text) if not special[i]}
        check_borders(list(ids))
        self.unknown_id = sp.unk_id()
        order = {s: r for r, s in enumerate(sorted({-sp.get_score(i) for i in ids.values()}))}
        rank = {p: order[-sp.get_score(i)] for p, i in ids.items() if len(p) > 1}

        # Two ids beyond the vocabulary: a character it lacks, and the start of a word.
        self.missing, self.start, self.size = n, n + 1, n + 2
        tree = {p: merge_tree(p, rank) for p in rank}
        reachable = {p for p in ids if len(p) == 1 or tree[p]}
        self.tails, self.tail_ranks = self._edges(ids, tree, rank, reachable, 1)
        self.heads, self.head_ranks = self._edges(ids, tree, rank, reachable, 0)

        pairs = {}
        for p, r in rank.items():
            for cut in range(1, len(p)):
                if p[:cut] in ids and p[cut:] in ids:
                    pairs[ids[p[:cut]] * self.size + ids[p[cut:]]] = r
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

        self.pair_filter = key_filter(self.pair_keys.astype(np.uint64) * BASE)

        self.longest = max(map(len, reachable))
        self.keys, self.ids, self.filters = {}, {}, {}
        for length in range(1, self.longest + 1):
            own = sorted(p for p in reachable if len(p) == length)
            codes = np.array([[ord(c) for c in p] for p in own], np.uint64).reshape(len(own), length)
            key = np.zeros(len(own), np.uint64)
            for i in range(length):
                key = key * BASE + codes[:, i] + np.uint64(1)
            by_key = np.argsort(key)
            self.keys[length], self.ids[length] = key[by_key], np.array([ids[p] for p in own], np.int64)[by_key]
            self.filters[length] = key_filter(key)

    def _edges(self, ids, tree, rank, reachable, side: int) -> tuple[np.ndarray, np.ndarray]:
        """For every piece the pieces at its left or right edge while it grew, from a single
        character to itself, and the rank of the merge that ended each of them."""
        edge = np.repeat(np.arange(self.size)[:, None], 17, 1)
        ends = np.full((self.size, 17), NEVER)
        for p in reachable:
            grown = [p]
            while len(grown[-1]) > 1:
                grown.append(tree[grown[-1]][side])
            grown.reverse()
            edge[ids[p], : len(grown)] = [ids[x] for x in grown]
            ends[ids[p], : len(grown) - 1] = [rank[x] for x in grown[1:]]
        return edge, ends

    def find(self, keys: np.ndarray, length: int) -> np.ndarray:
        """The id of the piece with each key, or -1."""
        known, found = self.keys[length], np.full(keys.shape, -1)
        likely = np.nonzero(self.filters[length][keys >> FILTER])
        if len(known):
            keys = keys[likely]
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found[likely] = np.where(known[at] == keys, self.ids[length][at], -1)
        return found

    def borders_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the encoder leaves the pieces `left` and `right` apart where they meet."""
        holds = np.ones(len(left), bool)
        i, j, open_ = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64), np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            pair = self.tails[a, i] * self.size + self.heads[b, j]
            merge = np.full(len(pair), NEVER)
            likely = np.flatnonzero(self.pair_filter[pair.astype(np.uint64) * BASE >> FILTER])
            at = np.minimum(np.searchsorted(self.pair_keys, pair[likely]), len(self.pair_keys) - 1)
            merge[likely] = np.where(self.pair_keys[at] == pair[likely], self.pair_ranks[at], NEVER)
            next_a, next_b = self.tail_ranks[a, i], self.head_ranks[b, j]
            # Of equal ranks the leftmost merges first.
            falls = (merge < next_a) & (merge <= next_b) & (merge < NEVER)
            holds[open_[falls]] = False
            on = ~falls & (np.minimum(next_a, next_b) < NEVER)
            left_grows = next_a <= next_b
            i, j, open_ = (i + left_grows)[on], (j + ~left_grows)[on], open_[on]
        return holds

    def encode_equal(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words that all have the same number of characters, in one array, and how many
        each word has."""
        size = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), size).astype(np.uint64)
        most = min(self.longest, size)
        found = np.full((len(words), size + 1, most + 1), -1, np.int32)  # by end and length
        key = np.zeros((len(words), size + 1), np.uint64)
        for length in range(1, most + 1):
            key = key[:, : size - length + 1] * BASE + codes[:, length - 1 :] + np.uint64(1)
            found[:, length:, length] = self.find(key, length)
        single = found[:, 1:, 1]
        single[single < 0] = self.missing

        last = np.full((len(words), size + 1), -1, np.int64)
        last[:, 0] = self.start
        back = np.zeros((len(words), size + 1), np.int64)
        for end in range(1, size + 1):
            word, length = np.nonzero(found[:, end] >= 0)
            before = last[word, end - length]
            piece = found[word, end, length].astype(np.int64)
            good = before >= 0
            word, length, piece = word[good], length[good], piece[good]
            holds = self.borders_hold(before[good], piece)
            np.maximum.at(back[:, end], word[holds], length[holds])
            last[word[holds], end] = piece[holds]

        # Follow the back-pointers of all words at once, then put each word's pieces in order.
        steps, at, alive = [], np.full(len(words), size), np.arange(len(words))
        while len(alive):
            steps.append((alive, at[alive], last[alive, at[alive]]))
            at[alive] -= back[alive, at[alive]]
            alive = alive[at[alive] > 0]
        word, end, piece = map(np.concatenate, zip(*steps))
        order = np.lexsort((end, word))
        return self._with_bytes(codes, word[order], end[order], piece[order], len(words))

    def _with_bytes(self, codes: np.ndarray, word: np.ndarray, end: np.ndarray, piece: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array and how many each word has, with characters that the
        vocabulary lacks replaced by their UTF-8 bytes."""
        lacking = np.flatnonzero(piece == self.missing)
        if len(lacking):
            spelt = [[self.byte_ids.get(b, self.unknown_id) for b in chr(c).encode()] for c in codes[word[lacking], end[lacking] - 1].tolist()]
            copies = np.ones(len(piece), np.int64)
            copies[lacking] = [len(ids) for ids in spelt]
            word, piece = np.repeat(word, copies), np.repeat(piece, copies)
            piece[piece == self.missing] = [i for ids in spelt for i in ids]
        return piece.astype(np.int32), np.bincount(word, minlength=words)


class Codec:
    """Encodes and decodes texts. The ids of all words met so far lie in one array."""

    def __init__(self, model: bytes):
        self.table = PieceTable(model)
        self.bytes = [b.replace(SPACE.encode(), b" ") for b in self.table.bytes]
        self.pairs = {p[i : i + 2] for p in self.table.text for i in range(len(p) - 1)}
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded by themselves: pre-tokens, and long ones cut wherever
        no piece holds the characters on both sides of the cut."""
        found = pre_tokens(text)
        if not found or max(map(len, found)) <= LONG_WORD:
            return found
        return [part for word in found for part in (self.cut(word) if len(word) > LONG_WORD else [word])]

    def cut(self, word: str) -> list[str]:
        as_pieces = word.replace(" ", SPACE)
        cuts = [i for i in range(1, len(word)) if as_pieces[i - 1 : i + 1] not in self.pairs]
        return [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)])]

    def add(self, words: set[str]) -> None:
        """Encode words that are not known yet."""
        if len(self.row) > CACHE_WORDS:
            self.clear()
        by_length: dict[int, list[str]] = {}
        for word in words.difference(self.row):
            by_length.setdefault(len(word), []).append(word)
        ids, sizes = [self.ids], [np.diff(self.first)]
        for length, new in by_length.items():
            rows = max(1, 1_000_000 // (length * self.table.longest))
            for i in range(0, len(new), rows):
                part = new[i : i + rows]
                self.row.update(zip(part, range(len(self.row), len(self.row) + len(part))))
                for found, into in zip(self.table.encode_equal([w.replace(" ", SPACE) for w in part]), (ids, sizes)):
                    into.append(found)
        self.ids, self.first = np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(sizes)))

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids that the library gives for all texts, without begin or end marks, in one array, and
        where each text begins and ends there."""
        split = [self.words(t) for t in texts]
        self.add({w for words in split for w in words})
        rows = np.array([self.row[w] for words in split for w in words], np.int64)
        sizes = self.first[rows + 1] - self.first[rows]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.first[rows] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([0, *map(len, split)])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, ends = self.encode_flat(texts)
        return np.split(ids, ends[1:-1]) if texts else []

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes that piece ids stand for, with the space put before every text."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; byte pieces that form no valid character become U+FFFD."""
        return self.spell(ids).decode("utf-8", "replace")[1:]


@lru_cache(1)
def codec(model: bytes) -> Codec:
    """One codec for each Python worker and vocabulary."""
    return Codec(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The chosen columns of every row, with token_ids (array of int), n_tokens and round_trip,
    which says whether decoding the ids gives the text back.

    A null text counts as empty and has no tokens. The only texts that do not come back are
    those holding U+2581, which the vocabulary cannot tell from a space. Columns of `docs` that
    are not chosen are left out.
    """
    kept = docs.select(*map(quoted, columns), F.coalesce(F.col(text), F.lit(""))).toDF(*plain_names(columns), "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                texts = batch.column(batch.num_columns - 1).to_pylist()
                ids, ends = own.encode_flat(texts)
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                sizes = np.diff(ends)
                back = pa.array([own.spell(ids[i:j]) == (" " + t if t else "").encode() for i, j, t in zip(ends, ends[1:], texts)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens, pa.array(sizes), back], names=[*plain_names(columns), "token_ids", "n_tokens", "round_trip"])

    schema = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in plain_names(columns))
    encoded = kept.mapInArrow(encode, f"{schema}, token_ids array<int>, n_tokens long, round_trip boolean")
    return encoded.toDF(*columns, "token_ids", "n_tokens", "round_trip")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token ids, ready to be packed into training sequences."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model())
