"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton over a few labelled texts recognises every substring of
them. A text is cut into phrases, each the longest substring the automaton knows from there
on; the better it knows the language, the fewer phrases it needs. The language with the fewest
phrases, weighted by the size of its sample, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.sampling import fold, labelled_sample

SAMPLE_TEXTS = 100  # labelled texts drawn per language
SAMPLE_CHARS = 25_000  # characters of them that its automaton holds
BLOCK = 1024  # phrases end at every 1024th character, so that blocks are parsed side by side
OTHER, PAD = 1, 255  # codes of a letter no sample holds, and of the room behind a text


def letter_codes(samples: dict[str, str]) -> np.ndarray:
    """A code for every character: 0 unless it is a letter, else one per letter of the samples,
    without regard to case. Letters beyond the 250 most frequent share a code."""
    letters = pd.Series(list("".join(samples.values()).lower())).value_counts().index
    known = {c: i + 2 for i, c in enumerate([c for c in letters if c.isalpha()][:250])}
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = known.get(char.lower(), OTHER)
    return table


def squeeze(text: str, table: np.ndarray) -> np.ndarray:
    """The codes of a text, with one 0 for any run of characters that are no letters."""
    codes = table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return codes[(codes > 0) | np.append(True, codes[:-1] > 0)] if len(codes) else codes


def suffix_automaton(codes: list[int]) -> np.ndarray:
    """next[state, code] of the automaton that accepts the substrings of `codes`; state 0 is the
    start, and as no transition leads back to it, 0 also says that there is none."""
    follow, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new, state = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and code not in follow[state]:
            follow[state][code] = new
            state = link[state]
        if state >= 0:
            reached = follow[state][code]
            if length[reached] == length[state] + 1:
                link[new] = reached
            else:
                copy = len(follow)
                follow.append(dict(follow[reached]))
                length.append(length[state] + 1)
                link.append(link[reached])
                link[reached] = link[new] = copy
                while state >= 0 and follow[state].get(code) == reached:
                    follow[state][code] = copy
                    state = link[state]
        last = new
    table = np.zeros((len(follow), max(codes, default=0) + 1), np.int32)
    for state, edges in enumerate(follow):
        table[state, list(edges.keys())] = list(edges.values())
    return table


class LanguageModel:
    def __init__(self, samples: dict[str, str]):
        self.codes = letter_codes(samples)
        self.names = sorted(samples)
        parsed = [squeeze(samples[name], self.codes)[:SAMPLE_CHARS].tolist() for name in self.names]
        self.automata = [suffix_automaton(p) for p in parsed]
        self.bits = np.log2([max(2, len(p)) for p in parsed])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        sizes = np.array([-(-len(t) // BLOCK) for t in texts])
        blocks = np.full((int(sizes.sum()), BLOCK), PAD, np.uint8)
        for text, end, size in zip(texts, np.cumsum(sizes), sizes):
            blocks[end - size : end].reshape(-1)[: len(text)] = text
        owner = np.repeat(np.arange(len(texts)), sizes)
        steps = np.ascontiguousarray(blocks.T)
        out = np.zeros((len(texts), len(self.names)))
        for k, table in enumerate(self.automata):
            # Codes that this language lacks lead nowhere.
            wide = np.zeros((len(table), 256), np.int32) if table.shape[1] > 128 else np.zeros((len(table), table.shape[1] + 1), np.int32)
            wide[:, : table.shape[1]] = table
            none = wide.shape[1] - 1
            flat, state = wide.ravel(), np.zeros(len(blocks), np.int64)
            count = np.ones(len(blocks), np.int64)
            for codes in steps:
                inside = codes != PAD
                codes = np.minimum(codes, none).astype(np.int64)
                state = flat[state * wide.shape[1] + codes].astype(np.int64)
                broken = (state == 0) & inside
                count += broken
                state[broken] = flat[codes[broken]]
            out[:, k] = np.bincount(owner, count, len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text, `und` without letters, and a score: 0.5 if the next best
        language fits as well, towards 1 the worse it fits."""
        codes = [squeeze(t or "", self.codes) for t in texts]
        cost = self.phrases(codes) * self.bits if self.names else np.zeros((len(texts), 0))
        names, scores = [], []
        for own, costs in zip(codes, cost):
            if not own.any() or not len(costs):
                names.append("und")
                scores.append(0.0)
                continue
            order = np.argsort(costs, kind="stable")
            names.append(self.names[order[0]])
            scores.append(float(costs[order[1]] / (costs[order[0]] + costs[order[1]])) if len(order) > 1 else 1.0)
        return names, scores


@lru_cache(1)
def model_of(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """One model for each Python worker and set of samples."""
    return LanguageModel(dict(samples))


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_TEXTS) -> tuple[tuple[str, str], ...]:
    """Sample text per language from rows of id, label and text, each distinct text once."""
    sample, _ = labelled_sample(labelled, labelled, per_language)
    return tuple((name, "\n".join(dict.fromkeys(rows.text))[: 2 * SAMPLE_CHARS]) for name, rows in sample.groupby("label"))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text", key: str = "doc_id") -> DataFrame:
    """doc_id, lang_pred and score for every row. A text that is null or has no letter gets `und`
    and 0. Only the text decides; other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                names, scores = model.predict(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(predict, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the ids; the last third
    (held_out) measures how well it works on texts it has not seen."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    learnt = docs.filter(fold("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"), "text")
    found = identify(docs, learn_languages(learnt))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
