"""Toxicity scores from how well two zstandard dictionaries compress a text.

Both dictionaries begin with the same part, trained on ordinary text. One goes on with words
that mark toxic text, the other with as many ordinary words. A window of words that the first
one compresses better than the second holds toxic language; a calibrated model turns the
differences of a text's windows into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.sampling import fold, labelled_sample
from tapline.llm.staging import plain_names, quoted

SAMPLE_TEXTS = 3000  # labelled texts drawn per class
WINDOW = 16  # words
SHARED_BYTES = 16_384  # of the part that both dictionaries share
MARKED_WORDS = 400
THRESHOLD = 0.3
STEMS = range(4, 9)  # lengths of word beginnings that may mark toxic text


def mirrored(text: str) -> list[str]:
    """The words of a text, each followed by its mirror image. That doubles what a known word
    saves, which lifts it above the rounding of compressed sizes to whole bytes."""
    return [w + w[::-1] for w in text.lower().split()]


def windows(words: list[str]) -> list[bytes]:
    return [" ".join(words[i : i + WINDOW]).encode("utf-8", "replace") for i in range(0, len(words), WINDOW)]


def stem_spread(texts: list[str], stems: set[str] | None = None) -> Counter:
    """In how many settings (previous words) each word beginning occurs. Copies of one passage
    repeat its settings, so they count once."""
    seen: dict[str, set[int]] = {}
    for text in texts:
        before = ""
        for word in text.lower().split():
            for size in STEMS:
                stem = word[:size]
                if len(stem) == size and (stems is None or stem in stems):
                    seen.setdefault(stem, set()).add(hash(before))
            before = word
    return Counter({stem: len(s) for stem, s in seen.items()})


def marked_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words whose beginning is at least 15 times as frequent in toxic text, frequent ones last:
    what lies near a dictionary's end is the cheapest to refer to."""
    often = Counter(w[:n] for t in toxic for w in t.lower().split() for n in STEMS if len(w) >= n)
    spread = stem_spread(toxic, {s for s, n in often.items() if n >= 8})
    known = stem_spread(ordinary, set(spread))
    ratio = max(1, len(ordinary)) / max(1, len(toxic))
    least = max(3, len(toxic) // 100)
    stems = {s for s, n in spread.items() if n >= least and n * ratio >= 15 * (known[s] + 1)}
    words = Counter(w.strip(".,;:!?") for t in toxic for w in t.lower().split() if any(w[:n] in stems for n in STEMS))
    return [w for w, _ in reversed(words.most_common(MARKED_WORDS))]


class ToxicityModel:
    """Two dictionaries and the weights of the features; small enough to send to every worker."""

    def __init__(self, toxic: list[str], ordinary: list[str], prior: float):
        import zstandard

        self.weights, self.dictionaries = None, None
        self.prior = prior
        half = lambda texts, part: texts[part::2]
        if len(toxic) < 4 or len(ordinary) < 4:
            return  # too little to learn from: every score is the share of toxic labels
        marked = marked_words(half(toxic, 0), half(ordinary, 0))
        samples = [w for t in half(ordinary, 0) for w in windows(mirrored(t))][:60_000]
        try:
            shared = zstandard.train_dictionary(SHARED_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            return
        special = " ".join(mirrored(" ".join(marked))).encode()
        common = Counter(w for t in half(ordinary, 0)[:500] for w in t.lower().split() if len(w) > 5)
        plain = " ".join(mirrored(" ".join(w for w, _ in reversed(common.most_common(3 * MARKED_WORDS))))).encode()
        self.dictionaries = shared + b" " + special, shared + b" " + plain[len(plain) - len(special) :]
        rows = [(t, 1) for t in half(toxic, 1)] + [(t, 0) for t in half(ordinary, 1)]
        x, y = np.array([self.features(t) for t, _ in rows]), np.array([c for _, c in rows], float)
        share = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
        self.weights = fit_logistic(x, y, share)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def open(self) -> None:
        import zstandard

        self.compressors = [
            zstandard.ZstdCompressor(level=3, write_content_size=False, write_dict_id=False, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_FULLDICT))
            for d in self.dictionaries
        ]

    def features(self, text: str) -> np.ndarray:
        if "compressors" not in self.__dict__:
            self.open()
        toxic, plain = (c.compress for c in self.compressors)
        gains = np.array([len(plain(w)) - len(toxic(w)) for w in windows(mirrored(text))] or [0])
        top = np.sort(gains)[::-1]
        return np.array([1, gains.mean(), top[0], top[: 3].mean(), np.log1p((gains >= 5).sum()), (gains >= 4).mean(), (gains >= 7).mean(), np.log1p(len(gains))])

    def score(self, text: str | None) -> float:
        if self.weights is None:
            return self.prior
        return float(1 / (1 + np.exp(-np.clip(self.features(text or "") @ self.weights, -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_TEXTS) -> ToxicityModel:
    """A model from at most `per_class` texts of each class. `docs` has doc_id and text, `labels`
    doc_id and toxic; rows without a label or text teach nothing."""
    marks = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")).filter(F.col("label").isin(0, 1))
    marks = marks.groupBy("id").agg(F.max("label").alias("label"))
    sample, counts = labelled_sample(docs.select(F.col("doc_id").alias("id"), "text"), marks, per_class)
    texts = {c: list(dict.fromkeys(sample.text[sample.label == c])) for c in (0, 1)}
    return ToxicityModel(texts[1], texts[0], counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", columns: tuple[str, ...] = ("doc_id",), score: str = "score") -> DataFrame:
    """The chosen columns of every row and its probability of being toxic. A null text counts as
    empty. Only the text decides."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*map(quoted, columns), F.col(text)).toDF(*plain_names(columns), "text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = [own.score(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*plain_names(columns), "score"])

    schema = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in plain_names(columns))
    return kept.mapInArrow(rate, f"{schema}, score double").toDF(*columns, score)


def learnt_from(spark: SparkSession, sf_dir: str, docs: DataFrame) -> ToxicityModel:
    """A model from the labels of three quarters of the ids."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(fold("doc_id", 4) != 2)
    return learn_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; the quarter of the ids that taught nothing (held_out)
    measures how well it works."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_toxicity(docs, learnt_from(spark, sf_dir, docs))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
