"""Token counts of whole texts under a SentencePiece BPE vocabulary, without a shuffle of words.

Lengths are looked up in two tiers where the text lies. The first is a broadcast table of
the most frequent pre-tokens of the corpus; the second is a cache in each Python worker,
filled by encoding what the table lacks. The table only saves time: any table, even an
empty one, gives the same counts.
"""

from __future__ import annotations

import os
import pickle
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.words import check_borders, pre_tokens

TABLE_WORDS = 20_000  # entries of the broadcast table, about 2 MB
CACHE_WORDS = 200_000  # entries of each worker's cache
LONG_WORD = 100  # longer pre-tokens hardly return, so they are not kept


def prune(counts: Counter, size: int) -> Counter:
    """Keep the `size` largest counts, each lowered by the largest one dropped. Any word that
    makes up more than 1/size of all words survives any sequence of merges and prunings."""
    if len(counts) <= size:
        return counts
    top = counts.most_common(size + 1)
    cut = top[-1][1]
    return Counter({w: n - cut for w, n in top if n > cut})


def frequent_words(texts: DataFrame, size: int = TABLE_WORDS) -> list[str]:
    """The most frequent pre-tokens of the one text column, from all rows. Each task sends one
    summary of at most `size` words and summaries are merged in a tree, so neither the driver
    nor a task ever holds more than a few of them."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in pre_tokens(text.as_py() or "") if len(w) <= LONG_WORD)
                if len(counts) > 8 * size:
                    counts = prune(counts, size)
        yield pa.RecordBatch.from_pydict({"summary": [pickle.dumps(prune(counts, size))]})

    def merge(a: Counter, b: Counter) -> Counter:
        return prune(a + b, size)

    summaries = texts.mapInArrow(summarise, "summary binary").rdd.map(lambda row: pickle.loads(row.summary))
    return list(summaries.treeAggregate(Counter(), merge, merge))


class TokenLengths(dict):
    """Tokens per pre-token: the given table, then a bounded cache over the encoder."""

    def __init__(self, table: dict[str, int], model: bytes):
        import sentencepiece

        super().__init__(table)
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The encoder adds a space of its own, so the word goes in without its first one.
        self.encode = lambda word: len(encoder.encode(word[1:])) if word != " " else 1
        self.cached = lru_cache(CACHE_WORDS)(self.encode)

    def __missing__(self, word: str) -> int:
        return self.cached(word) if len(word) <= LONG_WORD else self.encode(word)

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id", limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) for every row of `docs`.

    A null text counts as empty, with 0 bytes and tokens. Repeated rows give repeated results
    and other columns are left out, so their names do not matter.
    """
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    check_borders([vocabulary.id_to_piece(i) for i in range(vocabulary.vocab_size())])
    source = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lengths = TokenLengths({}, model)
    table = {w: lengths[w] for w in frequent_words(source.select("text"))}
    shared = docs.sparkSession.sparkContext.broadcast((table, model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(*shared.value)
        for batch in batches:
            counts = [lengths.count(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = source.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    kind = sized.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, for budgeting a training run and finding texts that do
    not fit a context of 4096 tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model())
