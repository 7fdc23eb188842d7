"""From raw documents to token ids: the stages that prepare a training corpus.

    spark-submit --py-files tapline.zip corpus_pipeline.py TABLES OUTPUT

Each stage takes the documents that the one before it kept, and is written as Parquet and read
again, so no stage is computed twice.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import decontamination, near_duplicates, personal_data, sentencepiece_codec, toxicity
from tapline.llm.token_counts import read_model
from tapline.session import build_session, work_dir

DUPLICATE_WIDTH = 5  # words in the sequences by which near duplicates are found
# Words in the shortest benchmark item that tells of a leak. Clean documents hold shorter ones too,
# such as the answer "yes", by chance.
SHORTEST_ITEM = 8


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that `docs` does not have yet."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below the threshold."""
    score = free_name(docs, "toxicity")
    model = toxicity.learnt_from(spark, sf_dir, docs)
    scored = toxicity.score_toxicity(docs, model, columns=tuple(docs.columns), score=score)
    return scored.filter(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Documents
    without words are in no group and all stay."""
    return near_duplicates.keep_one_per_group(docs, width=DUPLICATE_WIDTH)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item of SHORTEST_ITEM words or more."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), SHORTEST_ITEM)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    return personal_data.redact_texts(docs, personal_data.learn_secrets(docs.select("text")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return sentencepiece_codec.encode_texts(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
