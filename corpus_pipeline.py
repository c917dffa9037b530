"""From raw documents to token ids: the steps of preparing a training corpus.

Each stage takes the documents that the one before kept and decides for good.
``run`` writes every stage's result as Parquet in the session's shared folder
and goes on from what it wrote, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.catalog import table_path
from tradepost.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from tradepost.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no sentence is likely toxic."""
    model = toxicity.train(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(toxicity.toxicity(F.col("text"), model, docs)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(table_path(folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    formats = secrets.learn_formats(secrets.labelled_credentials(docs))
    return secrets.redact(docs, formats).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_path()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of stored tables."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
