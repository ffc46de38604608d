"""Preparing a training corpus: toxic texts out, near duplicates merged, benchmark passages out,
sources mixed to target weights, and the result spread over shards.

Each stage reads what the one before it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontamination, mixing, sharding, simhash, toxicity
from quarry.session import run_dir
from quarry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels of the documents given."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def merge_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return simhash.keep_one_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents and pieces of documents in the target mixture of sources."""
    return mixing.mixed_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return sharding.with_shard(docs, run_dir(spark, "corpus_slots", sf_dir), shards=8)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("merge_near_duplicates", merge_near_duplicates),
    ("remove_benchmark", remove_benchmark),
    ("mix_sources", mix_sources),
    ("place_in_shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; stage results are stored in the shared work folder."""
    folder = run_dir(spark, "corpus_pipeline", sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}_{name}")
        docs = spark.read.parquet(f"{folder}/{number}_{name}")
    return docs
