"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and encode it.

``run(spark, data_dir)`` takes the documents of a data folder through the stages below, in order.
Each stage is written as Parquet to the folder that all machines share and read again by the next,
so a lost machine never costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duesrecon.llm import decontamination, mixing, quality, simhash, token_files
from duesrecon.llm.storage import corpus_table, materialize


def keep_good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(documents, corpus_table(spark, data_dir, "labels"))
    return quality.keep_good(documents, model)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(documents)


def drop_benchmark_items(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(documents, corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Take the documents of each source as often as its target weight asks."""
    return mixing.mixed_documents(documents)


def write_token_ids(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids, and return each document's place in them."""
    return token_files.encode_table(documents)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return what the last one gives."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, data_dir), "pipeline-" + name.replace(" ", "-"))
    return documents
