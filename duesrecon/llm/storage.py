"""Corpus tables and intermediate results in the folder that all machines share."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.settings import work_root
from duesrecon.sources.tables import read_table

TABLES = {
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def corpus_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The named columns (default: the declared ones) of a corpus table, in their declared types.

    Any further column of the file is left unread, so it cannot clash with a helper column.
    """
    types = TABLES[name]
    df = read_table(spark, data_dir, name)
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in columns or types])


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, below the shared folder of the cluster."""
    return f"{work_root(spark)}/duesrecon-corpus/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the written files, so a lost executor costs only its own tasks.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
