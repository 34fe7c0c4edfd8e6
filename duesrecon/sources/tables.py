"""Readers of the three input tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesrecon.schemas import FEES, MEMBERS, PAYMENTS

DECLARED = {"members": MEMBERS, "fees": FEES, "payments": PAYMENTS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables are cast to their declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = DECLARED.get(name)
    return conform(df, schema) if schema is not None else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The members, fees and payments tables of one data folder."""
    return tuple(read_table(spark, data_dir, n) for n in ("members", "fees", "payments"))  # type: ignore[return-value]
