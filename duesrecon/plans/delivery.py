"""Delivery jobs: Parquet datasets and spreadsheets for the report tool and for people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.plans import common
from duesrecon.plans.reconcile import Quarantines, quarantine
from duesrecon.settings import resolve_as_of
from duesrecon.schemas import (
    DUPLICATE_MEMBERS_FILE,
    DUPLICATE_PAYMENTS_FILE,
    INVALID_BIRTH_DATES_FILE,
    RESULT,
    RESULT_COLUMNS,
    RESULT_HEADERS,
)
from duesrecon.sources.sinks import export_workbooks, in_parts, read_dataset, write_dataset
from duesrecon.sources.xlsx import MAX_SHEET_ROWS

QUARANTINES = [
    ("duplicate_members", "duplicate_members", DUPLICATE_MEMBERS_FILE),
    ("duplicate_payments", "duplicate_payments", DUPLICATE_PAYMENTS_FILE),
    ("invalid_birth_dates", "invalid_birth_dates", INVALID_BIRTH_DATES_FILE),
]


def _quarantines(spark: SparkSession, data_dir: str, as_of, persist: bool = False) -> Quarantines:
    return quarantine(
        common.members(spark, data_dir), common.payments(spark, data_dir), resolve_as_of(spark, as_of), persist=persist
    )


def quarantine_sink(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the three quarantines as Parquet datasets and report the rows read back."""
    rec = _quarantines(spark, data_dir, as_of, persist=True)
    out = common.job_output(spark, "quarantine_sink", data_dir, as_of)
    parts = []
    try:
        for name, attr, _ in QUARANTINES:
            df = getattr(rec, attr)
            path = write_dataset(df, f"{out}/{name}")
            back = read_dataset(spark, path, df.schema)
            parts.append(back.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows")))
    finally:
        rec.release()
    return reduce(DataFrame.unionByName, parts)


def result_sink(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the result partitioned by period and return it read back intact."""
    rec = common.reconciliation(spark, data_dir, as_of)
    path = write_dataset(rec.result, common.job_output(spark, "result_sink", data_dir, as_of) + "/result", ["period"])
    return read_dataset(spark, path, RESULT)


def _part_suffix() -> Column:
    """What tells the file of a second or later part from the first."""
    return F.when(F.col("part") > 1, F.concat(F.lit("_"), F.col("part").cast("string"))).otherwise("")


def workbook_export(spark: SparkSession, data_dir: str, as_of=None, part_rows: int = MAX_SHEET_ROWS - 1) -> DataFrame:
    """The result as workbooks with the report headers: one for each period, or more where a sheet cannot hold it."""
    rows = common.reconciliation(spark, data_dir, as_of).result
    parts = in_parts(rows, "period", part_rows, common.job_output(spark, "workbook_export", data_dir, as_of) + "/rows")
    name = F.concat(F.lit("resultat_"), F.col("period").cast("string"), _part_suffix(), F.lit(".xlsx"))
    return export_workbooks(parts, ["period", "part"], name, RESULT_HEADERS, "Resultat", columns=RESULT_COLUMNS).select(
        "period", "part", "file_name", "row_count", "content"
    )


def quarantine_workbook_export(spark: SparkSession, data_dir: str, as_of=None, part_rows: int = MAX_SHEET_ROWS - 1) -> DataFrame:
    """The three quarantines as workbooks for review, delivered even when empty.

    Where a sheet cannot hold a quarantine, the rest follows in files named ``..._2.xlsx`` and so on.
    """
    rec = _quarantines(spark, data_dir, as_of)
    out = common.job_output(spark, "quarantine_workbook_export", data_dir, as_of)
    outputs = []
    for dataset, attr, file_name in QUARANTINES:
        df = getattr(rec, attr)
        parts = in_parts(df.withColumn("__named", F.lit(file_name)), "__named", part_rows, f"{out}/{dataset}")
        marker = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields], F.lit(file_name).alias("__named"), F.lit(1).alias("part"))
        data = parts.withColumn("__marker", F.lit(False)).unionByName(marker.withColumn("__marker", F.lit(True)))
        name = F.concat(F.lit(file_name.removesuffix(".xlsx")), _part_suffix(), F.lit(".xlsx"))
        outputs.append(
            export_workbooks(data, ["__named", "part"], name, df.columns, "Sheet1", columns=df.columns, marker_column="__marker").select(
                "file_name", "row_count", "content"
            )
        )
    return reduce(DataFrame.unionByName, outputs)
