"""Reconcile a folder of club workbooks and leave every club a folder of ordinary .xlsx files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.plans.clubs import SCOPE, club_reconciliation
from duesrecon.plans.delivery import QUARANTINES
from duesrecon.schemas import RESULT_COLUMNS, RESULT_HEADERS
from duesrecon.sources.folders import read_folder, write_folder
from duesrecon.sources.sinks import export_workbooks, read_dataset, write_dataset

RESULTS_FILE = "results.xlsx"


def _workbooks(rows: DataFrame, sources: DataFrame, output: str, headers: list[str], columns: list[str], sheet: str) -> DataFrame:
    """One workbook for each source, named ``output``; a source without rows gets its header row."""
    missing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns]
    data = rows.select(*SCOPE, *columns, F.lit(False).alias("__marker")).unionByName(sources.select(*SCOPE, *missing, F.lit(True).alias("__marker")))
    data = data.withColumnRenamed("file_name", "source")
    return export_workbooks(data, ["source"], F.lit(output), headers, sheet, columns=columns, marker_column="__marker")


def reconcile_folder(spark: SparkSession, folder: str, out: str, as_of=None) -> DataFrame:
    """Reconcile each workbook below ``folder`` on its own and deliver four workbooks for it below ``out``.

    ``results.xlsx`` holds the result rows; the quarantines of repeated members, their payments and invalid
    birth dates have a file each.  All are delivered, also without rows, to ``out/files/<workbook>/``, replacing
    what an older run left in ``out``.  Returns the files as they lie there: source (the workbook's path
    below ``folder``), output (the file's name), row_count and content.
    """
    files = read_folder(spark, folder)
    rec = club_reconciliation(spark, files, as_of, persist=True)
    try:
        sources = files.select("file_name")
        books = [_workbooks(rec.result, sources, RESULTS_FILE, RESULT_HEADERS, RESULT_COLUMNS, "Resultat")]
        for _, attribute, name in QUARANTINES:
            rows = getattr(rec, attribute)
            columns = [c for c in rows.columns if c not in SCOPE]
            books.append(_workbooks(rows, sources, name, columns, columns, "Sheet1"))
        built = reduce(DataFrame.unionByName, books)
        # Kept beside the delivery, so that a lost machine does not cost the reconciliation.
        kept = read_dataset(spark, write_dataset(built, f"{out}-workbooks"), built.schema)
    finally:
        rec.release()
    target = write_folder(kept.select(F.concat_ws("/", "source", "file_name").alias("file_name"), "content"), out)
    names = kept.select("source", F.col("file_name").alias("output"), "row_count", F.concat_ws("/", "source", "file_name").alias("file_name"))
    return names.join(read_folder(spark, target), "file_name").select("source", "output", "row_count", "content")
