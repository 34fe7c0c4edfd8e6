"""Jobs over the club spreadsheet exports: scans, inventory and per-club reconciliation.

Each file is a separate data set: its file name is a scope column that every key and join of
the reconciliation includes, so one distributed run reconciles all clubs at once and no rows
cross files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesrecon.plans import common
from duesrecon.plans.reconcile import Reconciliation, reconcile, write_reconciliation
from duesrecon.schemas import MONEY_TOTAL, RESULT, RESULT_COLUMNS, RESULT_HEADERS
from duesrecon.settings import broadcast_row_limit, hot_key_rows, resolve_as_of
from duesrecon.sources import workbooks as wb
from duesrecon.sources.sinks import export_workbooks, read_dataset, write_dataset
from duesrecon.sources.tables import read_table

SCOPE = ["file_name"]


def _workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")


def workbook_scan_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member sheet of every workbook as a typed table."""
    return wb.scan_sheet(_workbooks(spark, data_dir), "members")


def workbook_scan_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee sheet of every workbook as a typed table."""
    return wb.scan_sheet(_workbooks(spark, data_dir), "fees")


def workbook_scan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment sheet of every workbook as a typed table."""
    return wb.scan_sheet(_workbooks(spark, data_dir), "payments")


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every workbook with position, header texts and data rows."""
    return wb.sheet_inventory(_workbooks(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header cell of every sheet with its normalized form."""
    return wb.header_cells(_workbooks(spark, data_dir))


def club_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Members, fees and payments of all files, each with its ``file_name``, from one pass over the files."""
    decoded = wb.scan_all_sheets(_workbooks(spark, data_dir))
    return tuple(wb.sheet_rows(decoded, t).drop("row_number") for t in ("members", "fees", "payments"))  # type: ignore[return-value]


def club_reconciliation(spark: SparkSession, files: DataFrame, as_of=None, persist: bool = False) -> Reconciliation:
    """The reconciliation of every file of ``files`` (file_name, content) on its own."""
    return _reconcile_decoded(spark, wb.scan_all_sheets(files), as_of, persist)


def _reconcile_decoded(spark: SparkSession, decoded: DataFrame, as_of, persist: bool) -> Reconciliation:
    if persist:
        # The decoded sheets feed several outputs; keep them so each file is decoded once.
        decoded = decoded.persist()
    members, fees, payments = (wb.sheet_rows(decoded, t).drop("row_number") for t in ("members", "fees", "payments"))
    rec = reconcile(
        members, fees, payments, resolve_as_of(spark, as_of), scope=SCOPE,
        broadcast_row_limit=broadcast_row_limit(spark), persist=persist,
        hot_key_rows=hot_key_rows(spark),
    )
    if persist:
        rec.quarantines.persisted.append(decoded)
    return rec


def reconcile_workbooks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Reconcile each club file on its own; writes each file's quarantines and one result
    workbook per file, and returns the result rows with their file name."""
    return deliver_reconciliation(spark, _workbooks(spark, data_dir), common.job_output(spark, "reconcile_workbooks", data_dir, as_of), as_of)


def reconcile_hand_workbooks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Reconcile the workbooks that clubs keep by hand, whose dates are mostly real date cells."""
    files = read_table(spark, data_dir, "hand_workbooks")
    return deliver_reconciliation(spark, files, common.job_output(spark, "reconcile_hand_workbooks", data_dir, as_of), as_of)


def deliver_reconciliation(spark: SparkSession, workbooks: DataFrame, out: str, as_of=None) -> DataFrame:
    """Reconcile each of ``workbooks`` and write results, quarantines and result workbooks below ``out``."""
    rec = club_reconciliation(spark, workbooks, as_of, persist=True)
    try:
        write_reconciliation(rec, out, SCOPE)
        # One marker row per file, so a file without result rows still gets its workbook.
        files = workbooks.select(F.col("file_name").alias("source_file"))
        markers = files.select(
            "source_file", *[F.lit(None).cast(f.dataType).alias(f.name) for f in RESULT.fields], F.lit(True).alias("__marker")
        )
        by_file = rec.result.withColumnRenamed("file_name", "source_file").withColumn("__marker", F.lit(False))
        name = F.concat(F.regexp_replace(F.col("source_file"), r"\.xlsx$", ""), F.lit("_resultat.xlsx"))
        books = export_workbooks(
            by_file.unionByName(markers), ["source_file"], name, RESULT_HEADERS, "Resultat",
            columns=RESULT_COLUMNS, marker_column="__marker",
        )
        write_dataset(books, out + "/result_workbooks")
    finally:
        rec.release()
    return read_dataset(spark, out + "/result", T.StructType([T.StructField("file_name", T.StringType()), *RESULT.fields])).select(
        "file_name", *RESULT_COLUMNS
    )


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))


def club_reconciliation_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per club file: input sizes, quarantines and reconciliation outcome."""
    out = common.job_output(spark, "club_reconciliation_summary", data_dir, as_of)
    # Six counts and the reconciliation read the sheets: decode every file once and keep the rows on disk.
    rows = wb.scan_all_sheets(_workbooks(spark, data_dir))
    decoded = read_dataset(spark, write_dataset(rows, out + "/decoded"), rows.schema)
    members, payments = wb.sheet_rows(decoded, "members"), wb.sheet_rows(decoded, "payments")
    rec = _reconcile_decoded(spark, decoded, as_of, persist=False)
    results = rec.result.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_if("wrong_type").cast("bigint").alias("wrong_type_rows"),
        F.count_if("wrong_amount").cast("bigint").alias("wrong_amount_rows"),
        F.sum("fee_minus_paid").cast(MONEY_TOTAL).alias("fee_minus_paid_total"),
    )
    files = _workbooks(spark, data_dir).select("file_name")
    parts = [
        _count(members, "members_in"),
        _count(payments, "payments_in"),
        _count(rec.duplicate_members, "duplicate_member_rows"),
        _count(rec.duplicate_payments, "duplicate_payment_rows"),
        _count(rec.invalid_birth_dates, "invalid_birth_date_rows"),
        results,
    ]
    summary = files
    for part in parts:
        summary = summary.join(part, on="file_name", how="left")
    counts = [
        "members_in", "payments_in", "duplicate_member_rows", "duplicate_payment_rows",
        "invalid_birth_date_rows", "result_rows", "wrong_type_rows", "wrong_amount_rows",
    ]
    return summary.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.col("fee_minus_paid_total"), F.lit(0).cast(MONEY_TOTAL)).alias("fee_minus_paid_total"),
    )


def club_fee_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's fee rows against the federation's schedule for the same tier and period.

    One row per fee row of every club workbook: its file, cleaned tier and period, its fee,
    the sorted distinct federation fees of that tier and period (empty when the federation has
    none), and whether the club's fee is among them.  Shows clubs charging outdated fees.
    """
    from duesrecon.operators.matching import check_fee_schedule, clean_fees

    federation_rows = common.fees(spark, data_dir)
    small = check_fee_schedule(federation_rows) <= broadcast_row_limit(spark)
    club = clean_fees(wb.sheet_rows(wb.scan_all_sheets(_workbooks(spark, data_dir)), "fees").drop("row_number"), SCOPE)
    federation = clean_fees(federation_rows).groupBy(
        F.col("member_type").alias("__type"), F.col("period").alias("__period")
    ).agg(F.array_sort(F.collect_set("fee")).alias("federation_fees"))
    joined = club.join(
        F.broadcast(federation) if small else federation,
        (F.col("member_type") == F.col("__type")) & (F.col("period") == F.col("__period")),
        "left",
    )
    fees = F.coalesce(F.col("federation_fees"), F.array().cast("array<decimal(12,2)>"))
    return joined.select(
        "file_name", "member_type", "period", F.col("fee").alias("club_fee"), fees.alias("federation_fees"),
        F.coalesce(F.array_contains(fees, F.col("fee")), F.lit(False)).alias("matches_federation"),
    )
