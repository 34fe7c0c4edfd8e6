"""Shared plumbing of the jobs: reading the inputs of a data folder and the run settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from duesrecon.plans.reconcile import Reconciliation, reconcile
from duesrecon.schemas import PAYMENTS
from duesrecon.settings import broadcast_row_limit, hot_key_rows, output_root, resolve_as_of
from duesrecon.sources.tables import read_table


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fees")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def reconciliation(
    spark: SparkSession, data_dir: str, as_of=None, payment_key=("member_id",), persist: bool = False
) -> Reconciliation:
    """The reconciliation of one data folder, lazily; the fee schedule is checked first."""
    f = fees(spark, data_dir)
    return reconcile(
        members(spark, data_dir),
        f,
        payments(spark, data_dir),
        resolve_as_of(spark, as_of),
        payment_key=payment_key,
        broadcast_row_limit=broadcast_row_limit(spark),
        persist=persist,
        hot_key_rows=hot_key_rows(spark),
    )


def job_output(spark: SparkSession, job: str, data_dir: str, as_of=None) -> str:
    """Output folder of one job under the configured output root, its own for every data folder
    and reference date."""
    run = f"{data_dir.rstrip('/')}|{resolve_as_of(spark, as_of)}"
    return f"{output_root(spark)}/{job}/{hashlib.sha256(run.encode()).hexdigest()[:16]}"


def clean_register(spark: SparkSession, data_dir: str, as_of=None):
    """Clean members and clean fees without touching the payments, and whether the fee
    schedule (expanded by age) is small enough to broadcast."""
    from duesrecon.operators.matching import check_fee_schedule, clean_fees, oldest_possible_age
    from duesrecon.plans.reconcile import clean_member_rows, quarantine

    as_of = resolve_as_of(spark, as_of)
    f = fees(spark, data_dir)
    small = check_fee_schedule(f) * (oldest_possible_age(as_of) + 1) <= broadcast_row_limit(spark)
    # No payment is needed to clean the register.
    q = quarantine(members(spark, data_dir), spark.createDataFrame([], PAYMENTS), as_of, hot_key_rows=hot_key_rows(spark))
    return clean_member_rows(q.valid_members), clean_fees(f), small
