"""Data-quality and report jobs over the reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.functions.dates import parse_day_month_year
from duesrecon.schemas import MONEY_TOTAL

from duesrecon.operators import summaries
from duesrecon.plans import common
from duesrecon.plans.outcomes import label_payments, outcome_counts_of
from duesrecon.settings import broadcast_row_limit, hot_key_rows, resolve_as_of


def payment_outcomes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every payment with where it ended up in the reconciliation."""
    return label_payments(
        common.members(spark, data_dir),
        common.fees(spark, data_dir),
        common.payments(spark, data_dir),
        resolve_as_of(spark, as_of),
        broadcast_row_limit=broadcast_row_limit(spark),
        hot_key_rows=hot_key_rows(spark),
    )


def outcome_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Payments per outcome label, all seven labels present."""
    return outcome_counts_of(payment_outcomes(spark, data_dir, as_of))


def reconciliation_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Totals of the reconciliation result per period and expected type."""
    return summaries.reconciliation_summary(common.reconciliation(spark, data_dir, as_of).result)


def member_balance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per member, what is owed or overpaid over the per-period reconciliation."""
    rec = common.reconciliation(spark, data_dir, as_of, ("member_id", "period"))
    return summaries.member_balance(rec.result)


def wrong_type_members(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Members whose recorded type matches none of the tiers their age falls in."""
    return summaries.wrong_type_members(common.reconciliation(spark, data_dir, as_of).result)


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, payments and an estimate of distinct paying member numbers."""
    return summaries.approx_distinct_payers(common.payments(spark, data_dir))


def approx_fee_gap_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per period, approximate median and 90th percentile of fee minus paid."""
    rec = common.reconciliation(spark, data_dir, as_of, ("member_id", "period"))
    return summaries.approx_fee_gap_quantiles(rec.result)


def paid_date_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and delay in years (year paid minus period), the payments and their total.

    Every payments row counts, copies included; a paid date that does not parse, or a missing
    period, gives a null delay.  Negative delays are payments made before their year.  Used to
    chase late payers and to spot periods booked against the wrong year.
    """
    p = common.payments(spark, data_dir)
    paid = parse_day_month_year(F.col("paid_date"))
    return p.groupBy("period", (F.year(paid) - F.col("period")).alias("years_late")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_total")
    )
