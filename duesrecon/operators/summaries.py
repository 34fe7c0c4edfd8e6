"""Aggregate reports over the reconciliation result and the payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesrecon.schemas import MONEY, MONEY_TOTAL


def reconciliation_summary(result: DataFrame) -> DataFrame:
    """Totals per period and expected type; rows from overlapping bands each count."""
    return result.groupBy("period", "expected_type").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_if("wrong_type").cast("bigint").alias("wrong_type_rows"),
        F.count_if("wrong_amount").cast("bigint").alias("wrong_amount_rows"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
        F.sum("fee_minus_paid").cast(MONEY_TOTAL).alias("fee_minus_paid_total"),
    )


def member_balance(result: DataFrame) -> DataFrame:
    """Per member: periods covered, result rows, wrong amounts and what is owed (positive)."""
    return result.groupBy("member_id").agg(
        F.count_distinct("period").alias("periods"),
        F.count(F.lit(1)).alias("result_rows"),
        F.count_if("wrong_amount").cast("bigint").alias("wrong_amount_rows"),
        F.sum("fee_minus_paid").cast(MONEY_TOTAL).alias("balance"),
    )


def wrong_type_members(result: DataFrame) -> DataFrame:
    """Members whose recorded type equals none of the tiers their rows matched.

    The distinct matched tiers are few per member (bounded by the fee schedule), so the
    sorted list is built by a set aggregate.
    """
    agg = result.groupBy("member_id").agg(
        F.any_value("recorded_type").alias("recorded_type"),
        F.coalesce(F.max(F.col("recorded_type") == F.col("expected_type")), F.lit(False)).alias("__match"),
        F.array_sort(F.collect_set("expected_type")).alias("expected_types"),
    )
    return agg.where(~F.col("__match")).select("member_id", "recorded_type", "expected_types")


def approx_distinct_payers(payments: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per period: exact payment rows and an estimate (HyperLogLog++) of distinct payers."""
    return payments.groupBy("period").agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("member_id", relative_error).cast("bigint").alias("payers"),
    )


def approx_fee_gap_quantiles(result: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per period: rows and approximate median and 90th percentile of fee minus paid.

    Uses the mergeable quantile sketch of ``percentile_approx``; the rank error is at most
    ``rows / accuracy``, with no global sort.
    """
    q = F.percentile_approx("fee_minus_paid", [0.5, 0.9], accuracy)
    return result.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        "period", "rows", F.col("__q")[0].cast(MONEY).alias("p50"), F.col("__q")[1].cast(MONEY).alias("p90")
    )


def paid_tier_match(clean_payment_rows: DataFrame, clean_fee_rows: DataFrame, broadcast: bool) -> DataFrame:
    """Per clean payment: the sorted distinct tier names of its period whose fee equals the
    amount exactly; an empty list when none does."""
    by_fee = clean_fee_rows.groupBy(F.col("period").alias("__period"), F.col("fee").alias("__fee")).agg(
        F.array_sort(F.collect_set("member_type")).alias("__types")
    )
    if broadcast:
        by_fee = F.broadcast(by_fee)
    p = clean_payment_rows
    joined = p.join(by_fee, (p["period"] == F.col("__period")) & (p["amount"] == F.col("__fee")), "left")
    return joined.select(
        "member_id", "period", "amount",
        F.coalesce(F.col("__types"), F.array().cast("array<string>")).alias("matched_types"),
    )
