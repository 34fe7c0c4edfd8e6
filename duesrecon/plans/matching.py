"""Jobs exposing each step of the tier matching, the full reconciliation and the billing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.functions.flags import differs
from duesrecon.operators import matching, summaries
from duesrecon.plans import common
from duesrecon.plans.reconcile import clean_member_rows, clean_payment_rows, quarantine, write_reconciliation
from duesrecon.schemas import RESULT
from duesrecon.settings import hot_key_rows, resolve_as_of
from duesrecon.sources.sinks import read_dataset

ENRICHED_COLUMNS = [
    "member_id", "amount", "period", "paid_date", "first_name", "last_name",
    "birth_date", "gender", "recorded_type", "street", "postcode", "city",
]


def enrich_payments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Clean payments with the clean member's data; payments without a member keep nulls."""
    members, payments = common.members(spark, data_dir), common.payments(spark, data_dir)
    hot = hot_key_rows(spark)
    register = clean_member_rows(quarantine(members, payments, resolve_as_of(spark, as_of), hot_key_rows=hot).valid_members)
    return matching.enrich_payments(clean_payment_rows(payments), register, how="left").select(*ENRICHED_COLUMNS)


def period_fee_candidates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each enriched payment with every fee tier of its period, before the band test."""
    as_of = resolve_as_of(spark, as_of)
    rec = common.reconciliation(spark, data_dir, as_of)
    enriched = matching.with_age(matching.enrich_payments(rec.clean_payments, rec.clean_members, how="left"), as_of)
    cands = matching.period_fee_candidates(enriched, matching.fee_tiers(rec.clean_fees), rec.broadcast_fees)
    return cands.select("member_id", "period", "age", "expected_type", "fee", "age_band", "min_age", "max_age")


def age_band_join(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Payments with each fee tier of their period whose band holds the member's age."""
    m = common.reconciliation(spark, data_dir, as_of).matched
    return m.select("member_id", "period", "age", "recorded_type", "expected_type", "age_band", "min_age", "max_age", "fee", "amount")


def wrong_type_flag(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = common.reconciliation(spark, data_dir, as_of).matched
    return m.select("member_id", "period", "recorded_type", "expected_type", "wrong_type")


def wrong_amount_flag(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = common.reconciliation(spark, data_dir, as_of).matched
    return m.select("member_id", "period", "fee", "amount", "wrong_amount")


def fee_difference(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = common.reconciliation(spark, data_dir, as_of).matched
    return m.select("member_id", "period", "fee", "amount", "fee_minus_paid")


def report_projection(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The 19 report columns of the tier-matched rows, in order."""
    return common.reconciliation(spark, data_dir, as_of).result


def _run(spark: SparkSession, data_dir: str, job: str, as_of, payment_key) -> DataFrame:
    rec = common.reconciliation(spark, data_dir, as_of, payment_key, persist=True)
    try:
        paths = write_reconciliation(rec, common.job_output(spark, job, data_dir, as_of))
    finally:
        rec.release()
    return read_dataset(spark, paths["result"], RESULT)


def reconcile_payments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The reconciliation: checks the fee schedule, writes the three quarantines and the
    result (partitioned by period), and returns the result as written."""
    return _run(spark, data_dir, "reconcile_payments", as_of, ("member_id",))


def reconcile_member_periods(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The reconciliation with payments deduplicated per member and period."""
    return _run(spark, data_dir, "reconcile_member_periods", as_of, ("member_id", "period"))


def members_and_tiers(spark: SparkSession, data_dir: str, as_of=None, details: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, bool]:
    """Every clean member's number, age, recorded type and ``details``; the fee tiers expanded by age; and whether
    these are few enough to broadcast."""
    as_of = resolve_as_of(spark, as_of)
    clean_members, clean_fees, small = common.clean_register(spark, data_dir, as_of)
    members = matching.with_age(clean_members, as_of).select(
        "member_id", "age", F.col("member_type").alias("recorded_type"), *details
    )
    return members, matching.tiers_by_age(matching.fee_tiers(clean_fees), as_of), small


def expected_fees(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The billing run: every clean member with each fee tier whose band holds their age, in
    every period of the schedule.  An equi-join on age against the tiers expanded by age."""
    members, tiers, small = members_and_tiers(spark, data_dir, as_of)
    if small:
        tiers = F.broadcast(tiers)
    joined = members.join(tiers, on="age", how="inner")
    return joined.select(
        "member_id", "period", "age", "recorded_type", "expected_type", "age_band", "fee",
        differs(F.col("recorded_type"), F.col("expected_type")).alias("wrong_type"),
    )


def paid_tier_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean payment, the tiers of its period whose fee equals the amount paid."""
    from duesrecon.plans.reconcile import clean_payment_rows
    from duesrecon.settings import broadcast_row_limit

    fees = common.fees(spark, data_dir)
    small = matching.check_fee_schedule(fees) <= broadcast_row_limit(spark)
    payments = clean_payment_rows(common.payments(spark, data_dir))
    return summaries.paid_tier_match(payments, matching.clean_fees(fees), broadcast=small)


def member_type_corrections(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per clean member: the tier types their age falls in for the latest fee period, and
    whether the recorded type needs correcting (it is none of them, or missing).

    Members whose age no band of that period holds get an empty list and need no correction.
    The per-age lookup of the latest period is built from the fee schedule and broadcast.
    """
    as_of = resolve_as_of(spark, as_of)
    clean_members, clean_fees, small = common.clean_register(spark, data_dir, as_of)
    tiers = matching.fee_tiers(clean_fees)
    latest = tiers.agg(F.max("period")).first()[0]
    by_age = matching.tiers_by_age(tiers.where(F.col("period") == F.lit(latest)), as_of).groupBy("age").agg(
        F.array_sort(F.collect_set("expected_type")).alias("expected_types")
    )
    if small:
        by_age = F.broadcast(by_age)
    members = matching.with_age(clean_members, as_of).select(
        "member_id", "age", F.col("member_type").alias("recorded_type")
    )
    joined = members.join(by_age, "age", "left")
    types = F.coalesce(F.col("expected_types"), F.array().cast("array<string>"))
    needs = (F.size(types) > 0) & ~F.coalesce(F.array_contains(types, F.col("recorded_type")), F.lit(False))
    return joined.select(
        "member_id", "age", "recorded_type", F.lit(latest).cast("int").alias("period"), types.alias("expected_types"),
        needs.alias("needs_correction"),
    )
