"""Joins of the reconciliation: payments to members, and payments to fee tiers by age band.

The fee schedule is small and does not grow with the data, but its size is still checked
before it is broadcast.  The age-band range join is turned into an equi-join: each fee row
is expanded to one row per whole age its band holds (ages are bounded, because birth dates
before 1677-09-22 are unusable), and payments join it on ``(period, age)``.  Overlapping
bands and repeated fee rows each give a row, as the range test would.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesrecon.functions.ages import age_in_365_day_years
from duesrecon.functions.bands import band_bounds, band_label_is_valid
from duesrecon.functions.dates import EARLIEST_DATE
from duesrecon.functions.flags import differs, fee_minus_paid
from duesrecon.operators.cleaning import fill_missing, normalize_text
from duesrecon.schemas import RESULT_COLUMNS


def oldest_possible_age(as_of: _dt.date) -> int:
    """Largest age the age rule can give on ``as_of``: birth on the earliest usable date."""
    return max((as_of - EARLIEST_DATE).days // 365, 0)


def invalid_band_rows(fees: DataFrame) -> DataFrame:
    """Fee rows whose age band label is null or fails the band rule, as read."""
    return fees.where(~band_label_is_valid(F.col("age_band")))


def fee_schedule_probe(fees: DataFrame) -> DataFrame:
    """One row: ``rows`` of the fee schedule and ``bad`` rows whose band label cannot be parsed."""
    return fees.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~band_label_is_valid(F.col("age_band"))).cast("bigint").alias("bad"),
    )


def raise_for_bad_labels(fees: DataFrame, bad: int) -> None:
    """Stop with a few of the unparseable labels when ``bad`` is not zero."""
    if bad:
        examples = [r[0] for r in invalid_band_rows(fees).select(F.coalesce("age_band", F.lit("<null>"))).distinct().limit(5).collect()]
        raise ValueError(f"{bad} fee rows have an invalid age band label, e.g. {examples}")


def check_fee_schedule(fees: DataFrame) -> int:
    """Check every fee label in one pass and return the number of fee rows.

    Raises before anything is written when a label cannot be parsed, because the band of
    such a row is unknown.  One small aggregate over the whole schedule, so no filter on
    the payment side can hide a bad row.
    """
    row = fees.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~band_label_is_valid(F.col("age_band"))).alias("bad"),
        F.slice(F.collect_set(F.when(~band_label_is_valid(F.col("age_band")), F.coalesce("age_band", F.lit("<null>")))), 1, 5).alias("examples"),
    ).first()
    if row["bad"]:
        raise ValueError(f"{row['bad']} fee rows have an invalid age band label, e.g. {row['examples']}")
    return int(row["rows"])


def clean_fees(fees: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Fee rows with missing numbers filled, text standardized and the band parsed.

    Adds ``min_age`` and ``max_age`` (null max means open).  An invalid label fails the job.
    """
    cleaned = fill_missing(fees, exclude=tuple(scope)).transform(lambda d: normalize_text(d, exclude=tuple(scope)))
    return cleaned.withColumn("__band", band_bounds(F.col("age_band"))).select(
        *[F.col(c) for c in fees.columns], F.col("__band.min_age").alias("min_age"), F.col("__band.max_age").alias("max_age")
    )


def fee_tiers(clean_fee_rows: DataFrame) -> DataFrame:
    """Clean fee rows with the tier's type named ``expected_type``, ready to join."""
    return clean_fee_rows.withColumnRenamed("member_type", "expected_type")


def tiers_by_age(tiers: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row per tier and whole age its band holds, up to the oldest possible age.

    Reversed bands hold no age and give no rows.
    """
    top = F.lit(oldest_possible_age(as_of))
    high = F.least(F.coalesce(F.col("max_age"), top), top)
    ages = F.when(F.col("min_age") <= high, F.sequence(F.greatest(F.col("min_age"), F.lit(0)), high))
    return tiers.withColumn("age", F.explode(F.coalesce(ages, F.array().cast("array<int>"))))


def enrich_payments(
    payments: DataFrame, members: DataFrame, scope: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Clean payments joined to clean members on ``member_id``; the member type becomes
    ``recorded_type``.  Both sides have ids filled already, so equality is enough."""
    m = members.withColumnRenamed("member_type", "recorded_type")
    return payments.join(m, on=[*scope, "member_id"], how=how)


def with_age(enriched: DataFrame, as_of: _dt.date) -> DataFrame:
    return enriched.withColumn("age", age_in_365_day_years(F.col("birth_date"), as_of))


def period_fee_candidates(
    enriched_with_age: DataFrame, tiers: DataFrame, broadcast: bool, scope: Sequence[str] = ()
) -> DataFrame:
    """Each enriched payment with every tier of its period (left join, before the band)."""
    t = F.broadcast(tiers) if broadcast else tiers
    return enriched_with_age.join(t, on=[*scope, "period"], how="left")


def age_band_join(
    enriched_with_age: DataFrame,
    tiers: DataFrame,
    as_of: _dt.date,
    broadcast: bool,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Keep each payment's tiers whose band holds the member's age.

    Payments with age -1 and periods without fees find no tier and drop out, unreported.
    """
    by_age = tiers_by_age(tiers, as_of)
    t = F.broadcast(by_age) if broadcast else by_age
    return enriched_with_age.join(t, on=[*scope, "period", "age"], how="inner")


def add_flags(matched: DataFrame) -> DataFrame:
    """Add ``wrong_type``, ``wrong_amount`` and ``fee_minus_paid``; the flags are never null."""
    return matched.select(
        "*",
        differs(F.col("recorded_type"), F.col("expected_type")).alias("wrong_type"),
        differs(F.col("amount"), F.col("fee")).alias("wrong_amount"),
        fee_minus_paid(F.col("fee"), F.col("amount")).alias("fee_minus_paid"),
    )


def report_projection(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The 19 report columns in their fixed order; a missing column fails."""
    return df.select(*scope, *RESULT_COLUMNS)
