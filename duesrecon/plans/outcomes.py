"""Where each payment ended up in the reconciliation.

A payment that gives a row of the reconciliation is ``reconciled``.  Any other gets the first label
that applies, in this order: ``duplicate_member`` (its member number repeats in the register), ``repeated_payer`` (it repeats among payments),
``unknown_member``, ``invalid_birth_date``, ``no_tariff`` (no fee row for the period),
``no_age_band`` (no band of the period holds the member's age).  Labelled counts expose the payments the reconciliation drops without a report.

Per-key facts are computed with partial aggregation (member counts and parsed birth dates,
payment counts) and joined back to the payments, both joins on the same key so payments are
shuffled once.  The fee bands of each period are a small array broadcast to every task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesrecon.functions.ages import age_in_365_day_years
from duesrecon.functions.dates import is_valid_date, parse_day_month_year
from duesrecon.operators.keys import DEFAULT_HOT_KEY_ROWS, count_keys, helper_columns, hot_key_probe, with_key_helpers
from duesrecon.operators.matching import clean_fees, fee_schedule_probe, raise_for_bad_labels

OUTCOMES = [
    "duplicate_member",
    "repeated_payer",
    "unknown_member",
    "invalid_birth_date",
    "no_tariff",
    "no_age_band",
    "reconciled",
]


def period_bands(fees: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, cleaned period) with the array of its bands' bounds."""
    return clean_fees(fees, scope).groupBy(*scope, "period").agg(
        F.collect_list(F.struct("min_age", "max_age")).alias("__bands")
    )


def member_facts(members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per member number, a missing one filled with -1: rows in the register and parsed birth date,
    apart for rows with that number and rows without any.

    A missing number and a real -1 are counted by themselves but match the same payments.  For a
    number held once the birth date is that row's; repeated ones match nothing.
    """
    dtype = members.schema["birth_date"].dataType
    birth = parse_day_month_year(F.col("birth_date"), dtype).alias("__birth")
    numbered = F.col("member_id").isNotNull().alias("__numbered")
    rows = members.select(*scope, F.coalesce("member_id", F.lit(-1)).cast("bigint").alias("member_id"), numbered, birth)
    return rows.groupBy(*scope, "member_id").agg(
        F.count_if("__numbered").alias("__numbered_rows"),
        F.max(F.when(F.col("__numbered"), F.col("__birth"))).alias("__numbered_birth"),
        F.count_if(~F.col("__numbered")).alias("__other_rows"),
        F.max(F.when(~F.col("__numbered"), F.col("__birth"))).alias("__other_birth"),
    )


def outcome_column(as_of: _dt.date) -> F.Column:
    """The label, from the facts of :func:`member_facts`, ``__payments`` and ``__bands`` (null when
    the period has no fees)."""
    same_rows = F.when(F.col("member_id").isNull(), F.col("__other_rows")).otherwise(F.col("__numbered_rows"))
    once = [(F.coalesce(f"__{kind}_rows", F.lit(0)) == 1, F.col(f"__{kind}_birth")) for kind in ("numbered", "other")]
    births = F.filter(F.array(*[F.when(held_once, birth) for held_once, birth in once]), lambda d: is_valid_date(d, as_of))

    def in_band(birth: F.Column) -> F.Column:
        age = age_in_365_day_years(birth, as_of)
        return F.exists(F.col("__bands"), lambda b: (b["min_age"] <= age) & (b["max_age"].isNull() | (age <= b["max_age"])))

    return (
        F.when((F.col("__payments") == 1) & F.col("__bands").isNotNull() & F.exists(births, in_band), "reconciled")
        .when(same_rows > 1, "duplicate_member")
        .when(F.col("__payments") > 1, "repeated_payer")
        .when(~once[0][0] & ~once[1][0], "unknown_member")
        .when(F.size(births) == 0, "invalid_birth_date")
        .when(F.col("__bands").isNull(), "no_tariff")
        .otherwise("no_age_band")
    )


def label_with_facts(
    payments_with_counts: DataFrame,
    facts: DataFrame,
    bands: DataFrame,
    as_of: _dt.date,
    scope: Sequence[str] = (),
    broadcast_facts: bool = False,
) -> DataFrame:
    """Attach member facts and period bands to payments carrying ``__payments`` and the key helpers,
    and add the ``outcome`` column."""
    keys = [*scope, "member_id"]
    helpers = helper_columns(len(keys))
    right = with_key_helpers(facts, keys).select(*[F.col(c).alias("r" + c) for c in helpers], *[c for c in facts.columns if c not in keys])
    # The filled member numbers match whether or not they were missing; scope values match as read.
    same = [F.col(c) == F.col("r" + c) for c in helpers[:-1]]
    joined = payments_with_counts.join(F.broadcast(right) if broadcast_facts else right, same, "left")
    with_period = joined.withColumn("__period", F.coalesce(F.col("period"), F.lit(-1)))
    labelled = with_period.join(bands, on=[*scope, "__period"], how="left")
    return labelled.withColumn("outcome", outcome_column(as_of))


def label_payments(
    members: DataFrame,
    fees: DataFrame,
    payments: DataFrame,
    as_of: _dt.date,
    scope: Sequence[str] = (),
    fee_rows: int | None = None,
    broadcast_row_limit: int = 200_000,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Every payments row, copies included, with its values as read and an ``outcome``.

    Rows of hot member numbers (see ``operators.keys.count_keys``) meet the register facts of
    just those numbers by broadcast, so they are never shuffled.
    """
    scope = list(scope)
    keys = [*scope, "member_id"]
    # The fee labels and the hot keys of the payments are checked together, in one job.
    probes = fee_schedule_probe(fees).select(F.lit("fees").alias("probe"), F.col("rows").alias("a"), F.col("bad").alias("b")).unionByName(
        hot_key_probe(payments, keys, hot_key_rows).select(F.lit("payments").alias("probe"), F.col("hot_keys").alias("a"), F.col("rows").alias("b"))
    )
    found = {r.probe: (r.a, r.b) for r in probes.collect()}
    raise_for_bad_labels(fees, found["fees"][1])
    if fee_rows is None:
        fee_rows = found["fees"][0]
    counted = count_keys(payments, keys, "__payments", hot_key_rows, probed=found["payments"])
    bands = period_bands(fees, scope).withColumnRenamed("period", "__period")
    if fee_rows <= broadcast_row_limit:
        bands = F.broadcast(bands)
    facts = member_facts(members, scope)
    labelled = label_with_facts(counted.cold, facts, bands, as_of, scope).select(*payments.columns, "outcome")
    if counted.hot is not None:
        hot_facts = with_key_helpers(facts, keys).join(
            counted.hot_keys, on=[*[f"__key{i}" for i in range(len(keys))]], how="left_semi"
        ).select(*facts.columns)
        hot = label_with_facts(counted.hot, hot_facts, bands, as_of, scope, broadcast_facts=counted.broadcast_hot)
        labelled = labelled.unionByName(hot.select(*payments.columns, "outcome"))
    return labelled


def outcome_counts_of(labelled: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Payments per outcome, all seven labels present even when zero."""
    counts = labelled.groupBy(*scope, "outcome").agg(F.count(F.lit(1)).alias("payments"))
    if scope:
        groups = labelled.select(*scope).distinct()
    else:
        groups = labelled.sparkSession.range(1).select()
    labels = groups.select(*scope, F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome"))
    return labels.join(counts, on=[*scope, "outcome"], how="left").select(
        *scope, "outcome", F.coalesce(F.col("payments"), F.lit(0).cast("bigint")).alias("payments")
    )
