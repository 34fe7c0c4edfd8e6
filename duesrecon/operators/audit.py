"""Audits of the declared keys and relationships of the register, fees and payments.

All audits aggregate per key value first (partial aggregation, so hot keys are cheap) and
then combine the small per-key tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesrecon.functions.bands import band_bounds, band_bounds_fit
from duesrecon.functions.text import clean_text
from duesrecon.operators.keys import key_counts


def primary_key_audit(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: row count, rows with a missing key column, repeated key values and the rows
    holding them.  Values compare as stored; null equals null."""
    keys = list(keys)
    counts = key_counts(df, keys, "__n")
    any_null = None
    for k in keys:
        t = F.col(k).isNull()
        any_null = t if any_null is None else any_null | t
    return counts.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(F.col("__n") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("bigint").alias("repeated_key_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "row_count",
        "null_key_rows",
        "repeated_keys",
        "repeated_key_rows",
    )


def relationship_audit(
    parent: DataFrame, child: DataFrame, column: str, relationship: str, parent_table: str, child_table: str
) -> DataFrame:
    """One row for a parent-to-child relationship on ``column``.

    Values compare as stored and a null matches nothing, so null values are unmatched on both
    sides.  ``max_children`` is the largest number of child rows sharing one matched value.
    """
    p = key_counts(parent, [column], "__parents").withColumnRenamed(column, "__k")
    c = key_counts(child, [column], "__children").withColumnRenamed(column, "__k")
    both = p.alias("p").join(c.alias("c"), F.col("p.__k") == F.col("c.__k"), "full_outer")
    matched = F.col("__parents").isNotNull() & F.col("__children").isNotNull()
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("__children").isNull(), F.col("__parents"))), F.lit(0)).cast("bigint").alias("parent_unmatched"),
        F.coalesce(F.sum(F.when(F.col("__parents").isNull(), F.col("__children"))), F.lit(0)).cast("bigint").alias("child_unmatched"),
        F.coalesce(F.max(F.when(matched, F.col("__children"))), F.lit(0)).cast("bigint").alias("max_children"),
        F.count_if(F.col("p.__k").isNotNull() & (F.col("__parents") > 1)).cast("bigint").alias("parent_repeats"),
    ).select(
        F.lit(relationship).alias("relationship"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(child_table).alias("child_table"),
        "parent_unmatched",
        "child_unmatched",
        "max_children",
        "parent_repeats",
    )


def fee_schedule_audit(fees: DataFrame) -> DataFrame:
    """Per fee row: its parsed bounds, whether the band is reversed, how many other rows of
    the same period share at least one whole age with it, and how many other rows of the
    period carry the same cleaned tier name.

    Open bands reach every higher age; reversed bands share none.  The comparison runs on the
    distinct bands of each period (with their multiplicity), never on all row pairs.

    A label that does not parse has null bounds and shares no age, so the audit reports bad rows
    instead of stopping at them.  A null period counts as -1.
    """
    bounds = F.when(band_bounds_fit("age_band"), band_bounds("age_band"))
    rows = fees.select(
        "member_type", F.col("period").alias("__read"), F.coalesce("period", F.lit(-1)).alias("period"), "age_band",
        bounds["min_age"].alias("min_age"), bounds["max_age"].alias("max_age"),
        clean_text(F.col("member_type")).alias("__tier"),
    ).withColumn("reversed", F.coalesce(F.col("min_age") > F.col("max_age"), F.lit(False)))

    bands = rows.groupBy("period", "min_age", "max_age", "reversed").agg(F.count(F.lit(1)).alias("__c"))
    a, b = bands.alias("a"), bands.alias("b")
    share = (
        F.col("a.period").eqNullSafe(F.col("b.period"))
        & ~F.col("a.reversed") & ~F.col("b.reversed")
        & (F.col("a.min_age") <= F.coalesce(F.col("b.max_age"), F.col("a.min_age")))
        & (F.col("b.min_age") <= F.coalesce(F.col("a.max_age"), F.col("b.min_age")))
    )
    overlap = a.join(b, share, "left").groupBy(
        F.col("a.period").alias("__op"), F.col("a.min_age").alias("__omin"), F.col("a.max_age").alias("__omax")
    ).agg(F.coalesce(F.sum("b.__c"), F.lit(0)).alias("__shared"))

    tiers = rows.groupBy(F.col("period").alias("__tp"), F.col("__tier").alias("__tt")).agg(F.count(F.lit(1)).alias("__same"))

    out = rows.join(
        overlap,
        rows["period"].eqNullSafe(F.col("__op")) & rows["min_age"].eqNullSafe(F.col("__omin")) & rows["max_age"].eqNullSafe(F.col("__omax")),
        "left",
    ).join(tiers, rows["period"].eqNullSafe(F.col("__tp")) & rows["__tier"].eqNullSafe(F.col("__tt")), "left")
    self_share = F.when(F.col("reversed") | F.col("min_age").isNull(), F.lit(0)).otherwise(F.lit(1))
    return out.select(
        "member_type", F.col("__read").alias("period"), "age_band", "min_age", "max_age", "reversed",
        (F.col("__shared") - self_share).cast("bigint").alias("overlaps"),
        (F.col("__same") - 1).cast("bigint").alias("same_tier"),
    )
