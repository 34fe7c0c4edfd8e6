"""What each member owes, with all dues of a member in one row.

A member's dues follow from age and type alone, so they are looked up in a small table by age and never
shuffled.  Only one row for each member meets the payments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesrecon.schemas import MONEY_TOTAL


def with_dues(members: DataFrame, by_age: DataFrame, paid: Callable[[Column], Column]) -> DataFrame:
    """``members`` (age, recorded_type and more) with their ``dues``: period, fee and paid_total, oldest first.

    ``paid`` gives what was paid for a period; null is nothing.  Members without a due have no row.
    """
    owed = members.join(by_age, "age").withColumn("__owed", F.coalesce(F.element_at("of_type", F.col("recorded_type")), "of_others"))
    total = lambda due: F.coalesce(paid(due["period"]), F.lit(0)).cast(MONEY_TOTAL)
    dues = F.transform("__owed", lambda due: F.struct(due["period"].alias("period"), due["fee"].alias("fee"), total(due).alias("paid_total")))
    return owed.withColumn("dues", dues).drop("age", "recorded_type", "of_type", "of_others", "__owed")


def settle_oldest_first(members: DataFrame) -> DataFrame:
    """Move what was paid too much for some ``dues`` of a member to the unpaid ones, oldest first; one row for each due.

    A member's dues begin with the first that was paid for.  All money that moves is the smaller of what is
    overpaid and what is owed; it is taken from and given to the oldest dues until it is used up.
    """
    nothing = F.lit(0).cast(MONEY_TOTAL)
    first = F.array_position(F.transform("dues", lambda due: due["paid_total"] > 0), True).cast("int")
    # Members who paid nothing get no dues here rather than a filter, which would work out the dues twice.
    started = F.slice("dues", F.greatest(F.col("__first"), F.lit(1)), F.when(F.col("__first") > 0, F.size("dues")).otherwise(0))
    rows = members.withColumn("__first", first).withColumn("__dues", started)
    rows = rows.withColumn("__unpaid", F.transform("__dues", lambda due: (due["fee"] - due["paid_total"]).cast(MONEY_TOTAL)))

    def total(part: Callable[[Column], Column]) -> Column:
        return F.aggregate("__unpaid", nothing, lambda sum_, unpaid: (sum_ + part(unpaid)).cast(MONEY_TOTAL))

    def move(left: Column, unpaid: Column) -> Column:
        moved = F.greatest(F.least(unpaid, left["owed"]), -left["surplus"])
        return F.struct(
            F.when(unpaid > 0, (left["owed"] - moved).cast(MONEY_TOTAL)).otherwise(left["owed"]).alias("owed"),
            F.when(unpaid < 0, (left["surplus"] + moved).cast(MONEY_TOTAL)).otherwise(left["surplus"]).alias("surplus"),
            F.concat(left["moved"], F.array(moved)).alias("moved"),
        )

    both = F.exists("__unpaid", lambda unpaid: unpaid < 0) & F.exists("__unpaid", lambda unpaid: unpaid > 0)
    least = F.least(total(lambda unpaid: F.greatest(unpaid, nothing)), total(lambda unpaid: F.greatest(-unpaid, nothing)))
    begin = F.struct(F.col("__all").alias("owed"), F.col("__all").alias("surplus"), F.array().cast(f"array<{MONEY_TOTAL.simpleString()}>").alias("moved"))
    moves = F.when(F.col("__all").isNotNull(), F.aggregate("__unpaid", begin, move)["moved"]).otherwise(F.array_repeat(nothing, F.size("__dues")))
    rows = rows.withColumn("__all", F.when(both, least)).withColumn("__moved", moves)
    settled = F.zip_with("__dues", "__moved", lambda due, moved: F.struct(
        due["period"].alias("period"), due["fee"].alias("fee"), due["paid_total"].alias("paid_total"), moved.alias("moved"),
        (due["fee"] - due["paid_total"] - moved).cast(MONEY_TOTAL).alias("outstanding"),
    ))
    return rows.select(*[c for c in members.columns if c != "dues"], F.inline(settled))
