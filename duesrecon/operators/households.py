"""Finding whose dues a payment covered besides the payer's own: amounts in a household that add up to what was overpaid."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesrecon.schemas import MONEY_TOTAL


def fitting_amounts(balances: list[tuple[int, int]]) -> list[tuple[int, int, bool]]:
    """``(surplus, owed, certain)``: the amounts owed that are part of a set adding up to a surplus.

    ``balances`` has each distinct balance of a household, in cents, and how many members have it; what
    is owed is positive, what was overpaid negative.  Members who owe the same fit alike, so their number
    does not matter for the work.  The sums that sets can reach are the bits of one integer.
    """
    owed = {amount: n for amount, n in balances if amount > 0}
    total, step = sum(amount * n for amount, n in owed.items()), math.gcd(*owed)
    payers = {-amount: n for amount, n in balances if amount < 0 and -amount <= total and amount % step == 0}
    if not payers:
        return []
    limit = max(payers) // step
    within = (1 << limit + 1) - 1

    def add(sums: int, amounts: list[tuple[int, int]]) -> int:
        for amount, n in amounts:
            size, copies = amount // step, 1
            n = min(n, limit // size)
            # Groups of 1, 2, 4, ... members and a rest make up every number of them.
            while n > 0:
                sums |= sums << min(copies, n) * size & within
                n, copies = n - copies, copies * 2
        return sums

    fits = defaultdict(list)

    def visit(amounts: list[tuple[int, int]], others: int) -> None:
        """Compare each of ``amounts`` with the sums that all other members reach."""
        if len(amounts) > 1:
            half = len(amounts) // 2
            visit(amounts[:half], add(others, amounts[half:]))
            visit(amounts[half:], add(others, amounts[:half]))
            return
        for amount, n in amounts:
            sums = add(others, [(amount, n - 1)]) << amount // step
            for surplus in payers:
                if sums >> surplus // step & 1:
                    fits[surplus].append(amount)

    visit([(amount, n) for amount, n in owed.items() if amount <= limit * step], 1)
    times = Counter()
    for surplus, amounts in fits.items():
        times.update(dict.fromkeys(amounts, payers[surplus]))
    # Only one set fits if all members who are in any set owe no more than the surplus together.
    single = {surplus: sum(amount * owed[amount] for amount in amounts) == surplus for surplus, amounts in fits.items()}
    return [(surplus, amount, single[surplus] and times[amount] == 1) for surplus, amounts in fits.items() for amount in amounts]


def open_balances(members: DataFrame, household: list[str]) -> DataFrame:
    """``(member_id, household, period, balance)``: the balances of every period for which somebody in the household overpaid.

    ``members`` has one row for each member with all ``balances`` (period, balance), so a member is sent to its
    household once and not for each period.
    """
    overpaid = F.filter("balances", lambda b: b["balance"] < 0)["period"]
    paid = members.select(*household, F.explode(overpaid).alias("period")).distinct().groupBy(*household).agg(F.collect_list("period").alias("__paid"))
    rows = F.filter("balances", lambda b: (b["balance"] != 0) & F.array_contains("__paid", b["period"]))
    return members.join(paid, household).select("member_id", *household, F.inline(rows))


def covered_members(balances: DataFrame, household: list[str]) -> DataFrame:
    """``(payer_id, member_id, period, surplus, owed, certain)``: members whose dues another's surplus may have paid.

    ``balances`` (member_id, period, balance and the ``household`` columns) has one row for each member and
    period; a positive balance is owed, a negative one overpaid.  A household's balances are counted
    first, so one task gets its distinct amounts and not its members.  ``certain`` tells that only one
    set of members fits the surplus and that no other payer's surplus may have paid for the member.
    """
    keys = [*household, "period"]
    rows = balances.where("balance != 0").dropna(subset=household).withColumn("cents", (F.col("balance") * 100).cast("bigint"))
    counts = rows.groupBy(*keys, "cents").agg(F.count(F.lit(1)).alias("n"))
    together = counts.groupBy(*keys).agg(F.collect_list(F.struct("cents", "n")).alias("found"), F.min("cents").alias("least"), F.max("cents").alias("most"))
    fitting = F.udf(lambda found: fitting_amounts(found), "array<struct<surplus_cents bigint, owed_cents bigint, certain boolean>>")
    fits = together.where("least < 0 and most > 0").select(*keys, F.inline(fitting("found")))
    payers = rows.select(*keys, F.col("member_id").alias("payer_id"), (-F.col("cents")).alias("surplus_cents"), (-F.col("balance")).cast(MONEY_TOTAL).alias("surplus"))
    others = rows.select(*keys, "member_id", F.col("cents").alias("owed_cents"), F.col("balance").cast(MONEY_TOTAL).alias("owed"))
    found = fits.join(payers, [*keys, "surplus_cents"]).join(others, [*keys, "owed_cents"])
    return found.select("payer_id", "member_id", "period", "surplus", "owed", "certain")
