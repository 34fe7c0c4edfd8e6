"""Payments for others at one address against trying every set of members."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from duesrecon.operators.households import covered_members, open_balances
from duesrecon.plans import dues, matching, standardize
from duesrecon.streaming import ledger
from tests.conftest import data_root

BALANCES = "member_id bigint, street string, postcode int, period int, balance decimal(22,2)"


def every_set(rows: list) -> list:
    """``rows`` are (member, street, postcode, period, balance)."""
    homes, found = defaultdict(dict), []
    for member, street, postcode, period, balance in rows:
        if street is not None and postcode is not None:
            homes[street, postcode, period][member] = balance
    for (_, _, period), people in homes.items():
        owed = {m: b for m, b in people.items() if b > 0}
        fits = {}
        for payer, balance in people.items():
            if balance < 0:
                sets = [s for k in range(1, len(owed) + 1) for s in combinations(owed, k) if sum(owed[m] for m in s) == -balance]
                fits[payer] = (len(sets), {m for s in sets for m in s})
        for payer, (sets, members) in fits.items():
            for m in members:
                alone = sum(m in others for _, others in fits.values()) == 1
                found.append((payer, m, period, -people[payer], owed[m], sets == 1 and alone))
    return sorted(found)


def test_covered_members_equal_trying_every_set(spark):
    rng, rows = random.Random(5), []
    for home in range(300):
        amounts = rng.choice([(100, 200, 300), (150, 275, 400, 650), (99.99, 0.01, 50, 1000)])
        for _ in range(rng.randint(1, 8)):
            balance = sum(rng.choice(amounts) for _ in range(rng.randint(1, 3))) * rng.choice([1, 1, 1, -1, 0])
            rows.append((len(rows), f"Street {home // 2}", home % 2, rng.choice([2020, 2021]), Decimal(str(round(balance, 2)))))
    rows += [(10_000, None, 1, 2020, Decimal(-5)), (10_001, None, 1, 2020, Decimal(5)), (10_002, "A", None, 2020, Decimal(-5)), (10_003, "A", None, 2020, Decimal(5))]
    want = every_set(rows)
    assert sorted(map(tuple, covered_members(spark.createDataFrame(rows, BALANCES), ["street", "postcode"]).collect())) == want
    assert {True, False} == {r[-1] for r in want}
    assert covered_members(spark.createDataFrame([], BALANCES), ["street", "postcode"]).collect() == []


def test_a_large_household_is_one_small_row(spark):
    """20,000 members at one address owe three amounts; one payer overpaid the sum of a unique one and another paid too much for all."""
    rows = [(i, "Home", 1, 2020, Decimal(300 + i % 2 * 100)) for i in range(20_000)]
    rows += [(-1, "Home", 1, 2020, Decimal("7.50")), (-2, "Home", 1, 2020, Decimal("-7.50")), (-3, "Home", 1, 2020, Decimal(-10_000_000))]
    found = covered_members(spark.createDataFrame(rows, BALANCES), ["street", "postcode"]).collect()
    assert [tuple(r) for r in found] == [(-2, -1, 2020, Decimal("7.50"), Decimal("7.50"), True)]


def test_household_payments_on_the_register(spark, tmp_path):
    """The register with its members moved together, about six to an address."""
    small, moved = os.path.join(data_root(), "sf0.001"), str(tmp_path)
    members = spark.read.parquet(f"{small}/members.parquet")
    home = F.pmod(F.xxhash64("member_id"), F.lit(members.count() // 6))
    members.withColumns({"street": F.concat(F.lit(" vei "), home), "postcode": F.lit(150)}).write.parquet(f"{moved}/members.parquet")
    for name in ("fees", "bank_feed"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{moved}/{name}.parquet")
    paid = defaultdict(Decimal)
    for r in ledger.bank_feed_ledger(spark, moved).collect():
        paid[r.member_id, r.period] += r.amount or 0
    homes = {r.member_id: (r.street, r.postcode) for r in standardize.clean_members(spark, moved).collect()}
    fees = dues.single_fees(matching.expected_fees(spark, moved)).collect()
    want = every_set([(r.member_id, *homes[r.member_id], r.period, r.fee - paid[r.member_id, r.period]) for r in fees])
    assert sorted(map(tuple, dues.household_payments(spark, moved).collect())) == want
    assert {True, False} == {r[-1] for r in want}


def test_only_periods_with_an_overpaid_due_are_compared(spark):
    members = [(1, "A", 1, [(2020, -5), (2021, 5)]), (2, "A", 1, [(2020, 5), (2021, 5)]), (3, "A", 1, [(2020, 0)]), (4, "B", 1, [(2020, 5)])]
    rows = spark.createDataFrame(members, "member_id bigint, street string, postcode int, balances array<struct<period int, balance int>>")
    assert sorted(map(tuple, open_balances(rows, ["street", "postcode"]).collect())) == [(1, "A", 1, 2020, -5), (2, "A", 1, 2020, 5)]
