"""The treasurer's jobs against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duesrecon.plans import common, dues, matching, merging
from duesrecon.streaming import ledger
from tests.conftest import data_root
from tests.test_ledger import expected_ledger


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def feed(spark, small):
    return spark.read.schema(ledger.FEED).parquet(f"{small}/bank_feed.parquet").collect()


@pytest.fixture(scope="module")
def fees(spark, small):
    """The fee of every member and period, chosen by a loop over the billing run."""
    tiers = defaultdict(list)
    for r in matching.expected_fees(spark, small).collect():
        if r.member_id != -1 and r.period != -1 and r.fee != -1:
            tiers[r.member_id, r.period].append((r.expected_type != r.recorded_type, r.fee))
    return {key: min(fee for other, fee in found if other == min(o for o, _ in found)) for key, found in tiers.items()}


def settled(fees: dict, payments: list) -> dict:
    """``(member, period): (fee, paid, moved)`` by moving one amount after the other."""
    paid = defaultdict(Decimal)
    for _, _, member, amount, period in payments:
        paid[member, period] += amount or 0
    out = {}
    for member in {m for m, _ in fees}:
        periods = sorted(p for m, p in fees if m == member)
        first = next((p for p in periods if paid[member, p] > 0), None)
        periods = [] if first is None else [p for p in periods if p >= first]
        open_ = {p: fees[member, p] - paid[member, p] for p in periods}
        moved = dict.fromkeys(periods, Decimal(0))
        for debt in periods:
            for giver in periods:
                amount = min(open_[debt], -open_[giver])
                if amount > 0:
                    open_[debt], open_[giver] = open_[debt] - amount, open_[giver] + amount
                    moved[debt], moved[giver] = moved[debt] + amount, moved[giver] - amount
        out |= {(member, p): (fees[member, p], paid[member, p], moved[p]) for p in periods}
    return out


def test_oldest_dues_are_settled_first(spark, small, feed, fees):
    want = sorted((*key, fee, paid, moved, fee - paid - moved) for key, (fee, paid, moved) in settled(fees, expected_ledger(feed)).items())
    assert sorted(map(tuple, dues.settle_oldest_dues(spark, small).collect())) == want
    assert any(row[4] > 0 for row in want)


def test_reminders_know_only_what_was_sent_before_the_deadline(spark, small, tmp_path, feed, fees):
    last, want = max(r.sent_at for r in feed), []
    for period in sorted({p for _, p in fees}):
        deadline = dt.datetime(period, 4, 1)
        if deadline <= last:
            known = settled(fees, expected_ledger([r for r in feed if r.sent_at < deadline]))
            want += [(m, p, fee, paid, fee - paid - moved) for (m, p), (fee, paid, moved) in known.items() if p == period and fee - paid - moved > 0]
    for name in ("members", "fees"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = spark.read.schema(ledger.FEED).parquet(f"{small}/bank_feed.parquet")
    rows.orderBy(F.rand(3)).repartition(3).write.parquet(f"{tmp_path}/bank_feed.parquet")
    found = dues.payment_reminders_stream(spark, str(tmp_path), files_per_batch=1)
    assert sorted(map(tuple, found.collect())) == sorted(want) and want
    # Late, repeated rows start another batch and change nothing.
    rows.limit(40).coalesce(1).write.mode("append").parquet(f"{tmp_path}/bank_feed.parquet")
    assert sorted(map(tuple, dues.payment_reminders_stream(spark, str(tmp_path)).collect())) == sorted(want)


def one_error(a: int, b: int) -> bool:
    if (a < 0) != (b < 0):
        return False
    a, b = str(abs(a)), str(abs(b))
    out = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + d + a[i + e :] for i in range(len(a) + 1) for d in "0123456789" for e in (0, 1)}
    return b != a and b in out | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def test_candidates_equal_a_comparison_of_all_pairs(spark):
    members = [1002003004, 1002003040, 2002003004, 102003004, 1002003005, 5, 7, 15, 1234, 1243, 2143, -12, 12, 1000, 100, None, 12345, 13245]
    given = [1002003004, 1002003400, 1102003004, 3, 1324, -21, -2, 10, 0, 21354, 1023, None, 10000]
    payments = spark.createDataFrame([(g,) for g in given], "member_id bigint")
    found = dues.payment_candidates(payments, spark.createDataFrame([(m,) for m in members + members[:3]], "member_id bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((g, m) for g in given for m in members if None not in (g, m) and g not in members and one_error(g, m))


def test_the_register_is_not_spelled_out_for_candidates(spark):
    """A register read for candidates gives one row for each number, however many ways there are to mistype it."""
    found = dues.payment_candidates(spark.createDataFrame([(2002003005,)], "member_id bigint"), spark.range(10**9, 10**9 + 50).withColumnRenamed("id", "member_id"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and found.collect() == []


def test_suggested_owners_and_fitting_dues(spark, small):
    found = dues.suggest_payment_owners(spark, small).collect()
    members = {r.member_id for r in common.members(spark, small).collect()}
    owed = {(r.member_id, r.period, r.outstanding) for r in ledger.settle_member_dues(spark, small).where("outstanding > 0").collect()}
    payments = [r for r in ledger.bank_feed_ledger(spark, small).collect() if r.member_id is not None and r.member_id not in members]
    pairs = {(r.given_id, r.member_id) for r in found}
    assert all(one_error(*p) for p in pairs)
    assert len(found) == sum(g == r.member_id for r in payments for g, _ in pairs)
    assert all(r.fits_due == ((r.member_id, -1 if r.period is None else r.period, r.amount) in owed) for r in found)


def test_months_close_on_what_was_known_then(spark, feed):
    got = {(r.month, r.period): (r.new_amount, r.corrected_amount, r.income_total) for r in dues.close_months(spark.createDataFrame(feed, ledger.FEED)).collect()}
    months = sorted({r.sent_at.date().replace(day=1) for r in feed})
    want, before, seen = {}, defaultdict(Decimal), set()
    for month in months:
        after = (month + dt.timedelta(32)).replace(day=1)
        rows = [r for r in feed if r.sent_at.date() < after]
        total, new = defaultdict(Decimal), defaultdict(Decimal)
        for number, _, _, amount, period in expected_ledger(rows):
            total[period] += amount or 0
            new[period] += 0 if number in seen else amount or 0
        for p in total.keys() | before.keys():
            changed = total[p] - before[p] - new[p]
            if new[p] or changed:
                want[month, p] = (new[p], changed, total[p])
        before, seen = total, {r.transaction_id for r in rows}
    assert got == want and any(c for _, c, _ in want.values())


def test_subtotals_add_up(spark, small):
    rows = merging.membership_statistics(spark, small).collect()
    groups = {"age_group", "gender", "city"}
    assert len({(r.period, r.totalled, r.age_group, r.gender, r.city) for r in rows}) == len(rows)
    leaves = [r for r in rows if r.totalled == ""]
    for r in rows:
        kept = groups - set(r.totalled.split(","))
        parts = [x for x in leaves if x.period == r.period and all(x[c] == r[c] for c in kept)]
        assert (r.people, r.paid_total) == (sum(x.people for x in parts), sum(x.paid_total for x in parts))
    payers = defaultdict(Decimal)
    people = {n: r.member_id for r in merging.merge_duplicate_members(spark, small).collect() for n in [r.member_id, *r.merged_ids]}
    for r in ledger.bank_feed_ledger(spark, small).collect():
        payers[people.get(r.member_id), r.period] += r.amount or 0
    periods = {r.period for r in common.fees(spark, small).collect() if r.period is not None}
    want = {p: sum(paid > 0 for (who, q), paid in payers.items() if q == p and who is not None) for p in periods}
    assert {r.period: r.people for r in rows if r.totalled == "age_group,gender,city"} == {p: n for p, n in want.items() if n}


def test_a_ledger_stays_readable_after_other_runs(spark, small, tmp_path):
    rows = spark.read.schema(ledger.FEED).parquet(f"{small}/bank_feed.parquet")
    rows.where("transaction_id % 2 = 0").write.parquet(f"{tmp_path}/bank_feed.parquet")
    first = ledger.bank_feed_ledger(spark, str(tmp_path))
    count = first.count()
    rows.where("transaction_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/bank_feed.parquet")
    second = ledger.bank_feed_ledger(spark, str(tmp_path))
    assert first.count() == count < second.count()
    # Without new rows the merged state is taken as it is, and no batch is read again.
    third = ledger.bank_feed_ledger(spark, str(tmp_path))
    assert sorted(third.inputFiles()) == sorted(second.inputFiles()) and not any("/versions/" in f for f in third.inputFiles())


def dealt_by(found) -> list[str]:
    """The keys of every shuffle in the plan of ``found``, without Spark's column numbers."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))


@pytest.fixture
def no_small_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dues_are_not_repeated_for_each_deadline(spark, small, no_small_tables):
    """A member's row gives the state at every deadline, so nothing is shuffled by deadline."""
    versions = ledger.latest_versions(spark.read.schema(ledger.FEED).parquet(f"{small}/bank_feed.parquet").withColumn("known_by", dues.deadline_year("sent_at")), ["transaction_id", "known_by"])
    found = dealt_by(dues.reminders_at(versions, *dues.billed_members(spark, small), [2022, 2023]))
    assert found and not any("deadline" in keys for keys in found)


def test_members_meet_their_payments_before_they_are_given_their_dues(spark, small, no_small_tables):
    """One row for each payer is shuffled, not one for each due."""
    assert "member_id, period" not in dealt_by(dues.settle_oldest_dues(spark, small))


def test_all_dues_of_the_register_are_not_shuffled(spark, small, no_small_tables):
    """One row for each member is shuffled, not one for each due."""
    assert "member_id, period" not in dealt_by(ledger.settle_member_dues(spark, small))
