"""The bank feed ledger and the runs of paid years, against plain computations over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from duesrecon.plans import matching
from duesrecon.streaming import ledger
from tests.conftest import data_root


def expected_ledger(rows):
    latest = {}
    for r in rows:
        sent, versions = latest.get(r.transaction_id, (None, set()))
        if sent is None or r.sent_at > sent:
            sent, versions = r.sent_at, set()
        if r.sent_at == sent:
            versions.add((r.member_id, r.amount, r.period))
        latest[r.transaction_id] = sent, versions
    return sorted(((t, sent, *next(iter(v))) for t, (sent, v) in latest.items() if len(v) == 1), key=lambda r: r[0])


def expected_runs(rows, periods):
    paid = defaultdict(int)
    for _, _, member, amount, period in rows:
        if member is not None and period in periods:
            paid[member, period] += amount or 0
    out = []
    for member in {m for m, _ in paid}:
        run = []
        for period in [*periods, None]:
            if paid.get((member, period), 0) > 0:
                run.append(period)
            elif run:
                out.append((member, run[0], run[-1], len(run), sum(paid[member, p] for p in run), run[-1] < periods[-1]))
                run = []
    return sorted(out)


def test_ledger_and_runs_in_any_order_of_arrival(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.01")
    feed = spark.read.schema(ledger.FEED).parquet(f"{source}/bank_feed.parquet")
    fees = spark.read.parquet(f"{source}/fees.parquet")
    feed.unionByName(feed.limit(500)).repartition(3, F.rand(5)).write.parquet(f"{tmp_path}/bank_feed.parquet")
    want = expected_ledger(feed.collect())
    found = ledger.bank_feed_ledger(spark, str(tmp_path), files_per_batch=1)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == want
    assert len(want) < feed.select("transaction_id").distinct().count()
    periods = sorted({r.period for r in fees.collect() if r.period is not None})
    assert sorted(tuple(r) for r in ledger.paid_runs(found, fees).collect()) == expected_runs(want, periods)
    # A second run finds nothing new and changes nothing.
    assert ledger.bank_feed_ledger(spark, str(tmp_path)).count() == len(want)


def test_dues_carry_every_payment_of_the_member_and_period(spark):
    source = os.path.join(data_root(), "sf0.001")
    paid = defaultdict(list)
    for r in ledger.bank_feed_ledger(spark, source).collect():
        paid[-1 if r.member_id is None else r.member_id, -1 if r.period is None else r.period].append(r.amount or 0)
    want = Counter()
    for r in matching.expected_fees(spark, source).collect():
        amounts, fee = paid[r.member_id, r.period], None if r.fee == -1 else r.fee
        want[r.member_id, r.period, r.age, r.expected_type, fee, len(amounts), sum(amounts), None if fee is None else fee - sum(amounts)] += 1
    assert Counter(tuple(r) for r in ledger.settle_member_dues(spark, source).collect()) == want
    assert any(row[5] > 1 for row in want) and any(row[5] == 0 for row in want)


def test_the_first_batch_is_written_once(spark, tmp_path):
    feed = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 5, Decimal(10), 2024), (1, dt.datetime(2024, 1, 1), 6, Decimal(10), 2024), (2, dt.datetime(2024, 1, 2), None, None, None)], ledger.FEED)
    feed.write.parquet(f"{tmp_path}/bank_feed.parquet")
    found = ledger.bank_feed_ledger(spark, str(tmp_path))
    assert [r.transaction_id for r in found.collect()] == [2]
    assert all("/versions/" in f for f in found.inputFiles())
