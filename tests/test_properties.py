"""Laws of the operators on generated small tables with nulls, repeats and bad values."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from duesrecon.operators import cleaning, keys
from duesrecon.plans.outcomes import label_payments
from duesrecon.plans.reconcile import reconcile
from duesrecon.schemas import FEES, MEMBERS, PAYMENTS

AS_OF = dt.date(2025, 6, 30)
ids = st.one_of(st.none(), st.integers(min_value=1, max_value=12))
dates = st.sampled_from(["1.2.1990", "29.02.2000", "31.04.1978", "01.01.2090", "1990-02-01", "5.3.2012 ", None, "12.12.1950", "30.6.2025"])
texts = st.sampled_from([" ola ", "OLA", "Mo i Rana", "Senior", " junior", "VETERAN", None, "", "Barn"])
members_st = st.lists(st.tuples(ids, texts, texts, dates, texts, texts, texts, st.one_of(st.none(), st.integers(0, 9999)), texts), max_size=25)
payments_st = st.lists(
    st.tuples(
        ids,
        st.one_of(st.none(), st.sampled_from([Decimal("400.00"), Decimal("950.00"), Decimal("-10.50")])),
        st.one_of(st.none(), st.integers(2022, 2025)),
        dates,
    ),
    max_size=30,
)
# Made-up fee schedule with an overlap (Student) and a reversed band.
FEE_ROWS = [
    ("Junior", 2024, Decimal(450), "10-17"),
    ("Senior", 2024, Decimal(950), "18-66"),
    ("Student", 2024, Decimal(600), "18 - 25"),
    ("Veteran", 2024, Decimal(800), "66+"),
    ("Barn", 2023, Decimal(300), "17-6"),
    ("Senior", 2023, Decimal(900), "18-60"),
]
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=members_st)
def test_repeat_split_partitions_the_input(spark, rows):
    df = spark.createDataFrame(rows, MEMBERS)
    kept, rejected = keys.split_by_key_count(df, "member_id")
    k, r = [tuple(x) for x in kept.collect()], [tuple(x) for x in rejected.collect()]
    assert Counter(k) + Counter(r) == Counter(tuple(x) for x in rows)
    counts = Counter(x[0] for x in rows)
    assert all(counts[x[0]] == 1 for x in k) and all(counts[x[0]] > 1 for x in r)


@SETTINGS
@given(rows=payments_st)
def test_date_split_partitions_the_input(spark, rows):
    df = spark.createDataFrame(rows, PAYMENTS)
    valid, invalid = cleaning.split_by_date(df, "paid_date", AS_OF)
    assert valid.count() + invalid.count() == len(rows)


@SETTINGS
@given(rows=members_st)
def test_text_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, MEMBERS)
    once = cleaning.normalize_text(df)
    twice = cleaning.normalize_text(once)
    assert Counter(tuple(x) for x in once.collect()) == Counter(tuple(x) for x in twice.collect())


@SETTINGS
@given(members=members_st, payments=payments_st)
def test_every_payment_has_one_label_and_reconciled_ones_make_the_result(spark, members, payments):
    m = spark.createDataFrame(members, MEMBERS)
    f = spark.createDataFrame(FEE_ROWS, FEES)
    p = spark.createDataFrame(payments, PAYMENTS)
    labelled = label_payments(m, f, p, AS_OF).collect()
    assert len(labelled) == len(payments)
    reconciled = Counter(-1 if r.member_id is None else r.member_id for r in labelled if r.outcome == "reconciled")
    result_ids = {r.member_id for r in reconcile(m, f, p, AS_OF).result.select("member_id").collect()}
    assert set(reconciled) == result_ids
    assert all(n == 1 for n in reconciled.values())
