"""Hand-made edge cases of the reconciliation rules (small invented rows; as_of 2024-06-30)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duesrecon.functions import band_bounds, band_label_is_valid, clean_text, parse_day_month_year
from duesrecon.functions.ages import age_in_365_day_years
from duesrecon.operators import keys
from duesrecon.operators.matching import check_fee_schedule
from duesrecon.plans.outcomes import label_payments, outcome_counts_of
from duesrecon.plans.reconcile import reconcile
from duesrecon.schemas import FEES, MEMBERS, PAYMENTS

AS_OF = dt.date(2024, 6, 30)

MEMBER_ROWS = [
    (1, " ola ", "NORD", "15.03.1990", "m", "senior", "Store Gate 1B", 1400, "ski"),
    (2, "anne-lise MARIE", "ødegård", "1.2.2010", "K", "Senior", "Vei 2", 8610, "Mo i Rana"),
    (3, "Per", "Berg", "01.01.1950", "M", "Veteran", "Vei 3", 1400, "Ski"),
    (4, "Kari", "Dahl", "01.01.1980", "K", "Senior", "Vei 4", 1400, "Ski"),
    (4, "Knut", "Dahl", "unknown", "M", "Senior", "Vei 4", 1400, "Ski"),
    (5, "Liv", "Eng", "31.02.1990", "K", "Senior", "Vei 5", 1400, "Ski"),
    (6, "Tor", "Foss", "01.01.2090", "M", "Junior", "Vei 6", 1400, "Ski"),
    (7, "Siv", "Gran", None, "K", "Senior", "Vei 7", 1400, "Ski"),
    (8, "Jon", "Holm", "01.01.1985", "M", "Senior", "Vei 8", 1400, "Ski"),
    (9, "Ida", "Lie", "03.07.2006", "K", "Junior", "Vei 9", 1400, "Ski"),
    (10, None, "Moe", "01.01.1964", "M", None, "Vei 10", None, "Ski"),
    (11, "Eva", "Nes", "01.01.1963", "K", "Veteran", "Vei 11", 1400, "Ski"),
    (12, "Kim", "Os", "01.01.2019", "K", "Junior", "Vei 12", 1400, "Ski"),
    (13, "Geir", "Rud", "01.01.1975", "M", "Senior", "Vei 13", 1400, "Ski"),
    (None, "Unn", "Sand", "01.01.2000", "K", "Senior", "Vei 14", 1400, "Ski"),
]
FEE_ROWS = [
    ("Junior", 2023, Decimal(400), "10 - 17"),
    ("Senior", 2023, Decimal(900), "18-60"),
    ("Veteran", 2023, Decimal(750), "60+"),
    ("Junior", 2024, Decimal(450), "10-17"),
    ("Senior", 2024, Decimal(950), "18-60"),
    ("Veteran", 2024, Decimal(800), "60 +"),
]
PAYMENT_ROWS = [
    (1, Decimal(950), 2024, "01.02.2024", "reconciled"),
    (2, Decimal(950), 2024, "02.02.2024", "reconciled"),
    (3, Decimal(700), 2023, "03.02.2023", "reconciled"),
    (4, Decimal(950), 2024, "04.02.2024", "duplicate_member"),
    (5, Decimal(950), 2024, "05.02.2024", "invalid_birth_date"),
    (8, Decimal(900), 2023, "06.02.2023", "repeated_payer"),
    (8, Decimal(950), 2024, "06.02.2024", "repeated_payer"),
    (9, Decimal(450), 2024, "07.02.2024", "reconciled"),
    (10, None, 2024, "08.02.2024", "reconciled"),
    (11, Decimal(800), 2024, "09.02.2024", "reconciled"),
    (12, Decimal(450), 2024, "10.02.2024", "no_age_band"),
    (13, Decimal(900), 2022, "11.02.2022", "no_tariff"),
    (99, Decimal(950), 2024, "12.02.2024", "unknown_member"),
    (None, Decimal(950), 2024, "13.02.2024", "reconciled"),
]
# member_id, first_name, street, postcode, age, age_band, recorded, expected, wrong_type, fee, amount, wrong_amount, diff
EXPECTED = [
    (-1, "Unn", "Vei14", 1400, 24, "18-60", "Senior", "Senior", False, 950, 950, False, 0),
    (1, "Ola", "Storegate1b", 1400, 34, "18-60", "Senior", "Senior", False, 950, 950, False, 0),
    (2, "Anne-lisemarie", "Vei2", 8610, 14, "10-17", "Senior", "Junior", True, 450, 950, True, -500),
    (3, "Per", "Vei3", 1400, 74, "60+", "Veteran", "Veteran", False, 750, 700, True, 50),
    (9, "Ida", "Vei9", 1400, 18, "18-60", "Junior", "Senior", True, 950, 450, True, 500),
    (10, None, "Vei10", -1, 60, "18-60", None, "Senior", True, 950, -1, True, 951),
    (11, "Eva", "Vei11", 1400, 61, "60+", "Veteran", "Veteran", False, 800, 800, False, 0),
]


@pytest.fixture(scope="module")
def tables(spark):
    members = spark.createDataFrame(MEMBER_ROWS, MEMBERS)
    fees = spark.createDataFrame(FEE_ROWS, FEES)
    payments = spark.createDataFrame([r[:4] for r in PAYMENT_ROWS], PAYMENTS)
    return members, fees, payments


def test_reconciliation_rows(tables):
    rec = reconcile(*tables, AS_OF)
    got = sorted(
        tuple(r)
        for r in rec.result.select(
            "member_id", "first_name", "street", "postcode", "age", "age_band", "recorded_type",
            "expected_type", "wrong_type", "fee", "amount", "wrong_amount", "fee_minus_paid",
        ).collect()
    )
    want = sorted(tuple(Decimal(v).quantize(Decimal("0.01")) if i >= 9 and i != 11 else v for i, v in enumerate(r)) for r in EXPECTED)
    assert got == want


def test_quarantines(tables):
    rec = reconcile(*tables, AS_OF)
    assert sorted(r.member_id for r in rec.duplicate_members.collect()) == [4, 4]
    assert [r.member_id for r in rec.duplicate_payments.collect()] == [4]
    assert sorted(r.member_id for r in rec.invalid_birth_dates.collect()) == [5, 6, 7]
    # The quarantines keep the text as received.
    assert rec.duplicate_members.where("first_name = 'Knut'").first().birth_date == "unknown"


def test_outcomes_label_every_payment(tables):
    members, fees, payments = tables
    labelled = label_payments(members, fees, payments, AS_OF)
    got = sorted((r.member_id or 0, r.period, r.outcome) for r in labelled.collect())
    want = sorted((r[0] or 0, r[2], r[4]) for r in PAYMENT_ROWS)
    assert got == want
    counts = dict((r.outcome, r.payments) for r in outcome_counts_of(labelled).collect())
    assert counts["reconciled"] == 7 and sum(counts.values()) == len(PAYMENT_ROWS)


def test_payments_without_a_number_meet_a_member_numbered_minus_one(spark):
    person = ("A", "B", "01.06.2005", "K", "Junior", "S", 1, "C")
    fees = spark.createDataFrame([("Junior", 2024, Decimal(1), "10-20")], FEES)
    payments = spark.createDataFrame([(None, Decimal(1), 2024, None), (-1, Decimal(2), 2024, None)], PAYMENTS)
    for numbers, outcomes in (([-1], {"reconciled"}), ([None, None, -1], {"reconciled"}), ([None, None], {"duplicate_member", "unknown_member"})):
        members = spark.createDataFrame([(n, *person) for n in numbers], MEMBERS)
        assert {r.outcome for r in label_payments(members, fees, payments, AS_OF).collect()} == outcomes
        assert reconcile(members, fees, payments, AS_OF).result.count() == (2 if outcomes == {"reconciled"} else 0)


def test_overlapping_bands_multiply_rows(spark):
    members = spark.createDataFrame([(1, "A", "B", "01.06.2005", "K", "Junior", "S", 1, "C")], MEMBERS)
    fees = spark.createDataFrame([("Junior", 2024, Decimal(1), "10-20"), ("Senior", 2024, Decimal(2), "18-60")], FEES)
    payments = spark.createDataFrame([(1, Decimal(1), 2024, "1.1.2024")], PAYMENTS)
    assert reconcile(members, fees, payments, AS_OF).result.count() == 2


def test_bad_band_label_stops_before_any_output(spark):
    fees = spark.createDataFrame([("Junior", 2030, Decimal(1), "18–60")], FEES)
    with pytest.raises(ValueError):
        check_fee_schedule(fees)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01.02.1990", dt.date(1990, 2, 1)),
        ("1.2.1990", dt.date(1990, 2, 1)),
        ("31.02.1990", None),
        ("29.02.1900", None),
        ("1990-02-01", None),
        ("01.02.90", None),
        ("001.2.1990", None),
        ("01.01.1600", None),
        ("01.02.1990 ", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_day_month_year(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("ØSTRE  gate 1B", "Østregate1b"), ("o'BRIEN", "O'brien"), ("a\tB", "A\tb"), (" ola ", "Ola"), ("   ", ""), (None, None)],
)
def test_clean_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(clean_text(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize(
    "label,bounds",
    [("10-17", (10, 17)), ("60+", (61, None)), ("Over60+", (61, None)), ("60-18", (60, 18)), ("10 - 17", (10, 17))],
)
def test_band_bounds(spark, label, bounds):
    df = spark.createDataFrame([(label,)], "s string")
    b = df.select(band_bounds(F.col("s")).alias("b")).first().b
    assert (b.min_age, b.max_age) == bounds


@pytest.mark.parametrize("label", ["60", "18-60år", "-5-10", "1-2-3", "+", "18–60", None])
def test_band_rejects(spark, label):
    df = spark.createDataFrame([(label,)], "s string")
    assert df.select(band_label_is_valid(F.col("s"))).first()[0] is False
    with pytest.raises(PySparkException):
        df.select(band_bounds(F.col("s"))).collect()


def test_age_is_365_day_years(spark):
    df = spark.createDataFrame([(dt.date(2006, 7, 3),), (None,), (dt.date(2030, 1, 1),)], "d date")
    ages = [r[0] for r in df.select(age_in_365_day_years(F.col("d"), dt.date(2025, 6, 30))).collect()]
    assert ages == [19, -1, -5]


def test_null_keys_repeat_each_other(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (5, 3), (6, 4), (6, 5)], "k bigint, v int")
    kept, rejected = keys.split_by_key_count(df, "k")
    assert sorted(r.v for r in kept.collect()) == [3]
    assert sorted(r.v for r in rejected.collect()) == [1, 2, 4, 5]
