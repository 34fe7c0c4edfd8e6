"""Every quarantine as written, row by row, against a plain computation over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duesrecon.functions.dates import EARLIEST_DATE
from duesrecon.plans import common, delivery, matching, quarantine

AS_OF = dt.date(2024, 6, 1)


def birth_date(text: str | None) -> dt.date | None:
    if text is None or not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", text):
        return None
    day, month, year = map(int, text.split("."))
    try:
        found = dt.date(year, month, day)
    except ValueError:
        return None
    return found if found >= EARLIEST_DATE else None


def counted(rows) -> Counter:
    return Counter(repr(tuple(r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    """``(folder, expected rows of each quarantine)``."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    members, payments = common.members(spark, folder).collect(), common.payments(spark, folder).collect()
    times = Counter(m.member_id for m in members)
    dated = [m.asDict() | {"birth_date": birth_date(m.birth_date)} for m in members if times[m.member_id] == 1]
    return folder, {
        "duplicate_members": counted(m for m in members if times[m.member_id] > 1),
        "duplicate_payments": counted(p for p in payments if times[p.member_id] > 1),
        "invalid_birth_dates": counted(m.values() for m in dated if m["birth_date"] is None or m["birth_date"] > AS_OF),
    }


@pytest.mark.parametrize(
    "job,as_of,datasets",
    [
        (quarantine.quarantine_duplicates, None, ["duplicate_payments"]),
        (quarantine.quarantine_bad_dates, AS_OF, ["invalid_birth_dates"]),
        (delivery.quarantine_sink, AS_OF, ["duplicate_members", "duplicate_payments", "invalid_birth_dates"]),
        (matching.reconcile_payments, AS_OF, ["duplicate_members", "duplicate_payments", "invalid_birth_dates"]),
    ],
)
def test_written_quarantines_hold_every_rejected_row(spark, case, job, as_of, datasets):
    folder, expected = case
    if job is matching.reconcile_payments and common.fees(spark, folder).where(F.col("age_band").isNull()).count():
        pytest.skip("a fee schedule without a band label stops the reconciliation")
    job(spark, folder, **({"as_of": as_of} if as_of else {}))
    for name in datasets:
        path = f"{common.job_output(spark, job.__name__, folder, as_of)}/{name}"
        assert counted(spark.read.parquet(path).collect()) == expected[name], name
