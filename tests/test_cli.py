"""The command-line runner writes what a job returns."""

from __future__ import annotations

import os

from duesrecon.__main__ import available_jobs, main
from duesrecon.schemas import PAYMENTS
from duesrecon.sources.sinks import read_dataset
from tests.conftest import data_root


def test_every_registered_job_is_available():
    jobs = available_jobs()
    assert {"reconcile_payments", "outcome_counts", "reconcile_payment_stream", "workbook_export"} <= set(jobs)
    assert "club_tables" not in jobs


def test_runner_writes_the_returned_rows(spark, tmp_path):
    out = str(tmp_path / "unknown")
    data = os.path.join(data_root(), "sf0.001")
    main(["unknown_member_payments", "--data", data, "--output", out, "--as-of", "2025-06-30"])
    written = read_dataset(spark, out, PAYMENTS).count()
    from duesrecon.plans.quarantine import unknown_member_payments

    assert written == unknown_member_payments(spark, data).count()
