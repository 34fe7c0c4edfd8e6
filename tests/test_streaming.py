"""The streaming jobs, fed in several batches and restarted, against the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from duesrecon.plans import matching, reports
from duesrecon.streaming import jobs
from tests.conftest import data_root
from tests.helpers import as_multiset, spark_rows


@pytest.fixture(scope="module")
def split_data(spark):
    """A data folder whose payments are shuffled into several files, plus a second folder
    that at first holds only some of those files."""
    src = os.path.join(data_root(), "sf0.01")
    full = tempfile.mkdtemp(prefix="duesrecon-stream-full-")
    part = tempfile.mkdtemp(prefix="duesrecon-stream-part-")
    for name in ("members", "fees"):
        for target in (full, part):
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    from pyspark.sql import functions as F

    spark.read.parquet(f"{src}/payments.parquet").orderBy(F.rand(7)).repartition(6).write.parquet(f"{full}/payments.parquet")
    files = sorted(f for f in os.listdir(f"{full}/payments.parquet") if f.endswith(".parquet"))
    os.makedirs(f"{part}/payments.parquet")
    for f in files[:3]:
        shutil.copy(f"{full}/payments.parquet/{f}", f"{part}/payments.parquet/{f}")
    return full, part, files


def test_result_equals_batch_after_all_batches(spark, split_data):
    full, _, _ = split_data
    # Snapshots every two batches, so the readers fold a snapshot and the batches after it.
    got = as_multiset(spark_rows(jobs.reconcile_payment_stream(spark, full, files_per_batch=1, snapshot_every=2)))
    want = as_multiset(spark_rows(matching.reconcile_payments(spark, full)))
    assert got == want


def test_outcomes_equal_batch_after_all_batches(spark, split_data):
    full, _, _ = split_data
    got = as_multiset(spark_rows(jobs.payment_outcomes_stream(spark, full, files_per_batch=2)))
    want = as_multiset(spark_rows(reports.payment_outcomes(spark, full)))
    assert got == want


def test_restart_picks_up_only_new_files(spark, split_data):
    full, part, files = split_data
    first = dict(spark_rows(jobs.outcome_counts_stream(spark, part, files_per_batch=1, snapshot_every=2)))
    for f in files[3:]:
        shutil.copy(f"{full}/payments.parquet/{f}", f"{part}/payments.parquet/{f}")
    # Running again resumes from the checkpoint: nothing is lost or counted twice.
    second = dict(spark_rows(jobs.outcome_counts_stream(spark, part, files_per_batch=1, snapshot_every=2)))
    want = dict(spark_rows(reports.outcome_counts(spark, full)))
    assert second == want
    assert sum(first.values()) < sum(second.values())
    assert len(second) == 7


def test_continuous_streams_can_be_read_while_running(spark, split_data):
    from duesrecon.streaming import payments as ps

    full, _, _ = split_data
    folder, queries = jobs.start_payment_streams(spark, full, trigger={"processingTime": "1 second"}, files_per_batch=3, job="continuous_test")
    try:
        for q in queries:
            q.processAllAvailable()
        counts = dict(spark_rows(ps.current_outcome_counts(spark, folder)))
    finally:
        for q in queries:
            q.stop()
    assert counts == dict(spark_rows(reports.outcome_counts(spark, full)))


def test_payments_without_a_number_leave_a_member_numbered_minus_one_alone(spark, tmp_path):
    rows = spark.sql("select * from values (-1L, 10.00, 2024, '1.2.2024'), (null, 5.00, 2024, '1.2.2024'), (null, 6.00, 2024, '2.2.2024') t(member_id, amount, period, paid_date)")
    member = "-1L member_id, 'Ola' first_name, 'Nes' last_name, '1.1.1990' birth_date, 'M' gender, 'Senior' member_type, 'Vei 1' street, 1 postcode, 'Oslo' city"
    rows.write.parquet(f"{tmp_path}/payments.parquet")
    spark.sql(f"select {member}").write.parquet(f"{tmp_path}/members.parquet")
    spark.sql("select 'Senior' member_type, 2024 period, 10.00 fee, '20+' age_band").write.parquet(f"{tmp_path}/fees.parquet")
    want = as_multiset(spark_rows(matching.reconcile_payments(spark, str(tmp_path))))
    assert as_multiset(spark_rows(jobs.reconcile_payment_stream(spark, str(tmp_path)))) == want and sum(want.values()) == 1


def test_what_a_single_batch_wrote_is_read_as_it_is(spark):
    source = os.path.join(data_root(), "sf0.001")
    result = jobs.reconcile_payment_stream(spark, source)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert as_multiset(spark_rows(result)) == as_multiset(spark_rows(matching.report_projection(spark, source)))
