"""What jobs write, and rules at the edges: hot keys, band labels and replayed batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from duesrecon.functions.bands import band_bounds, band_label_is_valid
from duesrecon.operators import keys
from duesrecon.operators.audit import fee_schedule_audit
from duesrecon.plans import common, matching, quarantine
from duesrecon.sources.sinks import write_dataset
from duesrecon.streaming import payments as streams


@pytest.mark.parametrize("threshold", [10, 100, 10**9])
def test_many_nulls_do_not_drag_a_real_sentinel_along(spark, threshold):
    rows = spark.range(200).select(F.lit(None).cast("bigint").alias("k"), "id").union(spark.createDataFrame([(-1, 900), (5, 901)], "k bigint, id bigint"))
    kept, rejected = keys.split_by_key_count(rows, "k", hot_key_rows=threshold)
    assert sorted(r.id for r in kept.collect()) == [900, 901]
    assert rejected.count() == 200


def test_band_labels_are_read_strictly(spark):
    labels = spark.createDataFrame([("10-17\n",), ("10-17",), ("10-99999999999",)], "l string")
    assert [r[0] for r in labels.select(band_label_is_valid("l")).collect()] == [False, True, True]
    with pytest.raises(Exception, match="invalid age band label"):
        labels.where("l like '%999'").select(band_bounds("l")).collect()


def test_fee_audit_reports_unreadable_labels(spark):
    fees = spark.createDataFrame([("A", 2020, "1-9"), ("B", 2020, None), ("C", 2020, "Over"), ("D", 2020, "5+"), ("a", None, "1-9")], "member_type string, period int, age_band string")
    found = {r.member_type: (r.min_age, r.max_age, r.reversed, r.overlaps, r.same_tier) for r in fee_schedule_audit(fees).collect()}
    assert found == {"A": (1, 9, False, 1, 0), "B": (None, None, False, 0, 0), "C": (None, None, False, 0, 0), "D": (6, None, False, 1, 0), "a": (1, 9, False, 0, 0)}


def test_overwriting_replaces_partitions_that_are_gone(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_dataset(spark.createDataFrame([(1, 2020), (2, 2021)], "v int, period int"), f"{tmp_path}/out", ["period"])
        write_dataset(spark.createDataFrame([(3, 2021)], "v int, period int"), f"{tmp_path}/out", ["period"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.v for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [3]


def test_outputs_of_two_data_folders_stay_apart(spark):
    folders = [os.path.join(os.environ["TEST_DATA_DIR"], scale) for scale in ("sf0.001", "sf0.01")]
    first = quarantine.duplicate_member_quarantine(spark, folders[0])
    before = first.count()
    quarantine.duplicate_member_quarantine(spark, folders[1])
    assert first.count() == before
    assert common.job_output(spark, "x", folders[0]) != common.job_output(spark, "x", folders[0], "2024-01-01")


def test_enriching_payments_reads_no_fees(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert matching.enrich_payments(spark, folder).count() == quarantine.quarantine_duplicates(spark, folder).count()


def test_a_replayed_snapshot_batch_changes_nothing(spark, tmp_path):
    folder = str(tmp_path)
    streams.prepare_outputs(spark, folder)
    rows = spark.createDataFrame([(1, 1, "reconciled"), (2, 2, "repeated_payer")], streams.KEYS)
    streams._write_batch(rows, f"{folder}/keys", 1)
    # A stop in the middle of a snapshot leaves one part of it, with wrong rows here, and no mark.
    rows.limit(1).write.parquet(f"{folder}/keys_snapshot/upto=1")
    expected = sorted(tuple(r) for r in rows.collect())
    for _ in range(2):
        assert sorted(tuple(r) for r in streams.latest_keys(spark, folder).collect()) == expected
        streams.write_snapshots(spark, folder, 1)
    assert sorted(tuple(r) for r in streams.latest_keys(spark, folder).collect()) == expected
