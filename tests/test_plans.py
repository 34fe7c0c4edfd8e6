"""Properties of the physical plans and of results under repartitioning."""

from __future__ import annotations

import os

from duesrecon.plans import common, reports
from duesrecon.plans.reconcile import reconcile
from duesrecon.settings import resolve_as_of
from duesrecon.streaming.payments import rows_of_changed
from tests.conftest import data_root
from tests.helpers import as_multiset, spark_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    sf = os.path.join(data_root(), "sf0.01")
    df = reports.approx_distinct_payers(spark, sf)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<member_id:bigint,period:int>" in text or "struct<member_id:bigint,period:int>" in text


def test_repartitioning_the_input_changes_nothing(spark):
    sf = os.path.join(data_root(), "sf0.01")
    as_of = resolve_as_of(spark, None)
    members, fees, payments = common.members(spark, sf), common.fees(spark, sf), common.payments(spark, sf)
    base = as_multiset(spark_rows(reconcile(members, fees, payments, as_of).result))
    shuffled = reconcile(members.repartition(13), fees.repartition(3), payments.repartition(17, "period"), as_of).result
    assert as_multiset(spark_rows(shuffled)) == base


def test_a_micro_batch_does_not_shuffle_the_register(spark):
    register = spark.range(1000).withColumnRenamed("id", "member_id").persist()
    changed = spark.createDataFrame([(5,), (None,)], "member_id bigint")
    found = rows_of_changed(register, changed)
    assert [r.member_id for r in found.collect()] == [5]
    assert "Exchange hashpartitioning" not in plan_text(found)
    register.unpersist()
