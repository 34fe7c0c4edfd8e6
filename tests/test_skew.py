"""A key holding a third of all rows, with adaptive skew splitting forced on."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from duesrecon.operators import keys


@pytest.fixture
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)


def test_hot_key_rows_are_all_rejected_and_the_rest_exact(spark, skew_settings):
    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7))  # a group account holding a third of the rows
        .when(F.col("id") % 97 == 1, F.lit(None))
        .when(F.col("id") % 11 == 2, F.col("id") - 1)  # pairs with the previous row's key
        .otherwise(F.col("id"))
        .cast("bigint")
        .alias("k"),
        F.col("id").alias("v"),
    )
    local = [(r.k, r.v) for r in rows.collect()]
    count = Counter(k for k, _ in local)
    kept, rejected = keys.split_by_key_count(rows, "k")
    got_kept = sorted(r.v for r in kept.collect())
    got_rejected = sorted(r.v for r in rejected.collect())
    assert got_kept == sorted(v for k, v in local if count[k] == 1)
    assert got_rejected == sorted(v for k, v in local if count[k] > 1)
    assert len(got_kept) + len(got_rejected) == n


def test_hot_keys_bypass_the_shuffle_with_the_same_result(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id")).cast("bigint").alias("k"),
        F.col("id").alias("v"),
    )
    normal = keys.split_by_key_count(rows, "k")
    counted = keys.count_keys(rows, "k", hot_key_rows=100)
    assert counted.hot is not None
    hot = keys.split_by_key_count(rows, "k", counted=counted)
    for a, b in zip(normal, hot):
        assert sorted(r.v for r in a.collect()) == sorted(r.v for r in b.collect())
    # The hot rows are annotated where they are read: no shuffle on their way.
    hot_plan = counted.hot._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in hot_plan


def test_reconciliation_and_labels_do_not_depend_on_the_hot_key_threshold(spark):
    import os

    from duesrecon.plans import common
    from duesrecon.plans.outcomes import label_payments
    from duesrecon.plans.reconcile import reconcile
    from duesrecon.settings import DEFAULT_AS_OF
    from tests.conftest import data_root
    from tests.helpers import as_multiset, spark_rows

    sf = os.path.join(data_root(), "sf0.01")
    m, f, p = common.members(spark, sf), common.fees(spark, sf), common.payments(spark, sf)
    for build in (
        lambda h: reconcile(m, f, p, DEFAULT_AS_OF, hot_key_rows=h).result,
        lambda h: reconcile(m, f, p, DEFAULT_AS_OF, hot_key_rows=h).duplicate_members,
        lambda h: label_payments(m, f, p, DEFAULT_AS_OF, hot_key_rows=h),
    ):
        assert as_multiset(spark_rows(build(50))) == as_multiset(spark_rows(build(10**9)))


def test_semi_and_anti_joins_split_a_hot_key(spark, skew_settings):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).cast("bigint").alias("k"), F.col("id").alias("v")
    )
    wanted = spark.range(0, 30_000, 7).select(F.col("id").cast("bigint").alias("k"))
    semi = keys.rows_for_keys(rows, wanted, "k")
    anti = keys.rows_without_keys(rows, wanted, "k")
    assert semi.count() + anti.count() == 30_000
    for df in (semi, anti):
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_star_links_do_not_depend_on_the_hot_group_threshold(spark):
    from duesrecon.operators.identity import star_links

    nodes = spark.range(5_000).select(
        F.col("id").alias("member_id"),
        F.when(F.col("id") % 3 == 0, F.lit("Ola")).otherwise(F.concat(F.lit("n"), (F.col("id") % 700).cast("string"))).alias("name"),
    )
    a = sorted(tuple(r) for r in star_links(nodes, ["name"], hot_group_rows=10).collect())
    b = sorted(tuple(r) for r in star_links(nodes, ["name"]).collect())
    assert a == b and len(a) > 1600


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_keys_are_counted_with_one_shuffle_over_as_many_tasks_as_rows_ask_for(spark, skew_settings):
    rows = spark.range(1_000).select(F.when(F.col("id") % 5 > 0, F.col("id") % 600 - 1).alias("k"), F.col("id").alias("v"))
    count = Counter(r.k for r in rows.collect())
    counted = keys.count_keys(rows, "k", rows_per_task=50).cold
    assert exchanges(counted) == 1 and counted.rdd.getNumPartitions() == 20
    assert all(r["__held"] == count[r.k] for r in counted.collect())


def test_payments_held_once_need_one_shuffle_and_no_join(spark, skew_settings):
    from duesrecon.plans.reconcile import fill_payment_rows

    columns = "member_id bigint, amount decimal(12,2), period int, paid_date string"
    rows = spark.createDataFrame([(1, None, 2024, None), (1, None, 2025, "x"), (None, None, 2024, "a"), (-1, None, 2024, None), (2, None, None, "b"), (2, None, None, "b")], columns)
    once = fill_payment_rows(rows, ("member_id", "period"))
    assert exchanges(once) == 1 and "Join" not in once._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.member_id, r.period, r.paid_date or "") for r in once.collect()) == [(-1, 2024, ""), (-1, 2024, "a"), (1, 2024, ""), (1, 2025, "x")]


def test_rows_of_few_keys_are_found_without_sorting_the_rows(spark, skew_settings, monkeypatch):
    rows = spark.range(1_000).select((F.col("id") % 100).alias("k"))
    for limit, join in ((10, "BroadcastHashJoin"), (1, "ShuffledHashJoin")):
        monkeypatch.setattr(keys, "HOT_KEYS_BROADCAST_LIMIT", limit)
        found = keys.rows_for_keys(rows, keys.few_keys(spark.createDataFrame([(3,), (7,)], "k bigint")), "k")
        assert join in found._jdf.queryExecution().executedPlan().toString() and found.count() == 20


def test_groups_are_linked_with_one_shuffle_of_their_nodes(spark, skew_settings):
    from duesrecon.operators.identity import star_links

    nodes = spark.createDataFrame([(3, "Ola"), (1, "Ola"), (2, "Ada"), (4, None), (5, None)], "member_id bigint, name string")
    links = star_links(nodes, ["name"])
    assert exchanges(links) == 1 and [tuple(r) for r in links.collect()] == [(3, 1)]
