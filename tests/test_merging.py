"""Merging people registered more than once, against plain loops over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict

from duesrecon.plans import audits, merging, standardize
from duesrecon.streaming import ledger
from tests.conftest import data_root


def test_details_come_from_the_smallest_number_that_has_them(spark):
    columns = "member_id bigint, first_name string, postcode int, city string"
    members = spark.createDataFrame([(3, None, -1, None), (5, "", 10, None), (4, "Ann", -1, None), (9, None, -1, "Oslo")], columns)
    clusters = spark.createDataFrame([(3, 3, 3), (4, 3, 3), (5, 3, 3)], "member_id bigint, cluster_id bigint, cluster_size bigint")
    found = sorted(tuple(r) for r in merging.merge_members(members, clusters).collect())
    assert found == [(3, "Ann", 10, None, [4, 5]), (9, None, -1, "Oslo", [])]


def test_merged_members_carry_the_payments_of_all_their_numbers(spark):
    source = os.path.join(data_root(), "sf0.01")
    members = {r.member_id: r for r in standardize.clean_members(spark, source).collect() if r.member_id != -1}
    kept = {r.member_id: r.cluster_id for r in audits.member_identity_clusters(spark, source).collect()}
    groups, paid = defaultdict(list), defaultdict(list)
    for i in sorted(members):
        groups[kept.get(i, i)].append(i)
    for r in ledger.bank_feed_ledger(spark, source).collect():
        paid[kept.get(r.member_id, r.member_id)].append(r.amount or 0)
    found = {r.member_id: r for r in merging.merge_duplicate_members(spark, source).collect()}
    assert found.keys() == groups.keys() and any(r.merged_ids for r in found.values())
    for i, numbers in groups.items():
        r = found[i]
        assert (r.merged_ids, r.payments, r.amount_total) == (numbers[1:], len(paid[i]), sum(paid[i]))
        for name in ("first_name", "last_name", "birth_date", "gender", "member_type", "street", "postcode", "city"):
            values = [members[n][name] for n in numbers]
            assert r[name] == next((v for v in values if v is not None and (name, v) != ("postcode", -1)), values[0])


def test_members_registered_once_are_not_aggregated(spark):
    members = spark.createDataFrame([(i, "Ann", 10, None) for i in range(50)], "member_id bigint, first_name string, postcode int, city string")
    clusters = spark.createDataFrame([(3, 3, 2), (4, 3, 2)], "member_id bigint, cluster_id bigint, cluster_size bigint")
    merged = merging.merge_members(members, clusters)
    assert merged.count() == 49
    assert "LeftAnti" in merged._jdf.queryExecution().optimizedPlan().toString()
