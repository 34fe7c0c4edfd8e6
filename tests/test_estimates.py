"""Approximate reports against exact answers, and the identity clusters against a
brute-force union-find over the same links."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from duesrecon.plans import audits, matching, reports, standardize
from tests.conftest import data_root


def test_distinct_payers_within_five_percent(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    est = {r.period: (r.payments, r.payers) for r in reports.approx_distinct_payers(spark, data_dir).collect()}
    pay = spark.read.parquet(f"{data_dir}/payments.parquet")
    exact = {r.period: (r.n, r.d) for r in pay.groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("member_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for period, (n, d) in exact.items():
        assert est[period][0] == n
        assert abs(est[period][1] - d) <= 0.05 * d, period


def test_fee_gap_quantiles_within_rank_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    result = matching.reconcile_member_periods(spark, data_dir)
    values = defaultdict(list)
    for r in result.select("period", "fee_minus_paid").collect():
        values[r.period].append(r.fee_minus_paid)
    for row in reports.approx_fee_gap_quantiles(spark, data_dir).collect():
        sorted_values = sorted(values[row.period])
        assert row.rows == len(sorted_values)
        slack = max(1, math.floor(0.01 * row.rows))
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * row.rows)
            positions = [i + 1 for i, x in enumerate(sorted_values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (row.period, q)


def _brute_force_clusters(members):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(list)
    for m in members:
        if None not in (m.first_name, m.last_name, m.birth_date):
            groups[("n", m.first_name, m.last_name, m.birth_date)].append(m.member_id)
        if None not in (m.first_name, m.birth_date, m.street, m.postcode) and m.postcode != -1:
            groups[("a", m.first_name, m.birth_date, m.street, m.postcode)].append(m.member_id)
    for ids in groups.values():
        for other in ids[1:]:
            union(ids[0], other)
    clusters = defaultdict(list)
    for node in list(parent):
        clusters[find(node)].append(node)
    out = {}
    for ids in clusters.values():
        if len(ids) > 1:
            for i in ids:
                out[i] = (min(ids), len(ids))
    return out


def test_identity_clusters_match_union_find(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    members = standardize.clean_members(spark, data_dir).collect()
    want = _brute_force_clusters(members)
    got = {r.member_id: (r.cluster_id, r.cluster_size) for r in audits.member_identity_clusters(spark, data_dir).collect()}
    assert got == want
    assert any(size > 2 for _, size in got.values()) or got
