"""Audits of keys, relationships, the fee schedule and repeated registrations."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.operators import audit, identity
from duesrecon.plans import common
from duesrecon.settings import hot_key_rows


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared primary keys: members on member_id, fees on (member_type, period)."""
    m = audit.primary_key_audit(common.members(spark, data_dir), "members", ["member_id"])
    f = audit.primary_key_audit(common.fees(spark, data_dir), "fees", ["member_type", "period"])
    return m.unionByName(f)


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared relationships, parent to child, with unmatched rows and fan-out."""
    m, f, p = common.members(spark, data_dir), common.fees(spark, data_dir), common.payments(spark, data_dir)
    return (
        audit.relationship_audit(m, p, "member_id", "members_payments", "members", "payments")
        .unionByName(audit.relationship_audit(f, m, "member_type", "fees_members", "fees", "members"))
        .unionByName(audit.relationship_audit(f, p, "period", "fees_payments", "fees", "payments"))
    )


def fee_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversed, overlapping and repeated tiers within each period of the fee schedule."""
    return audit.fee_schedule_audit(common.fees(spark, data_dir))


def person_clusters(members: DataFrame, hot_group_rows: int) -> DataFrame:
    """Clusters of clean ``members`` with the same name and birth date, or first name, birth date and address."""
    return identity.identity_clusters(
        [
            (members, ["first_name", "last_name", "birth_date"]),
            (members.where(F.col("postcode") != -1), ["first_name", "birth_date", "street", "postcode"]),
        ],
        hot_group_rows=hot_group_rows,
    )


def member_identity_clusters(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Member numbers that probably belong to one person, grouped into clusters."""
    from duesrecon.plans.standardize import clean_members

    # Both link rules read the cleaned register; keep it for the run of the job.
    members = clean_members(spark, data_dir, as_of).select(
        "member_id", "first_name", "last_name", "birth_date", "street", "postcode"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return person_clusters(members, hot_key_rows(spark))
    finally:
        members.unpersist()
