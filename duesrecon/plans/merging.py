"""One member for each person: merge repeated registrations and rebook their payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.plans import common
from duesrecon.plans.audits import person_clusters
from duesrecon.plans.standardize import clean_members
from duesrecon.schemas import MONEY_TOTAL
from duesrecon.settings import hot_key_rows
from duesrecon.sources.sinks import read_dataset, write_dataset
from duesrecon.streaming.ledger import bank_feed_ledger


def merge_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per person: the smallest number, and each detail from the smallest number that has it.

    ``clusters`` names the cluster (``cluster_id``, its smallest number) of members registered more than
    once.  A detail that all of them lack stays as it is.  ``merged_ids`` lists the other numbers.
    Members registered once, most of them, are passed on as they are.
    """
    kept = clusters.select("member_id", F.col("cluster_id").alias("__kept"))
    # Both joins read the same rows, which are then shuffled once.
    members = members.where("member_id is not null")
    alone = members.join(kept, "member_id", "left_anti").withColumn("merged_ids", F.array().cast("array<bigint>"))
    rows = members.join(kept, "member_id")

    def detail(name: str) -> F.Column:
        present = F.col(name).isNotNull() & (F.col(name) != -1 if name == "postcode" else F.lit(True))
        return F.coalesce(F.min_by(name, F.when(present, F.col("member_id"))), F.min_by(name, "member_id")).alias(name)

    others = F.sort_array(F.collect_list(F.when(F.col("member_id") != F.col("__kept"), F.col("member_id")))).alias("merged_ids")
    merged = rows.groupBy("__kept").agg(*[detail(c) for c in members.columns if c != "member_id"], others)
    return alone.unionByName(merged.withColumnRenamed("__kept", "member_id"))


def rebook(payments: DataFrame, clusters: DataFrame) -> DataFrame:
    """``payments`` with the numbers of merged members replaced by the number kept."""
    moved = clusters.where("member_id != cluster_id").select("member_id", "cluster_id")
    number = F.coalesce("cluster_id", "member_id").alias("member_id")
    return payments.join(moved, "member_id", "left").select(*[number if c == "member_id" else c for c in payments.columns])


def merged_register(spark: SparkSession, data_dir: str, out: str, as_of: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """One member for each person, and every payment of the bank feed's ledger under the number kept.

    Both start from tables written below ``out``: the members read, and the dataset ``payments``.
    """
    cleaned = clean_members(spark, data_dir, as_of).where("member_id != -1")
    members = read_dataset(spark, write_dataset(cleaned, f"{out}/members"), cleaned.schema)
    clusters = person_clusters(members, hot_key_rows(spark))
    rebooked = rebook(bank_feed_ledger(spark, data_dir), clusters)
    return merge_members(members, clusters), read_dataset(spark, write_dataset(rebooked, f"{out}/payments"), rebooked.schema)


def merge_duplicate_members(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Merge people registered under several numbers, with the payments of all their numbers.

    Every payment of the bank feed's ledger is written, rebooked, to the dataset ``payments``.  Members
    without a number are left out.
    """
    people, payments = merged_register(spark, data_dir, common.job_output(spark, "merge_duplicate_members", data_dir, as_of), as_of)
    totals = payments.groupBy("member_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_total"))
    return people.join(totals, "member_id", "left").select(
        *people.columns,
        F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
        F.coalesce("amount_total", F.lit(0)).cast(MONEY_TOTAL).alias("amount_total"),
    )


def age_group(birth_date: str, period: str) -> Column:
    """The age group on 31 December of a period, in whole 365-day years; the unborn count as the youngest."""
    age = F.floor(F.datediff(F.make_date(F.col(period), F.lit(12), F.lit(31)), birth_date) / F.lit(365))
    return F.when(age < 6, "0-5").when(age < 13, "6-12").when(age < 20, "13-19").when(age < 67, "20-66").otherwise("67+")


def count_people(people: DataFrame, payments: DataFrame, fees: DataFrame) -> DataFrame:
    """People who paid more than 0 for each fee period, by age group, gender and town, with all subtotals.

    ``totalled`` names the columns that a row adds up over, which are null there.  Each person has one row
    for a period before anything is totalled, so subtotals add up a small table.
    """
    periods = fees.where("period is not null").select("period").distinct()
    paid = payments.groupBy("member_id", "period").agg(F.sum("amount").alias("paid")).where("paid > 0").join(F.broadcast(periods), "period", "left_semi")
    columns = ["age_group", "gender", "city"]
    rows = paid.join(people.select("member_id", "birth_date", "gender", "city"), "member_id").withColumn("age_group", age_group("birth_date", "period"))
    counted = rows.groupBy("period", *columns).agg(F.count(F.lit(1)).alias("n"), F.sum("paid").alias("paid"))
    kept = [[c for i, c in enumerate(columns) if choice >> i & 1] for choice in range(8)]
    totals = counted.groupingSets([[F.col("period"), *map(F.col, k)] for k in kept], "period", *columns).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 1, c) for c in columns]).alias("totalled"),
        F.sum("n").alias("people"),
        F.sum("paid").cast(MONEY_TOTAL).alias("paid_total"),
    )
    return totals.select("period", "totalled", *columns, "people", "paid_total")


def membership_statistics(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Paying people of every period for grant applications and the annual report, see :func:`count_people`."""
    people, payments = merged_register(spark, data_dir, common.job_output(spark, "membership_statistics", data_dir, as_of), as_of)
    return count_people(people, payments, common.fees(spark, data_dir))
