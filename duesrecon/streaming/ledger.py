"""A ledger of real payments, kept current from a bank feed that repeats and corrects itself.

Rows with the same transaction id are versions of one payment; the latest counts.  Of every
micro-batch only each transaction's latest version is kept, in a folder of the batch, with a second one
where versions sent at the same time contradict each other.  Such a transaction is disputed, has no
ledger row and goes to the quarantine ``disputed``.  The two kept are the greatest and the smallest, so
neither order, repetition nor a replayed batch changes the ledger.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesrecon.plans import common, matching
from duesrecon.schemas import MONEY_TOTAL
from duesrecon.sources.sinks import read_dataset, write_dataset
from duesrecon.sources.tables import table_path
from duesrecon.streaming.payments import stream_folder

FEED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("period", T.IntegerType()),
    ]
)
VALUES = ["member_id", "amount", "period"]


def _reversed(name: str) -> F.Column:
    """The value in reversed order; applied twice it gives the value again."""
    return F.negative(name) if name.endswith("amount") else F.bitwise_not(name)


def latest_versions(feed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per transaction (or other ``keys``, the transaction first): its latest version, whether versions
    sent then contradict it (``disputed``) and, if so, the ``other`` extreme one.

    Rows are dealt by transaction as they are, which takes less than half the room of partly compared ones.
    """
    keys = keys or ["transaction_id"]
    greatest, smallest = [F.col("sent_at")], [F.col("sent_at")]
    for v in VALUES:
        greatest += [F.col(v).isNotNull().alias(f"has_{v}"), F.col(v)]
        smallest += [F.col(v).isNull().alias(f"no_{v}"), _reversed(v).alias(v)]
    dealt = feed.select(*keys, "sent_at", *VALUES).repartition(keys[0])
    found = dealt.groupBy(*keys).agg(F.max(F.struct(*greatest)).alias("greatest"), F.max(F.struct(*smallest)).alias("smallest"))
    other = F.struct(*[_reversed(f"smallest.{v}").alias(v) for v in VALUES])
    disputed = ~F.struct(*VALUES).eqNullSafe(F.col("other"))
    rows = found.select(*keys, *[f"greatest.{c}" for c in ("sent_at", *VALUES)], other.alias("other")).withColumn("disputed", disputed)
    return rows.withColumn("other", F.when(F.col("disputed"), F.col("other")))


def merge_versions(parts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """:func:`latest_versions` of the whole feed from those of several parts."""
    version = F.struct(*VALUES)
    versions = F.when(F.col("disputed"), F.array(version, F.col("other"))).otherwise(F.array(version))
    return latest_versions(parts.select(*(keys or ["transaction_id"]), "sent_at", F.inline(versions)), keys)


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The bank feed at ``source``, a file or a folder, as a stream."""
    reader = spark.readStream.schema(FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A one-entry glob matches a single file as well as a folder.
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def run_to_end(feed: DataFrame, process, folder: str) -> None:
    """Hand everything new in ``feed`` to ``process`` in micro-batches, keeping the progress in ``folder``."""
    feed.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def _merged_state(spark: SparkSession, folder: str, empty: DataFrame) -> DataFrame:
    """All versions so far, merged: the newest merged state and the batches since.

    Each state has a folder of its own and is never changed, so a ledger read from it stays readable.  The
    first batch, if it comes alone, is a state as it is.
    """
    states = f"{folder}/states"
    newest = spark.read.schema("upto bigint, path string").parquet(f"{folder}/complete").orderBy(F.desc("upto")).first()
    upto = newest.upto if newest else -1
    with_batch = T.StructType([*empty.schema.fields, T.StructField("batch", T.LongType())])
    new = spark.read.schema(with_batch).option("basePath", f"{folder}/versions").parquet(f"{folder}/versions").where(F.col("batch") > upto)
    first, last = new.agg(F.min("batch"), F.max("batch")).first()
    if last is None:
        return read_dataset(spark, newest.path, empty.schema) if newest else empty
    if newest is None and first == last:
        path = f"{folder}/versions/batch={last}"
    else:
        path, parts = f"{states}/{uuid.uuid4().hex}", new.select(*empty.columns)
        write_dataset(merge_versions(parts.unionByName(read_dataset(spark, newest.path, empty.schema)) if newest else parts), path)
    spark.createDataFrame([(last, path)], "upto bigint, path string").write.mode("append").parquet(f"{folder}/complete")
    return read_dataset(spark, path, empty.schema)


def bank_feed_ledger(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Read what the feed brought since the last run and return one row per undisputed transaction.

    Only new batches are merged into the state of the last run.  Disputed transactions go to the
    quarantine ``disputed``.
    """
    source = table_path(data_dir, "bank_feed")
    # The ledger does not depend on a reference date, so its progress carries over from day to day.
    folder = stream_folder(spark, "bank_feed_ledger", source, dt.date.min)
    empty = latest_versions(spark.createDataFrame([], FEED))
    write_dataset(empty, f"{folder}/versions/batch=-1")
    spark.createDataFrame([], "upto bigint, path string").write.mode("append").parquet(f"{folder}/complete")

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_dataset(latest_versions(batch), f"{folder}/versions/batch={batch_id}")

    run_to_end(read_feed(spark, source, files_per_batch), keep, folder)
    current = _merged_state(spark, folder, empty)
    disputed = current.where("disputed")
    both = disputed.select(*FEED.names).unionByName(disputed.select("transaction_id", "sent_at", "other.*"))
    write_dataset(both, f"{folder}/disputed")
    return current.where(~F.col("disputed")).select(*FEED.names)


def membership_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer's unbroken runs of paid fee periods, and whether a later fee period exists."""
    return paid_runs(bank_feed_ledger(spark, data_dir), common.fees(spark, data_dir))


def paid_runs(ledger: DataFrame, fees: DataFrame) -> DataFrame:
    """Runs of fee periods whose payments sum to more than 0, per member; years without fees do not count."""
    periods = fees.where("period is not null").select("period").distinct()
    periods = periods.select("period", F.row_number().over(Window.orderBy("period")).alias("place"), F.max("period").over(Window.partitionBy()).alias("last"))
    paid = ledger.where("member_id is not null").groupBy("member_id", "period").agg(F.sum("amount").alias("paid")).where("paid > 0")
    run = F.col("place") - F.row_number().over(Window.partitionBy("member_id").orderBy("place"))
    runs = paid.join(periods, "period").withColumn("run", run).groupBy("member_id", "run")
    return runs.agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("periods"),
        F.sum("paid").cast(MONEY_TOTAL).alias("paid_total"),
        (F.max("last") > F.max("period")).alias("ended"),
    ).drop("run")


def paid_by_member(payments: DataFrame) -> DataFrame:
    """``(member_id, paid)``: for each member a map from period to the number of ``payments`` and their ``total``.

    Missing numbers and periods are -1.  Payments are added up for each period first, so that an account with
    very many of them is no large row.
    """
    keys = [F.coalesce(k, F.lit(-1)).alias(k) for k in ("member_id", "period")]
    sums = payments.groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"))
    return sums.groupBy("member_id").agg(F.map_from_entries(F.collect_list(F.struct("period", F.struct("payments", "total")))).alias("paid"))


def unmatched_payments(payments: DataFrame, members: DataFrame, tiers: DataFrame) -> DataFrame:
    """``payments`` for which no fee tier of their period holds the age of their member."""
    due = tiers.groupBy("age").agg(F.collect_set("period").alias("due"))
    known = members.join(due, "age").groupBy("member_id").agg(F.flatten(F.collect_set("due")).alias("due"))
    other = F.array_except(F.map_keys("paid"), F.coalesce("due", F.array().cast("array<int>")))
    pairs = paid_by_member(payments).join(known, "member_id", "left").select(F.col("member_id").alias("__member"), F.explode(other).alias("__period"))
    same = (F.coalesce("member_id", F.lit(-1)) == F.col("__member")) & (F.coalesce("period", F.lit(-1)) == F.col("__period"))
    return payments.join(pairs, same, "left_semi")


def settle_member_dues(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What every clean member owes for each fee of their age, what they paid, and what is outstanding.

    Fee labels are checked before anything is written.  Payments that meet no fee go to the quarantine
    ``unmatched_payments``.  A member meets the payments in one row and is given the fees after that.
    """
    members, tiers, small = matching.members_and_tiers(spark, data_dir, as_of)
    members = members.select("member_id", "age")
    payments = bank_feed_ledger(spark, data_dir)
    write_dataset(unmatched_payments(payments, members, tiers), common.job_output(spark, "settle_member_dues", data_dir, as_of) + "/unmatched_payments")
    fees = tiers.select("age", "period", "expected_type", F.nullif("fee", F.lit(-1)).alias("fee"))
    dues = members.join(paid_by_member(payments), "member_id", "left").join(F.broadcast(fees) if small else fees, "age")
    paid = F.element_at("paid", F.col("period"))
    total = F.coalesce(paid["total"], F.lit(0)).cast(MONEY_TOTAL)
    return dues.select(
        "member_id", "period", "age", "expected_type", "fee", F.coalesce(paid["payments"], F.lit(0).cast("bigint")).alias("payments"),
        total.alias("paid_total"), (F.col("fee") - total).cast(MONEY_TOTAL).alias("outstanding"),
    )
