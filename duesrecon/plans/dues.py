"""Jobs for the treasurer on top of the bank feed: settle old dues, find misdirected payments, close months, remind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesrecon.operators.dues import settle_oldest_first, with_dues
from duesrecon.operators.households import covered_members, open_balances
from duesrecon.plans import common, matching
from duesrecon.schemas import MONEY_TOTAL
from duesrecon.settings import resolve_as_of
from duesrecon.sources.sinks import read_dataset, write_dataset
from duesrecon.sources.tables import table_path
from duesrecon.streaming.ledger import (
    FEED, VALUES, bank_feed_ledger, latest_versions, merge_versions, paid_by_member, read_feed, run_to_end, settle_member_dues,
)
from duesrecon.streaming.payments import stream_folder

REMINDERS = "member_id bigint, period int, fee decimal(12,2), paid_total decimal(22,2), outstanding decimal(22,2)"


def single_fees(expected: DataFrame, payer: list[str] | None = None) -> DataFrame:
    """``(member_id, period, fee)``: one fee for each member and period of ``expected`` fees.

    Where several tiers apply, it is the lowest of the member's recorded type or, without such a tier, of all.
    Other columns than the member's number can name the ``payer``.
    """
    fee = F.nullif("fee", F.lit(-1))
    own = F.min(F.when(F.col("expected_type") == F.col("recorded_type"), fee))
    rows = expected.where("period != -1") if payer else expected.where("member_id != -1 and period != -1")
    return rows.groupBy(*(payer or ["member_id"]), "period").agg(F.coalesce(own, F.min(fee)).alias("fee")).where("fee is not null")


def dues_by_age(tiers: DataFrame) -> DataFrame:
    """For each age the dues, oldest first, of each type of member (``of_type``) and of all others (``of_others``).

    ``tiers`` has one row for each tier and age.
    """
    types = tiers.where("expected_type is not null").select("age", F.col("expected_type").alias("recorded_type"))
    payers = types.unionByName(tiers.select("age", F.lit(None).cast("string").alias("recorded_type"))).distinct()
    fees = single_fees(payers.join(tiers, "age"), ["age", "recorded_type"])
    dues = fees.groupBy("age", "recorded_type").agg(F.array_sort(F.collect_list(F.struct("period", "fee"))).alias("dues"))
    named = F.when(F.col("recorded_type").isNotNull(), F.struct("recorded_type", "dues"))
    others = F.first(F.when(F.col("recorded_type").isNull(), F.col("dues")), ignorenulls=True)
    return dues.groupBy("age").agg(F.map_from_entries(F.collect_list(named)).alias("of_type"), others.alias("of_others"))


def billed_members(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, details: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Every clean member with a number, and the dues of each age, see :func:`dues_by_age`."""
    members, tiers, small = matching.members_and_tiers(spark, data_dir, as_of, details)
    by_age = dues_by_age(tiers)
    return members.where("member_id != -1"), F.broadcast(by_age) if small else by_age


def total_paid(period: Column) -> Column:
    """What the map ``paid`` of :func:`paid_by_member` has for a period."""
    return F.element_at("paid", period)["total"]


def settle_oldest_dues(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What each member still owes once money paid too much for one period has settled the oldest unpaid ones.

    Fee labels are checked before anything is written.  Who paid nothing has no rows.
    """
    members, by_age = billed_members(spark, data_dir, as_of)
    payers = members.join(paid_by_member(bank_feed_ledger(spark, data_dir)), "member_id")
    return settle_oldest_first(with_dues(payers, by_age, total_paid).drop("paid"))


def household_payments(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Members whose dues were probably paid by someone at their address, such as a parent paying for children.

    Members share a household if they have the same street and postcode.  Fee labels are checked before
    anything is written.  What every member owes or overpaid is written to the dataset ``balances``, and that of
    households where somebody overpaid to ``open_balances``.
    """
    home = ["street", "postcode"]
    members, by_age = billed_members(spark, data_dir, as_of, tuple(home))
    paid = paid_by_member(bank_feed_ledger(spark, data_dir))
    dues = with_dues(members.where("street is not null and postcode != -1").join(paid, "member_id", "left"), by_age, total_paid)
    balance = F.transform("dues", lambda due: F.struct(due["period"].alias("period"), (due["fee"] - due["paid_total"]).cast(MONEY_TOTAL).alias("balance")))
    rows = dues.select("member_id", *home, balance.alias("balances"))
    out = common.job_output(spark, "household_payments", data_dir, as_of)
    found = open_balances(read_dataset(spark, write_dataset(rows, f"{out}/balances"), rows.schema), home)
    return covered_members(read_dataset(spark, write_dataset(found, f"{out}/open_balances"), found.schema), home)


def with_one_typing_error(numbers: DataFrame, column: str, typed: str) -> DataFrame:
    """Each of ``numbers`` with every number ``typed`` that one error gives: a digit replaced, left out or added, or two neighbours swapped.

    Numbers are written without leading zeros, and their sign stays.
    """
    text = F.translate(F.col(column).cast("string"), "-", "")
    digits = F.array(*[F.lit(str(d)) for d in range(10)])

    def part(start: Column | int, end: Column) -> Column:
        return F.substring(text, F.lit(start) if isinstance(start, int) else start, end)

    def each(last: Column, change) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), change)

    length = F.length(text)
    shorter = each(length, lambda i: F.concat(part(1, i - 1), part(i + 1, length)))
    swapped = each(length - 1, lambda i: F.concat(part(1, i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, length)))
    replaced = each(length, lambda i: F.transform(digits, lambda d: F.concat(part(1, i - 1), d, part(i + 1, length))))
    longer = each(length + 1, lambda i: F.transform(digits, lambda d: F.concat(part(1, i - 1), d, part(i, length))))
    sign = F.when(F.col(column) < 0, "-").otherwise("")
    texts = F.array_distinct(F.concat(shorter, swapped, F.flatten(replaced), F.flatten(longer)))
    rows = numbers.withColumn("__text", F.explode(texts)).withColumn("__text", F.concat(sign, "__text")).withColumn(typed, F.col("__text").try_cast("bigint"))
    return rows.where((F.col(typed).cast("string") == F.col("__text")) & (F.col(typed) != F.col(column))).drop("__text")


def payment_candidates(payments: DataFrame, members: DataFrame) -> DataFrame:
    """``(given_id, member_id)``: the registered numbers one typing error away from each unregistered number paid to.

    Only the few unregistered numbers are spelled out in all wrong ways; the register is looked up as it is.
    """
    registered = members.where("member_id is not null").select("member_id").distinct()
    unknown = payments.where("member_id is not null").select("member_id").distinct().join(registered, "member_id", "left_anti")
    typed = with_one_typing_error(unknown.select(F.col("member_id").alias("given_id")), "given_id", "member_id")
    # The rows of one number grow a hundredfold here, so neither side is judged small enough to be sent whole to every task.
    return typed.hint("merge").join(registered, "member_id").select("given_id", "member_id")


def suggest_payment_owners(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """For payments to unregistered numbers, the members one typing error away, and whether the amount fits their dues."""
    dues = settle_member_dues(spark, data_dir, as_of)
    payments = bank_feed_ledger(spark, data_dir)
    pairs = payment_candidates(payments, common.members(spark, data_dir))
    found = payments.withColumnRenamed("member_id", "given_id").join(pairs, "given_id")
    fitting = dues.where("outstanding > 0").select("member_id", F.col("period").alias("__period"), F.col("outstanding").alias("__amount"), F.lit(True).alias("__fits")).distinct()
    rows = found.withColumns({"__period": F.coalesce("period", F.lit(-1)), "__amount": F.col("amount").cast(MONEY_TOTAL)})
    return rows.join(fitting, ["member_id", "__period", "__amount"], "left").select(
        "transaction_id", "given_id", "member_id", "amount", "period", F.coalesce("__fits", F.lit(False)).alias("fits_due")
    )


def month_of(time: str) -> Column:
    """First day of a time's calendar month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_add(F.lit(dt.date(1970, 1, 1)), day), "month").cast("date")


def close_months(feed: DataFrame) -> DataFrame:
    """Income of each period as known at each month's end, from all rows of the bank ``feed``.

    Columns: month, period, new_amount (from transactions first seen that month), corrected_amount (changes
    of income reported before) and income_total.  Months without either have no row.  What a transaction
    counts changes only in months that bring rows of it, so those are all that is compared.
    """
    known = latest_versions(feed.withColumn("month", month_of("sent_at")), ["transaction_id", "month"])
    counted = known.select("transaction_id", "month", F.when(~F.col("disputed"), F.struct("period", F.coalesce("amount", F.lit(0)).alias("amount"))).alias("now"))
    history = Window.partitionBy("transaction_id").orderBy("month")
    steps = counted.withColumns({"before": F.lag("now").over(history), "first": F.row_number().over(history) == 1})
    zero = F.lit(0).cast("decimal(12,2)")
    changes = F.array(
        F.struct(F.col("now").alias("of"), F.when(F.col("first"), F.col("now.amount")).otherwise(zero).alias("new"), F.when(~F.col("first"), F.col("now.amount")).otherwise(zero).alias("corrected")),
        F.struct(F.col("before").alias("of"), zero.alias("new"), (-F.col("before.amount")).alias("corrected")),
    )
    by_month = steps.select("month", F.inline(changes)).where("of is not null").groupBy("month", F.col("of.period").alias("period"))
    sums = by_month.agg(*[F.sum(c).cast(MONEY_TOTAL).alias(f"{c}_amount") for c in ("new", "corrected")]).where("new_amount != 0 or corrected_amount != 0")
    upto = Window.partitionBy("period").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.withColumn("income_total", F.sum(F.col("new_amount") + F.col("corrected_amount")).over(upto).cast(MONEY_TOTAL))


def monthly_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per fee period at each month's end, and how corrections changed earlier months, see :func:`close_months`."""
    return close_months(spark.read.schema(FEED).parquet(table_path(data_dir, "bank_feed")))


def deadline_year(time: str) -> Column:
    """The year of the first deadline, 1 April 00:00 UTC, after a time."""
    month = month_of(time)
    return F.year(month) + (F.month(month) >= 4).cast("int")


def reminders_at(versions: DataFrame, members: DataFrame, by_age: DataFrame, periods: list[int]) -> DataFrame:
    """Who still owed the fee of each of ``periods`` at its deadline, by the payments known then.

    What a transaction counts changes only at deadlines that bring new versions of it.  These changes are added
    up for each member, whose row then gives the state at every deadline.
    """
    known = merge_versions(versions.where(F.col("known_by") <= max(periods)), ["transaction_id", "known_by"])
    counted = known.select("transaction_id", "known_by", F.when(~F.col("disputed"), F.struct(*VALUES)).alias("now"))
    steps = counted.withColumn("before", F.lag("now").over(Window.partitionBy("transaction_id").orderBy("known_by")))
    changes = F.array(F.struct("now.member_id", "now.amount", "now.period"), F.struct("before.member_id", (-F.col("before.amount")).alias("amount"), "before.period"))
    sums = steps.select("known_by", F.inline(changes)).dropna().groupBy("member_id", "period", "known_by").agg(F.sum("amount").alias("amount"))
    paid = sums.where("amount != 0").groupBy("member_id").agg(F.collect_list(F.struct("period", "known_by", "amount")).alias("changes"))
    of_period = F.transform(F.array_distinct("changes.period"), lambda p: F.struct(p, F.filter("changes", lambda c: c["period"] == p)))
    deadlines = F.filter(F.array(*[F.lit(p) for p in periods]), lambda p: p >= F.array_min("changes.known_by"))
    payers = members.join(paid, "member_id").select(*members.columns, F.map_from_entries(of_period).alias("paid"), F.explode(deadlines).alias("deadline"))

    def known_total(period: Column) -> Column:
        counts = F.filter(F.element_at("paid", period), lambda c: c["known_by"] <= F.col("deadline"))
        return F.aggregate(counts, F.lit(0).cast(MONEY_TOTAL), lambda total, c: (total + c["amount"]).cast(MONEY_TOTAL))

    dues = with_dues(payers, by_age, known_total).drop("paid")
    # Money only moves to an unpaid due, so who paid for the period in full is not settled.
    unpaid = F.exists("dues", lambda due: (due["period"] == F.col("deadline")) & (due["fee"] > due["paid_total"]))
    rows = settle_oldest_first(dues.withColumn("dues", F.when(unpaid, F.col("dues"))))
    return rows.where("period = deadline and outstanding > 0").drop("deadline", "moved")


def payment_reminders_stream(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Follow the bank feed and remind the members who owe a period's fee when its deadline passes.

    A deadline has passed once the feed holds a row sent at or after it.  The micro-batch that brings the
    first such row writes the period's reminders; one that brings older rows late writes them again.  Of each
    period the reminders of the latest batch count.  Every batch has a folder of its own, so a
    replayed one replaces what it wrote.
    """
    as_of = resolve_as_of(spark, as_of)
    source = table_path(data_dir, "bank_feed")
    folder = stream_folder(spark, "payment_reminders_stream", source, as_of)
    billed, by_age = billed_members(spark, data_dir, as_of)
    members = read_dataset(spark, write_dataset(billed, f"{common.job_output(spark, 'payment_reminders_stream', data_dir, as_of)}/members"), billed.schema)
    periods = sorted(r.period for r in by_age.select(F.explode("of_others.period").alias("period")).distinct().collect())
    versions = latest_versions(spark.createDataFrame([], FEED).withColumn("known_by", F.lit(0)), ["transaction_id", "known_by"])
    tables = {"versions": versions, "seen": spark.createDataFrame([], "latest int"), "reminders": spark.createDataFrame([], REMINDERS)}
    for name, empty in tables.items():
        write_dataset(empty, f"{folder}/{name}/batch=-1")

    def batches(name: str) -> DataFrame:
        schema = T.StructType([*tables[name].schema.fields, T.StructField("batch", T.LongType())])
        return spark.read.schema(schema).option("basePath", f"{folder}/{name}").parquet(f"{folder}/{name}")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = latest_versions(batch.withColumn("known_by", deadline_year("sent_at")), ["transaction_id", "known_by"])
        write_dataset(new, f"{folder}/versions/batch={batch_id}")
        earliest, latest = batches("versions").where(F.col("batch") == batch_id).agg(F.min("known_by"), F.max("known_by")).first()
        before = batches("seen").where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        passed = [p for p in periods if latest is not None and p < max(latest, before or latest)]
        changed = [p for p in passed if p >= earliest or before is None or p >= before]
        rows = spark.createDataFrame([(None, p, None, None, None) for p in changed], REMINDERS)
        if changed:
            rows = rows.unionByName(reminders_at(batches("versions").where(F.col("batch") <= batch_id).drop("batch"), members, by_age, changed))
        write_dataset(rows, f"{folder}/reminders/batch={batch_id}")
        write_dataset(spark.createDataFrame([(latest,)], "latest int"), f"{folder}/seen/batch={batch_id}")

    run_to_end(read_feed(spark, source, files_per_batch), process, folder)
    written = batches("reminders")
    # A row without a member marks that a batch wrote the period, also when nobody owes.
    newest = written.where("member_id is null").groupBy("period").agg(F.max("batch").alias("batch"))
    return written.where("member_id is not null").join(F.broadcast(newest), ["period", "batch"]).select("member_id", "period", "fee", "paid_total", "outstanding")
