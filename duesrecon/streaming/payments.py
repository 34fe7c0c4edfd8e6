"""Reconciliation over a payment feed that arrives in micro-batches.

Payments arrive in any order and split; the register and fee schedule are static.  A member's
second payment, however late, invalidates what the first one produced, so results are kept
merge-on-read:

* a streaming aggregation keeps, per member number, the payment count and the first payment
  in Spark's fault-tolerant state store.  Each micro-batch sees only the changed members; it
  labels each of them, writes their new state to ``keys/`` and, for members with exactly one
  payment so far, their result rows to ``result/``;
* a second stream lands the raw rows in ``rows/`` and the rows of members repeated in the
  register in ``quarantine/``.

Every micro-batch writes into a folder named after its batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it; together with the
streams' checkpoints a restart neither loses nor repeats payments.  Readers resolve the
current view: result rows of members whose latest count is above one are dropped, and row
labels come from the latest state of their member.  Member counts only grow, so the latest
state is the one with the largest count.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duesrecon.operators.cleaning import fill_missing, split_by_date
from duesrecon.operators.keys import few_keys, null_safe_join, repeated_keys, rows_for_keys, rows_without_keys, with_key_helpers
from duesrecon.operators.matching import check_fee_schedule, clean_fees, oldest_possible_age
from duesrecon.plans.outcomes import OUTCOMES, label_with_facts, member_facts, period_bands
from duesrecon.plans.reconcile import match_payments
from duesrecon.schemas import PAYMENTS, RESULT, RESULT_COLUMNS
from duesrecon.settings import DEFAULT_BROADCAST_ROWS, stream_root

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
# Version of the state and output layout; a change starts streams afresh in a new folder.
STATE_LAYOUT = "v6"
# Every this many micro-batches the resolved state is written as a snapshot, so readers fold
# only the batches written since.
DEFAULT_SNAPSHOT_EVERY = 50
# Up to this many changed members are sent to the register, which is then not shuffled.
BROADCAST_MEMBERS = 1_000_000


def stream_folder(spark: SparkSession, job: str, source: str, as_of: _dt.date) -> str:
    """Output and checkpoint folder of one job over one source, under the checkpoint root."""
    tag = hashlib.sha1(f"{STATE_LAYOUT}|{source}|{as_of.isoformat()}".encode()).hexdigest()[:12]
    return f"{stream_root(spark)}/{job}/{tag}"


def read_payment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments files under ``path`` (a folder, or a single file) as a stream with the
    declared schema."""
    reader = spark.readStream.schema(PAYMENTS)
    # The file source takes a plain path for a folder; written as a one-entry glob it matches
    # a single file as well as a folder (whose files are then listed).
    path = path.rstrip("/")
    path = f"{path[:-1]}[{path[-1]}]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass
class StaticSide:
    """Register and fee schedule prepared once for all micro-batches (``clean_members`` has
    its numbers filled; text is cleaned on matched rows)."""

    facts: DataFrame
    clean_members: DataFrame
    fees_clean: DataFrame
    bands: DataFrame
    repeated_members: DataFrame
    broadcast_fees: bool

    def release(self) -> None:
        """Drop the tables persisted for the run of the streams."""
        for df in (self.facts, self.clean_members, self.fees_clean, self.bands, self.repeated_members):
            df.unpersist()


def prepare_static(members: DataFrame, fees: DataFrame, as_of: _dt.date, broadcast_row_limit: int = DEFAULT_BROADCAST_ROWS) -> StaticSide:
    """Check every fee label (before any output) and prepare the static tables."""
    fee_rows = check_fee_schedule(fees)
    small = fee_rows * (oldest_possible_age(as_of) + 1) <= broadcast_row_limit
    repeated = repeated_keys(members, "member_id").select("member_id").persist()
    # Few numbers repeat, so the register is read where it is stored and not shuffled.
    valid, _ = split_by_date(rows_without_keys(members, few_keys(repeated), "member_id"), "birth_date", as_of)
    clean = fill_missing(valid).persist()
    facts = member_facts(members).persist()
    bands = period_bands(fees).withColumnRenamed("period", "__period")
    bands = (F.broadcast(bands) if fee_rows <= broadcast_row_limit else bands).persist()
    return StaticSide(
        facts=facts,
        clean_members=clean,
        fees_clean=clean_fees(fees).persist(),
        bands=bands,
        repeated_members=repeated,
        broadcast_fees=small,
    )


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def rows_of_changed(register: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of ``register`` (its numbers filled) whose members are in ``changed``.

    While these are few, a micro-batch reads the register where it is stored and shuffles only this
    part of it.
    """
    numbers = changed.select(F.coalesce("member_id", F.lit(-1)).cast("bigint").alias("member_id"))
    if changed.count() > BROADCAST_MEMBERS:
        return register
    return register.join(F.broadcast(numbers), "member_id", "left_semi")


def start_state_stream(
    stream: DataFrame,
    static: StaticSide,
    as_of: _dt.date,
    folder: str,
    trigger: dict | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """The counting stream: per changed member, its state and its result rows, and every
    ``snapshot_every`` batches a snapshot of the resolved state."""
    # The member number is the key of the state and is not repeated in it.
    details = [c for c in PAYMENT_COLUMNS if c != "member_id"]
    first = F.first(F.struct(*details)).alias("first")
    counts = stream.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"), first)

    def process(updates: DataFrame, batch_id: int) -> None:
        changed = updates.select(
            "member_id", F.col("n").alias("__payments"), *[F.col(f"first.{c}").alias(c) for c in details]
        ).persist()
        labelled = label_with_facts(with_key_helpers(changed, ["member_id"]), rows_of_changed(static.facts, changed), static.bands, as_of)
        _write_batch(labelled.select("member_id", F.col("__payments").alias("n"), "outcome"), f"{folder}/keys", batch_id)
        single = changed.where(F.col("__payments") == 1).select(*PAYMENT_COLUMNS, F.col("member_id").isNull().alias("without_id"))
        rows = match_payments(fill_missing(single), rows_of_changed(static.clean_members, changed), static.fees_clean, as_of, static.broadcast_fees)
        _write_batch(rows.select(*RESULT_COLUMNS, "without_id"), f"{folder}/result", batch_id)
        changed.unpersist()
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            write_snapshots(updates.sparkSession, folder, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", f"{folder}/_checkpoints/state")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_landing_stream(
    stream: DataFrame, static: StaticSide, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """The landing stream: raw rows and the payment quarantine, per micro-batch."""
    repeated = few_keys(static.repeated_members)

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*PAYMENT_COLUMNS), f"{folder}/rows", batch_id)
        _write_batch(rows_for_keys(batch, repeated, "member_id"), f"{folder}/quarantine", batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/_checkpoints/landing")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


KEYS = T.StructType(
    [T.StructField("member_id", T.LongType()), T.StructField("n", T.LongType()), T.StructField("outcome", T.StringType())]
)
# Results carry -1 for a missing number; the flag tells them from those of a member numbered -1.
FLAGGED_RESULT = T.StructType([*RESULT.fields, T.StructField("without_id", T.BooleanType())])
OUTPUTS = {"keys": KEYS, "result": FLAGGED_RESULT, "rows": PAYMENTS, "quarantine": PAYMENTS}
SNAPSHOTS = {"keys": KEYS, "result": FLAGGED_RESULT}


def prepare_outputs(spark: SparkSession, folder: str) -> None:
    """Give every output an empty placeholder batch, so readers find a dataset from the start."""
    for name, schema in OUTPUTS.items():
        _write_batch(spark.createDataFrame([], schema), f"{folder}/{name}", -1)
    for name, schema in SNAPSHOTS.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}_snapshot/upto=-1")
    _mark_complete(spark, folder, -1)


def _read(spark: SparkSession, folder: str, name: str, after: int | None = None, only: int | None = None) -> DataFrame:
    """Batches of one output, optionally only those after a batch id or a single one."""
    schema = OUTPUTS[name]
    path = f"{folder}/{name}"
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if after is not None:
        df = df.where(F.col("batch") > after)
    if only is not None:
        df = df.where(F.col("batch") == only)
    return df.select(*[f.name for f in schema.fields])


def _snapshot(spark: SparkSession, folder: str, name: str) -> tuple[int, DataFrame]:
    """The newest snapshot of an output and the batch id it covers (-1 for none)."""
    upto = _complete(spark, folder).agg(F.max("upto")).first()[0]
    return upto, spark.read.schema(SNAPSHOTS[name]).parquet(f"{folder}/{name}_snapshot/upto={upto}")


def _mark_complete(spark: SparkSession, folder: str, batch_id: int) -> None:
    row = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("upto"))
    row.write.mode("overwrite").parquet(f"{folder}/complete_snapshots/of={batch_id}")


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    """The batch ids whose snapshots are written in full."""
    return spark.read.schema("upto bigint, of bigint").parquet(f"{folder}/complete_snapshots").select("upto").dropna()


def _only_batch(spark: SparkSession, folder: str) -> int | None:
    """The batch that brought all payments so far, if there was just one: what it wrote is the current state."""
    batches = spark.read.schema(T.StructType([*KEYS.fields, T.StructField("batch", T.LongType())])).option("basePath", f"{folder}/keys").parquet(f"{folder}/keys")
    first, last = batches.agg(F.min("batch"), F.max("batch")).first()
    return first if first == last else None


def latest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per member number: largest count and the label given at that count."""
    only = _only_batch(spark, folder)
    if only is not None:
        return _read(spark, folder, "keys", only=only)
    upto, snap = _snapshot(spark, folder, "keys")
    keys = snap.unionByName(_read(spark, folder, "keys", after=upto))
    return keys.groupBy("member_id").agg(F.max("n").alias("n"), F.max_by("outcome", "n").alias("outcome"))


def _valid_result(spark: SparkSession, folder: str) -> DataFrame:
    only = _only_batch(spark, folder)
    if only is not None:
        return _read(spark, folder, "result", only=only)
    upto, snap = _snapshot(spark, folder, "result")
    rows = snap.unionByName(_read(spark, folder, "result", after=upto))
    repeated = latest_keys(spark, folder).where(F.col("n") > 1)
    repeated = repeated.select(F.coalesce("member_id", F.lit(-1)).cast("bigint").alias("member_id"), F.col("member_id").isNull().alias("without_id"))
    return rows.join(repeated, ["member_id", "without_id"], "left_anti").select(*FLAGGED_RESULT.names)


def current_result(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows of members that still have exactly one payment."""
    return _valid_result(spark, folder).select(*RESULT_COLUMNS)


def write_snapshots(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Write the resolved result and key state as of ``batch_id``.

    A snapshot counts once both parts are written and marked as complete.  A replayed batch finds
    its complete snapshot and leaves it, or writes an unfinished one again from older snapshots.
    """
    if not _complete(spark, folder).where(F.col("upto") == batch_id).isEmpty():
        return
    _valid_result(spark, folder).write.mode("overwrite").parquet(f"{folder}/result_snapshot/upto={batch_id}")
    latest_keys(spark, folder).write.mode("overwrite").parquet(f"{folder}/keys_snapshot/upto={batch_id}")
    _mark_complete(spark, folder, batch_id)


def current_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per outcome over the latest state of every member, all labels present."""
    keys = latest_keys(spark, folder)
    counts = keys.groupBy("outcome").agg(F.sum("n").cast("bigint").alias("payments"))
    labels = spark.range(1).select(F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome"))
    return labels.join(counts, "outcome", "left").select("outcome", F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"))


def current_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed payment row with the current label of its member."""
    rows = _read(spark, folder, "rows")
    keys = latest_keys(spark, folder).select("member_id", "outcome")
    return null_safe_join(rows, keys, ["member_id"], how="left").select(*PAYMENT_COLUMNS, "outcome")


def current_payment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Arrived payments of member numbers repeated in the register, as received."""
    return _read(spark, folder, "quarantine")
