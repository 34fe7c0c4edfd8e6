"""Streaming jobs over the payments of a data folder, each taking ``(spark, data_dir)``.

The payments folder is read as a file stream; the jobs run until every file present has been
processed (``availableNow``) and return the current resolved view.  Run again, they pick up
only files that arrived since, from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duesrecon.plans import common
from duesrecon.settings import broadcast_row_limit, resolve_as_of
from duesrecon.sources.tables import table_path
from duesrecon.streaming import payments as ps


def _run(
    spark: SparkSession,
    data_dir: str,
    job: str,
    as_of,
    landing: bool,
    files_per_batch: int | None,
    snapshot_every: int = ps.DEFAULT_SNAPSHOT_EVERY,
):
    as_of = resolve_as_of(spark, as_of)
    source = table_path(data_dir, "payments")
    folder = ps.stream_folder(spark, job, source, as_of)
    static = ps.prepare_static(common.members(spark, data_dir), common.fees(spark, data_dir), as_of, broadcast_row_limit(spark))
    ps.prepare_outputs(spark, folder)
    state = ps.start_state_stream(
        ps.read_payment_stream(spark, source, files_per_batch), static, as_of, folder, snapshot_every=snapshot_every
    )
    queries = [state]
    if landing:
        queries.append(ps.start_landing_stream(ps.read_payment_stream(spark, source, files_per_batch), static, folder))
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        static.release()
    return folder


def reconcile_payment_stream(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    files_per_batch: int | None = None,
    snapshot_every: int = ps.DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """The reconciliation result, maintained as payments arrive."""
    folder = _run(spark, data_dir, "reconcile_payment_stream", as_of, True, files_per_batch, snapshot_every)
    return ps.current_result(spark, folder)


def payment_outcomes_stream(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    files_per_batch: int | None = None,
    snapshot_every: int = ps.DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """Every arrived payment with its current outcome label."""
    folder = _run(spark, data_dir, "payment_outcomes_stream", as_of, True, files_per_batch, snapshot_every)
    return ps.current_outcomes(spark, folder)


def outcome_counts_stream(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    files_per_batch: int | None = None,
    snapshot_every: int = ps.DEFAULT_SNAPSHOT_EVERY,
) -> DataFrame:
    """Running payments per outcome label."""
    folder = _run(spark, data_dir, "outcome_counts_stream", as_of, False, files_per_batch, snapshot_every)
    return ps.current_outcome_counts(spark, folder)


def start_payment_streams(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    snapshot_every: int = ps.DEFAULT_SNAPSHOT_EVERY,
    job: str = "payment_streams",
) -> tuple[str, list[StreamingQuery]]:
    """Start the counting and landing streams to run continuously, e.g. with
    ``trigger={"processingTime": "1 minute"}``, and return their folder and queries.

    Read the current views at any time with ``streaming.payments.current_result``,
    ``current_outcomes``, ``current_outcome_counts`` and ``current_payment_quarantine`` on the
    folder; stop the queries to end.  The static tables stay persisted while they run.
    """
    as_of = resolve_as_of(spark, as_of)
    source = table_path(data_dir, "payments")
    folder = ps.stream_folder(spark, job, source, as_of)
    static = ps.prepare_static(common.members(spark, data_dir), common.fees(spark, data_dir), as_of, broadcast_row_limit(spark))
    ps.prepare_outputs(spark, folder)
    stream = ps.read_payment_stream(spark, source, files_per_batch)
    state = ps.start_state_stream(stream, static, as_of, folder, trigger=trigger, snapshot_every=snapshot_every)
    landing = ps.start_landing_stream(ps.read_payment_stream(spark, source, files_per_batch), static, folder, trigger=trigger)
    return folder, [state, landing]
