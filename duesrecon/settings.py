"""Run settings shared by the jobs: the reference date, work folders and size limits."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# The reporting date used when a job is given none; ages and date validity are judged on it.
DEFAULT_AS_OF = _dt.date(2025, 6, 30)

AS_OF_CONF = "duesrecon.asOf"
OUTPUT_DIR_CONF = "duesrecon.outputDir"
STREAM_DIR_CONF = "duesrecon.streamDir"
BROADCAST_ROWS_CONF = "duesrecon.broadcastRowLimit"
DEFAULT_BROADCAST_ROWS = 200_000
HOT_KEY_ROWS_CONF = "duesrecon.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000


def resolve_as_of(spark: SparkSession | None, as_of=None) -> _dt.date:
    """Return the reference date: the argument, else the session setting, else the default."""
    if as_of is None and spark is not None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; all intermediate tables go there."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: the session setting, else a folder under the checkpoint root."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else work_root(spark) + "/duesrecon-output"


def stream_root(spark: SparkSession) -> str:
    """Folder for stream checkpoints and outputs: the session setting, else under the
    checkpoint root."""
    configured = spark.conf.get(STREAM_DIR_CONF, None)
    return configured.rstrip("/") if configured else work_root(spark) + "/duesrecon-streams"


def broadcast_row_limit(spark: SparkSession | None) -> int:
    """Largest fee schedule, in rows, that is shipped whole to every task."""
    if spark is None:
        return DEFAULT_BROADCAST_ROWS
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def hot_key_rows(spark: SparkSession | None) -> int:
    """Rows above which one key's rows are kept out of shuffles (see ``operators.keys``)."""
    if spark is None:
        return DEFAULT_HOT_KEY_ROWS
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
