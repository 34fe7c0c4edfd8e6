"""Repeated-key handling: keep or reject every row of a key that occurs more than once.

Rows are shuffled once by key and counted in a window, which would send every row of a hot key,
such as a group account, to a single task.  Hot keys are therefore found first from map-side
partial counts, and their rows are annotated where they are read.

Null is one key value: two rows with a null key repeat each other.  To keep that exact and
still join on a plain equality, each key column is compared as ``coalesce(key, sentinel)``
plus a check that both sides agree on being null.  For a single numeric key with sentinel -1
this is the value the key is later filled with, so the output is already partitioned for the
following join on the filled key.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_PREFIX = "__key"
NULL_PREFIX = "__keynull"


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _sentinel(data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(-1).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.DateType):
        return F.lit(_dt.date(1970, 1, 1))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(_dt.datetime(1970, 1, 1)).cast(data_type)
    if isinstance(data_type, T.BinaryType):
        return F.lit(b"").cast("binary")
    raise TypeError(f"unsupported key type {data_type.simpleString()}")


def with_key_helpers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``__key{i}`` (the key with nulls replaced by a sentinel) and ``__keynull{i}``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for i, k in enumerate(keys):
        cols.append(F.coalesce(F.col(k), _sentinel(types[k])).alias(f"{KEY_PREFIX}{i}"))
        cols.append(F.col(k).isNull().alias(f"{NULL_PREFIX}{i}"))
    return df.select("*", *cols)


def helper_columns(n: int) -> list[str]:
    return [f"{p}{i}" for i in range(n) for p in (KEY_PREFIX, NULL_PREFIX)]


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join of ``df`` against the key values of ``other``, null matching null.

    Returns ``df`` with the helper columns of :func:`with_key_helpers` still attached.
    """
    keys = _as_list(keys)
    left = df if f"{KEY_PREFIX}0" in df.columns else with_key_helpers(df, keys)
    # Distinct keys only: partial aggregation collapses a hot key before any shuffle.
    right = with_key_helpers(other.select(*keys).distinct(), keys).select(
        *[F.col(c).alias("r" + c) for c in helper_columns(len(keys))]
    )
    cond = None
    for i in range(len(keys)):
        eq = F.col(f"{KEY_PREFIX}{i}") == F.col(f"r{KEY_PREFIX}{i}")
        ln, rn = F.col(f"{NULL_PREFIX}{i}"), F.col(f"r{NULL_PREFIX}{i}")
        # Written as a disjunction so it stays a residual test and the equi-join keys remain
        # the sentinel-filled columns alone.
        same_null = (ln & rn) | (~ln & ~rn)
        term = eq & same_null
        cond = term if cond is None else cond & term
    return left.join(right, on=cond, how=how)


def key_counts(df: DataFrame, keys: str | Sequence[str], name: str = "rows") -> DataFrame:
    """One row per key value (null included as a value) with the number of rows holding it."""
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


# Keys held by more rows than this are handled without shuffling their rows.
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Largest number of hot keys shipped whole to every task; beyond it they are joined by shuffle.
HOT_KEYS_BROADCAST_LIMIT = 1_000_000
# About so many rows are counted in one task, so that its memory does not grow with the table.
ROWS_PER_TASK = 500_000


@dataclass
class KeyCounts:
    """Rows annotated with how many rows hold their key (column ``name``).

    ``cold`` holds rows of keys held by at most the hot-key threshold, partitioned by the
    sentinel-filled key for the following join; ``hot`` holds the rows of hotter keys, which
    are never shuffled (``None`` when there are none), and ``hot_keys`` those keys.
    """

    cold: DataFrame
    hot: DataFrame | None
    hot_keys: DataFrame | None
    broadcast_hot: bool

    def all(self) -> DataFrame:
        return self.cold if self.hot is None else self.cold.unionByName(self.hot)


def _key_condition(key_cols: list[str]) -> Column:
    cond = None
    for c in key_cols:
        term = F.col(c) == F.col("r" + c)
        cond = term if cond is None else cond & term
    return cond


def hot_key_probe(df: DataFrame, keys: str | Sequence[str], hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """One row, ``hot_keys`` and ``rows``: how many keys are held by more than ``hot_key_rows`` rows, and all rows.

    A lazy aggregate over the key columns only, so several probes (and other checks) can be
    collected together in one job.
    """
    keys = _as_list(keys)
    key_cols = [f"{KEY_PREFIX}{i}" for i in range(len(keys))]
    counts = with_key_helpers(df.select(*keys), keys).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__total"))
    return counts.agg(
        F.count_if(F.col("__total") > hot_key_rows).cast("bigint").alias("hot_keys"), F.coalesce(F.sum("__total"), F.lit(0).cast("bigint")).alias("rows")
    )


def count_keys(
    df: DataFrame,
    keys: str | Sequence[str],
    name: str = "__held",
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    probed: tuple[int, int] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> KeyCounts:
    """Annotate every row of ``df`` with the number of rows holding its key (null as one value).

    Rows are counted in a window over the sentinel-filled key, with one count per pattern of null
    key columns, so they come out partitioned and sorted for a following join on that key.

    A key held by more than ``hot_key_rows`` rows (a group account, say) would put all of its
    rows in one task of that window.  Such keys are found first with one small aggregate; there
    are at most ``rows / hot_key_rows`` of them, and they are broadcast (after checking their
    number) so that their rows are annotated where they are read, without a shuffle.  Pass
    ``probed``, the two values of :func:`hot_key_probe`, when they are already known.

    Large tables are dealt over as many tasks as ``rows_per_task`` asks for, and joins on the key
    that follow keep that number.
    """
    keys = _as_list(keys)
    n = len(keys)
    base = with_key_helpers(df, keys)
    pattern = F.lit(0)
    for i in range(n):
        pattern = pattern + F.col(f"{NULL_PREFIX}{i}").cast("int") * F.lit(1 << i)
    base = base.withColumn("__pattern", pattern)
    key_cols = [f"{KEY_PREFIX}{i}" for i in range(n)]
    patterns = [F.count_if(F.col("__pattern") == j) for j in range(1 << n)]
    counted = [F.array(*[p.over(Window.partitionBy(*key_cols)) for p in patterns]).alias("__counts")]
    held = F.element_at(F.col("__counts"), F.col("__pattern") + 1)
    out = [*[F.col(f"`{c}`") for c in df.columns], *helper_columns(n), held.alias(name)]

    n_hot, n_rows = probed or hot_key_probe(df, keys, hot_key_rows).first()
    tasks = math.ceil(n_rows / rows_per_task)

    def annotated(rows: DataFrame) -> DataFrame:
        # Smaller tables are left to adaptive execution, which uses all cores.
        dealt = rows.repartition(tasks, *key_cols) if tasks > df.sparkSession.sparkContext.defaultParallelism else rows
        return dealt.select("*", *counted).select(*out)

    # A key is hot by its total, but rows are judged by the count of their own key: a null key and a
    # real one equal to the sentinel share a total, and only one of them may be held by many rows.
    counts = base.groupBy(*key_cols).agg(F.array(*patterns).alias("__counts"), F.count(F.lit(1)).alias("__total"))
    right = counts.select(*[F.col(c).alias("r" + c) for c in key_cols], "__counts", "__total")
    cond = _key_condition(key_cols)
    hot_keys = right.where(F.col("__total") > hot_key_rows)
    own_hot = held > hot_key_rows
    if n_hot == 0:
        return KeyCounts(annotated(base), None, None, False)
    small = n_hot <= HOT_KEYS_BROADCAST_LIMIT
    hot_side = F.broadcast(hot_keys) if small else hot_keys
    cold_rows = base.join(hot_side, on=cond & own_hot, how="left_anti")
    # Rows that only share the sentinel with a hot key stay here, whole, so their own count is right.
    cold = annotated(cold_rows)
    hot = base.join(hot_side, on=cond & own_hot, how="inner").select(*out)
    return KeyCounts(cold, hot, hot_keys.select(*[F.col("r" + c).alias(c) for c in key_cols]), small)


def split_by_key_count(
    df: DataFrame,
    keys: str | Sequence[str],
    keep_helpers: bool = False,
    counted: KeyCounts | None = None,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    probed: tuple[int, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(rows of keys held once, rows of keys held more than once)``.

    The two outputs partition ``df`` and come from one count (pass ``counted`` to reuse one).
    Rows of hot keys are always repeated, so the kept side comes only from the cold rows and
    keeps their partitioning.  With ``keep_helpers`` the sentinel key columns stay attached for
    a following join on the filled key.
    """
    keys = _as_list(keys)
    if counted is None:
        counted = count_keys(df, keys, hot_key_rows=hot_key_rows, probed=probed)
    out_cols = [F.col(f"`{c}`") for c in df.columns + (helper_columns(len(keys)) if keep_helpers else [])]
    kept = counted.cold.where(F.col("__held") == 1).select(*out_cols)
    rejected = counted.cold.where(F.col("__held") > 1).select(*out_cols)
    if counted.hot is not None:
        rejected = rejected.unionByName(counted.hot.select(*out_cols))
    return kept, rejected


def rows_held_once(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose key is held by exactly one row, from a single aggregate; null is one key value.

    The smallest value of a column in one row is that row's own.  Each task combines the rows of a key
    before the shuffle, so a key held by very many rows needs no care.
    """
    keys = _as_list(keys)
    values = [F.min(F.col(f"`{c}`")).alias(c) for c in df.columns if c not in keys]
    held = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__held"), *values)
    return held.where(F.col("__held") == 1).select(*[F.col(f"`{c}`") for c in df.columns])


def drop_repeated_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose key is held by exactly one row. No copy of a repeated key survives."""
    return split_by_key_count(df, keys)[0]


def repeated_key_rows(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Every row whose key is held by more than one row, copies kept."""
    return split_by_key_count(df, keys)[1]


def repeated_keys(df: DataFrame, keys: str | Sequence[str], name: str = "rows") -> DataFrame:
    """Key values held by more than one row, with how many rows hold each."""
    return key_counts(df, keys, name).where(F.col(name) > 1)


def few_keys(key_rows: DataFrame) -> DataFrame:
    """``key_rows``, expected to be few, marked for a join that does not sort the other side.

    They go to every task or, beyond a limit, into a hash table for each range of keys.
    """
    return key_rows.hint("broadcast" if key_rows.count() <= HOT_KEYS_BROADCAST_LIMIT else "shuffle_hash")


def rows_for_keys(df: DataFrame, key_rows: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``key_rows``; null matches null.

    A semi join: each row appears at most once however often its key repeats, and an empty
    key set selects nothing.
    """
    keys = _as_list(keys)
    return null_safe_semi_join(df, key_rows, keys).select(*df.columns)


def rows_without_keys(df: DataFrame, key_rows: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not appear in ``key_rows``; null matches null."""
    keys = _as_list(keys)
    return null_safe_semi_join(df, key_rows, keys, how="left_anti").select(*df.columns)


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "left", broadcast_other: bool = False
) -> DataFrame:
    """Join ``df`` to ``other`` on ``keys`` with null matching null, keeping the columns of
    ``df`` (plus key helpers) and the non-key columns of ``other``.  ``broadcast_other`` is
    for an ``other`` whose size the caller has bounded."""
    keys = _as_list(keys)
    extra = [c for c in other.columns if c not in keys]
    right = with_key_helpers(other, keys).select(
        *[F.col(c).alias("r" + c) for c in helper_columns(len(keys))], *extra
    )
    left = df if f"{KEY_PREFIX}0" in df.columns else with_key_helpers(df, keys)
    cond = None
    for i in range(len(keys)):
        ln, rn = F.col(f"{NULL_PREFIX}{i}"), F.col(f"r{NULL_PREFIX}{i}")
        term = (F.col(f"{KEY_PREFIX}{i}") == F.col(f"r{KEY_PREFIX}{i}")) & ((ln & rn) | (~ln & ~rn))
        cond = term if cond is None else cond & term
    joined = left.join(F.broadcast(right) if broadcast_other else right, on=cond, how=how)
    return joined.drop(*["r" + c for c in helper_columns(len(keys))])
