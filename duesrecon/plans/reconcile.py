"""The reconciliation: quarantine repeated keys and bad birth dates, standardize, match each
payment to the fee tiers of its period that hold the member's age, and flag discrepancies.

Order matters and follows the business rules: repeated member numbers go before birth dates
are checked (so a repeat with a bad date still disqualifies its twin), and both happen before
text is cleaned, so the quarantines show the data as received.

Shuffle plan: members are shuffled once by member number for the repeat test; the cleaned ids
are the sentinel-filled keys of that shuffle, so the payment-to-member join reuses the
partitioning.  Members of keys held by more than ``hot_key_rows`` rows are never shuffled (see
``operators.keys.count_keys``).  Payments are aggregated by their key, and only those whose key
is held once go on to the join.  The fee schedule is broadcast after a size
check; beyond the limit the tier join shuffles on ``(period, age)`` instead.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesrecon.functions.text import clean_text
from duesrecon.operators.cleaning import fill_missing, normalize_text, split_by_date
from duesrecon.operators.keys import (
    DEFAULT_HOT_KEY_ROWS,
    KEY_PREFIX,
    KeyCounts,
    count_keys,
    hot_key_probe,
    rows_for_keys,
    rows_held_once,
    split_by_key_count,
)
from duesrecon.operators.matching import (
    add_flags,
    age_band_join,
    clean_fees,
    enrich_payments,
    fee_schedule_probe,
    fee_tiers,
    oldest_possible_age,
    raise_for_bad_labels,
    report_projection,
    with_age,
)
from duesrecon.settings import DEFAULT_BROADCAST_ROWS


@dataclass
class Quarantines:
    """The three quarantines, as the rows were received (birth dates parsed in the last)."""

    duplicate_members: DataFrame
    duplicate_payments: DataFrame
    invalid_birth_dates: DataFrame
    valid_members: DataFrame
    persisted: list[DataFrame]

    def release(self) -> None:
        """Drop any tables persisted for this run."""
        for df in self.persisted:
            df.unpersist()


@dataclass
class Reconciliation:
    """All outputs of one reconciliation run, as lazy DataFrames."""

    result: DataFrame
    matched: DataFrame
    duplicate_members: DataFrame
    duplicate_payments: DataFrame
    invalid_birth_dates: DataFrame
    clean_members: DataFrame
    clean_payments: DataFrame
    clean_fees: DataFrame
    broadcast_fees: bool
    quarantines: Quarantines

    def release(self) -> None:
        """Drop any tables persisted for this run."""
        self.quarantines.release()


def _filled_from_key(df: DataFrame, key: str, helper_index: int) -> DataFrame:
    """Replace ``key`` by its sentinel-filled helper, so the shuffle partitioning carries
    over to the filled column, and drop the helpers."""
    helpers = [c for c in df.columns if c.startswith("__key")]
    filled = F.col(f"{KEY_PREFIX}{helper_index}").alias(key)
    return df.select(*[filled if c == key else F.col(c) for c in df.columns if c not in helpers])


def deduplicate_members(
    members: DataFrame, scope: Sequence[str] = (), counted: KeyCounts | None = None, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)`` by repeated member number; kept carries the key helpers."""
    return split_by_key_count(members, [*scope, "member_id"], keep_helpers=True, counted=counted, hot_key_rows=hot_key_rows)


# Text columns of the matched rows that come from the register and the payments; the pipeline
# cleans them after the joins, on matched rows only (cleaning does not touch the join keys).
MATCHED_TEXT = ["paid_date", "first_name", "last_name", "gender", "street", "city", "recorded_type"]


def fill_member_rows(valid_members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicated members with valid birth dates and missing numbers filled; text as read."""
    filled_id = _filled_from_key(valid_members, "member_id", len(scope))
    return fill_missing(filled_id, exclude=tuple(scope))


def clean_member_rows(valid_members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Fill and standardize deduplicated members with valid birth dates."""
    return normalize_text(fill_member_rows(valid_members, scope), exclude=tuple(scope))


def fill_payment_rows(
    payments: DataFrame,
    payment_key: Sequence[str] = ("member_id",),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Payments whose key is held once, with missing numbers filled; text as read."""
    return fill_missing(rows_held_once(payments, [*scope, *payment_key]), exclude=tuple(scope))


def clean_payment_rows(
    payments: DataFrame,
    payment_key: Sequence[str] = ("member_id",),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Payments whose key is held once, with missing numbers filled and text standardized."""
    filled = fill_payment_rows(payments, payment_key, scope)
    return normalize_text(filled, exclude=tuple(scope))


def match_payments(
    payments_filled: DataFrame,
    members_filled: DataFrame,
    fees_clean: DataFrame,
    as_of: _dt.date,
    broadcast_fees: bool,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Payments to members (inner), age, tier match, text cleaning and flags.

    Inputs need their numbers filled; their text may be raw or already clean, since cleaning
    is idempotent and is applied here to the matched rows only.
    """
    enriched = with_age(enrich_payments(payments_filled, members_filled, scope, how="inner"), as_of)
    matched = age_band_join(enriched, fee_tiers(fees_clean), as_of, broadcast_fees, scope)
    cleaned = matched.withColumns({c: clean_text(F.col(c)) for c in MATCHED_TEXT})
    return add_flags(cleaned)


def quarantine(
    members: DataFrame,
    payments: DataFrame,
    as_of: _dt.date,
    scope: Sequence[str] = (),
    persist: bool = False,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    probed: tuple[int, int] | None = None,
) -> Quarantines:
    """Repeated member numbers, payments of those members, and deduplicated members with an
    unusable birth date.  ``valid_members`` are the rest, with key helpers attached.

    With ``persist`` the register annotated with key counts is kept (memory and disk) for the
    run, so writing several outputs computes it once; call :meth:`Quarantines.release` after.
    """
    scope = list(scope)
    counted = count_keys(members, [*scope, "member_id"], hot_key_rows=hot_key_rows, probed=probed)
    persisted = []
    if persist:
        counted.cold = counted.cold.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(counted.cold)
    kept_members, duplicate_members = deduplicate_members(members, scope, counted)
    duplicate_members = duplicate_members.select(*members.columns)
    duplicate_payments = rows_for_keys(payments, duplicate_members, [*scope, "member_id"])
    valid_members, invalid_members = split_by_date(kept_members, "birth_date", as_of)
    return Quarantines(duplicate_members, duplicate_payments, invalid_members.select(*members.columns), valid_members, persisted)


def reconcile(
    members: DataFrame,
    fees: DataFrame,
    payments: DataFrame,
    as_of: _dt.date,
    payment_key: Sequence[str] = ("member_id",),
    scope: Sequence[str] = (),
    broadcast_row_limit: int = DEFAULT_BROADCAST_ROWS,
    fee_rows: int | None = None,
    persist: bool = False,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> Reconciliation:
    """Build the whole reconciliation lazily.

    ``payment_key`` decides which payments count as repeated: the member number alone by
    default, so a member paying for two periods loses both; pass ``("member_id", "period")``
    to keep one payment per member and period.  ``scope`` names columns (such as a source
    file) that separate independent data sets: every key and join includes them.

    The fee schedule is checked first (one small action), so an invalid band label fails
    before any output can be written.
    """
    scope = list(scope)
    # The fee labels and the hot keys of the register are checked together, in one job.
    probes = (
        fee_schedule_probe(fees).select(F.lit("fees").alias("probe"), F.col("rows").alias("a"), F.col("bad").alias("b"))
        .unionByName(hot_key_probe(members, [*scope, "member_id"], hot_key_rows).select(F.lit("members").alias("probe"), F.col("hot_keys").alias("a"), F.col("rows").alias("b")))
    )
    found = {r.probe: (r.a, r.b) for r in probes.collect()}
    raise_for_bad_labels(fees, found["fees"][1])
    if fee_rows is None:
        fee_rows = found["fees"][0]
    small_fees = fee_rows * (oldest_possible_age(as_of) + 1) <= broadcast_row_limit

    q = quarantine(members, payments, as_of, scope, persist, hot_key_rows, probed=found["members"])
    members_filled = fill_member_rows(q.valid_members, scope)
    payments_filled = fill_payment_rows(payments, payment_key, scope)
    fees_clean = clean_fees(fees, scope)

    flagged = match_payments(payments_filled, members_filled, fees_clean, as_of, small_fees, scope)
    result = report_projection(flagged, scope)
    return Reconciliation(
        result=result,
        matched=flagged,
        duplicate_members=q.duplicate_members,
        duplicate_payments=q.duplicate_payments,
        invalid_birth_dates=q.invalid_birth_dates,
        clean_members=normalize_text(members_filled, exclude=tuple(scope)),
        clean_payments=normalize_text(payments_filled, exclude=tuple(scope)),
        clean_fees=fees_clean,
        broadcast_fees=small_fees,
        quarantines=q,
    )


def write_reconciliation(rec: Reconciliation, out_dir: str, scope: Sequence[str] = ()) -> dict[str, str]:
    """Write the result (partitioned by period) and the three quarantines under ``out_dir``.

    Each output replaces its previous content, empty ones included, so a rerun after a stop
    leaves the same outputs.  Scope columns partition every output.
    """
    from duesrecon.sources.sinks import write_dataset

    scope = list(scope)
    paths = {
        "duplicate_members": write_dataset(rec.duplicate_members, f"{out_dir}/duplicate_members", scope),
        "duplicate_payments": write_dataset(rec.duplicate_payments, f"{out_dir}/duplicate_payments", scope),
        "invalid_birth_dates": write_dataset(rec.invalid_birth_dates, f"{out_dir}/invalid_birth_dates", scope),
        "result": write_dataset(rec.result, f"{out_dir}/result", [*scope, "period"]),
    }
    return paths
