"""Jobs around the quarantines: repeated keys, invalid dates, unknown and silent members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesrecon.operators import cleaning, keys
from duesrecon.plans import common
from duesrecon.settings import resolve_as_of
from duesrecon.sources.sinks import read_dataset, write_dataset
from duesrecon.sources.tables import read_table


def drop_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose member number is held by exactly one row."""
    return keys.drop_repeated_keys(common.members(spark, data_dir), "member_id")


def _write_and_read(spark: SparkSession, data_dir: str, df: DataFrame, job: str, dataset: str, as_of=None) -> DataFrame:
    """Write a quarantine dataset (replacing the previous one) and return it as written."""
    path = write_dataset(df, f"{common.job_output(spark, job, data_dir, as_of)}/{dataset}")
    return read_dataset(spark, path, df.schema)


def duplicate_member_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row of a repeated member number, as read; written as a quarantine."""
    rows = keys.repeated_key_rows(common.members(spark, data_dir), "member_id")
    return _write_and_read(spark, data_dir, rows, "duplicate_member_quarantine", "duplicate_members")


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member numbers held by more than one member row, with how many."""
    return keys.repeated_keys(common.members(spark, data_dir), "member_id", "rows")


def repeated_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments booked more than once for the same member and period."""
    return keys.repeated_key_rows(common.payments(spark, data_dir), ["member_id", "period"])


def repeated_payer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments dropped because their member number pays more than once."""
    return keys.repeated_key_rows(common.payments(spark, data_dir), "member_id")


def _duplicate_member_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    repeated = keys.repeated_keys(common.members(spark, data_dir), "member_id")
    return keys.rows_for_keys(common.payments(spark, data_dir), keys.few_keys(repeated), "member_id")


def duplicate_member_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of member numbers that repeat in the register (report only); written as a
    quarantine."""
    rows = _duplicate_member_payments(spark, data_dir)
    return _write_and_read(spark, data_dir, rows, "duplicate_member_payments", "duplicate_payments")


def _invalid_birth_dates(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    kept = keys.drop_repeated_keys(common.members(spark, data_dir), "member_id")
    return cleaning.split_by_date(kept, "birth_date", resolve_as_of(spark, as_of))[1]


def invalid_birth_date_quarantine(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Deduplicated members whose birth date is missing, unparseable or in the future;
    written as a quarantine."""
    rows = _invalid_birth_dates(spark, data_dir, as_of)
    return _write_and_read(spark, data_dir, rows, "invalid_birth_date_quarantine", "invalid_birth_dates", as_of)


def quarantine_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of member numbers paying once; payments of repeated members are written to
    the payment quarantine as a side output."""
    write_dataset(_duplicate_member_payments(spark, data_dir), common.job_output(spark, "quarantine_duplicates", data_dir) + "/duplicate_payments")
    return keys.drop_repeated_keys(common.payments(spark, data_dir), "member_id")


def quarantine_bad_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Deduplicated members with a valid birth date; the rest are written to the birth-date
    quarantine, even when there are none."""
    as_of = resolve_as_of(spark, as_of)
    kept = keys.drop_repeated_keys(common.members(spark, data_dir), "member_id")
    valid, invalid = cleaning.split_by_date(kept, "birth_date", as_of)
    write_dataset(invalid, common.job_output(spark, "quarantine_bad_dates", data_dir, as_of) + "/invalid_birth_dates")
    return valid


def rows_for_keys(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Payments of members quarantined for an invalid birth date (semi join on member number)."""
    rejected = _invalid_birth_dates(spark, data_dir, as_of)
    return keys.rows_for_keys(common.payments(spark, data_dir), rejected, "member_id")


def invalid_date_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Payments whose paid date is missing, unparseable or after the reference date."""
    return cleaning.invalid_date_rows(common.payments(spark, data_dir), "paid_date", resolve_as_of(spark, as_of))


def valid_date_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Payments whose paid date parses and is not after the reference date, parsed."""
    return cleaning.valid_date_rows(common.payments(spark, data_dir), "paid_date", resolve_as_of(spark, as_of))


def unknown_member_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments booked to member numbers absent from the register."""
    return keys.rows_without_keys(common.payments(spark, data_dir), common.members(spark, data_dir), "member_id")


def members_without_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered members with no payment at all."""
    return keys.rows_without_keys(common.members(spark, data_dir), common.payments(spark, data_dir), "member_id")


def drop_repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order key occurs once: the repeated-key removal on a large table."""
    return keys.drop_repeated_keys(read_table(spark, data_dir, "lineitem"), "l_orderkey")
