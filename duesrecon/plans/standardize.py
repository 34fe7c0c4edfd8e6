"""Jobs that standardize the raw tables: parsing, filling, text cleaning, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.functions.ages import age_in_365_day_years
from duesrecon.functions.bands import band_bounds
from duesrecon.functions.dates import parse_day_month_year
from duesrecon.operators import cleaning
from duesrecon.operators import matching
from duesrecon.plans import common
from duesrecon.plans.reconcile import clean_member_rows, clean_payment_rows, deduplicate_members
from duesrecon.settings import resolve_as_of


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row with its birth date parsed; anything not a real d.M.yyyy date is null."""
    m = common.members(spark, data_dir)
    return m.select("member_id", "birth_date", parse_day_month_year(F.col("birth_date")).alias("parsed_date"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with missing numbers replaced by -1; text and dates untouched."""
    return cleaning.fill_missing(common.payments(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with every text column stripped of spaces and capitalized."""
    return cleaning.normalize_text(common.members(spark, data_dir))


def member_age(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every member row with its age in whole 365-day years, -1 for an unusable birth date."""
    as_of = resolve_as_of(spark, as_of)
    m = common.members(spark, data_dir)
    return m.select(
        "member_id", "birth_date", age_in_365_day_years(parse_day_month_year(F.col("birth_date")), as_of).alias("age")
    )


def parse_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fee row with the lowest and highest age of its band; a bad label fails."""
    f = common.fees(spark, data_dir)
    b = band_bounds(F.col("age_band"))
    return f.select("member_type", "period", "age_band", b["min_age"].alias("min_age"), b["max_age"].alias("max_age"))


def invalid_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee rows whose band label cannot be parsed; any row here must stop a reconciliation."""
    return matching.invalid_band_rows(common.fees(spark, data_dir))


def clean_members(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The register as the reconciliation uses it: unique ids, valid dates, filled, cleaned."""
    as_of = resolve_as_of(spark, as_of)
    kept, _ = deduplicate_members(common.members(spark, data_dir))
    valid, _ = cleaning.split_by_date(kept, "birth_date", as_of)
    return clean_member_rows(valid)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of member numbers paying once, filled and cleaned."""
    return clean_payment_rows(common.payments(spark, data_dir))


def clean_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee schedule standardized, with each band parsed."""
    return matching.clean_fees(common.fees(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fee rows with the tier type named ``expected_type`` for the join."""
    return matching.fee_tiers(clean_fees(spark, data_dir))


def standardize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw register with numbers filled, names and text normalized."""
    return cleaning.standardize_table(common.members(spark, data_dir))


def _tables(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [
        ("members", common.members(spark, data_dir)),
        ("fees", common.fees(spark, data_dir)),
        ("payments", common.payments(spark, data_dir)),
    ]


def has_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table, whether any cell is missing."""
    parts = [df.agg(F.lit(name).alias("table_name"), cleaning.has_missing(df).alias("has_missing")) for name, df in _tables(spark, data_dir)]
    return reduce(DataFrame.unionByName, parts)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of each input table, the row count and the number of null cells."""
    parts = [cleaning.missing_counts(df, name) for name, df in _tables(spark, data_dir)]
    return reduce(DataFrame.unionByName, parts)
