"""Standardization of raw tables and the birth-date quarantine split."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesrecon.functions.dates import is_valid_date, parse_day_month_year
from duesrecon.functions.text import capitalize_name, clean_text

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def _missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def fill_missing(df: DataFrame, value: int = -1, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Replace missing numbers (null, and NaN in floating columns) with ``value``.

    Text, dates and other columns, and those named in ``exclude``, are left alone, so a gap
    in a text column stays null.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, NUMERIC) and f.name not in exclude:
            c = F.when(_missing(f), F.lit(value).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def normalize_text(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Apply :func:`clean_text` to every string column not in ``exclude``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and f.name not in exclude:
            c = clean_text(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by deleting spaces and capitalizing; a collision fails.

    Names are compared case-insensitively, because Spark resolves them that way.
    """
    new = [capitalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        key = name.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} both normalize to {name!r}")
        seen[key] = old
    return df.toDF(*new)


def standardize_table(df: DataFrame) -> DataFrame:
    """Missing numbers to -1, then column names, then text values, in that order."""
    return df.transform(fill_missing).transform(normalize_headers).transform(normalize_text)


def split_by_date(
    df: DataFrame, date_column: str, as_of: _dt.date, parsed_column: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse ``date_column`` and return ``(valid, invalid)``; the two partition ``df``.

    Valid rows have a date that parses and is not after ``as_of``.  By default the parsed
    date replaces the text in both outputs; with ``parsed_column`` the text stays and the
    parsed date is added under that name.
    """
    dtype = df.schema[date_column].dataType
    parsed = parse_day_month_year(F.col(f"`{date_column}`"), dtype)
    if parsed_column is None:
        out = df.withColumn(date_column, parsed)
        check = F.col(f"`{date_column}`")
    else:
        out = df.withColumn(parsed_column, parsed)
        check = F.col(f"`{parsed_column}`")
    ok = is_valid_date(check, as_of)
    return out.where(ok), out.where(~ok)


def valid_date_rows(df: DataFrame, date_column: str, as_of: _dt.date) -> DataFrame:
    """Rows whose date parses and is on or before ``as_of``, with the text replaced by the date."""
    return split_by_date(df, date_column, as_of)[0]


def invalid_date_rows(
    df: DataFrame, date_column: str, as_of: _dt.date, parsed_column: str = "parsed_date"
) -> DataFrame:
    """Rows whose date is missing, unparseable or after ``as_of``; the text is kept and the
    parsed value (null when it does not parse) is added as ``parsed_column``."""
    return split_by_date(df, date_column, as_of, parsed_column)[1]


def has_missing(df: DataFrame) -> Column:
    """An aggregate expression: true when any cell is null, or NaN in a floating column."""
    tests = [_missing(f) for f in df.schema.fields]
    if not tests:
        return F.lit(False)
    any_cell = tests[0]
    for t in tests[1:]:
        any_cell = any_cell | t
    return F.coalesce(F.max(any_cell), F.lit(False))


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``(table_name, column_name, rows, missing)`` from a single scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__m{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"), F.inline(pairs)
    ).select("table_name", "column_name", "rows", "missing")
