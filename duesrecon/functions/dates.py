"""Parsing of day.month.year dates as typed into the register."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The whole text must be one or two digit day and month and a four digit year, no spaces.
DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
# Earliest date that counts as real; older ones are treated as unusable.
EARLIEST_DATE = _dt.date(1677, 9, 22)


def parse_day_month_year(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """Parse ``d.M.yyyy`` text into a date; anything else, or an impossible date, is null.

    Dates and timestamps already typed as such pass through as dates.  The shape guard keeps
    out forms the Spark parser would otherwise accept (three-digit days, padded text).
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        parsed = c.cast("date")
        return F.when(parsed >= F.lit(EARLIEST_DATE), parsed)
    text = c.cast("string")
    parsed = F.try_to_date(text, "d.M.yyyy")
    return F.when(text.rlike(DATE_SHAPE) & (parsed >= F.lit(EARLIEST_DATE)), parsed)


def is_valid_date(parsed: Column, as_of: _dt.date) -> Column:
    """True when a parsed date exists and is not after the reference date; never null."""
    return F.coalesce(parsed <= F.lit(as_of), F.lit(False))
