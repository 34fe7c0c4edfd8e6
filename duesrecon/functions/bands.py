"""Age band labels of the fee schedule: ``a-b`` (both ends included) or ``n+`` (from n+1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HYPHEN_BAND = r"\A([0-9]+)-([0-9]+)\z"
FIRST_DIGITS = r"([0-9]+)"


def _label(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(" "), F.lit(""))


def band_label_is_valid(col: Column | str) -> Column:
    """True when the label parses: with a hyphen, exactly ``digits-digits``; otherwise a plus
    sign and at least one digit.  A null label is invalid.  Never null."""
    label = _label(col)
    hyphen_ok = label.rlike(HYPHEN_BAND)
    plus_ok = label.contains("+") & label.rlike("[0-9]")
    ok = F.when(label.contains("-"), hyphen_ok).otherwise(plus_ok)
    return F.coalesce(ok, F.lit(False))


def band_bounds_fit(col: Column | str) -> Column:
    """True when the label parses and its bounds fit an integer, so that :func:`band_bounds` does not fail.  Never null."""
    label, largest = _label(col), F.lit(2**31 - 1)
    low, high, first = (F.regexp_extract(label, form, i).try_cast("bigint") for form, i in ((HYPHEN_BAND, 1), (HYPHEN_BAND, 2), (FIRST_DIGITS, 1)))
    fits = F.when(label.contains("-"), (low <= largest) & (high <= largest)).otherwise(first < largest)
    return band_label_is_valid(col) & F.coalesce(fits, F.lit(False))


def band_bounds(col: Column | str) -> Column:
    """``struct<min_age int, max_age int>`` of a label; a null ``max_age`` means open.

    An unparseable or null label raises when the row is evaluated, so the job stops rather
    than reading the band as open.  A reversed band keeps its bounds and holds no age.
    """
    label = _label(col)
    low = F.regexp_extract(label, HYPHEN_BAND, 1).try_cast("int")
    high = F.regexp_extract(label, HYPHEN_BAND, 2).try_cast("int")
    plus_from = F.regexp_extract(label, FIRST_DIGITS, 1).try_cast("int") + F.lit(1)
    fail = F.raise_error(F.concat(F.lit("invalid age band label: "), F.coalesce(label, F.lit("<null>"))))
    bounds_ok = band_label_is_valid(col)
    hyphen_form = label.contains("-")
    min_age = (
        F.when(~bounds_ok, fail.cast("int"))
        .when(hyphen_form & low.isNotNull(), low)
        .when(~hyphen_form & plus_from.isNotNull(), plus_from)
        .otherwise(fail.cast("int"))
    )
    # A bound too large for an integer must not turn into an open band.
    max_age = F.when(hyphen_form & high.isNotNull(), high).when(hyphen_form, fail.cast("int"))
    return F.struct(min_age.alias("min_age"), max_age.alias("max_age"))


def band_holds(age: Column, min_age: Column, max_age: Column) -> Column:
    """The range test of the tier match; null bounds fail it."""
    return (min_age <= age) & (max_age.isNull() | (age <= max_age)) & min_age.isNotNull()
