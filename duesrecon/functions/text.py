"""Text standardization: spaces deleted, first character title case, the rest lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: Column | str) -> Column:
    """Delete every U+0020 and capitalize, so case and spacing variants coincide.

    Only the plain space goes: tabs and no-break spaces stay and do not start a new word.
    Null stays null; text of only spaces becomes empty.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.replace(c, F.lit(" "), F.lit("")))


def capitalize_name(name: str) -> str:
    """The same rule for a column header or other driver-side text."""
    return name.replace(" ", "").capitalize()
