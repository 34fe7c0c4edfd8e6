"""Member age in whole 365-day years."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_in_365_day_years(birth_date: Column | str, as_of: _dt.date) -> Column:
    """floor(days from birth to ``as_of`` / 365), or -1 when the birth date is null.

    This is deliberately not calendar age, and it uses floor so a future date is negative.
    """
    b = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    days = F.datediff(F.lit(as_of), b)
    return F.coalesce(F.floor(days / F.lit(365)).cast("int"), F.lit(-1))
