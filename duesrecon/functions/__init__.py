"""Column expressions: every one is a built-in Spark expression, evaluated inside codegen."""

from duesrecon.functions.ages import age_in_365_day_years
from duesrecon.functions.bands import band_bounds, band_label_is_valid
from duesrecon.functions.dates import EARLIEST_DATE, parse_day_month_year
from duesrecon.functions.flags import differs, fee_minus_paid
from duesrecon.functions.text import capitalize_name, clean_text

__all__ = [
    "EARLIEST_DATE",
    "age_in_365_day_years",
    "band_bounds",
    "band_label_is_valid",
    "capitalize_name",
    "clean_text",
    "differs",
    "fee_minus_paid",
    "parse_day_month_year",
]
