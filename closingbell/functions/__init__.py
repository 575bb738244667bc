"""Column-expression helpers shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from closingbell.functions.cleansing import clean_decimal, clean_integer, clean_text
from closingbell.functions.dates import (date_param, file_session_date, month_start, normalize_date,
                                         parse_date_param, parse_day_month_name_year, week_start)
from closingbell.functions.numeric import fit, pct_change, round_to_double
from closingbell.functions.formatting import indian_grouped, signed_fixed

__all__ = [
    "clean_decimal", "clean_integer", "clean_text", "date_param", "file_session_date", "month_start",
    "normalize_date", "parse_date_param",
    "parse_day_month_name_year", "week_start", "fit", "pct_change", "round_to_double",
    "indian_grouped", "signed_fixed",
]
