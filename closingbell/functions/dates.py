"""Session-date helpers."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date stamps in daily price file names: the current layout writes ddMMyyyy
# (sec_bhavdata_full_01082024.csv), the legacy layout ddMMMyyyy with an
# English month abbreviation (cm31JUL2024bhav.csv.zip). A name without either
# matches with empty groups.
_STAMPED_NAME = r"(?s)^(?:.*?(\d{2})(\d{2})(\d{4}).*|.*?(\d{2})([A-Za-z]{3})(\d{4}).*|.*)$"
_MONTH_NAMED = r"(?s)^(?:.*?(\d{2})([A-Za-z]{3})(\d{4}).*|.*)$"
_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def file_session_date(path: Column) -> Column:
    """The session date stamped in a price file's name; NULL when absent.

    Every price line asks for it, so the name is searched once, and the stamp
    is put in the order that a cast reads, which is faster than a date pattern.
    """
    name = file_name(path)
    # Eight digits that are no date leave the session to a stamp with a month name.
    return F.coalesce(_stamped_date(F.regexp_replace(name, _STAMPED_NAME, "$3$6-$2$5-$1$4")),
                      _stamped_date(F.regexp_replace(name, _MONTH_NAMED, "$3-$2-$1")))


def _stamped_date(stamp: Column) -> Column:
    """Year, month (a number or an English abbreviation) and day as a date; NULL when they are none."""
    stamp = F.lower(stamp)
    for number, month in enumerate(_MONTHS, 1):
        stamp = F.replace(stamp, F.lit(month), F.lit(f"{number:02d}"))
    return stamp.try_cast("date")


def parse_day_month_name_year(text: Column) -> Column:
    """Read ``01-Aug-2024`` or ``31-JUL-2024`` (month name in any case)."""
    return F.try_to_date(F.nullif(F.trim(text), F.lit("")), "dd-MMM-yyyy")


def week_start(d: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``d``."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    """First calendar day of the month holding ``d``."""
    return F.trunc(d, "month")


# Accepted spellings of a user-given date, tried in this order: Y-m-d, d-m-Y, d/m/Y, Y/m/d.
DATE_PATTERNS = ["yyyy-M-d", "d-M-yyyy", "d/M/yyyy", "yyyy/M/d"]
_PARAM_FORMATS = ["%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y", "%Y/%m/%d"]


def normalize_date(text: Column) -> Column:
    """Date text in the first of the accepted spellings that reads it; NULL when none does."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_date(trimmed, p) for p in DATE_PATTERNS])


def parse_date_param(value) -> datetime.date:
    """A job's date parameter (a date, or text in an accepted spelling) as a date; raises if unreadable."""
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    text = str(value).strip()
    for fmt in _PARAM_FORMATS:
        try:
            return datetime.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"unreadable date {value!r}; use YYYY-MM-DD, DD-MM-YYYY, DD/MM/YYYY or YYYY/MM/DD")


def date_param(value) -> Column:
    """A job's date parameter as a date literal."""
    return F.lit(parse_date_param(value))
