"""Dates, instants and amounts.

``utc_date`` reads the calendar date of an instant in UTC whatever the session
time zone is, by going through the epoch, so results never depend on where
the job runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_DATE = "dd-MMM-yy"

# Python strptime formats of the documents and the Spark patterns that read them.
DATE_FORMATS = {
    "%y%m%d": "yyMMdd",
    "%d%b%Y": "dMMMyyyy",
    "%d-%b-%Y": "d-MMM-yyyy",
    "%d.%m.%Y": "dd.MM.yyyy",
}

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_instant(day: str | _dt.date) -> Column:
    """Midnight UTC of a calendar day as a timestamp literal."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def six_digit(c: Column) -> Column:
    """Keep a value only when it is exactly six ASCII digits (``yyMMdd``)."""
    return F.when(c.rlike("^[0-9]{6}$"), c)


def parse_date(c: Column, spark_pattern: str) -> Column:
    """Read a date with a Spark pattern; NULL when it does not parse."""
    if spark_pattern == "yyMMdd":
        c = six_digit(c)
    return F.try_to_date(c, spark_pattern)


def normalize_date(c: Column, spark_pattern: str) -> Column:
    """Parse a document date and print it as ``05-Mar-24``; NULL when invalid."""
    return F.date_format(parse_date(c, spark_pattern), OUTPUT_DATE)


def parse_amount(c: Column, scale: int = 3, precision: int = 20) -> Column:
    """Amount text to a decimal.

    The last ``.`` or ``,`` followed by at most two digits and then the end is
    the decimal mark; every other separator groups thousands.  Text that does
    not convert gives NULL.
    """
    m = r"^(.*)[.,]([0-9]{0,2})$"
    has_mark = c.rlike(m)
    whole = F.when(has_mark, F.regexp_extract(c, m, 1)).otherwise(c)
    frac = F.when(has_mark, F.regexp_extract(c, m, 2)).otherwise(F.lit(""))
    digits = F.regexp_replace(whole, "[.,]", "")
    ok = digits.rlike("^[0-9]+$") & frac.rlike("^[0-9]*$")
    text = F.concat(digits, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    return F.when(ok, text.try_cast(f"decimal({precision},{scale})"))
