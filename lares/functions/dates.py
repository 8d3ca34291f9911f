"""Parsing of month-first interview dates and Portuguese month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lares.functions.recode import col

# Full lower-case Portuguese month names, January to December.
MONTH_NAMES_PT = ("janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho",
                  "agosto", "setembro", "outubro", "novembro", "dezembro")

# Accepted month-first layouts as (pattern, replacement to year-month-day).
MDY_LAYOUTS = (
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2"),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "$3-$1-$2"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "20$3-$1-$2"),
    (r"^(\d{2})(\d{2})(\d{4})$", "$3-$1-$2"),
)


def parse_mdy(text: str | Column) -> Column:
    """Month-first date text to a date; unknown layouts and impossible dates give NULL.

    Accepts M/D/YYYY, M-D-YYYY (one or two digit month and day), M/D/YY (year
    2000+YY) and MMDDYYYY, after trimming white space.
    """
    t = F.btrim(col(text), F.lit(" \t\n\v\f\r"))
    iso = None
    for pattern, repl in MDY_LAYOUTS:
        cond = t.rlike(pattern)
        value = F.regexp_replace(t, pattern, repl)
        iso = F.when(cond, value) if iso is None else iso.when(cond, value)
    return F.try_to_date(iso, "yyyy-M-d")


def period_of(date: str | Column) -> Column:
    """``yyyyMM`` period code of a date as an int."""
    d = col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_name_pt(date: str | Column) -> Column:
    """Full lower-case Portuguese month name of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_PT]), F.month(col(date)))


def utc_day(timestamp: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(timestamp)) / 86400).cast("int"))
