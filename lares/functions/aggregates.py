"""Aggregates with the missing-value rules of the analyses.

Spark's ``sum``, ``max`` and ``product`` skip NULLs. The survey analyses need
the other convention: one unknown value makes the aggregate unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lares.functions.recode import col


def all_known(c: str | Column) -> Column:
    """True when no input row of the group (or window frame) has NULL in ``c``."""
    return F.count(col(c)) == F.count(F.lit(1))


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL when any input is NULL."""
    return F.when(all_known(c), F.sum(col(c)))


def strict_max(c: str | Column) -> Column:
    """Maximum that is NULL when any input is NULL."""
    return F.when(all_known(c), F.max(col(c)))


def share(part: str | Column, whole: str | Column) -> Column:
    """``part / whole``, NULL when the whole is 0 or NULL."""
    return F.try_divide(col(part), col(whole))
