"""Running products over ordered series, with strict missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def strict_product(value: Column, window: WindowSpec) -> Column:
    """Product of ``value`` over the window frame; NULL if the frame holds a NULL.

    Spark's ``product`` skips NULLs, so the count of known values guards it.
    """
    known = F.count(value).over(window) == F.count(F.lit(1)).over(window)
    return F.when(known, F.product(value).over(window))


def running_product(value: Column, partition: list[str], order: list[Column]) -> Column:
    """Strict cumulative product from the first row in ``order`` to the current one."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return strict_product(value, w)
