"""Banding of ages, incomes and map values into labelled classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lares.functions.recode import col

# Age bands of the housing model, closed on both ends: (low, high, label).
AGE_BANDS = ((24, 29, "24-29"), (30, 39, "30-39"), (40, 64, "40-64"))

# Upper edges of income bands 1..4 in currency units per month; band 1 starts
# at 0 inclusive, each band includes its upper edge, band 5 is above 9000.
INCOME_BAND_EDGES = (1800.0, 2600.0, 4000.0, 9000.0)

# Map classes of demand: class 1 is "no data" (demand <= 0), then right-closed
# classes split at these values, the last open-ended.
DEMAND_CLASS_BREAKS = (0.0, 2000.0, 4000.0, 6000.0, 8000.0, 10000.0)
DEMAND_CLASS_LABELS = ("no data", "0-2000", "2000-4000", "4000-6000", "6000-8000",
                       "8000-10000", "10000+")


def band_ranges(c: str | Column, bands: Sequence[tuple] = AGE_BANDS) -> Column:
    """Label of the closed range ``[low, high]`` holding the value; NULL outside all."""
    c = col(c)
    expr = None
    for low, high, label in bands:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_thresholds(c: str | Column, edges: Sequence[float] = INCOME_BAND_EDGES,
                    lowest: float = 0.0) -> Column:
    """Band number 1..len(edges)+1: ``[lowest, e1]``, ``(e1, e2]``, ..., ``> e_last``.

    Values below ``lowest`` and NULL give NULL.
    """
    c = col(c)
    expr = F.when(c < lowest, F.lit(None).cast("int"))
    for i, edge in enumerate(edges, start=1):
        expr = expr.when(c <= edge, F.lit(i))
    return expr.when(c > edges[-1], F.lit(len(edges) + 1))


def cut_breaks(c: str | Column, breaks: Sequence[float] = DEMAND_CLASS_BREAKS) -> Column:
    """Right-closed class number: 1 for ``<= breaks[0]``, ``k+1`` for ``(b_{k-1}, b_k]``,
    ``len(breaks)+1`` above the last break; NULL for NULL."""
    c = col(c)
    expr = F.when(c <= breaks[0], F.lit(1))
    for i, b in enumerate(breaks[1:], start=2):
        expr = expr.when(c <= b, F.lit(i))
    return expr.when(c > breaks[-1], F.lit(len(breaks) + 1))


def class_label(class_no: str | Column, labels: Sequence[str] = DEMAND_CLASS_LABELS) -> Column:
    """Label of a 1-based class number."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), col(class_no).cast("int"))
