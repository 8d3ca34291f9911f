"""Long-to-wide, wide-to-long and grid completion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wider(long: DataFrame, ids: Sequence[str], key: str, values: Sequence,
                value: str) -> DataFrame:
    """One row per ``ids``, one column per declared key value; absent cells NULL.

    Duplicate cells are an error rather than silently combined.
    """
    first = F.first(value, ignorenulls=False)
    dup = F.count(F.lit(1)) > 1
    guarded = F.when(dup, F.raise_error(F.lit(f"duplicate cells in pivot on {key}"))) \
        .otherwise(first)
    return long.groupBy(*ids).pivot(key, list(values)).agg(guarded)


def unpivot_longer(wide: DataFrame, ids: Sequence[str], columns: Sequence[str],
                   key: str, value: str) -> DataFrame:
    """One row per ``ids`` and column, keeping NULL cells."""
    return wide.unpivot(list(ids), list(columns), key, value)


def complete_grid(rows: DataFrame, cells: DataFrame, ids: Sequence[str], key: str,
                  levels: Sequence, value: str, fill) -> DataFrame:
    """Every distinct ``ids`` row of ``rows`` gets one row per level of ``key``.

    ``cells`` (``ids``, ``key``, ``value``) fill the grid; missing cells and NULL
    values become ``fill``. The grid is generated per id row (no cross join) and
    ids match NULL-safely.
    """
    grid = rows.withColumn(key, F.explode(F.array(*[F.lit(x) for x in levels])))
    c = cells.select(*[F.col(i).alias(f"_c_{i}") for i in ids], F.col(key).alias("_c_key"),
                     F.col(value).alias("_c_value"))
    cond = [grid[i].eqNullSafe(c[f"_c_{i}"]) for i in ids] + [grid[key] == c["_c_key"]]
    out = grid.join(c, cond, "left")
    return out.select(*grid.columns, F.coalesce("_c_value", F.lit(fill)).alias(value))
