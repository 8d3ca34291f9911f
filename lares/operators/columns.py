"""Column selection, dropping, renaming and natural joins by the table's own column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Names from ``first`` to ``last`` inclusive, in the table's column order."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if j < i:
        raise ValueError(f"column {last} comes before {first}")
    return cols[i:j + 1]


def select_columns(df: DataFrame, *items: str | tuple[str, str]) -> DataFrame:
    """Keep columns given by name or as ``(first, last)`` inclusive name ranges, in order."""
    names: list[str] = []
    for item in items:
        names.extend(column_range(df, *item) if isinstance(item, tuple) else [item])
    return df.select(*names)


def drop_columns(df: DataFrame, *items: str | int) -> DataFrame:
    """Drop columns by name or by 1-based position."""
    cols = df.columns
    names = {cols[i - 1] if isinstance(i, int) else i for i in items}
    return df.select(*[c for c in cols if c not in names])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def natural_join(left: DataFrame, right: DataFrame, how: str = "left",
                 null_safe: bool = False) -> DataFrame:
    """Join on every column name the two tables share.

    With ``null_safe`` a NULL key matches a NULL key, as in data-frame libraries
    whose joins treat missing values as equal. Repeated keys on the right
    multiply the left rows, as any equi-join does. The result keeps one copy of
    each shared column, then the left's other columns, then the right's.
    """
    keys = [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError("no shared columns to join on")
    if not null_safe:
        return left.join(right, keys, how)
    if how not in ("left", "inner"):
        raise ValueError("a NULL-matching natural join is a left or inner join")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).select(
        *[left[k] for k in keys], *[left[c] for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys])
