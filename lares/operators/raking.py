"""Raking: weights that meet the targets of two groupings at once.

Base weights are multiplied by one factor per group of either grouping. The factors depend only on the sums of base
weights per pair of groups, so the rows are reduced to that table first. It has as many rows as there are
pairs of groups, whatever the size of the data, and is fitted on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative difference between a group's sum and its target that ends the fitting, and the most steps until then.
CLOSE, STEPS = 1e-11, 200_000


def raking_factors(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors a and b such that ``a[i] * cells[i, j] * b[j]`` adds up to ``rows`` and ``columns``.

    Fitted by turns, first one side and then the other. Raises ``ValueError`` if no factors meet all targets.
    """
    def factors(targets: np.ndarray, sums: np.ndarray) -> np.ndarray:
        if np.any((sums <= 0) & (targets > 0)) or not np.all(np.isfinite(targets)) or np.any(targets < 0):
            raise ValueError("a target is not a positive number, or belongs to a group without weight")
        return np.divide(targets, sums, out=np.zeros_like(targets), where=targets > 0)

    b = np.ones(len(columns))  # unmet targets drive factors to 0 or beyond all bounds
    for _ in range(STEPS):
        a = factors(rows, cells @ b)
        b = factors(columns, a @ cells)
        if np.all(np.abs(a * (cells @ b) - rows) <= CLOSE * rows):
            return a, b
    raise ValueError("no weights meet the targets of both groupings")


def rake(data: DataFrame, first: str, first_targets: Mapping[object, float], second: str,
         second_targets: Mapping[object, float], base_weight: str = "base_weight", out: str = "weight") -> DataFrame:
    """Add the weight ``out``: sums per group of ``first`` and of ``second`` equal their targets.

    Every group of the data needs a target, and every positive target a group; otherwise, or if no
    weights meet all targets, a ``ValueError`` tells so. Groups are never null.
    """
    cells = data.groupBy(first, second).agg(F.sum(base_weight).alias("weight")).collect()
    names = [sorted({r[k] for r in cells} | {g for g, t in targets.items() if t != 0})
             for k, targets in enumerate((first_targets, second_targets))]
    for column, groups, targets in zip((first, second), names, (first_targets, second_targets)):
        if missing := [g for g in groups if targets.get(g) is None]:
            raise ValueError(f"no target for {column} {missing[0]}")
    table = np.zeros((len(names[0]), len(names[1])))
    place = [{g: k for k, g in enumerate(groups)} for groups in names]
    for r in cells:
        table[place[0][r[0]], place[1][r[1]]] = r["weight"]
    a, b = raking_factors(table, np.array([first_targets[g] for g in names[0]], float),
                          np.array([second_targets[g] for g in names[1]], float)) if cells else ((), ())
    factors = data.sparkSession.createDataFrame(
        [(r[0], r[1], float(a[place[0][r[0]]] * b[place[1][r[1]]])) for r in cells],
        data.select(first, second).withColumn("_factor", F.lit(0.0)).schema)
    # One row per pair of groups.
    return data.join(F.broadcast(factors), [first, second]).withColumn(out, F.col(base_weight) * F.col("_factor")).drop("_factor")
