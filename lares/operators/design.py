"""Stratified one-stage cluster designs.

A design is a table of sample rows with calibrated weights and the names of
its stratum, PSU and weight columns. PSU ids are scoped to their stratum: the
same id in two strata is two PSUs, so every PSU key is ``(stratum, psu)``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SurveyDesign:
    """``psu_keys`` optionally gives the distinct ``(stratum, psu)`` keys of the
    rows when they are cheaper to get elsewhere (from the household table, say)
    than by a distinct over the rows; it must hold exactly the rows' PSUs."""

    rows: DataFrame
    stratum: str = "stratum"
    psu: str = "household_id"
    weight: str = "weight"
    base_weight: str = "base_weight"
    psu_keys: DataFrame | None = None

    def domain(self, condition: Column) -> "SurveyDesign":
        """Restrict to a subpopulation, keeping full-sample weights and PSUs."""
        return replace(self, rows=self.rows.where(condition), psu_keys=self.psus())

    def with_rows(self, rows: DataFrame) -> "SurveyDesign":
        return replace(self, rows=rows, psu_keys=None)

    def psus(self) -> DataFrame:
        """Distinct PSU keys ``(stratum, psu)``."""
        if self.psu_keys is not None:
            return self.psu_keys.select(self.stratum, self.psu)
        return self.rows.select(self.stratum, self.psu).distinct()

    def summary(self) -> DataFrame:
        """Per stratum: PSUs, rows, base and calibrated weight sums, single-PSU flag."""
        return self.rows.groupBy(self.stratum).agg(
            F.count_distinct(self.psu).alias("psus"),
            F.count(F.lit(1)).alias("persons"),
            F.sum(self.base_weight).alias("base_weight_sum"),
            F.sum(self.weight).alias("weight_sum")).withColumn("lonely", F.col("psus") == 1)

    def degrees_of_freedom(self) -> DataFrame:
        """One row: number of PSUs, number of strata and ``psus - strata``."""
        per = self.psus().groupBy(self.stratum).agg(F.count(F.lit(1)).alias("n"))
        return per.agg(F.sum("n").alias("psus"), F.count(F.lit(1)).alias("strata")) \
            .withColumn("design_df", F.col("psus") - F.col("strata"))
