"""Price-index series and the monthly factors that convert money to base-month prices.

Two conventions:

* ``inclusive`` (the housing analysis' own): a month before the base is
  multiplied by the product of ``f = 1 + pct/100`` over all months from itself
  to the base, both included; a month after the base is divided by the product
  from the base to itself, both included; the base month is 1.
* ``chained`` (a standard chained index): the month's own change is left out
  before the base, and the base month's change is left out after it.

A NULL change anywhere in a product makes the factor NULL. The series table is
tiny (months x series), so its windows run per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lares.operators.windows import strict_product
from lares.sources.price_index import month_label_name, parse_decimal, scan_price_index
from lares.sources.tables import read_table

BASE_PERIOD = 201807


def deflators(changes: DataFrame, base: int = BASE_PERIOD,
              convention: str = "inclusive") -> DataFrame:
    """Factor per (series, period) from monthly changes ``(series, period, pct)``."""
    if convention not in ("inclusive", "chained"):
        raise ValueError(f"unknown price convention: {convention}")
    f = 1 + F.col("pct") / 100
    period = F.col("period")
    upto = (Window.unboundedPreceding, 0)
    # months up to the base, walked back from the base (the base row comes first)
    back = Window.partitionBy("series").orderBy(F.desc("period"))
    # months from the base on, walked forward from the base
    fwd = Window.partitionBy("series").orderBy("period")
    if convention == "inclusive":
        before = strict_product(f, back.rowsBetween(*upto))
        after = strict_product(f, fwd.rowsBetween(*upto))
    else:
        before = strict_product(f, back.rowsBetween(Window.unboundedPreceding, -1))
        after = strict_product(F.when(period != base, f).otherwise(F.lit(1.0)),
                               fwd.rowsBetween(*upto))
    rows = changes.select("series", "period", "pct")
    lower = (rows.where(period <= base).withColumn("factor", before)
             .withColumn("factor", F.when(period == base, F.lit(1.0)).otherwise(F.col("factor"))))
    upper = (rows.where(period >= base)
             .withColumn("factor", F.try_divide(F.lit(1.0), after)).where(period > base))
    return lower.unionByName(upper).select("series", "period", "pct", "factor")


def month_order(changes: DataFrame) -> DataFrame:
    """Each series' months from latest to earliest with position and the running
    compounded change from the latest month (NULL from the first unknown change on)."""
    w = Window.partitionBy("series").orderBy(F.desc("period"))
    f = 1 + F.col("pct") / 100
    return changes.select(
        "series", "period", F.row_number().over(w).cast("int").alias("position"), "pct",
        strict_product(f, w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_price_index(read_table(spark, data_dir, "price_responses"))


def scan_price_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly percent change per series and period, from the latest fetch."""
    return price_changes(spark, data_dir)


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors to July 2018 prices per series and month, inclusive convention."""
    return deflators(price_changes(spark, data_dir), BASE_PERIOD, "inclusive")


def price_factors_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors to July 2018 prices per series and month, chained convention."""
    return deflators(price_changes(spark, data_dir), BASE_PERIOD, "chained")


def price_month_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of each series from the latest, with the running compounded change."""
    return month_order(price_changes(spark, data_dir))


# -- request halves -------------------------------------------------------------
#
# The factors can also be built the way the saved requests are shaped: one
# request holds the months up to the base month, another the months from the
# base on. The first is compounded backwards from the base month, the second is
# discounted forwards in the order the service returned its months; the halves
# are appended (the base month appears in both), the base month's factor is set
# to 1 and repeated rows are removed. Each request is a handful of rows, so its
# windows are tiny.

def request_months(responses: DataFrame, base: int = BASE_PERIOD) -> DataFrame:
    """Month records of every request with its ``half``: ``back`` for a request that
    ends at or before the base month, ``forward`` for one that starts at or after it;
    a request spanning the base is split there."""
    records = responses.where(F.col("record_no") != 0).select(
        "request_id", "series", "record_no", "fetched_at",
        F.col("period_code").try_cast("int").alias("period"),
        month_label_name(F.col("period_label")).alias("month_name"),
        parse_decimal(F.col("value")).alias("pct"))
    req = Window.partitionBy("request_id")
    first, last = F.min("period").over(req), F.max("period").over(req)
    half = (F.when(last <= base, F.lit("back")).when(first >= base, F.lit("forward"))
            .when(F.col("period") <= base, F.lit("back")).otherwise(F.lit("forward")))
    return records.withColumn("half", half)


HALF_COLUMNS = ("request_id", "series", "half", "period", "month_name", "pct", "factor")


def compounded_back(months: DataFrame) -> DataFrame:
    """Back halves: each month's factor is the product of ``1 + pct/100`` from the
    request's latest month down to it (a NULL change makes it NULL from there on)."""
    w = Window.partitionBy("request_id").orderBy(F.desc("period")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    rows = months.where(F.col("half") == "back")
    return rows.withColumn("factor", strict_product(1 + F.col("pct") / 100, w)) \
        .select(*HALF_COLUMNS)


def discounted_forward(months: DataFrame) -> DataFrame:
    """Forward halves: each month's factor is 1 over the product of ``1 + pct/100``
    from the request's first returned month up to it."""
    w = Window.partitionBy("request_id").orderBy("record_no") \
        .rowsBetween(Window.unboundedPreceding, 0)
    rows = months.where(F.col("half") == "forward")
    factor = F.try_divide(F.lit(1.0), strict_product(1 + F.col("pct") / 100, w))
    return rows.withColumn("factor", factor).select(*HALF_COLUMNS)


def appended_halves(months: DataFrame) -> DataFrame:
    """Both halves appended by column name, repeats kept."""
    return compounded_back(months).unionByName(discounted_forward(months))


def base_month_set(halves: DataFrame, base: int = BASE_PERIOD) -> DataFrame:
    """The base month's factor forced to 1; a NULL period leaves the factor NULL."""
    p = F.col("period")
    return halves.withColumn("factor", F.when(p == base, F.lit(1.0)).when(p != base,
                                                                          F.col("factor")))


def distinct_factors(halves: DataFrame) -> DataFrame:
    """Distinct ``(series, period, month_name, factor)`` rows of the appended halves."""
    return halves.select("series", "period", "month_name", "factor").distinct()


def month_fields(responses: DataFrame) -> DataFrame:
    """Month records with the month number cut from the period code and the month
    name cut from the label (digits removed, trimmed)."""
    return responses.where(F.col("record_no") != 0).select(
        "request_id", "record_no", "period_code", "period_label",
        F.substring("period_code", 5, 2).try_cast("double").alias("month_no"),
        month_label_name(F.col("period_label")).alias("month_name"))


def back_compounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly factors of the requests up to the base month, compounded backwards."""
    return compounded_back(request_months(read_table(spark, data_dir, "price_responses")))


def forward_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly factors of the requests from the base month on, discounted forwards."""
    return discounted_forward(request_months(read_table(spark, data_dir, "price_responses")))


def price_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both request halves with their factors, appended with repeats kept."""
    return appended_halves(request_months(read_table(spark, data_dir, "price_responses")))


def price_halves_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appended halves with the base month's factor set to 1."""
    return base_month_set(price_halves(spark, data_dir))


def price_factor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct factor rows of the appended halves, base month set to 1."""
    return distinct_factors(price_halves_based(spark, data_dir))


def price_month_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month number and month name of every month record of the saved responses."""
    return month_fields(read_table(spark, data_dir, "price_responses"))


# Reference SQL (DuckDB) for the request halves, over ``price_responses`` as a view.
REQUEST_MONTHS_CTE = """
WITH rec AS (
  SELECT request_id, series, record_no, TRY_CAST(period_code AS INTEGER) AS period,
         trim(regexp_replace(period_label, '[0-9]', '', 'g')) AS month_name,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS pct
  FROM price_responses WHERE record_no <> 0
),
months AS (
  SELECT *, CASE WHEN max(period) OVER (PARTITION BY request_id) <= 201807 THEN 'back'
                 WHEN min(period) OVER (PARTITION BY request_id) >= 201807 THEN 'forward'
                 WHEN period <= 201807 THEN 'back' ELSE 'forward' END AS half
  FROM rec
),
back AS (
  SELECT request_id, series, half, period, month_name, pct,
    CASE WHEN count(pct) OVER w = count(*) OVER w THEN product(1 + pct / 100) OVER w END AS factor
  FROM months WHERE half = 'back'
  WINDOW w AS (PARTITION BY request_id ORDER BY period DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fwd AS (
  SELECT request_id, series, half, period, month_name, pct,
    CASE WHEN count(pct) OVER w = count(*) OVER w THEN 1.0 / product(1 + pct / 100) OVER w END
      AS factor
  FROM months WHERE half = 'forward'
  WINDOW w AS (PARTITION BY request_id ORDER BY record_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
halves AS (SELECT * FROM back UNION ALL SELECT * FROM fwd),
based AS (
  SELECT request_id, series, half, period, month_name, pct,
         CASE WHEN period = 201807 THEN 1.0 WHEN period <> 201807 THEN factor END AS factor
  FROM halves
)
"""
BACK_COMPOUNDED_SQL = REQUEST_MONTHS_CTE + "SELECT * FROM back"
FORWARD_DISCOUNTED_SQL = REQUEST_MONTHS_CTE + "SELECT * FROM fwd"
PRICE_HALVES_SQL = REQUEST_MONTHS_CTE + "SELECT * FROM halves"
PRICE_HALVES_BASED_SQL = REQUEST_MONTHS_CTE + "SELECT * FROM based"
PRICE_FACTOR_ROWS_SQL = REQUEST_MONTHS_CTE + """
SELECT DISTINCT series, period, month_name, factor FROM based"""
PRICE_MONTH_FIELDS_SQL = """
SELECT request_id, record_no, period_code, period_label,
       TRY_CAST(substr(period_code, 5, 2) AS DOUBLE) AS month_no,
       trim(regexp_replace(period_label, '[0-9]', '', 'g')) AS month_name
FROM price_responses WHERE record_no <> 0"""
