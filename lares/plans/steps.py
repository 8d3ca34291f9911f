"""Single steps of the housing analysis, each runnable on its own over whole tables.

The analyses in :mod:`lares.plans.housing` chain these steps; here each one is
a job of its own, so it can be inspected, tested or reused: reading the text
files leniently, choosing and renaming columns, recoding income codes, banding
ages and incomes, the filters of the analysis universe, the natural joins of
the analysis and the join of map shapes to demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.bands import band_ranges, band_thresholds
from lares.functions.recode import INCOME_FIELDS, classify_role, recode_sentinels
from lares.operators import columns
from lares.plans.analysis_sql import analysis_ctes
from lares.plans.housing import INCOME_BANDS, demand_by_region_income_table, demand_wide
from lares.plans.maps import boundaries_renamed
from lares.plans.survey import (HEAD_ROLE, LITERAL_KEYS, PARTNER_ROLES, UNIVERSE_AGES,
                                SurveyAnalysis, individual_income)
from lares.sources.delimited import scan_delimited_lines
from lares.sources.person_lines import PERSON_LINE_FIELDS
from lares.sources.persons import distinct_persons
from lares.sources.regions import multipolygon
from lares.sources.tables import read_table

PERSON_KEYS = ("household_id", "person_no")

# Reference SQL (DuckDB) stating what the steps return, over the tables as views.
_DISTINCT_PERSONS = """(SELECT household_id, person_no, region_code, role, age,
  inc1, inc2, inc3, inc4, inc5, inc6, received_at FROM (SELECT DISTINCT * FROM persons))"""
_RECODE = ("CASE WHEN {c} IS NULL OR {c} IN (77777, 88888) THEN NULL "
           "WHEN {c} IN (66666, 99999) THEN 0.0 ELSE CAST({c} AS DOUBLE) END")
_STEP_COLUMNS = "household_id, person_no, region_code, role, age, weight, real_income"

SELECT_PERSON_COLUMNS_SQL = """
SELECT household_id, person_no, role, age, inc1, inc2, inc3, inc4, inc5, inc6 FROM persons"""
HOUSEHOLD_FIELDS_SQL = "SELECT * EXCLUDE (region_code, proj_factor) FROM households"
RENAMED_PRICE_RECORDS_SQL = """
SELECT request_id AS request, series, period_code AS code, period_label AS label, value AS change
FROM price_responses WHERE record_no <> 0"""
RECODED_INCOMES_SQL = ("SELECT household_id, person_no, inc1, inc2, inc3, inc4, inc5, inc6, "
                       + ", ".join(_RECODE.format(c=f"inc{i}") + f" AS inc{i}_m"
                                   for i in range(1, 7))
                       + " FROM " + _DISTINCT_PERSONS)
ROLE_CLASSES_SQL = """
SELECT household_id, person_no, role,
       CASE WHEN role = 1 THEN 'head' WHEN role <> 1 THEN 'non_head' END AS role_class
FROM """ + _DISTINCT_PERSONS
AGE_BANDS_SQL = analysis_ctes() + """
SELECT household_id, person_no, age,
  CASE WHEN age BETWEEN 24 AND 29 THEN '24-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
       WHEN age BETWEEN 40 AND 64 THEN '40-64' END AS age_band
FROM real_income"""
INCOME_BANDS_SQL = analysis_ctes() + """
SELECT household_id, person_no, real_income,
  CASE WHEN real_income < 0 THEN NULL WHEN real_income <= 1800 THEN 1
       WHEN real_income <= 2600 THEN 2 WHEN real_income <= 4000 THEN 3
       WHEN real_income <= 9000 THEN 4 WHEN real_income > 9000 THEN 5 END AS income_band
FROM real_income"""
DERIVED_PERSON_COLUMNS_SQL = analysis_ctes() + """
SELECT household_id, person_no, weight, real_income, 1 AS persons,
       weight * real_income AS weighted_income
FROM real_income"""
KNOWN_REAL_INCOME_SQL = analysis_ctes() + f"""
SELECT {_STEP_COLUMNS} FROM real_income WHERE real_income IS NOT NULL"""
UNIVERSE_AGES_SQL = analysis_ctes() + f"""
SELECT {_STEP_COLUMNS} FROM real_income WHERE age BETWEEN 24 AND 64"""
NON_HEAD_MEMBERS_SQL = analysis_ctes() + f"""
SELECT {_STEP_COLUMNS} FROM real_income WHERE role NOT IN (1, 2, 3)"""
FACTORS_BY_PERIOD_SQL = analysis_ctes() + """
SELECT c.period, c.household_id, c.person_no, c.income, c.weight, f.factor
FROM calibrated c
LEFT JOIN (SELECT period, factor FROM factors WHERE series = 'general') f USING (period)"""
INCOME_BY_SHARED_COLUMNS_SQL = "WITH p AS " + _DISTINCT_PERSONS + """,
inc AS (
  SELECT household_id, role, age, inc1, inc2, inc3, inc4, inc5, inc6,
         """ + " + ".join(_RECODE.format(c=f"inc{i}") for i in range(1, 7)) + """ AS income
  FROM p
)
SELECT p.household_id, p.role, p.age, p.inc1, p.inc2, p.inc3, p.inc4, p.inc5, p.inc6,
       p.person_no, i.income
FROM p LEFT JOIN inc i
  ON p.household_id IS NOT DISTINCT FROM i.household_id AND p.role IS NOT DISTINCT FROM i.role
 AND p.age IS NOT DISTINCT FROM i.age AND p.inc1 IS NOT DISTINCT FROM i.inc1
 AND p.inc2 IS NOT DISTINCT FROM i.inc2 AND p.inc3 IS NOT DISTINCT FROM i.inc3
 AND p.inc4 IS NOT DISTINCT FROM i.inc4 AND p.inc5 IS NOT DISTINCT FROM i.inc5
 AND p.inc6 IS NOT DISTINCT FROM i.inc6"""


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every body line of the person text files as a row, fields read leniently."""
    return scan_delimited_lines(read_table(spark, data_dir, "person_lines"), PERSON_LINE_FIELDS)


def scan_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region shapes as delivered: name, number, multipolygon and its number of parts."""
    b = read_table(spark, data_dir, "boundaries")
    return b.select("region_name", "region_number", multipolygon(F.col("geometry")).alias(
        "geometry"), F.size("geometry").alias("parts"))


def select_person_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows with their keys, age and the income fields chosen as a name range."""
    persons = read_table(spark, data_dir, "persons")
    return columns.select_columns(persons, *PERSON_KEYS, "role", "age",
                                  (INCOME_FIELDS[0], INCOME_FIELDS[-1]))


def household_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household rows without the columns persons already carry or the analysis
    does not use (region code and the old projection factor)."""
    return columns.drop_columns(read_table(spark, data_dir, "households"),
                                "region_code", "proj_factor")


def renamed_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month records of the saved price responses with their columns renamed by position."""
    r = read_table(spark, data_dir, "price_responses").where(F.col("record_no") != 0)
    r = r.select("request_id", "series", "period_code", "period_label", "value")
    return columns.rename_positional(r, ["request", "series", "code", "label", "change"])


def derived_person_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted persons with a constant count column and weighted real income."""
    rows = SurveyAnalysis(spark, data_dir).real_income
    return rows.select(*PERSON_KEYS, "weight", "real_income").withColumns({
        "persons": F.lit(1),
        "weighted_income": F.col("weight") * F.col("real_income"),
    })


def recoded_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons with each income field and its recoded ``_m`` column:
    unknown codes NULL, not-applicable codes 0, other values as doubles."""
    persons = distinct_persons(read_table(spark, data_dir, "persons"))
    rec = persons.withColumns(recode_sentinels(INCOME_FIELDS))
    return rec.select(*PERSON_KEYS, *INCOME_FIELDS, *[f"{c}_m" for c in INCOME_FIELDS])


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weighted person's age and age band (closed ranges, NULL outside them)."""
    rows = SurveyAnalysis(spark, data_dir).real_income
    return rows.select(*PERSON_KEYS, "age", band_ranges("age").alias("age_band"))


def income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weighted person's real income and income band (NULL for unknown or negative)."""
    rows = SurveyAnalysis(spark, data_dir).real_income
    return rows.select(*PERSON_KEYS, "real_income",
                       band_thresholds("real_income").alias("income_band"))


def role_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons with role and head or non-head class (NULL role stays NULL)."""
    persons = distinct_persons(read_table(spark, data_dir, "persons"))
    return persons.select(*PERSON_KEYS, "role",
                          classify_role("role", HEAD_ROLE).alias("role_class"))


def demand_wide_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide demand table with empty income-band cells set to 0."""
    wide = demand_wide(spark, data_dir)
    return wide.fillna(0.0, subset=[f"band_{b}" for b in INCOME_BANDS])


REAL_INCOME_STEP_COLUMNS = (*PERSON_KEYS, "region_code", "role", "age", "weight", "real_income")


def known_real_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted persons whose real income is known."""
    rows = SurveyAnalysis(spark, data_dir).real_income
    return rows.where(F.col("real_income").isNotNull()).select(*REAL_INCOME_STEP_COLUMNS)


def universe_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted persons aged 24 to 64, both ends included."""
    rows = SurveyAnalysis(spark, data_dir).real_income
    return rows.where(F.col("age").between(*UNIVERSE_AGES)).select(*REAL_INCOME_STEP_COLUMNS)


def non_head_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted persons who are neither head nor partner; unknown roles are left out."""
    rows = SurveyAnalysis(spark, data_dir).real_income
    excluded = ~F.col("role").isin(HEAD_ROLE, *PARTNER_ROLES)
    return rows.where(excluded).select(*REAL_INCOME_STEP_COLUMNS)


def factors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated persons natural-joined to the general series' monthly factors on
    the one column they share, the interview period."""
    a = SurveyAnalysis(spark, data_dir)
    persons = a.calibrated.select(*PERSON_KEYS, "period", "income", "weight")
    return columns.natural_join(persons, a.factors.select("period", "factor"), "left")


def income_by_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons natural-joined to the income table on household, role, age
    and the six raw income fields, NULL matching NULL.

    Persons of one household alike on all of these meet each other's income
    rows, so a group of k alike persons gives k x k rows; groups stay within a
    household, so the growth is bounded by household size.
    """
    persons = distinct_persons(read_table(spark, data_dir, "persons"))
    left = persons.select(*LITERAL_KEYS, "person_no")
    right = individual_income(persons).select(*LITERAL_KEYS, "income")
    return columns.natural_join(left, right, "left", null_safe=True)


def demand_with_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per region and income band with the region's shape, joined by name;
    regions without a shape keep a NULL geometry."""
    demand = demand_by_region_income_table(SurveyAnalysis(spark, data_dir).housing_demand())
    shapes = boundaries_renamed(spark, data_dir).select("region_name", "region_number",
                                                        "geometry")
    return demand.join(shapes, "region_name", "left").select(
        "region_code", "region_name", "income_band", "demand", "region_number", "geometry")
