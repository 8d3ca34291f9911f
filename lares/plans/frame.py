"""The sampling frame and person tables: loading, joining, weighting and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.dates import month_name_pt, parse_mdy, period_of, utc_day
from lares.functions.recode import INCOME_FIELDS, NOT_APPLICABLE_CODES, UNKNOWN_CODES, classify_role
from lares.operators.calibration import calibration_audit as audit_table
from lares.operators.calibration import control_totals as control_table
from lares.plans.analysis_sql import analysis_ctes
from lares.plans.survey import (REAL_INCOME_COLUMNS, LITERAL_KEYS, SurveyAnalysis,
                                individual_income as income_columns)
from lares.session import stored
from lares.sources.households import HOUSEHOLD_COLUMNS, households_as_of as frame_as_of
from lares.sources.persons import PERSON_COLUMNS, known_persons, persons_with_households as attach_all, split_persons
from lares.sources.regions import label_regions as attach_region_names
from lares.sources.published import published
from lares.sources.tables import read_table

CTES = analysis_ctes()

LOAD_HOUSEHOLDS_SQL = CTES + "SELECT household_id, region_code, stratum, base_weight, post_stratum, population, visit_date, received_at FROM frame"
LOAD_PERSONS_SQL = CTES + """
SELECT household_id, person_no, region_code, role, age, inc1, inc2, inc3, inc4, inc5, inc6, received_at
FROM persons_d WHERE household_id IN (SELECT household_id FROM frame)"""
REAL_INCOME_SQL = CTES + """
SELECT household_id, person_no, region_code, region_name, role, age, stratum, base_weight,
       post_stratum, population, period, income, factor, real_income FROM real_income"""
CALIBRATE_WEIGHTS_SQL = CTES + """
SELECT household_id, person_no, stratum, post_stratum, base_weight, weight FROM calibrated"""
SURVEY_DOMAIN_SQL = CTES + """
SELECT household_id, person_no, stratum, region_code, role, age, real_income, weight FROM domain"""
SURVEY_DESIGN_SUMMARY_SQL = CTES + """
SELECT stratum, count(DISTINCT household_id) AS psus, count(*) AS persons,
       sum(base_weight) AS base_weight_sum, sum(weight) AS weight_sum,
       count(DISTINCT household_id) = 1 AS lonely
FROM calibrated GROUP BY stratum"""
CONTROL_TOTALS_SQL = """
SELECT post_stratum, CASE WHEN count(population) = count(*) THEN max(population) END AS population,
       count(*) AS rows, count(DISTINCT population) AS distinct_values
FROM households GROUP BY post_stratum"""
INDIVIDUAL_INCOME_SQL = """
SELECT household_id, person_no, inc1_m, inc2_m, inc3_m, inc4_m, inc5_m, inc6_m,
       inc1_m + inc2_m + inc3_m + inc4_m + inc5_m + inc6_m AS income FROM (
  SELECT household_id, person_no,
    CASE WHEN inc1 IS NULL OR inc1 IN (77777, 88888) THEN NULL WHEN inc1 IN (66666, 99999) THEN 0.0 ELSE CAST(inc1 AS DOUBLE) END AS inc1_m,
    CASE WHEN inc2 IS NULL OR inc2 IN (77777, 88888) THEN NULL WHEN inc2 IN (66666, 99999) THEN 0.0 ELSE CAST(inc2 AS DOUBLE) END AS inc2_m,
    CASE WHEN inc3 IS NULL OR inc3 IN (77777, 88888) THEN NULL WHEN inc3 IN (66666, 99999) THEN 0.0 ELSE CAST(inc3 AS DOUBLE) END AS inc3_m,
    CASE WHEN inc4 IS NULL OR inc4 IN (77777, 88888) THEN NULL WHEN inc4 IN (66666, 99999) THEN 0.0 ELSE CAST(inc4 AS DOUBLE) END AS inc4_m,
    CASE WHEN inc5 IS NULL OR inc5 IN (77777, 88888) THEN NULL WHEN inc5 IN (66666, 99999) THEN 0.0 ELSE CAST(inc5 AS DOUBLE) END AS inc5_m,
    CASE WHEN inc6 IS NULL OR inc6 IN (77777, 88888) THEN NULL WHEN inc6 IN (66666, 99999) THEN 0.0 ELSE CAST(inc6 AS DOUBLE) END AS inc6_m
  FROM persons)"""
LABEL_REGIONS_SQL = """
SELECT p.household_id, p.person_no, p.region_code, l.region_name
FROM persons p LEFT JOIN region_labels l USING (region_code)"""
PERSONS_WITH_HOUSEHOLDS_SQL = CTES + """
SELECT p.household_id, p.person_no, p.region_code, p.role, p.age, f.stratum, f.base_weight,
       f.post_stratum, f.population, f.visit_date, f.household_id IS NOT NULL AS matched
FROM persons p LEFT JOIN frame f USING (household_id)"""
WEIGHT_EXTREMES_SQL = CTES + """
SELECT post_stratum, count(*) AS persons, min(weight) AS min_weight, max(weight) AS max_weight,
       avg(weight) AS mean_weight, max(weight) / min(weight) AS ratio
FROM calibrated GROUP BY post_stratum"""
SURVEY_TOTAL_SQL = CTES + """
SELECT region_code, age_band, sum(weight) AS total, count(*) AS persons
FROM domain GROUP BY region_code, age_band"""
AGE_STRUCTURE_SQL = CTES + """
SELECT region_code, CASE WHEN age >= 100 THEN 100 ELSE CAST(5 * floor(age / 5) AS INTEGER) END AS age_group,
       CASE WHEN role = 1 THEN 'head' WHEN role <> 1 THEN 'non_head' END AS role_class,
       sum(weight) AS population, count(*) AS persons
FROM calibrated GROUP BY ALL"""
INCOME_BAND_DISTRIBUTION_SQL = CTES + """
SELECT region_code, income_band, population,
       population / sum(population) OVER (PARTITION BY region_code) AS share
FROM (SELECT region_code, income_band, sum(weight) AS population FROM domain GROUP BY ALL)"""
PERSON_BANDS_SQL = CTES + """
SELECT household_id, person_no,
  CASE WHEN age BETWEEN 24 AND 29 THEN '24-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
       WHEN age BETWEEN 40 AND 64 THEN '40-64' END AS age_band,
  CASE WHEN real_income < 0 THEN NULL WHEN real_income <= 1800 THEN 1 WHEN real_income <= 2600 THEN 2
       WHEN real_income <= 4000 THEN 3 WHEN real_income <= 9000 THEN 4 WHEN real_income > 9000 THEN 5 END AS income_band,
  CASE WHEN role = 1 THEN 'head' WHEN role <> 1 THEN 'non_head' END AS role_class,
  coalesce(real_income IS NOT NULL AND age BETWEEN 24 AND 64, FALSE) AS in_universe,
  coalesce(real_income IS NOT NULL AND age BETWEEN 24 AND 64 AND role IS NOT NULL
           AND role NOT IN (1, 2, 3), FALSE) AS candidate
FROM real_income"""
HOUSEHOLD_COMPOSITION_SQL = CTES + """
SELECT f.region_code, coalesce(m.members, 0) AS members, coalesce(m.heads, 0) AS heads, count(*) AS households
FROM frame f LEFT JOIN (
  SELECT household_id, count(*) AS members, count(*) FILTER (WHERE role = 1) AS heads
  FROM persons_d GROUP BY household_id) m USING (household_id)
GROUP BY ALL"""
TWIN_GROUPS_SQL = CTES + """
SELECT household_id, role, age, count(*) AS persons, count(*) * count(*) AS literal_rows
FROM persons_d WHERE household_id IN (SELECT household_id FROM frame)
GROUP BY household_id, role, age, inc1, inc2, inc3, inc4, inc5, inc6 HAVING count(*) >= 2"""
INCOME_FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS field, category, count(*) AS rows FROM (
  SELECT CASE WHEN {c} IS NULL THEN 'null' WHEN {c} IN (77777, 88888) THEN 'unknown'
              WHEN {c} IN (66666, 99999) THEN 'not_applicable' WHEN {c} < 0 THEN 'negative'
              WHEN {c} = 0 THEN 'zero' ELSE 'positive' END AS category FROM persons)
GROUP BY category""" for c in INCOME_FIELDS)
LATE_ARRIVALS_SQL = CTES + """
SELECT region_code, period, count(*) AS households,
       count(*) FILTER (WHERE lag_days > 30) AS late_households, max(lag_days) AS max_lag_days
FROM (SELECT region_code, period,
             CAST(date_diff('day', visit_day, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
      FROM frame WHERE visit_day IS NOT NULL)
GROUP BY region_code, period"""
HOUSEHOLDS_AS_OF_SQL = analysis_ctes(cutoff="2018-10-01 00:00:00") + "SELECT household_id, region_code, stratum, base_weight, post_stratum, population, visit_date, received_at FROM frame"


def load_households(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One current, valid row per household: the survey's sampling frame.

    Published with it: ``household_rejects`` with their reason, and ``household_repeats``, the number of
    repeated deliveries that were removed.
    """
    load = SurveyAnalysis(spark, data_dir).household_load
    return published(spark, folder, {"households": load.households, "household_rejects": load.rejects,
                                     "household_repeats": load.repeats})


def households_as_of(spark: SparkSession, data_dir: str,
                     cutoff: str = "2018-10-01 00:00:00") -> DataFrame:
    """The sampling frame as it stood at ``cutoff`` (UTC)."""
    return frame_as_of(read_table(spark, data_dir, "households"), cutoff).households


def load_persons(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct person rows whose household is in the frame; the others are published as ``person_orphans``."""
    a = SurveyAnalysis(spark, data_dir)
    # stored, so that the deliveries are shuffled once for both tables
    load = split_persons(stored(known_persons(a.table("persons"), a.household_load.households), "person-load"))
    return published(spark, folder, {"persons": load.persons, "person_orphans": load.orphans})


def persons_with_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered person row with its household's fields (NULL when unknown)."""
    a = SurveyAnalysis(spark, data_dir)
    return attach_all(a.table("persons"), a.household_load.households)


def parse_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interview dates of every distinct household row, parsed month-first."""
    rows = read_table(spark, data_dir, "households").distinct()
    date = parse_mdy(F.col("visit_date"))
    return rows.select("household_id", "visit_date", date.alias("date")).select(
        "household_id", "visit_date", "date", period_of("date").alias("period"),
        month_name_pt("date").alias("month_name"), F.col("date").isNotNull().alias("valid"))


def individual_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned income fields and their strict sum for every delivered person row."""
    rows = income_columns(read_table(spark, data_dir, "persons"))
    return rows.select("household_id", "person_no", *[f"{c}_m" for c in INCOME_FIELDS], "income")


def real_income(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The person analysis table, published: design fields, region name and real income."""
    return published(spark, folder, {"real_income": SurveyAnalysis(spark, data_dir).real_income.select(*REAL_INCOME_COLUMNS)})


def calibrate_weights(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Post-stratified weight of every person of the analysis table, published."""
    return published(spark, folder, {"calibrated_weights": SurveyAnalysis(spark, data_dir).calibrated.select(
        "household_id", "person_no", "stratum", "post_stratum", "base_weight", "weight")})


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population control per post-stratum from all delivered household rows."""
    return control_table(read_table(spark, data_dir, "households"))


def calibration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample weight, control, ratio and problems per post-stratum."""
    a = SurveyAnalysis(spark, data_dir)
    return audit_table(a.calibrated, control_table(a.table("households")))


def survey_design_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSUs, persons and weights per stratum."""
    return SurveyAnalysis(spark, data_dir).design.summary()


def label_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region name of every delivered person row."""
    persons = read_table(spark, data_dir, "persons").select("household_id", "person_no",
                                                            "region_code")
    return attach_region_names(persons, read_table(spark, data_dir, "region_labels"))


def survey_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis universe with full-sample weights and design columns."""
    return SurveyAnalysis(spark, data_dir).domain.select(
        "household_id", "person_no", "stratum", "region_code", "role", "age", "real_income",
        "weight")


def person_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band, income band, role class and universe flags of every analysis person."""
    from lares.plans.survey import in_universe, is_candidate, with_bands
    rows = with_bands(SurveyAnalysis(spark, data_dir).real_income)
    return rows.select("household_id", "person_no", "age_band", "income_band", "role_class",
                       F.coalesce(in_universe(), F.lit(False)).alias("in_universe"),
                       F.coalesce(in_universe() & is_candidate(), F.lit(False)).alias("candidate"))


def survey_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted population and sample size per region and age band in the universe."""
    return SurveyAnalysis(spark, data_dir).domain.groupBy("region_code", "age_band").agg(
        F.sum("weight").alias("total"), F.count(F.lit(1)).alias("persons"))


def age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted population per region, five-year age group and head/non-head class."""
    rows = SurveyAnalysis(spark, data_dir).calibrated
    age = F.col("age")
    group = F.when(age >= 100, F.lit(100)).otherwise((F.floor(age / 5) * 5).cast("int"))
    return rows.groupBy("region_code", group.alias("age_group"),
                        classify_role("role").alias("role_class")).agg(
        F.sum("weight").alias("population"), F.count(F.lit(1)).alias("persons"))


def weight_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of calibrated weights per post-stratum."""
    rows = SurveyAnalysis(spark, data_dir).calibrated
    return rows.groupBy("post_stratum").agg(
        F.count(F.lit(1)).alias("persons"), F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"), F.avg("weight").alias("mean_weight")
    ).withColumn("ratio", F.try_divide(F.col("max_weight"), F.col("min_weight")))


def income_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted adults per region and income band, with each band's share of the region.

    The region total is a second small aggregate joined back, not a window, so
    no region's rows meet in one task.
    """
    dom = SurveyAnalysis(spark, data_dir).domain
    cells = dom.groupBy("region_code", "income_band").agg(F.sum("weight").alias("population"))
    totals = cells.groupBy("region_code").agg(F.sum("population").alias("_total"))
    t = totals.select(F.col("region_code").alias("_r"), "_total")
    out = cells.join(t, cells.region_code.eqNullSafe(t._r), "left")
    return out.select("region_code", "income_band", "population",
                      F.try_divide(F.col("population"), F.col("_total")).alias("share"))


def household_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households by number of members and of heads, per region."""
    a = SurveyAnalysis(spark, data_dir)
    members = a.person_load.persons.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("role") == 1, True)).alias("heads"))
    hh = a.household_load.households.select("household_id", "region_code")
    j = hh.join(members, "household_id", "left")
    return j.groupBy("region_code", F.coalesce("members", F.lit(0)).alias("members"),
                     F.coalesce("heads", F.lit(0)).alias("heads")).agg(
        F.count(F.lit(1)).alias("households"))


def twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more persons of one household alike on role, age and raw incomes."""
    persons = SurveyAnalysis(spark, data_dir).person_load.persons
    g = persons.groupBy(*LITERAL_KEYS).agg(F.count(F.lit(1)).alias("persons"))
    return g.where(F.col("persons") >= 2).select(
        "household_id", "role", "age", "persons",
        (F.col("persons") * F.col("persons")).alias("literal_rows"))


def income_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per income field and code category (unknown, not applicable, values)."""
    persons = read_table(spark, data_dir, "persons")
    cats = {}
    for c in INCOME_FIELDS:
        v = F.col(c)
        cats[c] = (F.when(v.isNull(), "null").when(v.isin(*UNKNOWN_CODES), "unknown")
                   .when(v.isin(*NOT_APPLICABLE_CODES), "not_applicable")
                   .when(v < 0, "negative").when(v == 0, "zero").otherwise("positive"))
    long = persons.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), cats[c].alias("category")) for c in INCOME_FIELDS
    ])).alias("x")).select("x.field", "x.category")
    return long.groupBy("field", "category").agg(F.count(F.lit(1)).alias("rows"))


def late_arrivals_report(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Households per region and interview month, and how many arrived late."""
    frame = SurveyAnalysis(spark, data_dir).frame
    day = parse_mdy(F.col("visit_date"))
    rows = frame.withColumn("_day", day).where(F.col("_day").isNotNull()).withColumn(
        "lag_days", F.datediff(utc_day("received_at"), F.col("_day")))
    return rows.groupBy("region_code", "period").agg(
        F.count(F.lit(1)).alias("households"),
        F.count(F.when(F.col("lag_days") > late_days, True)).alias("late_households"),
        F.max("lag_days").cast("int").alias("max_lag_days"))
