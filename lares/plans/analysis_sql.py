"""Reference SQL (DuckDB dialect) for the analysis tables, used to test the Spark plans.

The delivered tables are views under their own names. ``ANALYSIS_CTES`` builds,
as common table expressions, the same chain as :class:`lares.plans.survey.SurveyAnalysis`:
``frame`` (valid households with period), ``changes`` and ``factors`` (price
series), ``person_rows``, ``calibrated``, ``real_income``, ``domain`` (the
universe with bands), ``rates``, ``cands`` and ``demand``. Placeholders:
``{hh_where}`` and ``{p_where}`` restrict deliveries by arrival; ``{series}``
names the price series; ``{factor_before}`` and ``{factor_after}`` choose the
convention (inclusive or chained period bounds); ``{copies}`` is the literal
join's multiplicity expression.
"""

ANALYSIS_CTES_TEMPLATE = r"""
WITH
hh_latest AS (
  SELECT household_id, region_code, stratum, base_weight, post_stratum, population,
         visit_date, received_at
  FROM households WHERE {hh_where}
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY received_at DESC,
      region_code DESC NULLS LAST, stratum DESC NULLS LAST, base_weight DESC NULLS LAST,
      post_stratum DESC NULLS LAST, population DESC NULLS LAST, visit_date DESC NULLS LAST) = 1
),
frame0 AS (
  SELECT household_id, region_code, stratum, base_weight, post_stratum, population,
         NULLIF(trim(visit_date), '') AS visit_date, received_at
  FROM hh_latest
  WHERE base_weight IS NOT NULL AND NOT isnan(base_weight) AND base_weight > 0
    AND stratum IS NOT NULL AND post_stratum IS NOT NULL AND population IS NOT NULL
),
frame AS (
  SELECT *, CAST(year(visit_day) * 100 + month(visit_day) AS INTEGER) AS period
  FROM (
    SELECT *, CAST(try_strptime(CASE
        WHEN regexp_full_match(trim(visit_date), '(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})')
          THEN regexp_replace(trim(visit_date), '^(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})$', '\3-\1-\2')
        WHEN regexp_full_match(trim(visit_date), '(\d{{1,2}})-(\d{{1,2}})-(\d{{4}})')
          THEN regexp_replace(trim(visit_date), '^(\d{{1,2}})-(\d{{1,2}})-(\d{{4}})$', '\3-\1-\2')
        WHEN regexp_full_match(trim(visit_date), '(\d{{1,2}})/(\d{{1,2}})/(\d{{2}})')
          THEN regexp_replace(trim(visit_date), '^(\d{{1,2}})/(\d{{1,2}})/(\d{{2}})$', '20\3-\1-\2')
        WHEN regexp_full_match(trim(visit_date), '(\d{{2}})(\d{{2}})(\d{{4}})')
          THEN regexp_replace(trim(visit_date), '^(\d{{2}})(\d{{2}})(\d{{4}})$', '\3-\1-\2')
      END, '%Y-%m-%d') AS DATE) AS visit_day
    FROM frame0)
),
price_records AS (
  SELECT series, TRY_CAST(period_code AS INTEGER) AS period,
         trim(regexp_replace(period_label, '[0-9]', '', 'g')) AS month_name,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS pct,
         fetched_at
  FROM price_responses WHERE record_no <> 0
),
changes AS (
  SELECT series, period, month_name, pct FROM price_records
  QUALIFY row_number() OVER (PARTITION BY series, period
                             ORDER BY fetched_at DESC, pct DESC NULLS LAST, month_name DESC) = 1
),
factors AS (
  SELECT a.series, a.period, a.pct,
    CASE WHEN a.period = 201807 THEN 1.0
         WHEN a.period < 201807 THEN (
           SELECT CASE WHEN count(*) = count(b.pct) THEN product(1 + b.pct / 100) END
           FROM changes b WHERE b.series = a.series AND {factor_before})
         ELSE 1.0 / (
           SELECT CASE WHEN count(*) = count(b.pct) THEN product(1 + b.pct / 100) END
           FROM changes b WHERE b.series = a.series AND {factor_after})
    END AS factor
  FROM changes a
),
persons_d AS (
  SELECT household_id, person_no, region_code, role, age,
         inc1, inc2, inc3, inc4, inc5, inc6, received_at
  FROM (SELECT DISTINCT * FROM persons) WHERE {p_where}
),
person_rows0 AS (
  SELECT p.*, f.stratum, f.base_weight, f.post_stratum, f.population, f.period,
    CASE WHEN inc1 IS NULL OR inc1 IN (77777, 88888) THEN NULL WHEN inc1 IN (66666, 99999) THEN 0.0 ELSE CAST(inc1 AS DOUBLE) END AS inc1_m,
    CASE WHEN inc2 IS NULL OR inc2 IN (77777, 88888) THEN NULL WHEN inc2 IN (66666, 99999) THEN 0.0 ELSE CAST(inc2 AS DOUBLE) END AS inc2_m,
    CASE WHEN inc3 IS NULL OR inc3 IN (77777, 88888) THEN NULL WHEN inc3 IN (66666, 99999) THEN 0.0 ELSE CAST(inc3 AS DOUBLE) END AS inc3_m,
    CASE WHEN inc4 IS NULL OR inc4 IN (77777, 88888) THEN NULL WHEN inc4 IN (66666, 99999) THEN 0.0 ELSE CAST(inc4 AS DOUBLE) END AS inc4_m,
    CASE WHEN inc5 IS NULL OR inc5 IN (77777, 88888) THEN NULL WHEN inc5 IN (66666, 99999) THEN 0.0 ELSE CAST(inc5 AS DOUBLE) END AS inc5_m,
    CASE WHEN inc6 IS NULL OR inc6 IN (77777, 88888) THEN NULL WHEN inc6 IN (66666, 99999) THEN 0.0 ELSE CAST(inc6 AS DOUBLE) END AS inc6_m
  FROM persons_d p JOIN frame f USING (household_id)
),
person_rows AS (
  SELECT *, inc1_m + inc2_m + inc3_m + inc4_m + inc5_m + inc6_m AS income, {copies} AS copies
  FROM person_rows0
),
controls AS (SELECT post_stratum, max(population) AS control FROM frame GROUP BY post_stratum),
sample_sums AS (
  SELECT post_stratum, sum(base_weight * copies) AS sample_weight FROM person_rows GROUP BY post_stratum
),
calibrated AS (
  SELECT r.*, r.base_weight * (c.control / s.sample_weight) * copies AS weight
  FROM person_rows r JOIN sample_sums s USING (post_stratum) JOIN controls c USING (post_stratum)
),
real_income AS (
  SELECT c.*, l.region_name, fa.factor, c.income * fa.factor AS real_income
  FROM calibrated c
  LEFT JOIN (SELECT period, factor FROM factors WHERE series = '{series}') fa USING (period)
  LEFT JOIN region_labels l USING (region_code)
),
domain AS (
  SELECT *,
    CASE WHEN age BETWEEN 24 AND 29 THEN '24-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
         WHEN age BETWEEN 40 AND 64 THEN '40-64' END AS age_band,
    CASE WHEN real_income < 0 THEN NULL WHEN real_income <= 1800 THEN 1
         WHEN real_income <= 2600 THEN 2 WHEN real_income <= 4000 THEN 3
         WHEN real_income <= 9000 THEN 4 WHEN real_income > 9000 THEN 5 END AS income_band,
    CASE WHEN role = 1 THEN 'head' WHEN role <> 1 THEN 'non_head' END AS role_class
  FROM real_income WHERE real_income IS NOT NULL AND age BETWEEN 24 AND 64
),
rates AS (
  SELECT age_band, heads, non_heads, heads / (heads + non_heads) AS rate FROM (
    SELECT age_band, sum(CASE WHEN role = 1 THEN weight END) AS heads,
           sum(CASE WHEN role <> 1 THEN weight END) AS non_heads
    FROM domain GROUP BY age_band)
),
cands AS (
  SELECT c.region_code, l.region_name, c.income_band, c.age_band, c.population FROM (
    SELECT region_code, income_band, age_band, sum(weight) AS population FROM domain
    WHERE role IS NOT NULL AND role NOT IN (1, 2, 3)
    GROUP BY region_code, income_band, age_band) c
  LEFT JOIN region_labels l USING (region_code)
),
demand AS (
  SELECT c.region_code, c.region_name, c.income_band, c.age_band, r.rate, c.population,
         c.population * r.rate AS demand
  FROM cands c LEFT JOIN rates r USING (age_band)
)
"""

INCLUSIVE_BEFORE = "b.period BETWEEN a.period AND 201807"
INCLUSIVE_AFTER = "b.period BETWEEN 201807 AND a.period"
CHAINED_BEFORE = "b.period > a.period AND b.period <= 201807"
CHAINED_AFTER = "b.period > 201807 AND b.period <= a.period"

LITERAL_COPIES = ("count(*) OVER (PARTITION BY household_id, role, age, inc1, inc2, inc3, "
                  "inc4, inc5, inc6)")


def analysis_ctes(series: str = "general", convention: str = "inclusive",
                  cutoff: str | None = None, literal: bool = False) -> str:
    """The analysis CTE chain for one configuration."""
    arrival = "TRUE" if cutoff is None else f"received_at <= TIMESTAMPTZ '{cutoff}+00'"
    before, after = ((INCLUSIVE_BEFORE, INCLUSIVE_AFTER) if convention == "inclusive"
                     else (CHAINED_BEFORE, CHAINED_AFTER))
    return ANALYSIS_CTES_TEMPLATE.format(
        hh_where=arrival, p_where=arrival, series=series, factor_before=before,
        factor_after=after, copies=LITERAL_COPIES if literal else "1")


ANALYSIS_CTES = analysis_ctes()
