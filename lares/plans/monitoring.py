"""Quick monitoring and modelling over the survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.operators.quantiles import weighted_quantiles
from lares.plans.analysis_sql import analysis_ctes
from lares.plans.survey import HEAD_ROLE, SurveyAnalysis
from lares.session import stored
from lares.sources.tables import read_table

QUARTILES = (0.25, 0.5, 0.75)

REAL_INCOME_QUANTILES_SQL = analysis_ctes() + """,
cells AS (SELECT region_code, real_income AS value, sum(weight) AS w FROM domain GROUP BY ALL),
cum AS (
  SELECT region_code, value,
         sum(w) OVER (PARTITION BY region_code ORDER BY value
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         sum(w) OVER (PARTITION BY region_code) AS total
  FROM cells
)
SELECT region_code, q, min(value) AS value
FROM cum, (VALUES (0.25), (0.5), (0.75)) AS qs(q)
WHERE c >= q * total * (1 - 1e-12)
GROUP BY region_code, q
"""


def real_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted quartiles of real income per region among adults 24 to 64."""
    dom = SurveyAnalysis(spark, data_dir).domain
    return weighted_quantiles(dom, "region_code", "real_income", "weight", QUARTILES).select(
        "region_code", "q", F.col("value").alias("value"))


def distinct_households_approx(spark: SparkSession, data_dir: str,
                               relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct households and distinct person rows per region (HyperLogLog++).

    Sketches merge across partitions, so the cost is one pass with a tiny
    shuffle whatever the size of a region.
    """
    persons = read_table(spark, data_dir, "persons")
    row = F.struct(*[F.col(c) for c in persons.columns])
    return persons.groupBy("region_code").agg(
        F.approx_count_distinct("household_id", relative_error).alias("households"),
        F.approx_count_distinct(row, relative_error).alias("persons"))


def headship_propensity(spark: SparkSession, data_dir: str, max_iter: int = 50) -> DataFrame:
    """Each adult's modelled chance of heading a household, from age, income and region.

    A survey-weighted logistic regression (Spark ML, distributed) on the analysis
    universe: age band indicators and age, log real income, and region indicators.
    Returns every universe person with the observed head flag and the score.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    dom = SurveyAnalysis(spark, data_dir).domain.where(F.col("role").isNotNull())
    # the indexer, the regression and the scores all read these rows
    data = stored(dom.select(
        "household_id", "person_no", "region_code", "age", "real_income", "weight",
        (F.col("role") == HEAD_ROLE).cast("double").alias("is_head"),
        F.coalesce(F.col("region_code").cast("string"), F.lit("unknown")).alias("_region"),
        (F.col("age") / 10.0).alias("_age"),
        F.pow(F.col("age") / 10.0, 2).alias("_age2"),
        F.log1p(F.greatest(F.col("real_income"), F.lit(0.0))).alias("_log_income")), "propensity-rows")
    stages = [
        StringIndexer(inputCol="_region", outputCol="_region_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_region_ix"], outputCols=["_region_vec"]),
        VectorAssembler(inputCols=["_age", "_age2", "_log_income", "_region_vec"],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="is_head", weightCol="weight",
                           maxIter=max_iter, regParam=1e-4, probabilityCol="_prob"),
    ]
    model = Pipeline(stages=stages).fit(data)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(data)
    return scored.select("household_id", "person_no", "region_code", "age", "real_income",
                         "weight", "is_head",
                         vector_to_array("_prob")[1].alias("score"))
