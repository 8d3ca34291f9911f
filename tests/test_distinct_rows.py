"""What counts as a repeated delivery, and dates and cut-offs that don't depend on the session."""

from pyspark.sql import functions as F

from lares.functions.dates import parse_mdy, utc_day
from lares.plans import frame
from lares.sources.persons import PERSON_COLUMNS, distinct_persons

PERSON = ("household_id long, person_no long, region_code long, role long, age long, inc1 long, inc2 long, inc3 long, "
          "inc4 long, inc5 long, inc6 long, proj_factor double, received_at timestamp")


def test_persons_that_differ_in_the_old_factor_only_are_two_people(spark):
    row = (1, 1, 9, 1, 40, 0, 0, 0, 0, 0, 0)
    rows = spark.createDataFrame([(*row, 1.0, None), (*row, 2.0, None), (*row, 2.0, None)], PERSON)
    assert distinct_persons(rows).count() == 2


def test_audit_flags_post_strata_without_control(spark, odd_dir):
    problems = {r["problem"]: r["count"] for r in frame.calibration_audit(spark, odd_dir).groupBy("problem").count().collect()}
    assert problems == {None: 28, "no_sample": 1, "no_control": 71}


def test_dates_are_trimmed_of_all_white_space_and_days_are_utc(spark):
    row = spark.range(1).select(parse_mdy(F.lit("\t3/5/2018\n")).cast("string").alias("date"),
                                utc_day(F.timestamp_seconds(F.lit(86399))).cast("string").alias("day")).first()
    assert (row["date"], row["day"]) == ("2018-03-05", "1970-01-01")


def test_persons_are_shuffled_once_to_be_made_distinct_and_joined(spark):
    persons = spark.range(3).select("id", *[F.col("id").alias(c) for c in PERSON_COLUMNS]).drop("id")
    households = spark.range(2).withColumnRenamed("id", "household_id").hint("merge")
    joined = distinct_persons(persons).join(households, "household_id")
    assert joined.count() == 2
    # one for each side of the join
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
