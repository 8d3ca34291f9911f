"""Rao-Wu replicates, replicate variance and the single-PSU adjustment on tiny designs."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lares.functions.stats import student_t_quantile
from lares.operators.design import SurveyDesign
from lares.operators.estimates import (ReplicateEstimator, psu_totals,
                                       replicate_sums, single_psu_adjustment)
from lares.operators.ordering import number_within_groups
from tests.conftest import data_dir


def three_psus(spark, extra=()):
    rows = [(1, 1, 10.0), (1, 2, 20.0), (1, 3, 30.0), *extra]
    return spark.createDataFrame(rows, "stratum long, household_id long, weight double")


def test_total_interval(spark):
    est = ReplicateEstimator(SurveyDesign(three_psus(spark)), replicates=4, seed=42)
    rows = three_psus(spark).withColumn("g", F.lit("all"))
    r = est.total(rows, ["g"]).first()
    assert est.degrees_of_freedom == 2
    assert est.t == pytest.approx(4.302653, abs=1e-6)
    assert r["total"] == pytest.approx(60)
    assert r["se"] == pytest.approx(14.361407, abs=1e-6)
    assert r["low"] == pytest.approx(-1.7921, abs=1e-4)
    assert r["high"] == pytest.approx(121.7921, abs=1e-4)


def test_totals_are_summed_without_a_row_per_replicate(spark):
    psus = [(s, p) for s in range(4) for p in range(1 + 5 * s)]
    est = ReplicateEstimator(SurveyDesign(spark.createDataFrame(psus, "stratum long, household_id long")), replicates=6, seed=5)
    rows = [(s, p, "ab"[p % 2] if p % 3 else None, k, float(p + (k or 0)) if s != 2 else None, math.inf if p == 7 else 1.0)
            for s, p in psus for k in (None, 1, 2)]
    totals = spark.createDataFrame(rows, "stratum long, psu long, g string, k int, t double, u double")
    packed = replicate_sums(totals, est.draws, ["g", "stratum", "k"], ["t", "u"])
    want = replicate_sums(totals, est.reps, ["g", "stratum", "k"], ["t", "u"])
    found, want = ({tuple(r)[:4]: tuple(r)[4:] for r in table.collect()} for table in (packed, want))
    assert found.keys() == want.keys() and any(t is None for t, _ in want.values())
    for key, row in want.items():
        assert found[key] == pytest.approx(row), key
    assert "posexplode" not in packed._jdf.queryExecution().optimizedPlan().toString()


def test_zero_replicates_count_for_a_single_psu_group(spark):
    est = ReplicateEstimator(SurveyDesign(three_psus(spark)), replicates=4, seed=42)
    rows = three_psus(spark).withColumn("g", F.col("household_id"))
    r = {x["g"]: x for x in est.total(rows, ["g"]).collect()}[2]
    assert r["total"] == pytest.approx(20)
    assert r["se"] ** 2 == pytest.approx(225)


def test_single_psu_adjustment_draws_once(spark):
    design = three_psus(spark, extra=[(2, 9, 40.0)])
    est = ReplicateEstimator(SurveyDesign(design), replicates=4, seed=42)
    sizes = design.groupBy("stratum").agg(F.count_distinct("household_id").alias("n"))
    tot = psu_totals(design.withColumn("g", F.lit(1)), ["g"], {"t": F.col("weight")})
    out = single_psu_adjustment(tot, est.draws, sizes, ["g"], 4)
    assert out.first()["var_adjust"] == pytest.approx(431.25)
    assert "MapInArrow" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_numbering_spreads_a_dominant_group(spark):
    # one group holds most rows; numbering must still be 1..n in id order
    rows = [(1, i) for i in range(5000)] + [(2, i) for i in range(0, 300, 3)]
    df = spark.createDataFrame(rows, "g long, k long")
    out = number_within_groups(df, "g", "k", partitions=6).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["k"], r["row_no"], r["group_size"]))
    for g, items in by_group.items():
        items.sort()
        assert [x[1] for x in items] == list(range(1, len(items) + 1))
        assert {x[2] for x in items} == {len(items)}


def test_bootstrap_variance_approaches_closed_form(spark):
    # 40 strata of 6 PSUs with spread totals: replicate variance near the design variance
    rows = [(s, s * 10 + p, float((p * 7 + s * 3) % 11 + 1)) for s in range(40) for p in range(6)]
    design = spark.createDataFrame(rows, "stratum long, household_id long, weight double")
    est = ReplicateEstimator(SurveyDesign(design), replicates=400, seed=11)
    se = est.total(design.withColumn("g", F.lit(1)), ["g"]).first()["se"]
    closed = 0.0
    for s in range(40):
        ts = [float((p * 7 + s * 3) % 11 + 1) for p in range(6)]
        m = sum(ts) / 6
        closed += 6 / 5 * sum((t - m) ** 2 for t in ts)
    assert se == pytest.approx(math.sqrt(closed), rel=0.15)


def test_t_quantiles():
    assert student_t_quantile(0.975, 49) == pytest.approx(2.009575, abs=1e-6)
    assert student_t_quantile(0.975, 2) == pytest.approx(4.302653, abs=1e-6)
    assert student_t_quantile(0.025, 10) == pytest.approx(-2.228139, abs=1e-6)


def test_recalibrated_demand_reports_the_plain_interval_error(spark, small_dir):
    from lares.plans.demand_intervals import housing_demand_ci
    from lares.plans.estimates import recalibrated_demand_ci
    plain = {r["region_code"]: (r["demand"], r["se"])
             for r in housing_demand_ci(spark, small_dir).collect()}
    recal = recalibrated_demand_ci(spark, small_dir).collect()
    assert {r["region_code"] for r in recal} == set(plain)
    for r in recal:
        demand, se = plain[r["region_code"]]
        assert math.isclose(r["demand"], demand, rel_tol=1e-9)
        assert (r["se_plain"] is None and se is None) or \
            math.isclose(r["se_plain"], se, rel_tol=1e-9, abs_tol=1e-9)
        assert r["se"] >= 0.0
