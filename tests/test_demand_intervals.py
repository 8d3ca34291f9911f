"""Demand under several price series, regional rates and projected years."""

import pytest

from lares.plans import demand_intervals, housing
from lares.plans.projection import project_demand


def test_series_intervals_agree_with_the_plain_ones(spark, small_dir):
    rows = demand_intervals.demand_by_series_ci(spark, small_dir).collect()
    plain = {r.region_code: r for r in demand_intervals.housing_demand_ci(spark, small_dir).collect()}
    cells = housing.demand_by_series(spark, small_dir).select("series", "region_code").distinct().collect()
    assert {(r.series, r.region_code) for r in rows} == {tuple(r) for r in cells} and len(rows) == len(cells)
    for r in rows:
        if r.series == "general":
            assert (r.demand, r.se, r.low) == pytest.approx((plain[r.region_code].demand, plain[r.region_code].se, plain[r.region_code].low))
            assert r.gap == r.gap_se == 0
        elif r.gap is not None:
            assert r.gap == pytest.approx(r.demand - plain[r.region_code].demand, abs=1e-6) and r.gap_low <= r.gap <= r.gap_high
    # What sampling does to both series alike doesn't count for their gap.
    others = [r for r in rows if r.series != "general" and r.gap_se is not None]
    assert sum(r.gap_se for r in others) < 0.8 * sum(r.se for r in others)


def test_regional_rates_have_intervals_beside_the_whole_territory(spark, small_dir):
    rates = {(r.region_code, r.age_band): r.rate for r in housing.headship_rate_by_region(spark, small_dir).collect()}
    whole = {r.age_band: r.rate for r in housing.headship_rate(spark, small_dir).collect()}
    rows = demand_intervals.headship_rate_by_region_ci(spark, small_dir).collect()
    assert {(r.region_code, r.age_band): r.rate for r in rows} == pytest.approx(rates)
    for r in rows:
        assert r.territory_rate == pytest.approx(whole[r.age_band])
        assert (r.se is None) == (r.rate is None) and (r.rate is None or r.low <= r.rate <= r.high)


def test_projected_demand(spark):
    demand = spark.createDataFrame(
        [(1, "a", 1, "24-29", 10.0), (1, "a", None, "24-29", 5.0), (1, "a", 1, "30-39", 2.0), (2, "b", 1, "24-29", 4.0), (None, None, 1, "24-29", 3.0)],
        "region_code long, region_name string, income_band int, age_band string, demand double")
    people = spark.createDataFrame(
        [(1, "24-29", 2017, 1.0), (1, "24-29", 2018, 100.0), (1, "30-39", 2018, 50.0), (1, "24-29", 2020, 200.0), (1, "30-39", 2020, 25.0),
         (2, "24-29", 2018, 0.0), (2, "24-29", 2020, 7.0)], "region_code long, age_band string, year long, population double")
    found = {(r.region_code, r.year): r.demand for r in project_demand(demand, people).collect()}
    assert found == {(1, 2018): 17.0, (1, 2020): 31.0, (2, 2018): None, (2, 2020): None, (None, 2018): None, (None, 2020): None}
