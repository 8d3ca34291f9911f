"""Result tables of the housing model on the small made-up survey, with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from lares.plans import housing, prices
from tests.golden import golden_tables

# Made up for the tests: a square for the first region, and a feature that is no survey region.
SHAPES = [("Região 1", 1, [[[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]]]),
          ("Elsewhere", 34, [[[[20.0, 0.0], [24.0, 0.0], [24.0, 4.0], [20.0, 4.0], [20.0, 0.0]]]])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("survey"))
    tables = golden_tables(spark)
    # a second price series without any change, and household 3 arriving after an early release
    flat = tables["price_responses"].withColumns({
        "series": F.lit("flat"), "request_id": F.lit("r2"),
        "value": F.when(F.col("record_no") > 0, "0.00").otherwise(F.col("value"))})
    tables["price_responses"] = tables["price_responses"].unionByName(flat)
    for name in ("households", "persons"):
        tables[name] = tables[name].withColumn("received_at", F.when(
            F.col("household_id") != 3, F.to_timestamp(F.lit("2018-09-30 12:00:00 UTC"))).otherwise(F.col("received_at")))
    tables["boundaries"] = spark.createDataFrame(
        SHAPES, "region_name string, region_number long, geometry array<array<array<array<double>>>>")
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}.parquet")
    return out


def rows(table, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in table.columns if c not in keys) for r in table.collect()}


def check(table, keys, want):
    got = rows(table, *keys)
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == tuple(v if v is None or isinstance(v, str) else pytest.approx(v, abs=1e-6) for v in values), key


def test_heads_per_age_band(spark, folder):
    check(housing.headship_totals_wide(spark, folder), ["age_band"],
          {("24-29",): (200, 1000), ("30-39",): (200, 400), ("40-64",): (700, 400)})


def test_rates_per_region(spark, folder):
    check(housing.headship_rate_by_region(spark, folder), ["region_code", "age_band"], {
        (1, "24-29"): (200, 200, 1 / 2), (1, "30-39"): (None, 200, None), (1, "40-64"): (100, 200, 1 / 3),
        (10, "24-29"): (None, 800, None), (10, "30-39"): (200, 200, 1 / 2), (10, "40-64"): (600, 200, 3 / 4)})


def test_long_demand_keeps_empty_cells(spark, folder):
    check(housing.demand_long(spark, folder), ["region_code", "income_band"], {
        (1, 1): (100 / 3,), (1, 2): (200 / 3,), (1, 3): (None,), (1, 4): (700 / 11,), (1, 5): (None,),
        (10, 1): (None,), (10, 2): (None,), (10, 3): (100 / 3,), (10, 4): (100,), (10, 5): (1400 / 11,)})


def test_top_regions(spark, folder):
    one, ten = "Região 1", "Região 10"
    check(housing.top_demand_regions(spark, folder), ["income_band", "rank", "region_code"], {
        (1, 1, 1): (one, 100 / 3), (1, 2, 10): (ten, 0), (2, 1, 1): (one, 200 / 3), (2, 2, 10): (ten, 0),
        (3, 1, 10): (ten, 100 / 3), (3, 2, 1): (one, 0), (4, 1, 10): (ten, 100), (4, 2, 1): (one, 700 / 11),
        (5, 1, 10): (ten, 1400 / 11), (5, 2, 1): (one, 0)})


def test_an_early_release_is_calibrated_by_itself(spark, folder):
    # without household 3: ratio 12.5 in the first post-stratum, rates 5/26, 4/13 and 29/42
    early = {1: 250 * 5 / 26 + 250 * 4 / 13, 10: 800 * 5 / 26 + 200 * 29 / 42}
    final = {1: 100 + 700 / 11, 10: 400 / 3 + 1400 / 11}
    check(housing.demand_revision(spark, folder), ["region_code"],
          {(r,): (early[r], final[r], final[r] - early[r]) for r in (1, 10)})


def test_demand_by_price_series(spark, folder):
    got = rows(housing.demand_by_series(spark, folder), "series", "region_code", "income_band", "age_band")
    general = rows(housing.housing_demand(spark, folder).drop("region_name"), "region_code", "income_band", "age_band")
    assert {k[1:]: pytest.approx(v) for k, v in got.items() if k[0] == "general"} == general
    # without price changes, 1700 and 9500 are in the lowest and the highest band
    assert {k[1:] for k in got if k[0] == "flat"} >= {(1, 1, "30-39"), (1, 5, "40-64")}
    assert sum(v[1] for k, v in got.items() if k[0] == "flat") == pytest.approx(1500)


def test_gap_between_price_conventions(spark, folder):
    got = rows(housing.demand_convention_gap(spark, folder), "region_code", "income_band")
    want = {1: (100 / 3, 100, 200 / 3), 2: (200 / 3, 0, -200 / 3), 3: (0, 0, 0), 4: (700 / 11, 0, -700 / 11), 5: (0, 700 / 11, 700 / 11)}
    for band, values in want.items():
        assert got[1, band] == pytest.approx(values, abs=1e-6)
    assert sum(gap for _, _, gap in got.values()) == pytest.approx(0, abs=1e-6)


def test_price_months_from_the_latest(spark, folder):
    months = prices.price_month_order(spark, folder).where("series = 'general'").drop("series")
    check(months, ["period", "position"], {
        (201810, 1): (2, 1.02), (201809, 2): (0, 1.02), (201808, 3): (1, 1.0302), (201807, 4): (4, 1.071408),
        (201806, 5): (-1, 1.06069392), (201805, 6): (2, 1.0819077984), (201804, 7): (0, 1.0819077984),
        (201803, 8): (1, 1.092726876384)})
