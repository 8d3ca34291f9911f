"""Single analysis steps: against reference SQL, a plain-Python parse and direct checks."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lares.operators import columns
from lares.plans import prices, steps
from lares.plans.housing import INCOME_BANDS, demand_by_region_income, demand_wide
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (steps.select_person_columns, steps.SELECT_PERSON_COLUMNS_SQL),
    (steps.household_fields, steps.HOUSEHOLD_FIELDS_SQL),
    (steps.renamed_price_records, steps.RENAMED_PRICE_RECORDS_SQL),
    (steps.recoded_incomes, steps.RECODED_INCOMES_SQL),
    (steps.role_classes, steps.ROLE_CLASSES_SQL),
    (steps.age_bands, steps.AGE_BANDS_SQL),
    (steps.income_bands, steps.INCOME_BANDS_SQL),
    (steps.derived_person_columns, steps.DERIVED_PERSON_COLUMNS_SQL),
    (steps.known_real_income, steps.KNOWN_REAL_INCOME_SQL),
    (steps.universe_ages, steps.UNIVERSE_AGES_SQL),
    (steps.non_head_members, steps.NON_HEAD_MEMBERS_SQL),
    (steps.factors_by_period, steps.FACTORS_BY_PERIOD_SQL),
    (steps.income_by_shared_columns, steps.INCOME_BY_SHARED_COLUMNS_SQL),
    (prices.back_compounded, prices.BACK_COMPOUNDED_SQL),
    (prices.forward_discounted, prices.FORWARD_DISCOUNTED_SQL),
    (prices.price_halves, prices.PRICE_HALVES_SQL),
    (prices.price_halves_based, prices.PRICE_HALVES_BASED_SQL),
    (prices.price_factor_rows, prices.PRICE_FACTOR_ROWS_SQL),
    (prices.price_month_fields, prices.PRICE_MONTH_FIELDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same(job(spark, d), sql, d)


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int")
    assert columns.select_columns(df, "e", ("b", "d")).columns == ["e", "b", "c", "d"]
    assert columns.drop_columns(df, 1, "d").columns == ["b", "c", "e"]
    assert columns.rename_positional(df, list("vwxyz")).columns == list("vwxyz")
    with pytest.raises(ValueError):
        columns.rename_positional(df, ["v"])
    with pytest.raises(ValueError):
        columns.select_columns(df, ("d", "b"))


def test_natural_join_null_safe_multiplies_repeated_keys(spark):
    left = spark.createDataFrame([(1, None, "p"), (2, 5, "q"), (3, 7, "r")],
                                 "k int, m int, x string")
    right = spark.createDataFrame([(1, None, 10.0), (1, None, 11.0), (2, 5, 20.0)],
                                  "k int, m int, y double")
    safe = columns.natural_join(left, right, "left", null_safe=True)
    assert safe.columns == ["k", "m", "x", "y"]
    assert sorted(safe.collect(), key=lambda r: (r.k, r.y or 0)) == [
        (1, None, "p", 10.0), (1, None, "p", 11.0), (2, 5, "q", 20.0), (3, 7, "r", None)]
    plain = columns.natural_join(left, right, "left")
    assert sorted(plain.collect(), key=lambda r: r.k)[0]["y"] is None


def test_demand_wide_filled_only_fills_empty_cells(spark, small_dir):
    wide = demand_wide(spark, small_dir)
    filled = steps.demand_wide_filled(spark, small_dir)
    bands = [f"band_{b}" for b in INCOME_BANDS]
    assert filled.where(" OR ".join(f"{b} IS NULL" for b in bands)).count() == 0
    joined = wide.alias("w").join(filled.alias("f"), "region_code")
    for b in bands:
        assert joined.where(F.col(f"w.{b}").isNotNull() &
                            (F.col(f"w.{b}") != F.col(f"f.{b}"))).count() == 0
    assert wide.count() == filled.count()


def test_demand_with_shapes_keeps_every_demand_row(spark, odd_dir):
    demand = demand_by_region_income(spark, odd_dir)
    shaped = steps.demand_with_shapes(spark, odd_dir)
    # a left join: one row per matching shape, and a demand row without one stays once
    names = steps.boundaries_renamed(spark, odd_dir).groupBy("region_name").count()
    want = demand.join(names, "region_name", "left").select(
        F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert shaped.count() == want
    assert shaped.select("region_code", "income_band").distinct().count() == \
        demand.select("region_code", "income_band").distinct().count()
    # a row without a region name can match no shape
    assert shaped.where(F.col("region_name").isNull() & F.col("geometry").isNotNull()).count() == 0
    assert shaped.where(F.col("geometry").isNotNull()).count() > 0
