"""Column functions: recodes, bands, dates, strict aggregates and text export."""

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lares.functions.aggregates import strict_sum
from lares.functions.bands import band_ranges, band_thresholds, class_label, cut_breaks
from lares.functions.dates import month_name_pt, parse_mdy, period_of
from lares.functions.recode import classify_role, recode_sentinel, row_sum_strict
from lares.operators.windows import strict_product
from lares.sources.export import as_locale_text


def values(spark, xs, dtype, expr):
    if dtype == "double":
        xs = [None if x is None else float(x) for x in xs]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], f"i int, x {dtype}")
    return [r["y"] for r in df.select("i", expr(F.col("x")).alias("y")).orderBy("i").collect()]


def test_recode_sentinels(spark):
    got = values(spark, [77777, 88888, 66666, 99999, None, 954, -1], "long", recode_sentinel)
    assert got == [None, None, 0.0, 0.0, None, 954.0, -1.0]


def test_age_bands(spark):
    got = values(spark, [23, 24, 29, 29.5, 30, 39, 40, 64, 65, None], "double", band_ranges)
    assert got == [None, "24-29", "24-29", None, "30-39", "30-39", "40-64", "40-64", None, None]


def test_income_bands(spark):
    got = values(spark, [-1, 0, 1800, 1800.01, 2600, 4000, 9000, 9000.01, None], "double",
                 band_thresholds)
    assert got == [None, 1, 1, 2, 2, 3, 4, 5, None]


def test_map_classes(spark):
    got = values(spark, [-1, 0, 0.1, 2000, 10000, 10000.1, None], "double", cut_breaks)
    assert got == [1, 1, 2, 2, 6, 7, None]
    labels = values(spark, [1, 7, None], "int", class_label)
    assert labels == ["no data", "10000+", None]


def test_role_classes(spark):
    assert values(spark, [1, 2, None], "long", classify_role) == ["head", "non_head", None]


def test_strict_row_sum(spark):
    df = spark.createDataFrame([(100.0, 0.0, None), (1.0, 2.0, 3.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_sum_strict(["a", "b", "c"])).collect()] == [None, 6.0]


def test_month_first_dates(spark):
    text = ["3/5/2018", "03-05-2018", "3/5/18", " 03052018 ", "13/5/2018", "2/30/2018", "", None,
            "5/32/2018", "3-5-18"]
    got = values(spark, text, "string", parse_mdy)
    d = datetime.date(2018, 3, 5)
    assert got == [d, d, d, d, None, None, None, None, None, None]
    df = spark.createDataFrame([(datetime.date(2018, 3, 5),)], "d date")
    r = df.select(period_of("d").alias("p"), month_name_pt("d").alias("m")).first()
    assert (r["p"], r["m"]) == (201803, "março")


def test_strict_sum_and_product(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, None), (1, 3, 2.0), (2, 1, 5.0)],
                               "g int, o int, x double")
    sums = {r["g"]: r["s"] for r in df.groupBy("g").agg(strict_sum("x").alias("s")).collect()}
    assert sums == {1: None, 2: 5.0}
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    df2 = spark.createDataFrame([(1, 1, 2.0), (1, 2, None), (1, 3, 3.0)], "g int, o int, x double")
    got = [r["p"] for r in df2.select("o", strict_product(F.col("x"), w).alias("p")).orderBy("o").collect()]
    assert got == [2.0, None, None]


def test_locale_numbers(spark):
    df = spark.createDataFrame([("Guará", 1.5, None), ("x", 12345678.5, 100.0),
                                ("y", 0.000123456789012345678, 1234.5678901234567)],
                               "name string, a double, b double")
    rows = [tuple(r) for r in as_locale_text(df).collect()]
    assert rows == [("Guará", "1,5", None), ("x", "12345678,5", "100"),
                    ("y", "0,000123456789012346", "1234,56789012346")]


def test_latin1_csv_round_trip(spark, tmp_path):
    from lares.sources.export import read_locale_csv, write_locale_csv
    df = spark.createDataFrame([("Guará", 1.5, None), ('with "quote"; semi', 2.0, 3.25)],
                               "name string, a double, b double")
    out = str(tmp_path / "export")
    write_locale_csv(df.coalesce(1), out)
    import glob
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(out + "/part-*")))
    assert raw.startswith(b"name;a;b\n")
    assert b"Guar\xe1;1,5;\n" in raw
    assert b'"with ""quote""; semi";2;3,25' in raw
    back = sorted(tuple(r) for r in read_locale_csv(spark, out, ["name", "a", "b"]).collect())
    assert back == sorted([("Guará", "1,5", None), ('with "quote"; semi', "2", "3,25")])
