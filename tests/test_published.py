"""Published tables, also after a run that stopped halfway."""

import os

import pytest
from pyspark.sql import functions as F

from lares.plans import frame, housing
from lares.sources.export import read_locale_csv
from lares.sources.published import publish, published_table


def test_a_stopped_run_publishes_nothing_and_goes_on_later(spark, tmp_path):
    folder = str(tmp_path)
    good, bad = spark.range(5), spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, folder, {"first": good, "second": bad})
    with pytest.raises(FileNotFoundError):
        published_table(spark, folder, "first")
    # The first table is there already: it isn't computed again.
    publish(spark, folder, {"first": bad, "second": good.limit(2)})
    assert (published_table(spark, folder, "first").count(), published_table(spark, folder, "second").count()) == (5, 2)
    publish(spark, folder, {"first": bad, "third": bad})
    with pytest.raises(FileNotFoundError):
        published_table(spark, folder, "third")


def test_demand_is_published_as_table_and_text(spark, small_dir, tmp_path):
    rows = housing.housing_demand(spark, small_dir, str(tmp_path))
    assert {tuple(r) for r in rows.collect()} == {tuple(r) for r in published_table(spark, str(tmp_path), "housing_demand").collect()}
    text = next(p for p in os.listdir(tmp_path) if p.startswith("housing_demand_text"))
    lines = read_locale_csv(spark, str(tmp_path / text), rows.columns).collect()
    assert sorted(float(r.demand.replace(",", ".")) for r in lines if r.demand) == \
        pytest.approx(sorted(r.demand for r in rows.collect() if r.demand is not None))
