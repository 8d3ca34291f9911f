"""Weights that meet two sets of targets."""

import numpy as np
import pytest

from lares.operators.raking import raking_factors
from lares.plans.age_weights import rake_to_ages

PERSONS = "household_id long, person_no long, post_stratum long, age long, base_weight double"
BANDS = "region_code long, age_band string, year long, population double"


def tables(spark, persons, controls, bands):
    return (spark.createDataFrame(persons, PERSONS), spark.createDataFrame(controls, "post_stratum long, control double"),
            spark.createDataFrame(bands, BANDS))


def test_both_targets_hold_and_scale_of_base_weights_does_not_matter(spark):
    persons = [(h, 1, h % 3, a, 1.0 + h % 5) for h, a in enumerate([3, 23, 24, 64, 65, 104, None, 30, 40, 29, 70, 12] * 5)]
    bands = [(1, "0-23", 2018, 30.0), (2, "0-23", 2018, 10.0), (1, "24-64", 2018, 50.0), (2, "24-64", 2018, None), (1, "65+", 2018, 10.0),
             (1, "65+", 2019, 900.0)]
    controls = [(0, 1000.0), (1, 400.0), (2, 77.0), (3, 5.0)]
    rows = rake_to_ages(*tables(spark, persons, controls, bands)).collect()
    assert len(rows) == len(persons)

    def sums(column):
        return {g: sum(r.weight for r in rows if r[column] == g) for g in {r[column] for r in rows}}

    assert sums("post_stratum") == pytest.approx({0: 1000, 1: 400, 2: 77}, rel=1e-9)
    unknown = 0
    for stratum, control in controls[:3]:
        own = [(a, b) for _, _, g, a, b in persons if g == stratum]
        unknown += control * sum(b for a, b in own if a is None) / sum(b for _, b in own)
    known = 1477 - unknown
    assert sums("age_group") == pytest.approx({"0-23": 0.4 * known, "24-64": 0.5 * known, "65+": 0.1 * known, "unknown": unknown}, rel=1e-9)
    scaled = [(*p[:4], p[4] * (7 if p[2] == 1 else 1)) for p in persons]
    again = {r.household_id: r.weight for r in rake_to_ages(*tables(spark, scaled, controls, bands)).collect()}
    assert {r.household_id: r.weight for r in rows} == pytest.approx(again)


@pytest.mark.parametrize("persons, bands", [
    ([(1, 1, 1, 5, 1.0)], [(1, "0-23", 2018, 1.0), (1, "24+", 2018, 1.0)]),                       # nobody in a group with a target
    ([(1, 1, 1, 5, 1.0), (2, 1, 2, 30, 1.0)], [(1, "0-23", 2018, 9.0), (1, "24+", 2018, 1.0)]),  # each stratum has one group
    ([(1, 1, 9, 5, 1.0)], [(1, "0+", 2018, 1.0)]),                                               # no population for the stratum
    ([(1, 1, 1, 5, 1.0)], [(1, "0+", 2017, 1.0)])])                                              # no projection for the year
def test_targets_that_cannot_be_met_fail(spark, persons, bands):
    with pytest.raises(ValueError):
        rake_to_ages(*tables(spark, persons, [(1, 10.0), (2, 10.0)], bands))


def test_targets_that_only_a_limit_would_meet_fail():
    # The second row's target leaves nothing for its first cell, which no positive factors can empty.
    with pytest.raises(ValueError):
        raking_factors(np.array([[1.0, 0.0], [1.0, 1.0]]), np.array([1.0, 1.0]), np.array([1.0, 1.0]))


def test_no_persons(spark):
    assert rake_to_ages(*tables(spark, [], [(1, 1.0)], [(1, "0+", 2018, 1.0)])).collect() == []
