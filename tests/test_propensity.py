"""The chance of heading a household."""

from lares.plans.monitoring import headship_propensity


def test_scores_come_from_stored_rows(spark, small_dir):
    scored = headship_propensity(spark, small_dir)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.where("score > 0 AND score < 1").count() == scored.count() > 0
