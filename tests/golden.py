"""A hand-checkable survey: six households, seventeen persons, one price series.

All rows are made up for the tests. Base weights sum to 100 in post-stratum 1
and 130 in post-stratum 2, with controls 1000 and 2600, so the calibration
ratios are 10 and 20. The third and fourth persons of household 1 are twins.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

HOUSEHOLDS = [
    # household_id, region_code, stratum, base_weight, post_stratum, population, visit_date
    (1, 1, 1, 10.0, 1, 1000.0, "7/10/2018"),
    (2, 1, 1, 20.0, 1, 1000.0, "3/5/2018"),
    (3, 1, 1, 10.0, 1, 1000.0, "10/1/2018"),
    (4, 10, 2, 10.0, 2, 2600.0, "7/2/2018"),
    (5, 10, 2, 30.0, 2, 2600.0, "8/15/2018"),
    (6, 10, 2, 10.0, 2, 2600.0, "11/3/2018"),
]

PERSONS = [
    # household_id, role, age, inc1..inc6
    (1, 1, 45, 5000, 0, 0, 0, 0, 0),
    (1, 2, 42, 99999, 0, 0, 0, 0, 0),
    (1, 4, 24, 1800, 0, 0, 0, 0, 0),
    (1, 4, 24, 1800, 0, 0, 0, 0, 0),
    (2, 1, 29, 3000, 0, 0, 0, 0, 0),
    (2, 12, 30, 1700, 0, 0, 0, 0, 0),
    (3, 1, 39, 77777, 0, 0, 0, 0, 0),
    (3, 8, 64, 9500, 0, 0, 0, 0, 0),
    (4, 1, 35, 2000, 100, 100, 100, 100, 100),
    (4, 3, 33, 66666, 0, 0, 0, 0, 0),
    (4, 9, 65, 1000, 0, 0, 0, 0, 0),
    (4, 14, 28, 3000, 0, 0, 0, 0, 0),
    (4, 15, 41, 10000, 0, 0, 0, 0, 0),
    (4, 10, 23, 500, 0, 0, 0, 0, 88888),
    (5, 1, 50, 12000, 0, 0, 0, 0, 0),
    (5, 5, 26, 4000, 1000, 99999, 66666, 0, 0),
    (6, 1, 40, 3000, 0, 0, 0, 0, 0),
]

# monthly percent changes of one made-up series, March to October 2018
PRICE_CHANGES = [(201803, 1), (201804, 0), (201805, 2), (201806, -1), (201807, 4),
                 (201808, 1), (201809, 0), (201810, 2)]

MONTHS_PT = {3: "março", 4: "abril", 5: "maio", 6: "junho", 7: "julho", 8: "agosto",
             9: "setembro", 10: "outubro"}

ARRIVAL = datetime.datetime(2018, 12, 1, 12, 0, 0)

HH_SCHEMA = ("household_id long, region_code long, stratum long, base_weight double, "
             "post_stratum long, population double, visit_date string, proj_factor double, "
             "received_at timestamp")
PERSON_SCHEMA = ("household_id long, person_no long, region_code long, role long, age long, "
                 "inc1 long, inc2 long, inc3 long, inc4 long, inc5 long, inc6 long, "
                 "proj_factor double, received_at timestamp")
PRICE_SCHEMA = ("request_id string, series string, record_no int, period_code string, "
                "period_label string, value string, fetched_at timestamp")


def golden_tables(spark: SparkSession) -> dict:
    region = {h[0]: h[1] for h in HOUSEHOLDS}
    households = spark.createDataFrame([(*h, 1.0, ARRIVAL) for h in HOUSEHOLDS], HH_SCHEMA)
    persons, seen = [], {}
    for p in PERSONS:
        seen[p[0]] = seen.get(p[0], 0) + 1
        persons.append((p[0], seen[p[0]], region[p[0]], *p[1:], 1.0, ARRIVAL))
    persons = spark.createDataFrame(persons, PERSON_SCHEMA)
    prices = [("r1", "general", 0, "Mês (Código)", "Mês", "Valor", ARRIVAL)]
    for i, (period, pct) in enumerate(PRICE_CHANGES, start=1):
        prices.append(("r1", "general", i, str(period), f"{MONTHS_PT[period % 100]} 2018",
                       f"{pct:.2f}", ARRIVAL))
    responses = spark.createDataFrame(prices, PRICE_SCHEMA)
    labels = spark.createDataFrame([(1, "Região 1"), (10, "Região 10")],
                                   "region_code long, region_name string")
    return {"households": households, "persons": persons, "price_responses": responses,
            "region_labels": labels}
