"""Person deliveries: exact repeats removed, persons attached to households.

Twins (persons identical but for ``person_no``) are distinct people and are all
kept; only rows identical in every column collapse. Attaching persons to their
households is a shuffle join on ``household_id``; AQE splits a household whose
persons would overload one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON_COLUMNS = ("household_id", "person_no", "region_code", "role", "age",
                  "inc1", "inc2", "inc3", "inc4", "inc5", "inc6", "received_at")

# Household fields a person takes from the sampling frame.
DESIGN_FIELDS = ("stratum", "base_weight", "post_stratum", "population", "visit_date")


class PersonLoad(NamedTuple):
    persons: DataFrame      # distinct person rows with a known household
    orphans: DataFrame      # distinct person rows whose household is unknown


def distinct_persons(raw: DataFrame) -> DataFrame:
    """Person rows with exact repeats removed.

    Rows that differ in any delivered column, also in ``proj_factor``, which isn't carried on, are
    different people. Equal rows have equal households, so the rows are dealt out by household; a join by household needs
    no further shuffle.
    """
    return raw.repartition("household_id").distinct().select(*PERSON_COLUMNS)


def known_persons(raw: DataFrame, households: DataFrame) -> DataFrame:
    """Distinct persons with ``known``: true if the household is in the frame, else null."""
    keys = households.select("household_id").distinct().withColumn("known", F.lit(True))
    return distinct_persons(raw).join(keys, "household_id", "left").select(*PERSON_COLUMNS, "known")


def load_persons(raw: DataFrame, households: DataFrame) -> PersonLoad:
    """Distinct persons whose household is in the frame, and the orphans."""
    return split_persons(known_persons(raw, households))


def split_persons(persons: DataFrame) -> PersonLoad:
    return PersonLoad(persons.where("known").select(*PERSON_COLUMNS), persons.where("known IS NULL").select(*PERSON_COLUMNS))


def attach_households(persons: DataFrame, households: DataFrame,
                      fields=DESIGN_FIELDS, how: str = "inner") -> DataFrame:
    """Add household fields to persons by ``household_id``.

    The household's own ``region_code`` is not brought over: the person's is kept.
    """
    right = households.select("household_id", *fields)
    return persons.join(right, "household_id", how)


def persons_with_households(raw: DataFrame, households: DataFrame) -> DataFrame:
    """Every delivered person row (repeats kept) with its household's fields, if any."""
    right = households.select("household_id", *DESIGN_FIELDS).withColumn("matched", F.lit(True))
    out = raw.join(right, "household_id", "left")
    return out.select("household_id", "person_no", "region_code", "role", "age",
                      *DESIGN_FIELDS, F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))
