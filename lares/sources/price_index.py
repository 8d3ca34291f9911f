"""Saved responses of a public price-index service.

Each response is a title record (``record_no`` 0) followed by month records.
A month may appear in several responses; the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number with optional sign; anything else (such as '...') is
# treated as not available.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_decimal(c: Column) -> Column:
    """Decimal text to a double; text that is not a plain decimal number gives NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def month_label_name(c: Column) -> Column:
    """'março 2018' -> 'março': the label with digits removed, trimmed."""
    return F.trim(F.regexp_replace(c, "[0-9]", ""))


def scan_price_index(responses: DataFrame) -> DataFrame:
    """One monthly percent change per (series, period), from the latest fetch."""
    records = responses.where(F.col("record_no") != 0).select(
        "series",
        F.col("period_code").try_cast("int").alias("period"),
        month_label_name(F.col("period_label")).alias("month_name"),
        parse_decimal(F.col("value")).alias("pct"),
        "fetched_at")
    best = F.max(F.struct("fetched_at", "pct", "month_name")).alias("_b")
    return (records.groupBy("series", "period").agg(best)
            .select("series", "period", F.col("_b.month_name").alias("month_name"),
                    F.col("_b.pct").alias("pct")))
