"""Recoding of coded survey fields into analysis values."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income field codes: 77777 and 88888 mean the value is unknown (missing);
# 66666 and 99999 mean the question does not apply (counted as zero income).
UNKNOWN_CODES = (77777, 88888)
NOT_APPLICABLE_CODES = (66666, 99999)

INCOME_FIELDS = ("inc1", "inc2", "inc3", "inc4", "inc5", "inc6")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_sentinel(c: str | Column, missing: Sequence[int] = UNKNOWN_CODES,
                    zero: Sequence[int] = NOT_APPLICABLE_CODES) -> Column:
    """Missing codes and NULL become NULL, not-applicable codes 0, the rest a double."""
    c = col(c)
    return (F.when(c.isNull() | c.isin(*missing), F.lit(None).cast("double"))
            .when(c.isin(*zero), F.lit(0.0))
            .otherwise(c.cast("double")))


def recode_sentinels(cols: Iterable[str], suffix: str = "_m", **kwargs) -> dict[str, Column]:
    """``{name + suffix: recoded}`` for many columns, for one ``withColumns``."""
    return {f"{c}{suffix}": recode_sentinel(c, **kwargs) for c in cols}


def row_sum_strict(cols: Iterable[str | Column]) -> Column:
    """Sum across columns; a single NULL makes the result NULL."""
    return functools.reduce(operator.add, [col(c) for c in cols])


def classify_role(role: str | Column, head_code: int = 1,
                  head: str = "head", other: str = "non_head") -> Column:
    """'head' for the head code, 'non_head' for any other known role, NULL for NULL."""
    role = col(role)
    return F.when(role == head_code, F.lit(head)).when(role != head_code, F.lit(other))


def override_where(cond: Column, value, c: str | Column) -> Column:
    """``value`` where ``cond`` holds, the column where it does not, NULL where unknown."""
    return F.when(cond, value).when(~cond, col(c))


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL (in Spark NaN is a value that sorts above every number)."""
    c = col(c)
    return F.when(~F.isnan(c), c)
