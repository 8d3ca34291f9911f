"""Locale-aware text export for spreadsheet users.

Numbers are written in plain notation (no exponent, no grouping) with up to 15
significant digits, trailing zeros dropped and a chosen decimal mark; NULL is
an empty field; text is quoted only when it holds the separator, a quote or a
line break. The output is a folder of part files, each with a header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType)

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def plain_number(c: Column, significant: int = 15, decimal_mark: str = ",") -> Column:
    """A double as plain decimal text with up to ``significant`` significant digits."""
    mag = F.floor(F.log10(F.abs(c)))
    places = F.greatest(F.lit(0), (F.lit(significant - 1) - mag)).cast("int")
    text = F.regexp_replace(F.call_function("format_number", c, places), ",", "")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    text = F.when(c == 0, F.lit("0")).otherwise(text)
    return F.translate(text, ".", decimal_mark) if decimal_mark != "." else text


def as_locale_text(df: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Every column as text: integers plainly, fractional numbers by :func:`plain_number`."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, INTEGRAL):
            c = c.cast("string")
        elif isinstance(field.dataType, (DoubleType, FloatType, DecimalType)):
            c = plain_number(c.cast("double"), decimal_mark=decimal_mark)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_locale_csv(df: DataFrame, path: str, sep: str = ";", encoding: str = "ISO-8859-1",
                     decimal_mark: str = ",") -> None:
    """Write ``df`` as separated text in ``encoding`` with a header line."""
    (as_locale_text(df, decimal_mark).write.mode("errorifexists")
     .option("header", True).option("sep", sep).option("encoding", encoding)
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("quoteAll", False).csv(path))


def read_locale_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ";",
                    encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a folder written by :func:`write_locale_csv` back as text columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("multiLine", True).csv(path))
