"""Lenient reading of semicolon-separated text with a header.

This is the forgiving reader a desktop analysis uses: every non-blank line
after the header becomes a row, fields are trimmed, empty and 'NA' fields are
missing, and a field that is not a whole number is missing too rather than
failing the line. Fields are mapped by the file's header names, so files may
order their columns differently; a short line leaves its last fields missing
and extra fields are ignored. The strict ingest
(:mod:`lares.sources.person_lines`) instead rejects such lines whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lares.sources.person_lines import file_headers, line_text, split_fields

# A whole number, optionally signed; other text in a number field is missing.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def scan_delimited_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(file_name, line_no, fields...)`` bigint rows of every body line of ``lines``.

    ``lines`` holds ``(file_name, line_no, line)`` with line 1 the header. The
    header of each file is joined to its lines by ``file_name`` (one row per
    file).
    """
    index = file_headers(lines).select("file_name", *[
        F.array_position("_names", f).cast("int").alias(f"_i_{f}") for f in fields])
    body = lines.where((F.col("line_no") != 1) & (F.trim(line_text(F.col("line"))) != ""))
    body = body.withColumn("_f", split_fields(F.col("line"))).join(index, "file_name", "left")

    def number(f: str):
        text = F.try_element_at("_f", F.col(f"_i_{f}"))
        return F.when((F.col(f"_i_{f}") > 0) & text.rlike(WHOLE_NUMBER),
                      text.try_cast("bigint"))

    return body.select("file_name", "line_no", *[number(f).alias(f) for f in fields])


def read_delimited(spark: SparkSession, path: str, schema: StructType | str | None = None,
                   sep: str = ";") -> DataFrame:
    """Read delimited text files with a header, trimming fields; 'NA' and empty are NULL.

    With no ``schema`` the column types are inferred from the data, which costs
    an extra pass over the files.
    """
    reader = spark.read.options(sep=sep, header=True, nullValue="NA", emptyValue=None,
                                ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True,
                                mode="PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
