"""Region code table and region boundary shapes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_regions(df: DataFrame, labels: DataFrame, code: str = "region_code") -> DataFrame:
    """Add ``region_name`` by code; codes not in the table and NULL codes get NULL.

    The code table is small (one row per region) and Spark broadcasts it by size.
    """
    return df.join(labels.select(F.col("region_code").alias(code), "region_name"), code, "left")


def suffix_aliases(boundaries: DataFrame, labels: DataFrame) -> DataFrame:
    """Alias table derived from the data: a boundary name that is not a region name
    but equals the part of a region name after its last '/' maps to that name.

    Columns: ``alias``, ``region_name``.
    """
    tails = labels.where(F.col("region_name").contains("/")).select(
        F.substring_index("region_name", "/", -1).alias("alias"), "region_name")
    names = boundaries.select(F.col("region_name").alias("alias")).distinct() \
        .join(labels.select(F.col("region_name").alias("alias")), "alias", "left_anti")
    return names.join(tails, "alias", "inner")


def rename_aliases(df: DataFrame, aliases: Mapping[str, str] | DataFrame,
                   key: str = "region_name") -> DataFrame:
    """Rename exact alias names in ``key``; other names are kept."""
    if isinstance(aliases, DataFrame):
        amap = aliases.select(F.col("alias").alias("_alias"), F.col("region_name").alias("_to"))
        out = df.join(amap, df[key] == amap["_alias"], "left")
        return out.withColumn(key, F.coalesce(F.col("_to"), F.col(key))).drop("_alias", "_to")
    return df.replace(dict(aliases), subset=[key]) if aliases else df


def multipolygon(geometry: Column) -> Column:
    """Geometry as an array of polygons (rings of x/y vertices), unchanged."""
    return geometry


def boundary_table(boundaries: DataFrame, aliases: Mapping[str, str] | DataFrame) -> DataFrame:
    """Region shapes with agency aliases renamed, plus part and vertex counts."""
    renamed = rename_aliases(boundaries, aliases)
    vertices = F.aggregate(F.flatten(F.col("geometry")), F.lit(0),
                           lambda acc, ring: acc + F.size(ring))
    return renamed.select("region_name", "region_number", "geometry",
                          F.size("geometry").alias("parts"), vertices.alias("vertices"))
