"""Delimited text sources: the raw inventory export and the code lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    header: bool = True,
) -> DataFrame:
    """Scan delimited files with a header.

    Fields may be quoted, with quotes in them doubled and line breaks kept; an
    empty field is NULL, a quoted empty one is empty text.

    With a ``schema`` no inference pass runs; without one, types are inferred
    (one extra pass over the data, acceptable for small lookups only).
    """
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
    # A NULL marker that no text holds: otherwise quoted empty text would count as NULL too.
    reader = reader.option("escape", '"').option("multiLine", True).option("nullValue", "\0")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_lookups(
    spark: SparkSession,
    paths: Mapping[str, str],
    sep: str = ";",
    encoding: str = "UTF-8",
    schemas: Mapping[str, StructType | str] | None = None,
) -> dict[str, DataFrame]:
    """Scan several semicolon-separated code tables; returns name -> DataFrame."""
    schemas = schemas or {}
    return {
        name: read_csv(spark, path, sep=sep, schema=schemas.get(name), encoding=encoding)
        for name, path in paths.items()
    }
