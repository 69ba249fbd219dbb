"""Raw readings: scanning folders, declared types, schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmetry.operators.clean import dealt_out, enforce_schema
from cellmetry.spec import RAW_SCHEMA, RAW_TABLE_SCHEMA


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Every row of every Parquet file under ``path``, stored types kept."""
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Readings projected onto the declared raw schema (see ``enforce_schema``)."""
    return enforce_schema(read_readings(spark, path), RAW_SCHEMA)


def load_raw_readings(readings: DataFrame) -> DataFrame:
    """The raw table: declared types, exact duplicate rows collapsed, empty ``ts``.

    Labels and time text stay as delivered; only rows equal in all six
    columns (null equal to null, NaN to NaN) collapse.
    """
    typed = dealt_out(enforce_schema(readings, RAW_SCHEMA)).distinct()
    return typed.select(
        *[
            F.col(f.name) if f.name != "ts" else F.lit(None).cast(T.LongType()).alias("ts")
            for f in RAW_TABLE_SCHEMA.fields
        ]
    )


def read_evolving(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a dataset whose files gained columns over time as one schema.

    Parquet footers are merged, so rows from older files read the added
    columns as null.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*columns) if columns else df
