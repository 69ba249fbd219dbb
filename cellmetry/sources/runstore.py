"""Aligned frames stored by run, for reading one run without scanning others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmetry.operators.scan import SEG, with_segment


def write_by_run(df: DataFrame, path: str, segment_ms: int = 10_000, mode: str = "errorifexists") -> None:
    """Write rows to ``path/run_uuid=<id>/`` directories, sorted by time.

    Rows are hash-partitioned by ``(run, time segment)`` rather than by run
    alone, so one long run is written by several tasks; each task sorts by
    run and time, which keeps the ``ts`` min/max statistics of every file
    tight for time-window reads.
    """
    d = with_segment(df, "ts", segment_ms)
    d = d.repartition("run_uuid", SEG).sortWithinPartitions("run_uuid", "ts").drop(SEG)
    d.write.mode(mode).partitionBy("run_uuid").parquet(path)


def read_by_run(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a run-partitioned dataset with ``run_uuid`` typed by ``schema``.

    Passing the schema keeps 19-digit run ids as bigint instead of leaving
    the type to partition-value inference.
    """
    return spark.read.schema(schema).parquet(path)


def read_run(
    spark: SparkSession,
    path: str,
    schema,
    runs: list[int],
    t0: int | None = None,
    t1: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of the given runs with ``t0 <= ts < t1``.

    The run filter prunes directories; the time filter is pushed into the
    Parquet scan.
    """
    df = read_by_run(spark, path, schema)
    cond = F.col("run_uuid").isin([int(r) for r in runs])
    if t0 is not None:
        cond = cond & (F.col("ts") >= F.lit(int(t0)))
    if t1 is not None:
        cond = cond & (F.col("ts") < F.lit(int(t1)))
    out = df.filter(cond)
    return out.select(*columns) if columns else out.select(*[f.name for f in schema.fields])
