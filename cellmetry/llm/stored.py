"""Frames kept in the folder that all executors share."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

#: Setting by which Spark removes the shuffle files of a query that has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> str:
    """Name of the session's checkpoint folder, which is set if it wasn't.

    The folder is the one that `spark.checkpoint.dir` names. Where it is unset, a local session
    takes a temporary folder; on a cluster that would be a folder only one machine sees, so
    there it is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove shuffle files after each query inside, whose result must be stored as a whole."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(frame: DataFrame) -> DataFrame:
    """Write the frame to the session's checkpoint folder and go on from there."""
    prepare(frame.sparkSession)
    with tidied(frame.sparkSession):
        return frame.select("*").checkpoint()  # only a new query takes up the setting


def shared_folder(spark: SparkSession) -> str:
    """Name of a new folder, inside the session's checkpoint folder, for tables."""
    return f"{prepare(spark)}/tables-{uuid4().hex}"


def tabled(frame: DataFrame) -> DataFrame:
    """As `stored`, but as a Parquet table, which takes less room when there are many rows."""
    folder = shared_folder(frame.sparkSession)
    with tidied(frame.sparkSession):
        frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
