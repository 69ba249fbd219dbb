"""The force that a tool should meet from its motion, by a random forest.

The model knows the robot, where its tool is and how far it has travelled, and
nothing that a load cell measured. It is trained by Spark's ML library over all
training rows and stored, so that other jobs can use it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.sources.store import DatasetStore

MODEL, MEANS = "expected_force_model", "expected_force_means"
FEATURES = ["robot_id", "x", "y", "z", "travelled"]


def motion(path: DataFrame) -> DataFrame:
    """Ticks with a force, and the motion up to them; ``path`` is a tool path as of :func:`forming.tool_path`."""
    place = [F.col(f"at.{k}").alias(k) for k in "xyz"]
    return path.filter("force is not null").select("run_uuid", "robot_id", "ts", "force", *place, "travelled")


def train(rows: DataFrame, store: DatasetStore, trees: int = 40, depth: int = 10) -> None:
    """Train on every row of :func:`motion` and store the model.

    Each robot's mean force is kept beside it, for where no position is known.
    """
    store.write(MEANS, rows.groupBy("robot_id").agg(F.sum("force").alias("total"), F.count("force").alias("n")))
    known = rows.filter("x is not null")
    if known.isEmpty():
        return
    forest = RandomForestRegressor(featuresCol="features", labelCol="force", predictionCol="predicted", numTrees=trees, maxDepth=depth, seed=1)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = PipelineModel([assembler, forest.fit(assembler.transform(known))])
    version = store.next_version(MODEL)
    model.write().save(f"{store.root}/{MODEL}/{version}")
    store.commit(MODEL, version)


def predict(rows: DataFrame, store: DatasetStore) -> DataFrame:
    """``force`` and ``predicted_force`` of rows of :func:`motion`, by the stored model.

    Without any training row there is nothing to predict from, and no row is returned.
    """
    means = store.read(MEANS)
    over_all = means.agg((F.sum("total") / F.sum("n")).alias("any_mean")).filter("any_mean is not null")
    means = means.select("robot_id", (F.col("total") / F.col("n")).alias("mean"))
    known, unknown = rows.filter("x is not null"), rows.filter("x is null")
    if (path := store.current(MODEL)) is None:
        known, unknown = rows.limit(0).withColumn("predicted", F.lit(0.0)), rows
    else:
        known = PipelineModel.load(path).transform(known)
    # The means are one row per robot, and one row in all.
    usual = unknown.join(F.broadcast(means), "robot_id", "left").join(F.broadcast(over_all)).withColumn("predicted", F.coalesce("mean", "any_mean"))
    columns = ["run_uuid", "robot_id", "ts", "force", F.col("predicted").alias("predicted_force")]
    return known.select(*columns).unionByName(usual.select(*columns))
