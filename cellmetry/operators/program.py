"""Which program formed a part, told from where its tools went and how hard they pressed.

A part is described by the set of spots that each tool visited and the levels of
force that it met, much as a text is by its words. A naive Bayes model of Spark's
ML library learns how common each of them is among the parts of a program. Clocks,
lost packets and a silent sensor change little about that set.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.sources.store import DatasetStore

MODEL = "program_model"


def traits(ticks: DataFrame, spot_mm: int = 20, level_n: int = 250) -> DataFrame:
    """``run_uuid`` and ``traits``, the spots and force levels of each run with smoothed ticks.

    Repeats go before a run's traits are gathered, so their number is bounded by the
    size of the sheet, not by the length of the run.
    """
    spot = F.when(F.col("x").isNotNull(), F.concat_ws(" ", F.lit("spot"), "robot_id", *[F.floor(F.col(k) / spot_mm) for k in "xy"]))
    level = F.when(F.col("force").isNotNull(), F.concat_ws(" ", F.lit("force"), "robot_id", F.floor(F.col("force") / level_n)))
    each = ticks.select("run_uuid", F.explode(F.array_compact(F.array(spot, level))).alias("trait")).distinct()
    return each.groupBy("run_uuid").agg(F.collect_set("trait").alias("traits"))


def train(parts: DataFrame, store: DatasetStore, size: int = 1 << 16) -> bool:
    """Learn from parts (``traits``, ``program``) and store the model; False if there are none.

    Traits are hashed to ``size`` features.
    """
    if parts.isEmpty():
        return False
    labels = StringIndexer(inputCol="program", outputCol="label").fit(parts)
    features = HashingTF(inputCol="traits", outputCol="features", numFeatures=size, binary=True)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", predictionCol="index").fit(features.transform(labels.transform(parts)))
    model = PipelineModel([features, bayes, IndexToString(inputCol="index", outputCol="predicted_program", labels=labels.labels)])
    version = store.next_version(MODEL)
    model.write().save(f"{store.root}/{MODEL}/{version}")
    store.commit(MODEL, version)
    return True


def recognize(parts: DataFrame, store: DatasetStore) -> DataFrame:
    """Parts with ``predicted_program`` by the stored model; one without traits gets the most common program."""
    return PipelineModel.load(store.current(MODEL)).transform(parts).drop("features", "rawPrediction", "probability", "index")
