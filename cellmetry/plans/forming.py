"""Jobs on how parts were formed: each takes ``(spark, root)``, returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmetry.operators import clean, expected_force, forming, program
from cellmetry.plans.pipeline import Pipeline, read_table_at
from cellmetry.sources.store import DatasetStore, new_workspace
from cellmetry.spec import SensorSpec


def stored_ticks(spark: SparkSession, root: str, readings: str) -> tuple[DataFrame, SensorSpec]:
    """Smoothed ticks of a readings table, stored so that the steps of a job share them; and the sensors."""
    p = Pipeline(spark, root, readings)
    store = DatasetStore(spark, new_workspace(spark, "forming"))
    store.write("load_cell_smoothed_ticks", forming.smoothed_ticks(clean.accepted(p.tagged), p.spec))
    return store.read("load_cell_smoothed_ticks"), p.spec


def run_phases(spark: SparkSession, root: str) -> DataFrame:
    """How long each trial run took to approach, press and release, per robot."""
    p = Pipeline(spark, root, "trial_readings")
    return forming.run_phases(forming.smoothed_ticks(clean.accepted(p.tagged), p.spec))


def force_displacement_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean force of each robot per 10 mm of tool path, for every part."""
    ticks, spec = stored_ticks(spark, root, "readings")
    return forming.force_displacement(forming.tool_path(ticks, spec))


def layer_report(spark: SparkSession, root: str) -> DataFrame:
    """Time, tool path and force of each robot on every layer of every part."""
    ticks, spec = stored_ticks(spark, root, "readings")
    return forming.layer_report(forming.tool_path(ticks, spec))


def robot_clock_offset(spark: SparkSession, root: str) -> DataFrame:
    """Shift between the robots' clocks in each trial run, found from their force curves."""
    return forming.clock_offsets(stored_ticks(spark, root, "trial_readings")[0])


def tool_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How closely the tools stayed opposite each other while pressing each trial part."""
    ticks, spec = stored_ticks(spark, root, "trial_readings")
    return forming.tool_alignment(ticks, forming.run_phases(ticks), forming.clock_offsets(ticks), spec)


def part_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each trial part's force curve from the typical curve of its program."""
    ticks, _ = stored_ticks(spark, root, "trial_readings")
    return forming.part_deviation(ticks, forming.run_phases(ticks), read_table_at(spark, root, "trial_parts"))


def expected_force_model(spark: SparkSession, root: str) -> DataFrame:
    """Force that a model expects from the tool's motion, for every fourth part; it learns from all others."""
    ticks, spec = stored_ticks(spark, root, "trial_readings")
    rows = expected_force.motion(forming.tool_path(ticks, spec))
    store = DatasetStore(spark, new_workspace(spark, "expected-force"))
    held_out = F.col("run_uuid") % 4 == 0
    expected_force.train(rows.filter(~held_out), store)
    return expected_force.predict(rows.filter(held_out), store)


def formed_surface(spark: SparkSession, root: str) -> DataFrame:
    """Map of the height at which each tool last pressed every spot of the sheet, for every part."""
    ticks, spec = stored_ticks(spark, root, "readings")
    return forming.formed_surface(ticks, spec)


def recognize_program(spark: SparkSession, root: str) -> DataFrame:
    """Program of the parts where nobody noted it, and of every fourth part as a test; all others train the model."""
    ticks, _ = stored_ticks(spark, root, "trial_readings")
    noted = read_table_at(spark, root, "trial_parts").select("run_uuid", "program")
    store = DatasetStore(spark, new_workspace(spark, "programs"))
    runs = ticks.select("run_uuid").distinct().join(program.traits(ticks), "run_uuid", "left").join(noted, "run_uuid", "left")
    store.write("part_traits", runs.withColumn("traits", F.coalesce("traits", F.array().cast("array<string>"))))
    parts = store.read("part_traits")
    trains = F.col("program").isNotNull() & (F.col("run_uuid") % 4 != 0)
    asked = parts.filter(~trains)
    if program.train(parts.filter(trains), store):
        asked = program.recognize(asked, store)
    else:
        asked = asked.limit(0).withColumn("predicted_program", F.col("program"))
    return asked.select("run_uuid", "program", "predicted_program")
