"""Full, resumable and incremental refreshes of the stage tables.

``daily_refresh`` rebuilds every stage from the raw readings folder and
publishes eight datasets. Each stage is written as a committed version of a
:class:`~cellmetry.sources.store.DatasetStore` table and read back by the
next stage, so lineage is cut at every stage (a lost executor recomputes at
most one stage) and a stopped refresh resumes: stages already committed
for the same input are not recomputed, and datasets already published from
it are not published again. Readers only ever see committed versions.

:class:`RunStore` is the incremental form: only runs that received new
readings are recomputed, each from its full history, and their new rows
replace the old ones in all datasets with a single commit.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmetry.operators import align, clean, features, summary
from cellmetry.operators.scan import SEG, cluster_by_segment
from cellmetry.plans.pipeline import Pipeline, shared
from cellmetry.sources.readings import load_raw_readings, read_readings
from cellmetry.sources.runtables import RunTables, Write
from cellmetry.sources.store import DatasetStore, ensure_checkpoint_dir, is_inside
from cellmetry.spec import RAW_SCHEMA, SensorSpec

# Published dataset name -> stage table it exports, in publishing order.
PUBLISHED = (
    ("load_cell_clean", "clean"),
    ("load_cell_pivot_clean", "pivot_clean"),
    ("load_cell_additional_features", "additional_features"),
    ("load_cell_runtime_stats", "runtime_stats"),
    ("load_cell_total_distance", "total_distance"),
    ("load_cell_total_velocity", "total_velocity"),
    ("load_cell_total_acceleration", "total_acceleration"),
    ("load_cell_total_force", "total_force"),
)

FEATURES = "load_cell_additional_features"

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raise it when a stage computes something else, so that no table of an earlier version is taken up again.
STAGES_VERSION = 2


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the files under ``path`` (names, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        files.append(f"{s.getPath()}|{s.getLen()}|{s.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]


def refresh_key(spark: SparkSession, path: str, spec: SensorSpec) -> str:
    """Names what a refresh computes from: the input files, the declared channels and the stages' version."""
    known = f"{STAGES_VERSION}|{spec!r}|{input_fingerprint(spark, path)}"
    return hashlib.sha256(known.encode()).hexdigest()[:16]


@dataclass
class Stage:
    """A stage table, the stage tables it reads, and how to compute it."""

    name: str
    build: Callable[[Callable[[str], DataFrame]], DataFrame]
    needs: tuple[str, ...] = ()


def refresh_stages(spark: SparkSession, input_path: str, spec: SensorSpec) -> list[Stage]:
    """The stage graph of a full refresh, in dependency order."""

    def raw(_):
        return load_raw_readings(read_readings(spark, input_path))

    def cleaned(t):
        return clean.clean_readings(t("raw").select(*RAW_COLUMNS), spec, materialize=shared)

    def quarantine(t):
        return clean.rejected(clean.validate_readings(t("raw").select(*RAW_COLUMNS), spec))

    return [
        Stage("raw", raw),
        Stage("quarantine", quarantine, ("raw",)),
        Stage("clean", cleaned, ("raw",)),
        *derived_stages(spec),
    ]


def derived_stages(spec: SensorSpec) -> list[Stage]:
    """The stages that follow from the clean table, in dependency order."""

    def pivot_clean(t):
        grid = shared(align.pivot_channels(t("clean"), spec, keep_segment=True))
        return align.align_hold(grid, spec).drop(SEG)

    def positional(t):
        wide = shared(cluster_by_segment(t("pivot_clean"), ["run_uuid"], "ts", spec.segment_ms))
        return features.positional_features(wide, spec)

    return [
        Stage("pivot_clean", pivot_clean, ("clean",)),
        Stage("additional_features", positional, ("pivot_clean",)),
        Stage("runtime_stats", lambda t: summary.runtime_stats(t("clean")), ("clean",)),
        Stage("total_distance", lambda t: summary.total_distance(t("pivot_clean"), spec), ("pivot_clean",)),
        Stage(
            "total_velocity",
            lambda t: features.total_velocity(t("additional_features"), spec),
            ("additional_features",),
        ),
        Stage(
            "total_acceleration",
            lambda t: features.total_acceleration(t("additional_features"), spec),
            ("additional_features",),
        ),
        Stage("total_force", lambda t: features.total_force(t("pivot_clean"), spec), ("pivot_clean",)),
    ]


def run_graph(stages: list[Stage], done: set[str], run: Callable[[Stage], object], parallelism: int = 4) -> None:
    """Run each stage not yet done as soon as those it needs are, several at a time as concurrent Spark jobs."""
    pending = [s for s in stages if s.name not in done]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        while pending:
            ready = [s for s in pending if all(n in done for n in s.needs)]
            if not ready:
                raise RuntimeError(f"stages with unmet inputs: {[s.name for s in pending]}")
            for job in [pool.submit(run, s) for s in ready]:
                job.result()
            done |= {s.name for s in ready}
            pending = [s for s in pending if s.name not in done]


def run_stages(
    spark: SparkSession,
    input_path: str,
    spec: SensorSpec,
    workspace: str,
    until: str | None = None,
    parallelism: int = 4,
) -> DatasetStore:
    """Compute and commit every stage not yet committed for this input.

    Stage tables live under a folder named for the input files and the
    declared channels, so a rerun on the same input resumes after the last
    committed stage and a change of either starts anew. Stages run as
    soon as the tables they read are committed, up to ``parallelism`` at a
    time. ``until`` stops after the named stage (and the ones listed before it).
    """
    tables = DatasetStore(spark, f"{workspace.rstrip('/')}/stages-{refresh_key(spark, input_path, spec)}")
    stages = refresh_stages(spark, input_path, spec)
    if until is not None:
        stages = stages[: [s.name for s in stages].index(until) + 1]
    done = {s.name for s in stages if tables.exists(s.name)}
    run_graph(stages, done, lambda s: tables.write(s.name, s.build(tables.read)), parallelism)
    return tables


def publish_datasets(
    datasets: dict[str, DataFrame] | Sequence[tuple[str, DataFrame]],
    published: DatasetStore,
    input_root: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Publish datasets atomically; returns ``(dataset, n_rows, n_columns)`` read back.

    The output root may not lie inside the input root. With ``tag``, a
    dataset whose current version already carries the tag is left as is,
    which makes a repeated publish of the same refresh a no-op.
    """
    if input_root is not None and is_inside(published.root, input_root):
        raise ValueError(f"output root {published.root} lies inside input root {input_root}")
    items = list(datasets.items()) if isinstance(datasets, dict) else list(datasets)
    todo = [(name, df) for name, df in items if tag is None or published.current_tag(name) != tag]
    # Datasets are independent: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for job in [pool.submit(published.replace_runs, name, df, None, tag) for name, df in todo]:
            job.result()
    parts = []
    for name, _ in items:
        back = published.read(name)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("dataset"), "n_rows", F.lit(len(back.columns)).alias("n_columns")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def daily_refresh(
    spark: SparkSession,
    input_path: str,
    spec: SensorSpec,
    workspace: str,
    input_root: str | None = None,
) -> DataFrame:
    """Full refresh from the raw readings folder to the eight published datasets.

    Returns one ``(dataset, n_rows)`` row per published dataset. Re-running
    after a stop resumes; re-running after success changes nothing.
    """
    ensure_checkpoint_dir(spark)
    tables = run_stages(spark, input_path, spec, workspace)
    published = DatasetStore(spark, f"{workspace.rstrip('/')}/published")
    tag = refresh_key(spark, input_path, spec)
    manifest = publish_datasets(
        [(name, tables.read(stage)) for name, stage in PUBLISHED],
        published,
        input_root=input_root or input_path,
        tag=tag,
    )
    return manifest.select("dataset", "n_rows")


def stage_datasets(p: Pipeline) -> dict[str, DataFrame]:
    """The eight published datasets of a pipeline's readings."""
    return {
        "load_cell_clean": p.clean,
        "load_cell_pivot_clean": p.pivot_clean,
        "load_cell_additional_features": p.features,
        "load_cell_runtime_stats": p.runtime,
        "load_cell_total_distance": p.distance,
        "load_cell_total_velocity": features.total_velocity(p.features, p.spec),
        "load_cell_total_acceleration": features.total_acceleration(p.features, p.spec),
        "load_cell_total_force": features.total_force(p.pivot_clean, p.spec),
    }


def refresh_published(spark: SparkSession, published: DatasetStore, readings: DataFrame, updates: DataFrame, spec: SensorSpec) -> DataFrame:
    """Carry a delivery into the eight published datasets; returns the size of each.

    Only runs of which ``updates`` has valid rows are computed, each from all of
    its rows in both frames, and only their rows are written. Each dataset
    changes with one commit, so readers see its old or its new version. After a stop, or a finished refresh, running it again gives the same rows and
    ids. ``n_refreshed_rows`` counts the rows of the runs computed.
    """
    new = clean.enforce_schema(updates).select(*RAW_COLUMNS)
    ensure_checkpoint_dir(spark)
    runs = clean.accepted(clean.validate_readings(new, spec)).select("run_uuid").distinct().checkpoint()
    history = clean.enforce_schema(readings).select(*RAW_COLUMNS).unionByName(new).join(runs, "run_uuid", "left_semi")
    datasets = stage_datasets(Pipeline(spark, "", spec=spec, raw=history))
    if _has_distances(published, spec):
        datasets[FEATURES] = features.distance_so_far(datasets[FEATURES], spec)
    others = published.read("load_cell_clean").join(runs, "run_uuid", "left_anti")
    datasets["load_cell_clean"] = clean.ids_after(datasets["load_cell_clean"], others)
    with ThreadPoolExecutor(max_workers=4) as pool:
        for job in [pool.submit(published.replace_runs, name, df, runs) for name, df in datasets.items()]:
            job.result()
    marked = runs.withColumn("refreshed", F.lit(1))
    sizes = [
        published.read(name)
        .select("run_uuid")
        .join(marked, "run_uuid", "left")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("refreshed").alias("n_refreshed_rows"))
        .select(F.lit(name).alias("dataset"), "n_rows", "n_refreshed_rows")
        for name in datasets
    ]
    return reduce(DataFrame.unionByName, sizes)


def add_distances(published: DatasetStore, spec: SensorSpec) -> DataFrame:
    """Add each tool's distance so far to the published positional features; returns them read back.

    The stored rows are read and written once with the new columns, and one commit makes
    them current: readers see the old version or the new one. A dataset that has the columns stays as it is.
    """
    if not _has_distances(published, spec):
        rows = features.distance_so_far(published.read(FEATURES), spec)
        # The tag stays, so that a repeated refresh of the same input still knows its dataset.
        published.replace_runs(FEATURES, rows, tag=published.current_tag(FEATURES))
    return published.read(FEATURES)


def _has_distances(published: DatasetStore, spec: SensorSpec) -> bool:
    return set(features.distance_names(spec).values()) <= set(published.read(FEATURES).columns)


def run_summary_stage(t: Callable[[str], DataFrame]) -> DataFrame:
    return summary.run_summary(t("runtime_stats"), t("total_distance"))


class RunStore:
    """Every stage table and the run summary, kept per run (see :class:`RunTables`).

    A later delivery is carried into all of them by computing only the runs it
    touches; one commit makes the new rows current everywhere.
    """

    def __init__(self, spark: SparkSession, root: str, spec: SensorSpec):
        self.tables = RunTables(spark, root)
        self.spec = spec

    def read(self, name: str) -> DataFrame:
        """Current rows of the raw history, a stage table or ``run_summary``."""
        return self.tables.read(name)

    def _valid(self, raw: DataFrame) -> DataFrame:
        return clean.accepted(clean.validate_readings(raw, self.spec))

    def _build(self, raw: DataFrame, ids: DataFrame, write: Write) -> None:
        """Store every derived dataset of the runs in ``raw``, each from those read back."""
        unfilled = clean.clean_stage(raw.select(*RAW_COLUMNS), self.spec, materialize=shared).unfilled
        done = {"clean": write("clean", clean.clean_by_run(unfilled, self.spec, ids))}
        stages = [*derived_stages(self.spec), Stage("run_summary", run_summary_stage, ("runtime_stats", "total_distance"))]
        run_graph(stages, set(done), lambda s: done.__setitem__(s.name, write(s.name, s.build(done.__getitem__))))

    def build(self, readings: DataFrame) -> None:
        """Full build of every dataset from a readings frame, in place of all that is stored."""
        self.tables.add(clean.enforce_schema(readings).select(*RAW_COLUMNS), self._valid, self._build, anew=True)

    def update(self, new_readings: DataFrame) -> DataFrame:
        """Carry a delivery into every dataset; returns the runs (``run_uuid``) of its valid rows.

        Every new row is kept in the raw history, rejected ones too.
        """
        new = clean.enforce_schema(new_readings).select(*RAW_COLUMNS)
        self.tables.add(new, self._valid, self._build)
        return self._valid(new).select("run_uuid").distinct()

    def refresh_runs(self, new_readings: DataFrame) -> DataFrame:
        """Carry a delivery into every dataset; returns the run summary of the runs of its valid rows."""
        out = self.tables.read("run_summary", self.update(new_readings))
        return out.select("run_uuid", "robot_id", "run_starttime", "run_endtime", "total_runtime_s", "distance")
