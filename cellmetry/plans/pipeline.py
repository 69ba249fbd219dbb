"""The stage graph over one dataset root, built lazily.

A dataset root holds one Parquet folder or file per table
(``<root>/readings.parquet``, ``<root>/channel_spec.parquet``, ...).
:class:`Pipeline` reads the declared channels once and exposes every stage
of the job as a lazy DataFrame::

    raw -> tagged (validation) -> unfilled -> clean -> grid -> pivot_clean
        -> features -> totals;  clean -> runtime_stats;  pivot_clean -> distance

Stages are only planned when used, so a report that needs two stages reads
and computes exactly those. Nothing here collects data to the driver except
the channel spec (a dozen rows).
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cellmetry.operators import align, clean, features, summary
from cellmetry.operators.scan import SEG
from cellmetry.sources.readings import read_raw
from cellmetry.spec import SensorSpec


def table_path(root: str, name: str) -> str:
    """Location of a named table under a dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table_at(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def load_spec(spark: SparkSession, root: str, segment_ms: int = 10_000) -> SensorSpec:
    return SensorSpec.from_frame(read_table_at(spark, root, "channel_spec"), segment_ms)


def shared(df: DataFrame) -> DataFrame:
    """Persist a frame that several branches of a plan read, keeping its partitioning.

    A segmented scan reads its input twice (the rows and the per-segment
    summary). Persisted (memory, spilling to disk), both branches read the
    same partitions, and the cached plan keeps its ``(run, segment)`` hash
    partitioning, so neither branch adds an exchange. A reliable checkpoint
    would drop that partitioning and cost two shuffles of the big side; the
    lineage here is short (one scan and one exchange), so a lost executor's
    partitions are simply recomputed. Stage tables written by the refresh
    jobs are where lineage is cut.
    """
    # Materialise now: only a filled cache reports its final partitioning,
    # which lets later plans read it without an exchange.
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


class Pipeline:
    """Stages of the telemetry job over one dataset root.

    Stages are built on first use. The deduplicated readings and the
    aligned frame are persisted when built, because several branches read
    each of them; validation alone builds neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        readings: str = "readings",
        spec: SensorSpec | None = None,
        raw: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.readings_table = readings
        self.spec = spec if spec is not None else load_spec(spark, root)
        self._raw = raw

    def table(self, name: str) -> DataFrame:
        return read_table_at(self.spark, self.root, name)

    @cached_property
    def raw(self) -> DataFrame:
        """Readings with the declared raw types."""
        if self._raw is not None:
            return self._raw
        return read_raw(self.spark, table_path(self.root, self.readings_table))

    @cached_property
    def stage(self) -> clean.CleanResult:
        return clean.clean_stage(self.raw, self.spec, materialize=shared)

    @cached_property
    def tagged(self) -> DataFrame:
        """Every raw reading with its rejection reason (a projection)."""
        return clean.validate_readings(self.raw, self.spec)

    @property
    def unfilled(self) -> DataFrame:
        """Accepted, deduplicated readings, clustered by run and time segment."""
        return self.stage.unfilled

    @property
    def clean(self) -> DataFrame:
        return self.stage.clean

    @cached_property
    def grid(self) -> DataFrame:
        """Pivoted clean readings, before alignment."""
        return align.pivot_channels(self.clean, self.spec)

    @cached_property
    def observed_grid(self) -> DataFrame:
        """Pivoted readings before the long-form fill: real measurements only.

        Built on the clustering of the deduplicated readings, so the pivot,
        the alignment and the lags below it add no exchange of their own.
        """
        return align.pivot_channels(self.unfilled, self.spec, keep_segment=True, cluster=False)

    @cached_property
    def aligned(self) -> DataFrame:
        """The aligned frame with its segment column (internal form).

        Hold alignment of the observed grid equals hold alignment of the
        pivoted clean readings: a long-form fill only copies the value the
        hold would carry to the same cell, so the clean table's fill is
        skipped on this path.
        """
        return shared(align.align_hold(self.observed_grid, self.spec))

    @property
    def pivot_clean(self) -> DataFrame:
        return self.aligned.drop(SEG)

    @cached_property
    def features_internal(self) -> DataFrame:
        return features.positional_features(self.aligned, self.spec, keep_segment=True)

    @property
    def features(self) -> DataFrame:
        return self.features_internal.drop(SEG)

    @cached_property
    def runtime(self) -> DataFrame:
        # Duplicates and fills change no first or last time, so the accepted rows will do.
        return summary.runtime_stats(clean.accepted(self.tagged))

    @cached_property
    def distance(self) -> DataFrame:
        return summary.total_distance(self.aligned, self.spec)

    @cached_property
    def run_summary(self) -> DataFrame:
        # The distances need the deduplicated readings anyway, so the raw ones are parsed once.
        return summary.run_summary(summary.runtime_stats(self.unfilled), self.distance)
