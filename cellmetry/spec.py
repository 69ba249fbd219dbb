"""Declared sensors, channels and schemas.

A :class:`SensorSpec` is the single description of the forming cell: which
robots exist, which sensor each has, which fields (axes) a sensor reports
and how the wide table names each channel. Every operator takes the spec as
an argument, so a third robot or a new sensor is a change of data, not code.
The spec is tiny (one row per channel) and is read once from the
``channel_spec`` table; it never grows with the readings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RUN = "run_uuid"
ROBOT = "robot_id"
TS = "ts"

# Declared columns of a raw reading, in storage order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("field", T.StringType()),
        T.StructField("robot_id", T.LongType()),
        T.StructField("run_uuid", T.LongType()),
        T.StructField("sensor_type", T.StringType()),
    ]
)

# Raw table as stored: the raw columns plus an (always null) ts slot.
RAW_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("field", T.StringType()),
        T.StructField("robot_id", T.LongType()),
        T.StructField("run_uuid", T.LongType()),
        T.StructField("sensor_type", T.StringType()),
    ]
)

# Clean table columns, in storage order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_uuid", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("robot_id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Natural key of a reading once labels are normalised and time is parsed.
READING_KEY = ("run_uuid", "robot_id", "sensor_type", "field", "ts", "value")


@dataclass(frozen=True)
class Channel:
    """One declared channel: a field of one robot's sensor."""

    robot_id: int
    sensor_type: str
    field: str
    channel: str
    quantity: str
    axis: str
    unit: str
    nominal_interval_ms: int


# The cell as built: two robots, each with a position encoder (mm, 12 ms
# ticks) and a load cell (N, 10 ms ticks), three axes each. Columns:
# robot_id, sensor_type, field, channel, quantity, axis, unit, interval.
DEFAULT_CHANNELS = (
    (1, "encoder", "x", "x_1", "position", "x", "mm", 12),
    (1, "encoder", "y", "y_1", "position", "y", "mm", 12),
    (1, "encoder", "z", "z_1", "position", "z", "mm", 12),
    (1, "load_cell", "fx", "fx_1", "force", "x", "N", 10),
    (1, "load_cell", "fy", "fy_1", "force", "y", "N", 10),
    (1, "load_cell", "fz", "fz_1", "force", "z", "N", 10),
    (2, "encoder", "x", "x_2", "position", "x", "mm", 12),
    (2, "encoder", "y", "y_2", "position", "y", "mm", 12),
    (2, "encoder", "z", "z_2", "position", "z", "mm", 12),
    (2, "load_cell", "fx", "fx_2", "force", "x", "N", 10),
    (2, "load_cell", "fy", "fy_2", "force", "y", "N", 10),
    (2, "load_cell", "fz", "fz_2", "force", "z", "N", 10),
)


def _default_channels() -> tuple[Channel, ...]:
    return tuple(Channel(*row) for row in DEFAULT_CHANNELS)


@dataclass(frozen=True)
class SensorSpec:
    """Declared channels plus the time-segment length used by ordered scans.

    ``segment_ms`` bounds the work of one window task: every per-run ordered
    computation (fills, lags, as-of lookups) runs per ``(run, segment)`` and
    carries state across segments through a small table, so a long or hot
    run is spread over many tasks instead of one.
    """

    channels: tuple[Channel, ...] = field(default_factory=_default_channels)
    segment_ms: int = 10_000

    @classmethod
    def from_frame(cls, spec_df: DataFrame, segment_ms: int = 10_000) -> SensorSpec:
        """Build the spec from a ``channel_spec`` table (a dozen rows)."""
        cols = [f.name for f in Channel.__dataclass_fields__.values()]
        rows = spec_df.select(*cols).distinct().collect()
        chans = sorted(
            (Channel(**{c: r[c] for c in cols}) for r in rows),
            key=lambda c: (c.robot_id, c.sensor_type, c.field),
        )
        return cls(channels=tuple(chans), segment_ms=segment_ms)

    def with_segment(self, segment_ms: int) -> SensorSpec:
        return SensorSpec(self.channels, segment_ms)

    @property
    def robots(self) -> tuple[int, ...]:
        return tuple(sorted({c.robot_id for c in self.channels}))

    @property
    def sensor_types(self) -> tuple[str, ...]:
        return tuple(sorted({c.sensor_type for c in self.channels}))

    @property
    def channel_names(self) -> tuple[str, ...]:
        """Wide-table channel columns in name order."""
        return tuple(sorted(c.channel for c in self.channels))

    def channels_of(self, quantity: str) -> tuple[str, ...]:
        return tuple(sorted(c.channel for c in self.channels if c.quantity == quantity))

    def vector(self, robot: int, quantity: str) -> tuple[str, str, str]:
        """Channel names of one robot's (x, y, z) vector of a quantity."""
        by_axis = {
            c.axis: c.channel
            for c in self.channels
            if c.robot_id == robot and c.quantity == quantity
        }
        return tuple(by_axis.get(a) for a in ("x", "y", "z"))

    def robots_with(self, quantity: str) -> tuple[int, ...]:
        return tuple(
            r for r in self.robots if all(self.vector(r, quantity))
        )

    @property
    def position_channels(self) -> tuple[str, ...]:
        return self.channels_of("position")

    @property
    def force_channels(self) -> tuple[str, ...]:
        return self.channels_of("force")

    def sensor_intervals(self) -> dict[tuple[int, str], int]:
        """Nominal tick interval per (robot, sensor)."""
        return {(c.robot_id, c.sensor_type): c.nominal_interval_ms for c in self.channels}
