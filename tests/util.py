"""Small builders for test inputs."""

from __future__ import annotations

from cellmetry.spec import RAW_SCHEMA


def iso(ms: int, base: str = "2026-03-02T00:00:00") -> str:
    """ISO text ``ms`` milliseconds after a base second (must stay within the minute)."""
    s, frac = divmod(ms, 1000)
    return f"{base[:-2]}{int(base[-2:]) + s:02d}.{frac:03d}Z"


def readings(spark, rows):
    """rows: (time, value, field, robot_id, run_uuid, sensor_type)."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


def by_key(df, key=("run_uuid", "ts")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
