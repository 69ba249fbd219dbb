"""cellmetry: Spark-native processing of multi-sensor forming-cell telemetry.

Raw long-form readings (one scalar per row, four sensors on their own clocks)
are validated, cleaned, pivoted to one column per channel, aligned on a
per-run time grid and turned into kinematic features and run summaries.
Every operator is a ``DataFrame -> DataFrame`` function built on Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole chain.
"""

from cellmetry.spec import RAW_SCHEMA, Channel, SensorSpec

__all__ = ["RAW_SCHEMA", "Channel", "SensorSpec"]
