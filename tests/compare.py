"""Row-multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("readings", "reading_updates", "legacy_readings", "channel_spec")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        # Relative rounding: keep `digits` significant digits.
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        # Sessions run in UTC: naive values are UTC wall-clock times.
        aware = v if v.tzinfo else v.replace(tzinfo=datetime.timezone.utc)
        return round(aware.timestamp() * 1_000_000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(values, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return [c for c in rel.columns], rel.fetchall()


def compare(spark_df, con, sql: str, digits: int = 9, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and a DuckDB query (empty when equal)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in s_rows]
        b = [tuple(_norm(v, digits) for v in r) for r in d_rows]
        if a != b:
            problems.append("ordered rows differ")
        return problems
    a, b = rows_of(s_rows, digits), rows_of(d_rows, digits)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)} "
            f"only_spark={sum((a - b).values())} only_duckdb={sum((b - a).values())}\n"
            f"  e.g. spark: {only_s}\n  e.g. duckdb: {only_d}"
        )
    return problems
