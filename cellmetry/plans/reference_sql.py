"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``readings``, ``reading_updates``,
``legacy_readings``, ``channel_spec``). The SQL is written independently of
the Spark operators: times are parsed from their text components, validation
joins against ``channel_spec``, and every ordered computation is a plain
window over the whole run. Tests run both and compare the rows.

Jobs whose output contains an id with open values, or approximate
statistics, have no constant here; their tests check properties instead.
"""

from __future__ import annotations

# Channel columns of the wide frame, in name order, with (field, robot).
CHANNELS = [
    ("fx_1", "fx", 1), ("fx_2", "fx", 2), ("fy_1", "fy", 1), ("fy_2", "fy", 2),
    ("fz_1", "fz", 1), ("fz_2", "fz", 2), ("x_1", "x", 1), ("x_2", "x", 2),
    ("y_1", "y", 1), ("y_2", "y", 2), ("z_1", "z", 1), ("z_2", "z", 2),
]
NAMES = [c for c, _, _ in CHANNELS]
POSITIONS = ["x_1", "x_2", "y_1", "y_2", "z_1", "z_2"]
WIDE = "run_uuid, ts, " + ", ".join(NAMES)

ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _ms_of(t: str) -> str:
    """Epoch ms of ISO text, from its components (null unless well-formed)."""
    return rf"""CASE WHEN regexp_matches(coalesce({t}, ''), '{ISO}') THEN
      epoch_ms(make_timestamp(CAST(substr({t},1,4) AS BIGINT), CAST(substr({t},6,2) AS BIGINT),
                              CAST(substr({t},9,2) AS BIGINT), CAST(substr({t},12,2) AS BIGINT),
                              CAST(substr({t},15,2) AS BIGINT), CAST(substr({t},18,2) AS DOUBLE)))
      + CAST(rpad(substr(regexp_extract({t}, '\.([0-9]+)', 1), 1, 3), 3, '0') AS BIGINT)
      - CASE WHEN {t} LIKE '%Z' THEN 0
             ELSE (CASE WHEN substr({t}, -6, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr({t}, -5, 2) AS BIGINT) * 60 + CAST(substr({t}, -2, 2) AS BIGINT)) * 60000
        END
    END"""


def _us_of(t: str) -> str:
    """Epoch microseconds of ISO text (digits beyond the microsecond dropped)."""
    return rf"""CASE WHEN regexp_matches(coalesce({t}, ''), '{ISO}') THEN
      ({_ms_of(t)}) * 1000
      + CAST(rpad(substr(regexp_extract({t}, '\.([0-9]+)', 1), 4, 3), 3, '0') AS BIGINT)
    END"""


def _date_of(ms: str) -> str:
    return f"CAST(CAST(epoch_ms(CAST({ms} AS BIGINT)) AS DATE) AS VARCHAR)"


def _label(c: str) -> str:
    return f"trim(lower({c}), ' ')"


def _finite(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


def _prepared(src: str, extra: str = "") -> str:
    return f"""prepared AS (
  SELECT time, {_ms_of('time')} AS ts, {_finite('value')} AS value, {_label('field')} AS field,
         robot_id, run_uuid, {_label('sensor_type')} AS sensor_type{extra}
  FROM {src})"""


TAGGED_RULE = """CASE
    WHEN p.ts IS NULL THEN 'bad_time'
    WHEN p.run_uuid IS NULL OR p.robot_id IS NULL THEN 'null_key'
    WHEN p.robot_id NOT IN (SELECT robot_id FROM channel_spec) THEN 'unknown_robot'
    WHEN p.sensor_type IS NULL OR p.sensor_type NOT IN (SELECT sensor_type FROM channel_spec) THEN 'unknown_sensor'
    WHEN p.field IS NULL OR NOT EXISTS (
        SELECT 1 FROM channel_spec c
        WHERE c.robot_id = p.robot_id AND c.sensor_type = p.sensor_type AND c.field = p.field)
      THEN 'field_mismatch'
  END"""


def _tagged(src: str = "readings", extra: str = "") -> str:
    return f"""{_prepared(src, extra)},
tagged AS (SELECT p.*, {TAGGED_RULE} AS reject_reason FROM prepared p)"""


def _unfilled(src: str = "readings") -> str:
    return f"""{_tagged(src)},
unfilled AS (
  SELECT DISTINCT run_uuid, robot_id, sensor_type, field, ts, value
  FROM tagged WHERE reject_reason IS NULL)"""


def _fill_value(keys: str) -> str:
    return f"""coalesce(value, last_value(value IGNORE NULLS) OVER (
      PARTITION BY {keys} ORDER BY ts, value NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""


def _clean(src: str = "readings") -> str:
    return f"""{_unfilled(src)},
clean AS (
  SELECT run_uuid, ts, {_date_of('ts')} AS date, robot_id, field, sensor_type,
         {_fill_value('run_uuid, robot_id, field')} AS value
  FROM unfilled)"""


def _grid(name: str, src: str) -> str:
    cells = ",\n         ".join(
        f"max(value) FILTER (WHERE field = '{f}' AND robot_id = {r}) AS {c}" for c, f, r in CHANNELS
    )
    return f"""{name} AS (
  SELECT run_uuid, ts,
         {cells}
  FROM {src} GROUP BY run_uuid, ts)"""


W_RUN = "PARTITION BY run_uuid ORDER BY ts"
W_UPTO = f"({W_RUN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
W_ALL = f"({W_RUN} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
W_FROM = f"({W_RUN} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"


def _ffill(c: str) -> str:
    return f"last_value({c} IGNORE NULLS) OVER {W_UPTO}"


def _first(c: str) -> str:
    return f"first_value({c} IGNORE NULLS) OVER {W_ALL}"


def _filled(name: str, src: str, rule) -> str:
    cols = ",\n         ".join(f"{rule(c)} AS {c}" for c in NAMES)
    return f"""{name} AS (
  SELECT run_uuid, ts,
         {cols}
  FROM {src})"""


def _hold(c: str) -> str:
    return f"coalesce({_ffill(c)}, {_first(c)})"


def _blend(c: str) -> str:
    return f"CASE WHEN {_ffill(c)} IS NULL THEN {_first(c)} ELSE ({_ffill(c)} + {_first(c)}) / 2.0 END"


def _pivot_clean(src: str = "readings") -> str:
    return f"""{_clean(src)},
{_grid('grid', 'clean')},
{_filled('pivot_clean', 'grid', _hold)}"""


def _observed() -> str:
    return f"""{_unfilled()},
{_grid('observed', 'unfilled')},
obs AS (
  SELECT run_uuid, ts, {", ".join(NAMES)},
         {", ".join(f"CASE WHEN {c} IS NOT NULL THEN ts END AS t_{c}" for c in NAMES)}
  FROM observed),
around AS (
  SELECT run_uuid, ts,
         {", ".join(f"{c}, last_value(t_{c} IGNORE NULLS) OVER {W_UPTO} AS pt_{c}, "
                    f"last_value({c} IGNORE NULLS) OVER {W_UPTO} AS pv_{c}, "
                    f"first_value(t_{c} IGNORE NULLS) OVER {W_FROM} AS nt_{c}, "
                    f"first_value({c} IGNORE NULLS) OVER {W_FROM} AS nv_{c}" for c in NAMES)}
  FROM obs)"""


def _lagged(src: str, out: str = "hist") -> str:
    cols = ", ".join(
        f"lag({c}, 1) OVER ({W_RUN}) AS p1_{c}, lag({c}, 2) OVER ({W_RUN}) AS p2_{c}" for c in ["ts", *POSITIONS]
    )
    return f"""{out} AS (SELECT *, {cols} FROM {src})"""


def _dt() -> str:
    return "(ts - p1_ts) / 1000.0"


def _vel(c: str) -> str:
    return f"({c} - p1_{c}) / ({_dt()})"


def _acc(c: str) -> str:
    return f"(({_vel(c)}) - (p1_{c} - p2_{c}) / ((p1_ts - p2_ts) / 1000.0)) / ({_dt()})"


def _norm(x: str, y: str, z: str) -> str:
    return f"sqrt(({x}) * ({x}) + ({y}) * ({y}) + ({z}) * ({z}))"


def _step(r: int) -> str:
    dx, dy, dz = (f"{a}_{r} - p1_{a}_{r}" for a in ("x", "y", "z"))
    return _norm(dx, dy, dz)


FEATURE_COLS = (
    ", ".join(f"{_vel(c)} AS v{c}" for c in POSITIONS) + ",\n  " + ", ".join(f"{_acc(c)} AS a{c}" for c in POSITIONS)
)

FEATURES_CTE = f"""{_pivot_clean()},
{_lagged('pivot_clean')},
features AS (SELECT {WIDE},
  {FEATURE_COLS}
  FROM hist)"""

RUNTIME_CTE = """runtime AS (
  SELECT run_uuid, robot_id, min(ts) AS run_starttime, max(ts) AS run_endtime,
         (max(ts) - min(ts)) / 1000.0 AS total_runtime_s
  FROM clean GROUP BY run_uuid, robot_id)"""


def _distance(src: str, out: str = "distance") -> str:
    return f"""{out}_steps AS (
  SELECT run_uuid, {_step(1)} AS s1, {_step(2)} AS s2
  FROM (SELECT *, {", ".join(f"lag({c}) OVER ({W_RUN}) AS p1_{c}" for c in POSITIONS)} FROM {src})),
{out}_runs AS (SELECT run_uuid, sum(s1) AS d1, sum(s2) AS d2 FROM {out}_steps GROUP BY run_uuid),
{out} AS (
  SELECT d.run_uuid, r.robot_id, CASE r.robot_id WHEN 1 THEN d.d1 WHEN 2 THEN d.d2 END AS distance
  FROM {out}_runs d CROSS JOIN (SELECT DISTINCT robot_id FROM channel_spec) r)"""


SUMMARY_CTE = f"""{_pivot_clean()},
{RUNTIME_CTE},
{_distance('pivot_clean')},
summary AS (
  SELECT t.run_uuid, t.robot_id, t.run_starttime, t.run_endtime, t.total_runtime_s, d.distance
  FROM runtime t LEFT JOIN distance d ON t.run_uuid = d.run_uuid AND t.robot_id = d.robot_id)"""

# ---- ingest and cleaning -------------------------------------------------

READ_READINGS_SQL = "SELECT time, value, field, robot_id, run_uuid, sensor_type FROM readings"

NORMALIZE_HEADERS_SQL = """SELECT "FIELD" AS field, "ROBOT_ID" AS robot_id, "RUN_UUID" AS run_uuid,
       "SENSOR_TYPE" AS sensor_type, "TIME" AS time, "VALUE" AS value
FROM legacy_readings"""

CAST_KEYS_SQL = """SELECT "FIELD" AS field, "ROBOT_ID" AS robot_id, CAST("RUN_UUID" AS BIGINT) AS run_uuid,
       "SENSOR_TYPE" AS sensor_type, "TIME" AS time, "VALUE" AS value
FROM legacy_readings"""

ENFORCE_SCHEMA_SQL = r"""SELECT "TIME" AS time, "VALUE" AS value, "FIELD" AS field,
       CASE WHEN regexp_matches(trim("ROBOT_ID", ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim("ROBOT_ID", ' ') AS BIGINT) END AS robot_id,
       CAST("RUN_UUID" AS BIGINT) AS run_uuid, "SENSOR_TYPE" AS sensor_type
FROM legacy_readings"""

CHECK_SCHEMA_SQL = """WITH expected(pos, column_name, expected) AS (
  VALUES (1, 'time', 'string'), (2, 'ts', 'bigint'), (3, 'value', 'double'), (4, 'field', 'string'),
         (5, 'robot_id', 'bigint'), (6, 'run_uuid', 'bigint'), (7, 'sensor_type', 'string')),
actual AS (
  SELECT lower(column_name) AS column_name,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                          ELSE lower(column_type) END AS actual
  FROM (DESCRIBE legacy_readings))
SELECT coalesce(e.column_name, a.column_name) AS "column", e.expected, a.actual,
       coalesce(e.expected = a.actual, false) AS ok
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name"""

NORMALIZE_LABELS_SQL = f"""SELECT time, value, {_label('field')} AS field, robot_id, run_uuid,
       {_label('sensor_type')} AS sensor_type FROM readings"""

CHANNEL_LABEL_SQL = f"""SELECT {_label('field')} AS field, robot_id,
       {_label('field')} || '_' || CAST(robot_id AS VARCHAR) AS channel FROM readings"""

PARSE_EPOCH_MS_SQL = f"""SELECT value, field, robot_id, run_uuid, sensor_type, {_ms_of('time')} AS ts FROM readings"""

DERIVE_DATE_SQL = f"""SELECT time, {_date_of(_ms_of('time'))} AS date FROM readings"""

NULL_NON_FINITE_SQL = f"""SELECT time, {_finite('value')} AS value, field, robot_id, run_uuid, sensor_type FROM readings"""

DEDUPE_READINGS_SQL = f"""SELECT DISTINCT run_uuid, robot_id, {_label('sensor_type')} AS sensor_type,
       {_label('field')} AS field, {_ms_of('time')} AS ts, value
FROM readings"""

LOAD_RAW_READINGS_SQL = """SELECT DISTINCT time, CAST(NULL AS BIGINT) AS ts, value, field, robot_id, run_uuid, sensor_type
FROM readings"""

VALIDATE_READINGS_SQL = f"""WITH {_tagged()}
SELECT time, ts, value, field, robot_id, run_uuid, sensor_type, reject_reason FROM tagged"""

REJECT_SUMMARY_SQL = f"""WITH {_tagged()}
SELECT run_uuid, reject_reason, count(*) AS n_rows FROM tagged
WHERE reject_reason IS NOT NULL GROUP BY run_uuid, reject_reason"""

CLEAN_RECONCILIATION_SQL = f"""WITH {_unfilled()},
raw AS (SELECT run_uuid, count(*) AS n_raw, count(reject_reason) AS n_rejected FROM tagged GROUP BY run_uuid),
kept AS (SELECT run_uuid, count(*) AS n_clean FROM unfilled GROUP BY run_uuid)
SELECT r.run_uuid, r.n_raw, r.n_rejected, r.n_raw - r.n_rejected - coalesce(k.n_clean, 0) AS n_duplicates,
       coalesce(k.n_clean, 0) AS n_clean
FROM raw r LEFT JOIN kept k ON r.run_uuid = k.run_uuid"""

DUPLICATE_REPORT_SQL = f"""WITH
ex AS (SELECT run_uuid, count(*) AS n FROM (SELECT DISTINCT * FROM (SELECT time, value, field, robot_id, run_uuid, sensor_type FROM readings)) GROUP BY run_uuid),
tot AS (SELECT run_uuid, count(*) AS n FROM readings GROUP BY run_uuid),
dd AS (SELECT run_uuid, count(*) AS n FROM ({DEDUPE_READINGS_SQL}) GROUP BY run_uuid)
SELECT t.run_uuid, t.n AS n_rows, t.n - e.n AS n_exact_duplicates, e.n - coalesce(d.n, 0) AS n_label_duplicates
FROM tot t JOIN ex e ON t.run_uuid = e.run_uuid LEFT JOIN dd d ON t.run_uuid = d.run_uuid"""

FORWARD_FILL_READINGS_SQL = f"""WITH {_unfilled()}
SELECT run_uuid, robot_id, sensor_type, field, ts, {_fill_value('run_uuid, robot_id, field')} AS value FROM unfilled"""

FORWARD_FILL_READINGS_CROSS_ROBOT_SQL = f"""WITH {_unfilled()}
SELECT run_uuid, robot_id, sensor_type, field, ts, {_fill_value('run_uuid, field')} AS value FROM unfilled"""

READ_TABLE_SQL = f"""WITH {_clean()}
SELECT run_uuid, ts, robot_id, field, value FROM clean"""

LIST_ROBOTS_SQL = f"""WITH {_clean()}
SELECT DISTINCT robot_id FROM clean"""

CHANNEL_COVERAGE_SQL = f"""WITH {_unfilled()},
runs AS (SELECT DISTINCT run_uuid FROM unfilled),
counts AS (
  SELECT run_uuid, field || '_' || CAST(robot_id AS VARCHAR) AS channel, count(*) AS n, count(value) AS nv
  FROM unfilled GROUP BY ALL)
SELECT r.run_uuid, s.channel, coalesce(c.n, 0) AS n_readings, coalesce(c.n - c.nv, 0) AS n_null,
       coalesce(c.nv, 0) = 0 AS is_missing
FROM runs r CROSS JOIN (SELECT DISTINCT channel FROM channel_spec) s
LEFT JOIN counts c ON c.run_uuid = r.run_uuid AND c.channel = s.channel"""

_TICKS = """ticks AS (
  SELECT run_uuid, robot_id, sensor_type, ts,
         ts - lag(ts) OVER (PARTITION BY run_uuid, robot_id, sensor_type ORDER BY ts) AS iv,
         lag(ts) OVER (PARTITION BY run_uuid, robot_id, sensor_type ORDER BY ts) AS prev_ts
  FROM (SELECT DISTINCT run_uuid, robot_id, sensor_type, ts FROM unfilled))"""

STREAM_HEALTH_SQL = f"""WITH {_unfilled()},
{_TICKS}
SELECT run_uuid, robot_id, sensor_type, count(*) AS n_packets, min(ts) AS first_ts, max(ts) AS last_ts,
       median(iv) AS median_interval_ms, max(iv) AS max_gap_ms
FROM ticks GROUP BY run_uuid, robot_id, sensor_type"""

SENSOR_GAPS_SQL = f"""WITH {_unfilled()},
{_TICKS},
nominal AS (SELECT DISTINCT robot_id, sensor_type, nominal_interval_ms FROM channel_spec)
SELECT t.run_uuid, t.robot_id, t.sensor_type, t.prev_ts AS gap_start, t.ts AS gap_end, t.iv AS gap_ms
FROM ticks t JOIN nominal n ON t.robot_id = n.robot_id AND t.sensor_type = n.sensor_type
WHERE t.iv > 5 * n.nominal_interval_ms"""

MASK_OUTLIERS_SQL = f"""WITH {_unfilled()},
med AS (SELECT run_uuid, robot_id, field, median(value) AS m FROM unfilled GROUP BY ALL),
mad AS (SELECT u.run_uuid, u.robot_id, u.field, median(abs(u.value - m.m)) AS mad
        FROM unfilled u JOIN med m USING (run_uuid, robot_id, field) GROUP BY ALL),
scored AS (
  SELECT u.*, coalesce(u.value IS NOT NULL AND d.mad > 0 AND 0.6745 * abs(u.value - m.m) / d.mad > 3.5, false) AS flag
  FROM unfilled u LEFT JOIN med m USING (run_uuid, robot_id, field) LEFT JOIN mad d USING (run_uuid, robot_id, field))
SELECT run_uuid, robot_id, sensor_type, field, ts, CASE WHEN flag THEN NULL ELSE value END AS value, flag AS is_outlier
FROM scored"""

DAILY_ACTIVITY_SQL = f"""WITH {_clean()}
SELECT date, robot_id, count(DISTINCT run_uuid) AS n_runs, count(*) AS n_readings FROM clean GROUP BY date, robot_id"""

MERGE_READING_UPDATES_SQL = f"""WITH
{_tagged('readings')},
base AS (SELECT run_uuid, robot_id, sensor_type, field, ts, value FROM tagged WHERE reject_reason IS NULL),
upd_prepared AS (
  SELECT time, {_ms_of('time')} AS ts, {_finite('value')} AS value, {_label('field')} AS field,
         robot_id, run_uuid, {_label('sensor_type')} AS sensor_type, ingested_at
  FROM reading_updates),
upd AS (
  SELECT p.* FROM upd_prepared p WHERE ({TAGGED_RULE}) IS NULL),
upd_best AS (
  SELECT run_uuid, robot_id, sensor_type, field, ts,
         arg_max(value, (ingested_at, value IS NOT NULL, coalesce(value, 0))) AS value
  FROM upd GROUP BY ALL),
base_best AS (SELECT run_uuid, robot_id, sensor_type, field, ts, max(value) AS value FROM base GROUP BY ALL)
SELECT coalesce(u.run_uuid, b.run_uuid) AS run_uuid, coalesce(u.robot_id, b.robot_id) AS robot_id,
       coalesce(u.sensor_type, b.sensor_type) AS sensor_type, coalesce(u.field, b.field) AS field,
       coalesce(u.ts, b.ts) AS ts, {_date_of('coalesce(u.ts, b.ts)')} AS date,
       CASE WHEN u.run_uuid IS NOT NULL THEN u.value ELSE b.value END AS value,
       CASE WHEN u.run_uuid IS NOT NULL THEN 'updates' ELSE 'readings' END AS source
FROM upd_best u FULL OUTER JOIN base_best b
  ON u.run_uuid = b.run_uuid AND u.robot_id = b.robot_id AND u.sensor_type = b.sensor_type
 AND u.field = b.field AND u.ts = b.ts"""

LATE_READING_REPORT_SQL = f"""WITH
known AS (SELECT DISTINCT time, value, field, robot_id, run_uuid, sensor_type FROM readings),
flagged AS (
  SELECT u.*, EXISTS (
    SELECT 1 FROM known k
    WHERE k.time IS NOT DISTINCT FROM u.time AND k.value IS NOT DISTINCT FROM u.value
      AND k.field IS NOT DISTINCT FROM u.field AND k.robot_id IS NOT DISTINCT FROM u.robot_id
      AND k.run_uuid IS NOT DISTINCT FROM u.run_uuid AND k.sensor_type IS NOT DISTINCT FROM u.sensor_type
  ) AS resent,
  (epoch_us(u.ingested_at) - ({_us_of('u.time')})) / 1000000.0 AS delay
  FROM reading_updates u)
SELECT run_uuid, count(*) AS n_rows, count(*) FILTER (WHERE resent) AS n_resent,
       run_uuid IN (SELECT run_uuid FROM readings) AS in_readings, max(delay) AS max_delay_s
FROM flagged GROUP BY run_uuid"""

# ---- alignment -----------------------------------------------------------

PIVOT_CHANNELS_SQL = f"""WITH {_clean()},
{_grid('grid', 'clean')}
SELECT {WIDE} FROM grid"""

PIVOT_CLEAN_READINGS_SQL = f"""WITH {_pivot_clean()}
SELECT {WIDE} FROM pivot_clean"""

ALIGN_HOLD_SQL = PIVOT_CLEAN_READINGS_SQL

ORDER_BY_TIME_SQL = f"""WITH {_pivot_clean()}
SELECT {WIDE} FROM pivot_clean ORDER BY run_uuid, ts"""

FORWARD_FILL_CHANNELS_SQL = f"""WITH {_clean()},
{_grid('grid', 'clean')},
{_filled('ff', 'grid', _ffill)}
SELECT {WIDE} FROM ff"""

FIRST_VALUE_FILL_SQL = f"""WITH {_clean()},
{_grid('grid', 'clean')},
{_filled('fv', 'grid', _first)}
SELECT {WIDE} FROM fv"""

BLEND_FILLS_SQL = f"""WITH {_clean()},
{_grid('grid', 'clean')},
{_filled('bl', 'grid', _blend)}
SELECT {WIDE} FROM bl"""

UNION_FRAMES_SQL = f"""WITH {_clean()},
{_grid('grid', 'clean')},
{_filled('ff', 'grid', _ffill)},
{_filled('fv', 'grid', _first)}
SELECT {WIDE} FROM ff UNION ALL SELECT {WIDE} FROM fv"""


def _nearest(c: str) -> str:
    return f"""CASE WHEN pt_{c} IS NULL THEN nv_{c} WHEN nt_{c} IS NULL THEN pv_{c}
            WHEN ts - pt_{c} <= nt_{c} - ts THEN pv_{c} ELSE nv_{c} END"""


def _backward(c: str) -> str:
    return f"CASE WHEN ts - pt_{c} <= 50 THEN pv_{c} END"


def _linear(c: str) -> str:
    return f"""CASE WHEN pt_{c} IS NULL THEN nv_{c} WHEN nt_{c} IS NULL THEN pv_{c}
            WHEN pt_{c} = ts THEN pv_{c}
            ELSE pv_{c} + (nv_{c} - pv_{c}) * (ts - pt_{c}) / (nt_{c} - pt_{c}) END"""


ALIGN_NEAREST_SQL = f"""WITH {_observed()}
SELECT run_uuid, ts, {", ".join(f"{_nearest(c)} AS {c}" for c in NAMES)} FROM around"""

ALIGN_BACKWARD_TOLERANCE_SQL = f"""WITH {_observed()}
SELECT run_uuid, ts, {", ".join(f"{_backward(c)} AS {c}" for c in NAMES)} FROM around"""

ALIGN_LINEAR_SQL = f"""WITH {_observed()}
SELECT run_uuid, ts, {", ".join(f"{_linear(c)} AS {c}" for c in NAMES)} FROM around"""

# ---- features ------------------------------------------------------------

TIME_DELTA_SQL = f"""WITH {_pivot_clean()},
{_lagged('pivot_clean')}
SELECT run_uuid, ts, {_dt()} AS ts_delta FROM hist"""

VELOCITY_SQL = f"""WITH {_pivot_clean()},
{_lagged('pivot_clean')}
SELECT run_uuid, ts, {", ".join(f"{_vel(c)} AS v{c}" for c in POSITIONS)} FROM hist"""

ACCELERATION_SQL = f"""WITH {_pivot_clean()},
{_lagged('pivot_clean')}
SELECT run_uuid, ts, {", ".join(f"{_acc(c)} AS a{c}" for c in POSITIONS)} FROM hist"""

STEP_DISTANCE_SQL = f"""WITH {_pivot_clean()},
{_lagged('pivot_clean')}
SELECT run_uuid, ts, {_step(1)} AS distance1_total, {_step(2)} AS distance2_total FROM hist"""

POSITIONAL_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM features"""

SELECT_CHANNELS_SQL = f"""WITH {FEATURES_CTE}
SELECT run_uuid, ts, fx_1, fx_2, fy_1, fy_2, fz_1, fz_2 FROM features"""

TOTAL_VELOCITY_SQL = f"""WITH {FEATURES_CTE}
SELECT run_uuid, ts, {_norm('vx_1', 'vy_1', 'vz_1')} AS v1_total, {_norm('vx_2', 'vy_2', 'vz_2')} AS v2_total
FROM features"""

TOTAL_ACCELERATION_SQL = f"""WITH {FEATURES_CTE}
SELECT run_uuid, ts, {_norm('ax_1', 'ay_1', 'az_1')} AS a1_total, {_norm('ax_2', 'ay_2', 'az_2')} AS a2_total
FROM features"""

TOTAL_FORCE_SQL = f"""WITH {_pivot_clean()}
SELECT run_uuid, ts, {_norm('fx_1', 'fy_1', 'fz_1')} AS f1_total, {_norm('fx_2', 'fy_2', 'fz_2')} AS f2_total
FROM pivot_clean"""

FEATURE_TABLE_SQL = f"""WITH {FEATURES_CTE}
SELECT *, {_norm('vx_1', 'vy_1', 'vz_1')} AS v1, {_norm('vx_2', 'vy_2', 'vz_2')} AS v2,
       {_norm('ax_1', 'ay_1', 'az_1')} AS a1, {_norm('ax_2', 'ay_2', 'az_2')} AS a2,
       {_norm('fx_1', 'fy_1', 'fz_1')} AS f1, {_norm('fx_2', 'fy_2', 'fz_2')} AS f2
FROM features"""

KINEMATICS_LINEAR_SQL = f"""WITH {_observed()},
lin AS (SELECT run_uuid, ts, {", ".join(f"{_linear(c)} AS {c}" for c in NAMES)} FROM around),
{_lagged('lin')},
kin AS (SELECT run_uuid, ts, {FEATURE_COLS} FROM hist)
SELECT run_uuid, ts, {_norm('vx_1', 'vy_1', 'vz_1')} AS v1, {_norm('vx_2', 'vy_2', 'vz_2')} AS v2,
       {_norm('ax_1', 'ay_1', 'az_1')} AS a1, {_norm('ax_2', 'ay_2', 'az_2')} AS a2
FROM kin"""

# ---- statistics and reports ----------------------------------------------

RUNTIME_STATS_SQL = f"""WITH {_clean()},
{RUNTIME_CTE}
SELECT * FROM runtime"""

TOTAL_DISTANCE_SQL = f"""WITH {_pivot_clean()},
{_distance('pivot_clean')}
SELECT run_uuid, robot_id, distance FROM distance"""

RUN_SUMMARY_SQL = f"""WITH {SUMMARY_CTE}
SELECT * FROM summary"""

RUN_SUMMARY_PER_RUN_SQL = f"""WITH {SUMMARY_CTE}
SELECT run_uuid, min(run_starttime) AS run_starttime, max(run_endtime) AS run_endtime,
       (max(run_endtime) - min(run_starttime)) / 1000.0 AS total_runtime_s, sum(distance) AS distance
FROM summary GROUP BY run_uuid"""

BLEND_RUN_SUMMARY_SQL = f"""WITH {_clean()},
{_grid('grid', 'clean')},
{_filled('blended', 'grid', _blend)},
{RUNTIME_CTE},
{_distance('blended')}
SELECT t.run_uuid, t.robot_id, t.run_starttime, t.run_endtime, t.total_runtime_s, d.distance
FROM runtime t LEFT JOIN distance d ON t.run_uuid = d.run_uuid AND t.robot_id = d.robot_id"""

TOP_RUNS_BY_DISTANCE_SQL = f"""WITH {SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY distance DESC, run_uuid, robot_id) AS INTEGER) AS rank,
       run_uuid, robot_id, distance
FROM summary WHERE distance IS NOT NULL
ORDER BY distance DESC, run_uuid, robot_id LIMIT 10"""

ROBOT_START_OFFSETS_SQL = f"""WITH {_clean()},
{RUNTIME_CTE}
SELECT a.run_uuid, b.run_starttime - a.run_starttime AS start_offset_ms, b.run_endtime - a.run_endtime AS end_offset_ms
FROM runtime a JOIN runtime b ON a.run_uuid = b.run_uuid AND a.robot_id = 1 AND b.robot_id = 2"""

RUN_DISPLACEMENT_SQL = f"""WITH {_pivot_clean()},
{_distance('pivot_clean')},
ends AS (
  SELECT run_uuid,
         {", ".join(f"arg_min({c}, ts) AS a_{c}, arg_max({c}, ts) AS b_{c}" for c in POSITIONS)}
  FROM pivot_clean GROUP BY run_uuid),
disp AS (
  SELECT run_uuid, 1 AS robot_id, {_norm('b_x_1 - a_x_1', 'b_y_1 - a_y_1', 'b_z_1 - a_z_1')} AS displacement FROM ends
  UNION ALL
  SELECT run_uuid, 2, {_norm('b_x_2 - a_x_2', 'b_y_2 - a_y_2', 'b_z_2 - a_z_2')} FROM ends)
SELECT d.run_uuid, d.robot_id, p.displacement, d.distance,
       CASE WHEN d.distance <> 0 THEN p.displacement / d.distance END AS straightness
FROM distance d LEFT JOIN disp p ON d.run_uuid = p.run_uuid AND d.robot_id = p.robot_id"""

UNPIVOT_METRICS_SQL = f"""WITH {_pivot_clean()},
{_distance('pivot_clean')}
SELECT run_uuid, 'distance1_total' AS label, d1 AS value FROM distance_runs
UNION ALL SELECT run_uuid, 'distance2_total', d2 FROM distance_runs"""

EXTRACT_ROBOT_ID_SQL = r"""WITH r AS (SELECT DISTINCT robot_id FROM channel_spec),
labels AS (
  SELECT p || CAST(robot_id AS VARCHAR) || '_total' AS label FROM r
  CROSS JOIN (VALUES ('distance'), ('v'), ('a'), ('f')) t(p))
SELECT label, TRY_CAST(NULLIF(regexp_extract(label, '([0-9]+)', 1), '') AS BIGINT) AS robot_id FROM labels"""

PEAK_FORCE_PER_RUN_SQL = f"""WITH {_pivot_clean()},
f AS (
  SELECT run_uuid, ts, 1 AS robot_id, {_norm('fx_1', 'fy_1', 'fz_1')} AS f FROM pivot_clean
  UNION ALL SELECT run_uuid, ts, 2, {_norm('fx_2', 'fy_2', 'fz_2')} FROM pivot_clean)
SELECT run_uuid, robot_id, max(f) AS peak_force, arg_min(ts, (-f, ts)) AS peak_ts
FROM f WHERE f IS NOT NULL GROUP BY run_uuid, robot_id"""

WRITE_BY_RUN_SQL = f"""WITH {_pivot_clean()}
SELECT run_uuid, count(*) AS n_rows FROM pivot_clean GROUP BY run_uuid"""

READ_RUN_WINDOW_SQL = f"""WITH {_pivot_clean()},
target AS (SELECT run_uuid FROM clean GROUP BY run_uuid ORDER BY count(*) DESC, run_uuid LIMIT 1),
bounds AS (
  SELECT p.run_uuid, min(ts) AS s, max(ts) AS e FROM pivot_clean p JOIN target t USING (run_uuid) GROUP BY p.run_uuid)
SELECT {", ".join(f"p.{c}" for c in ["run_uuid", "ts", *NAMES])}
FROM pivot_clean p JOIN bounds b USING (run_uuid)
WHERE p.ts >= b.s + (b.e - b.s) // 4 AND p.ts < b.s + 3 * ((b.e - b.s) // 4)"""

READ_EVOLVING_SQL = """SELECT time, value, field, robot_id, run_uuid, sensor_type,
       CAST(NULL AS VARCHAR) AS unit, CAST(NULL AS TIMESTAMPTZ) AS ingested_at FROM readings
UNION ALL
SELECT time, value, field, robot_id, run_uuid, sensor_type, unit, ingested_at FROM reading_updates"""

REFRESH_TABLE_SQL = RUNTIME_STATS_SQL

STREAM_RUNTIME_STATS_SQL = RUNTIME_STATS_SQL

STREAM_CHANNEL_SECOND_STATS_SQL = f"""WITH {_unfilled()}
SELECT run_uuid, field || '_' || CAST(robot_id AS VARCHAR) AS channel, (ts // 1000) * 1000 AS window_start,
       count(*) AS n_rows, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(CAST(value AS DECIMAL(38, 12))) AS DOUBLE) / count(value) AS mean_value
FROM unfilled GROUP BY ALL"""

_DATASETS = [
    ("load_cell_clean", "clean"),
    ("load_cell_pivot_clean", "pivot_clean"),
    ("load_cell_additional_features", "features"),
    ("load_cell_runtime_stats", "runtime"),
    ("load_cell_total_distance", "distance"),
    ("load_cell_total_velocity", "features"),
    ("load_cell_total_acceleration", "features"),
    ("load_cell_total_force", "pivot_clean"),
]

DAILY_REFRESH_SQL = f"""WITH {FEATURES_CTE},
{RUNTIME_CTE},
{_distance('pivot_clean')}
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows FROM {src}" for name, src in _DATASETS
)

_WIDTHS = {
    "load_cell_clean": 8,
    "load_cell_pivot_clean": 14,
    "load_cell_additional_features": 26,
    "load_cell_runtime_stats": 5,
    "load_cell_total_distance": 3,
    "load_cell_total_velocity": 4,
    "load_cell_total_acceleration": 4,
    "load_cell_total_force": 4,
}

PUBLISH_DATASETS_SQL = f"""WITH {FEATURES_CTE},
{RUNTIME_CTE},
{_distance('pivot_clean')}
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows, {_WIDTHS[name]} AS n_columns FROM {src}"
    for name, src in _DATASETS
)

REFRESH_AFTER_FAILURE_SQL = DAILY_REFRESH_SQL


def _union_summary() -> str:
    both = """(SELECT time, value, field, robot_id, run_uuid, sensor_type FROM readings
     UNION ALL SELECT time, value, field, robot_id, run_uuid, sensor_type FROM reading_updates)"""
    return f"""WITH {_pivot_clean(both)},
{RUNTIME_CTE},
{_distance('pivot_clean')},
summary AS (
  SELECT t.run_uuid, t.robot_id, t.run_starttime, t.run_endtime, t.total_runtime_s, d.distance
  FROM runtime t LEFT JOIN distance d ON t.run_uuid = d.run_uuid AND t.robot_id = d.robot_id),
upd_prepared AS (
  SELECT {_ms_of('time')} AS ts, {_label('field')} AS field, robot_id, run_uuid, {_label('sensor_type')} AS sensor_type
  FROM reading_updates),
changed AS (SELECT DISTINCT p.run_uuid FROM upd_prepared p WHERE ({TAGGED_RULE}) IS NULL)
SELECT s.* FROM summary s WHERE s.run_uuid IN (SELECT run_uuid FROM changed)"""


REFRESH_RUNS_SQL = _union_summary()

# Reference SQL by job name.
REFERENCE_SQL = {
    "read_readings": READ_READINGS_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "cast_keys": CAST_KEYS_SQL,
    "enforce_schema": ENFORCE_SCHEMA_SQL,
    "check_schema": CHECK_SCHEMA_SQL,
    "normalize_labels": NORMALIZE_LABELS_SQL,
    "channel_label": CHANNEL_LABEL_SQL,
    "parse_epoch_ms": PARSE_EPOCH_MS_SQL,
    "derive_date": DERIVE_DATE_SQL,
    "null_non_finite": NULL_NON_FINITE_SQL,
    "dedupe_readings": DEDUPE_READINGS_SQL,
    "load_raw_readings": LOAD_RAW_READINGS_SQL,
    "validate_readings": VALIDATE_READINGS_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "clean_reconciliation": CLEAN_RECONCILIATION_SQL,
    "duplicate_report": DUPLICATE_REPORT_SQL,
    "forward_fill_readings": FORWARD_FILL_READINGS_SQL,
    "forward_fill_readings_cross_robot": FORWARD_FILL_READINGS_CROSS_ROBOT_SQL,
    "read_table": READ_TABLE_SQL,
    "list_robots": LIST_ROBOTS_SQL,
    "channel_coverage": CHANNEL_COVERAGE_SQL,
    "stream_health": STREAM_HEALTH_SQL,
    "sensor_gaps": SENSOR_GAPS_SQL,
    "mask_outliers": MASK_OUTLIERS_SQL,
    "daily_activity": DAILY_ACTIVITY_SQL,
    "merge_reading_updates": MERGE_READING_UPDATES_SQL,
    "late_reading_report": LATE_READING_REPORT_SQL,
    "pivot_channels": PIVOT_CHANNELS_SQL,
    "pivot_clean_readings": PIVOT_CLEAN_READINGS_SQL,
    "align_hold": ALIGN_HOLD_SQL,
    "order_by_time": ORDER_BY_TIME_SQL,
    "forward_fill_channels": FORWARD_FILL_CHANNELS_SQL,
    "first_value_fill": FIRST_VALUE_FILL_SQL,
    "blend_fills": BLEND_FILLS_SQL,
    "union_frames": UNION_FRAMES_SQL,
    "align_nearest": ALIGN_NEAREST_SQL,
    "align_backward_tolerance": ALIGN_BACKWARD_TOLERANCE_SQL,
    "align_linear": ALIGN_LINEAR_SQL,
    "time_delta": TIME_DELTA_SQL,
    "velocity": VELOCITY_SQL,
    "acceleration": ACCELERATION_SQL,
    "step_distance": STEP_DISTANCE_SQL,
    "positional_features": POSITIONAL_FEATURES_SQL,
    "select_channels": SELECT_CHANNELS_SQL,
    "total_velocity": TOTAL_VELOCITY_SQL,
    "total_acceleration": TOTAL_ACCELERATION_SQL,
    "total_force": TOTAL_FORCE_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "kinematics_linear": KINEMATICS_LINEAR_SQL,
    "runtime_stats": RUNTIME_STATS_SQL,
    "total_distance": TOTAL_DISTANCE_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "run_summary_per_run": RUN_SUMMARY_PER_RUN_SQL,
    "blend_run_summary": BLEND_RUN_SUMMARY_SQL,
    "top_runs_by_distance": TOP_RUNS_BY_DISTANCE_SQL,
    "robot_start_offsets": ROBOT_START_OFFSETS_SQL,
    "run_displacement": RUN_DISPLACEMENT_SQL,
    "unpivot_metrics": UNPIVOT_METRICS_SQL,
    "extract_robot_id": EXTRACT_ROBOT_ID_SQL,
    "peak_force_per_run": PEAK_FORCE_PER_RUN_SQL,
    "write_by_run": WRITE_BY_RUN_SQL,
    "read_run_window": READ_RUN_WINDOW_SQL,
    "read_evolving": READ_EVOLVING_SQL,
    "refresh_table": REFRESH_TABLE_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
    "publish_datasets": PUBLISH_DATASETS_SQL,
    "refresh_after_failure": REFRESH_AFTER_FAILURE_SQL,
    "refresh_runs": REFRESH_RUNS_SQL,
}
