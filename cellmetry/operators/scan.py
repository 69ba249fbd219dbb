"""Ordered scans that stay parallel inside long or hot partitions.

Fills, lags and as-of lookups are scans in time order within a key such as a
run. Written as ``Window.partitionBy(run)`` a run becomes one task, and one
long soak run can hold a large share of all rows. Here every scan runs per
``(keys, segment)``, where ``segment = floor(ts / segment_ms)``, so a task
holds at most ``segment_ms`` of one key's data. What a segment needs from
earlier or later segments (the last value seen, the previous rows, the next
observation) is computed from a per-segment summary with one row per
``(keys, segment)`` and joined back on the same columns. The summary grows
with run duration, not with row count, and the big side keeps its
``(keys, segment)`` hash partitioning, so the join moves only the summary.

All functions assume ``ts`` is a non-null bigint; rows whose keys are null
are scanned among themselves but receive no carried state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"


def segment_of(ts: str, segment_ms: int) -> Column:
    """Time segment index of a millisecond timestamp."""
    return F.floor(F.col(ts) / F.lit(int(segment_ms))).cast("long")


def with_segment(df: DataFrame, ts: str, segment_ms: int) -> DataFrame:
    """Add the segment column unless present (keeps an existing partitioning)."""
    if SEG in df.columns:
        return df
    return df.withColumn(SEG, segment_of(ts, segment_ms))


def cluster_by_segment(df: DataFrame, keys: Sequence[str], ts: str, segment_ms: int) -> DataFrame:
    """Hash-partition rows by ``(keys, segment)`` for a chain of scans.

    One exchange serves every later aggregation or window whose grouping
    contains these columns. The partition count is left to adaptive
    execution.
    """
    d = with_segment(df, ts, segment_ms)
    return d.repartition(*keys, SEG)


def carry_join(local: DataFrame, carry: DataFrame, part: Sequence[str]) -> DataFrame:
    """Join rows with what is known of their ``part``, leaving them where they are if they are clustered by it."""
    renamed = carry.select(
        *[F.col(k).alias(f"_ck_{k}") for k in part],
        *[c for c in carry.columns if c not in part],
    )
    cond = [F.col(k) == F.col(f"_ck_{k}") for k in part]
    joined = local.join(renamed, cond, "left")
    return joined.drop(*[f"_ck_{k}" for k in part])


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    cols: Sequence[str],
    segment_ms: int,
    tie: str | None = None,
    cluster: Sequence[str] | None = None,
) -> DataFrame:
    """Replace nulls in ``cols`` by the latest non-null value within ``keys``.

    Candidates are rows at an earlier or equal ``ts``; among several at the
    latest such ``ts`` the largest wins. When ``ts`` is not unique, ``tie``
    must name a column equal to the filled one (a copy of it): rows with
    equal ``ts`` are then ordered by it ascending with nulls last, so a null
    also sees its non-null peers. Non-null values never change and leading
    nulls stay null.

    ``cluster`` (a prefix of ``keys``, default ``keys``) is the key the
    carried values are joined back on, together with the segment. Passing
    the frame's existing partitioning key (for example the run when rows
    are clustered by run and segment) keeps the join free of a shuffle of
    the big side: carries for the remaining keys travel as a small map per
    segment.
    """
    keys, cols = list(keys), list(cols)
    cluster = list(cluster) if cluster is not None else keys
    sub = [k for k in keys if k not in cluster]
    d = with_segment(df, ts, segment_ms)
    part = [*keys, SEG]
    order = [F.col(ts).asc()] + ([F.col(tie).asc_nulls_last()] if tie else [])
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Last non-null per segment: the largest value at the latest ts that has
    # one (two hash aggregations on primitive buffers, no sort).
    per_ts = d.groupBy(*part, ts).agg(*[F.max(c).alias(c) for c in cols])
    summary = per_ts.groupBy(*part).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ts))).alias(f"_sl_{c}") for c in cols]
    )
    wc = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[F.last(f"_sl_{c}", True).over(wc).alias(f"_in_{c}") for c in cols])
    if sub:
        entry = F.struct(F.struct(*sub).alias("k"), F.struct(*[F.col(f"_in_{c}") for c in cols]).alias("v"))
        carry = carry.groupBy(*cluster, SEG).agg(F.map_from_entries(F.collect_list(entry)).alias("_cmap"))

    local = d.select(
        *[c for c in d.columns if c not in cols],
        *[F.coalesce(F.col(c), F.last(c, True).over(w)).alias(c) for c in cols],
    )
    out = carry_join(local, carry, [*cluster, SEG])
    if sub:
        hit = F.element_at(F.col("_cmap"), F.struct(*[F.col(k) for k in sub]))
        carried = {c: hit[f"_in_{c}"] for c in cols}
    else:
        carried = {c: F.col(f"_in_{c}") for c in cols}
    return out.select(
        *[F.coalesce(F.col(c), carried[c]).alias(c) if c in cols else F.col(c) for c in local.columns]
    )


def _obs(c: str, ts: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(c).alias("v")))


def _lead_non_null(name: str) -> Column:
    # Next non-null value after the current row; linear, unlike a
    # first(..., ignorenulls) over a frame ending at unbounded following.
    return F.expr(f"lead({name}, 1) IGNORE NULLS")


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    cols: Sequence[str],
    segment_ms: int,
    want_next: bool = False,
) -> DataFrame:
    """Attach, per column, the nearest observations around each row.

    Adds ``_prev_<c>``: struct ``(t, v)`` of the latest non-null value at or
    before the row's ``ts``; ``_first_<c>``: the key's first non-null value
    overall; and with ``want_next`` ``_next_<c>``: the earliest non-null value
    at or after the row's ``ts``. ``ts`` must be unique within ``keys``.
    """
    keys, cols = list(keys), list(cols)
    d = with_segment(df, ts, segment_ms)
    part = [*keys, SEG]
    w = Window.partitionBy(*part).orderBy(F.col(ts).asc())
    wrun = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    aggs, shaped = [], []
    for c in cols:
        key = F.when(F.col(c).isNotNull(), F.col(ts))
        aggs += [
            F.max(key).alias(f"_slt_{c}"),
            F.max_by(F.col(c), key).alias(f"_slv_{c}"),
            F.min(key).alias(f"_sft_{c}"),
            F.min_by(F.col(c), key).alias(f"_sfv_{c}"),
        ]
        shaped += [
            F.when(F.col(f"_slt_{c}").isNotNull(), F.struct(F.col(f"_slt_{c}").alias("t"), F.col(f"_slv_{c}").alias("v"))).alias(f"_sl_{c}"),
            F.when(F.col(f"_sft_{c}").isNotNull(), F.struct(F.col(f"_sft_{c}").alias("t"), F.col(f"_sfv_{c}").alias("v"))).alias(f"_sf_{c}"),
        ]
    summary = d.groupBy(*part).agg(*aggs).select(*part, *shaped)

    before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordered = Window.partitionBy(*keys).orderBy(SEG)
    carry_cols = []
    for c in cols:
        carry_cols.append(F.last(f"_sl_{c}", True).over(before).alias(f"_cp_{c}"))
        carry_cols.append(F.first(f"_sf_{c}", True).over(whole).alias(f"_cf_{c}"))
        if want_next:
            carry_cols.append(_lead_non_null(f"_sf_{c}").over(ordered).alias(f"_cn_{c}"))
    carry = summary.select(*part, *carry_cols)

    local_cols = []
    for c in cols:
        local_cols.append(F.last(f"_o_{c}", True).over(wrun).alias(f"_lp_{c}"))
        if want_next:
            nxt = _lead_non_null(f"_o_{c}").over(w)
            local_cols.append(F.coalesce(F.col(f"_o_{c}"), nxt).alias(f"_ln_{c}"))
    observed = d.select(*d.columns, *[_obs(c, ts).alias(f"_o_{c}") for c in cols])
    local = observed.select(*d.columns, *local_cols)

    out = carry_join(local, carry, part)
    extra = []
    for c in cols:
        extra.append(F.coalesce(F.col(f"_lp_{c}"), F.col(f"_cp_{c}")).alias(f"_prev_{c}"))
        extra.append(F.col(f"_cf_{c}.v").alias(f"_first_{c}"))
        if want_next:
            extra.append(F.coalesce(F.col(f"_ln_{c}"), F.col(f"_cn_{c}")).alias(f"_next_{c}"))
    return out.select(*d.columns, *extra)


def beside(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str], segment_ms: int) -> DataFrame:
    """Attach, per column, the nearest non-null values strictly before and after each row.

    Adds ``_before_<c>`` and ``_after_<c>``, null where there is none in the
    key. ``ts`` must be unique within ``keys``.
    """
    keys, part = list(keys), [*keys, SEG]
    d = with_segment(df, ts, segment_ms)
    seen = {c: F.when(F.col(c).isNotNull(), F.col(ts)) for c in cols}
    ends = [F.min_by(c, seen[c]).alias(f"_sf_{c}") for c in cols] + [F.max_by(c, seen[c]).alias(f"_sl_{c}") for c in cols]
    ordered = Window.partitionBy(*keys).orderBy(SEG)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*part).agg(*ends).select(
        *part,
        *[F.last(f"_sl_{c}", True).over(earlier).alias(f"_cb_{c}") for c in cols],
        *[_lead_non_null(f"_sf_{c}").over(ordered).alias(f"_ca_{c}") for c in cols],
    )
    w = Window.partitionBy(*part).orderBy(ts)
    local = d.select(
        *d.columns,
        *[F.last(c, True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_lb_{c}") for c in cols],
        *[_lead_non_null(c).over(w).alias(f"_la_{c}") for c in cols],
    )
    return carry_join(local, carry, part).select(
        *d.columns,
        *[F.coalesce(f"_lb_{c}", f"_cb_{c}").alias(f"_before_{c}") for c in cols],
        *[F.coalesce(f"_la_{c}", f"_ca_{c}").alias(f"_after_{c}") for c in cols],
    )


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    cols: Sequence[str],
    segment_ms: int,
    depth: int = 2,
) -> DataFrame:
    """Attach the values of the previous one or two rows within ``keys``.

    Rows are ordered by ``ts``, which must be unique within ``keys``. For
    every column ``c`` of ``[ts, *cols]`` adds ``_p1_<c>`` (previous row) and,
    with ``depth=2``, ``_p2_<c>`` (the row before that); null where no such
    row exists in the key.
    """
    if depth not in (1, 2):
        raise ValueError("depth must be 1 or 2")
    keys = list(keys)
    vals = [ts, *[c for c in cols if c != ts]]
    d = with_segment(df, ts, segment_ms)
    part = [*keys, SEG]
    w = Window.partitionBy(*part).orderBy(F.col(ts).asc())

    local = d.select(
        *d.columns,
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c, 1).over(w).alias(f"_l1_{c}") for c in vals],
        *([F.lag(c, 2).over(w).alias(f"_l2_{c}") for c in vals] if depth == 2 else []),
    )
    # Last row of each segment, with its in-segment predecessor.
    last_of = [F.max_by(F.col(c), F.col(ts)).alias(c) for c in vals if c != ts]
    last_of += [F.max_by(F.col(f"_l1_{c}"), F.col(ts)).alias(f"_l1_{c}") for c in vals]
    fields = [*vals, *[f"_l1_{c}" for c in vals]]
    summary = (
        local.groupBy(*part)
        .agg(F.max(ts).alias(ts), *last_of)
        .select(*part, F.struct(*[F.col(c) for c in fields]).alias("_tail"))
    )
    ordered = Window.partitionBy(*keys).orderBy(SEG)
    t1 = F.lag("_tail", 1).over(ordered)
    carry_cols = [t1.alias("_t1")]
    if depth == 2:
        carry_cols.append(F.lag("_tail", 2).over(ordered).alias("_t2"))
    carry = summary.select(*part, *carry_cols)

    out = carry_join(local, carry, part)
    first, second = F.col("_rn") == 1, F.col("_rn") == 2
    extra = []
    for c in vals:
        # Previous row overall for the segment's first row.
        c1 = F.col(f"_t1.{c}")
        extra.append(F.when(first, c1).otherwise(F.col(f"_l1_{c}")).alias(f"_p1_{c}"))
        if depth == 2:
            # Second-to-last row before the segment: the predecessor of the
            # previous segment's tail if it has one, else the tail of the
            # segment before it.
            has_pred = F.col(f"_t1._l1_{ts}").isNotNull()
            c2 = F.when(has_pred, F.col(f"_t1._l1_{c}")).otherwise(F.col(f"_t2.{c}"))
            extra.append(
                F.when(first, c2).when(second, c1).otherwise(F.col(f"_l2_{c}")).alias(f"_p2_{c}")
            )
    return out.select(*d.columns, *extra)
