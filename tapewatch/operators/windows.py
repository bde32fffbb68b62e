"""Sliding-window aggregation by panes.

A sliding window of width W and slide S is the union of panes of size
``g = gcd(W, S)``.  Rows are first reduced to one row per key and pane (a
map-side combined aggregation, so a busy key shrinks to at most one row per
second before anything is copied), then each pane row is copied to every window
end it belongs to and reduced again.  Compared with ``window()`` on raw rows,
this copies panes rather than rows, which matters when many rows share a
second.

Pane rows are redistributed by key and a coarse time block before they are
copied, so a busy key is spread over many tasks by time, and the partial
aggregation after the copy already merges the overlapping windows of the panes
that share a block.

Sums need no copies to be reduced.  A pane's values join the sum at the first
window end that holds the pane and leave it after the last, so the sum is the
same over whole runs of windows.  One running sum per key over these steps gives
the runs, at most two per pane, and only the windows asked for are written out
from them.  A floor is therefore exact: runs below it are never expanded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import SlidingWindow

PANE = "_pane"
END = "_end_s"


def _pane_col(ts_col: str, pane_s: int) -> Column:
    g = pane_s * 1_000_000
    return F.expr(f"(unix_micros(`{ts_col}`) - pmod(unix_micros(`{ts_col}`), {g})) div {g}")


def _ceil_to(x: Column, step: int) -> Column:
    y = x + F.lit(step - 1)
    return y - F.pmod(y, F.lit(step))


def _floor_to(x: Column, step: int) -> Column:
    return x - F.pmod(x, F.lit(step))


def to_panes(rows: DataFrame, keys: Sequence[str], window: SlidingWindow,
             pane_aggs: Sequence[Column], ts_col: str = "ts") -> DataFrame:
    """One row per key and pane: ``keys + [_pane] + pane aggregates``."""
    return rows.groupBy(*keys, _pane_col(ts_col, window.pane_s).alias(PANE)).agg(*pane_aggs)


def _window_range(window: SlidingWindow, pane: Column | None = None) -> tuple[Column, Column]:
    """First and last window end (seconds) a pane belongs to.

    As in Spark's ``window()``, window starts are multiples of the slide, so a
    pane [P, P + g) lies in the windows starting in [P + g - W, P].
    """
    g, s, w = window.pane_s, window.slide_s, window.width_s
    start = (F.col(PANE) if pane is None else pane) * F.lit(g)
    first = _ceil_to(start + F.lit(g - w), s) + F.lit(w)
    last = _floor_to(start, s) + F.lit(w)
    return first, last


def window_ends(ts_col: str, window: SlidingWindow) -> tuple[Column, Column]:
    """First and last window end (seconds) an instant belongs to."""
    return _window_range(window, _pane_col(ts_col, window.pane_s))


def _align_ends(lo: Column, hi: Column, window: SlidingWindow) -> tuple[Column, Column]:
    """Round an end range inward to ends whose window starts on the slide grid."""
    w, s = window.width_s, window.slide_s
    return _ceil_to(lo - F.lit(w), s) + F.lit(w), _floor_to(hi - F.lit(w), s) + F.lit(w)


def explode_panes(panes: DataFrame, keys: Sequence[str], window: SlidingWindow,
                  window_aggs: Sequence[Column], block_windows: int = 4) -> DataFrame:
    """Copy each pane to its window ends and aggregate per key and window end.

    Window ends are grouped into blocks of ``block_windows`` widths.  A
    pane's ends fall in at most two blocks, so each pane row is first routed
    to the block(s) of its ends (with its end range clipped to each), and
    pane rows are shuffled by key and block.  Every task then holds all the
    panes its window ends need: copies are made and reduced in place, and the
    aggregation reuses the shuffle's partitioning instead of shuffling the
    copies.  A busy key is spread over blocks by time.

    Output columns: ``keys + [window_end] + window aggregates``.
    """
    first, last = _window_range(window)
    span = block_windows * window.width_s
    ranged = panes.select("*", first.alias("_first"), last.alias("_last")).where(F.col("_first") <= F.col("_last"))
    b0 = F.floor(F.col("_first") / F.lit(span))
    b1 = F.floor(F.col("_last") / F.lit(span))
    routes = F.array(
        F.struct(F.lit(0).alias("i"), b0.alias("blk"), F.col("_first").alias("lo"),
                 F.least(F.col("_last"), (b0 + 1) * F.lit(span) - 1).alias("hi")),
        F.struct(F.lit(1).alias("i"), b1.alias("blk"), F.greatest(F.col("_first"), b1 * F.lit(span)).alias("lo"),
                 F.col("_last").alias("hi")),
    )
    routed = ranged.select("*", F.explode(routes).alias("_route")) \
        .where((F.col("_route.i") == 0) | (b1 != b0))
    lo, hi = _align_ends(F.col("_route.lo"), F.col("_route.hi"), window)
    routed = routed.select(*keys, *[c for c in panes.columns if c not in keys],
                           F.col("_route.blk").alias("_blk"), lo.alias("_lo"), hi.alias("_hi")) \
        .where(F.col("_lo") <= F.col("_hi"))
    # The pane rows are small but each becomes up to width/slide copies: keep the
    # configured parallelism rather than letting the small shuffle be coalesced.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routed = routed.repartition(parts, *keys, "_blk")
    copied = routed.select("*", F.explode(F.sequence("_lo", "_hi", F.lit(window.slide_s))).alias(END))
    out = copied.groupBy(*keys, "_blk", END).agg(*window_aggs)
    names = [c for c in out.columns if c not in (*keys, "_blk", END)]
    return out.select(*keys, F.timestamp_seconds(F.col(END)).alias("window_end"), *names)


def sum_runs(rows: DataFrame, keys: Sequence[str], window: SlidingWindow, values: dict[str, Column],
             ts_col: str = "ts") -> DataFrame:
    """Exact sliding sums as runs of consecutive non-empty windows that have the same sums.

    Output columns: ``keys + [_first, _last] + list(values)``, with the window
    ends (seconds) where a run begins and ends.  A key is ordered by its panes,
    so a busy key takes one row per pane, not one per input row.
    """
    panes = to_panes(rows, keys, window, [F.sum(v).alias(n) for n, v in values.items()], ts_col)
    first, last = _window_range(window)
    joins = F.struct(first.alias("at"), F.lit(1).alias("n"), *[F.col(v) for v in values])
    leaves = F.struct((last + F.lit(window.slide_s)).alias("at"), F.lit(-1).alias("n"), *[(-F.col(v)).alias(v) for v in values])
    # The steps are small but become up to width/slide rows each: keep the
    # configured parallelism rather than letting their shuffle be coalesced.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = panes.select(*keys, F.explode(F.array(joins, leaves)).alias("_step")).select(*keys, "_step.*") \
        .repartition(parts, *keys)
    # Steps at one window end are peers: each sees the sum after all of them, and only the last spans windows.
    by_time = Window.partitionBy(*keys).orderBy("at")
    held = steps.select(*keys, F.col("at").alias("_first"), (F.lead("at").over(by_time) - F.lit(window.slide_s)).alias("_last"),
                        F.sum("n").over(by_time).alias("_n"), *[F.sum(v).over(by_time).alias(v) for v in values])
    return held.where((F.col("_n") > 0) & (F.col("_first") <= F.col("_last"))).drop("_n")


def sliding_aggregate(rows: DataFrame, keys: Sequence[str], window: SlidingWindow,
                      pane_aggs: Sequence[Column], window_aggs: Sequence[Column],
                      ts_col: str = "ts", block_windows: int = 4) -> DataFrame:
    """Generic pane-based sliding aggregation."""
    panes = to_panes(rows, keys, window, pane_aggs, ts_col)
    return explode_panes(panes, keys, window, window_aggs, block_windows)


def sliding_sums(rows: DataFrame, keys: Sequence[str], window: SlidingWindow,
                 values: dict[str, Column], floor=None, ts_col: str = "ts") -> DataFrame:
    """Exact sliding sums of several value expressions per key and window end.

    With a positive ``floor``, only windows where at least one sum reaches it
    are produced.  Output columns: ``keys + [window_end] + list(values)``.
    """
    runs = sum_runs(rows, keys, window, values, ts_col)
    if floor is not None and floor > 0:
        least = F.lit(str(floor)).cast("decimal(38,8)")
        runs = runs.where(reduce(or_, [F.col(v) >= least for v in values]))
    ends = F.explode(F.sequence("_first", "_last", F.lit(window.slide_s)))
    return runs.select(*keys, ends.alias(END), *values) \
        .select(*keys, F.timestamp_seconds(F.col(END)).alias("window_end"), *values)
