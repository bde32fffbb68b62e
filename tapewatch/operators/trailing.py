"""Trailing buy and sell amounts per account.

Per trade (``trailing_buy_sell``)
    For each trade, the account's summed 'B' and 'S' amounts over
    ``[ts - H, ts]``, both ends included, the trade itself and all trades at
    the same instant counted.  Trades are first reduced to one row per
    (account, instant); prefix sums then run per (account, time block of
    length H), each block also holding the previous block's rows as context.
    A busy account is therefore split by time into bounded tasks instead of one
    sorted partition, and the result is joined back to the trades on
    (account, instant).

Per tick (``buy_sell_ticks``)
    Every tick ``tau`` (a multiple of the tick length) whose range
    ``[tau - H, tau]`` holds a trade of the account reports the sums; the first
    tick after such a run reports zeros once, so the figures visibly fall to 0
    when trading stops.  Each group of trades sharing a tick range is copied
    to its ticks plus one closing marker, and a single aggregation per
    (account, tick) yields both live ticks and closing zero rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import Tiers
from ..functions.tiers import either_side_tier

BUY = "B"
SELL = "S"


def _zero():
    return F.lit(0).cast("decimal(29,8)")


def _side_amounts():
    return (
        F.when(F.col("side") == BUY, F.col("amount")).otherwise(_zero()),
        F.when(F.col("side") == SELL, F.col("amount")).otherwise(_zero()),
    )


def trailing_sums_by_instant(trades: DataFrame, horizon_s: int) -> DataFrame:
    """Per (account, ts): buy and sell sums over ``[ts - H, ts]``, by prefix sums.

    Trades are reduced to one row per (account, instant).  Time is cut into
    blocks of length H; each instant is a data row of its own block and, as
    context, of the next one, plus a probe row at ``ts - H`` in its own block.
    A running sum per (account, block) gives, at a data row, everything up to
    and including its instant, and at a probe, everything strictly before
    ``ts - H`` (probes sort before data at equal times).  Their difference is
    the trailing sum.  The running sum is incremental, each block is a bounded
    task, and the final grouping reuses the window's partitioning.
    """
    h = horizon_s * 1_000_000
    buy, sell = _side_amounts()
    instants = trades.groupBy("account", "ts").agg(F.sum(buy).alias("_b"), F.sum(sell).alias("_s"))
    us = F.unix_micros("ts")
    block = F.floor(us / F.lit(h))
    roles = F.array(
        F.struct(F.lit(0).alias("kind"), block.alias("blk"), us.alias("t"), F.lit(True).alias("own")),
        F.struct(F.lit(0).alias("kind"), (block + 1).alias("blk"), us.alias("t"), F.lit(False).alias("own")),
        F.struct(F.lit(-1).alias("kind"), block.alias("blk"), (us - F.lit(h)).alias("t"), F.lit(True).alias("own")),
    )
    rows = instants.select("account", "ts", "_b", "_s", F.explode(roles).alias("_r")).select(
        "account", "ts", F.col("_r.kind").alias("_kind"), F.col("_r.blk").alias("_blk"),
        F.col("_r.t").alias("_t"), F.col("_r.own").alias("_own"),
        F.when(F.col("_r.kind") == 0, F.col("_b")).otherwise(_zero()).alias("_b"),
        F.when(F.col("_r.kind") == 0, F.col("_s")).otherwise(_zero()).alias("_s"),
    )
    running = Window.partitionBy("account", "_blk").orderBy("_t", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select(
        "account", "ts", "_blk", "_kind", "_own",
        F.sum("_b").over(running).alias("_cb"), F.sum("_s").over(running).alias("_cs"),
    ).where("_own")
    sign = F.when(F.col("_kind") == 0, F.lit(1)).otherwise(F.lit(-1))
    return sums.groupBy("account", "_blk", "ts").agg(
        F.sum(sign * F.col("_cb")).cast("decimal(38,8)").alias("buy"),
        F.sum(sign * F.col("_cs")).cast("decimal(38,8)").alias("sell"),
    ).drop("_blk")


def trailing_buy_sell(trades: DataFrame, horizon_s: int) -> DataFrame:
    """One row per trade with the account's trailing buy and sell sums.

    Columns: topic, partition, offset, ts, account, buy, sell.
    """
    sums = trailing_sums_by_instant(trades, horizon_s)
    return trades.select("topic", "partition", "offset", "ts", "account").join(
        sums, on=["account", "ts"], how="inner"
    ).select("topic", "partition", "offset", "ts", "account", "buy", "sell")


def buy_sell_monitor(trades: DataFrame, horizon_s: int, tiers: Tiers) -> DataFrame:
    """Per trade of a watched account: trailing sums and the tier reached.

    ``trades`` must already be narrowed to watched accounts.  No row is
    filtered out; the tier is t1 even when both sides are below it.
    """
    return trailing_buy_sell(trades, horizon_s).withColumn(
        "threshold", either_side_tier(F.col("buy"), F.col("sell"), tiers)
    )


def either_side_reaches(rows: DataFrame, floor) -> DataFrame:
    """Rows where the buy or the sell sum reaches ``floor`` (opt-in filter)."""
    f = F.lit(str(floor)).cast("decimal(18,2)")
    return rows.where((F.col("buy") >= f) | (F.col("sell") >= f))


def buy_sell_ticks(trades: DataFrame, horizon_s: int, tiers: Tiers, tick_s: int = 1,
                   block_ticks: int = 4) -> DataFrame:
    """Per (tick, account): trailing sums on live ticks, then one closing zero row.

    Columns: tick_ts, account, buy, sell, threshold.
    """
    if tick_s <= 0:
        raise ValueError("tick must be positive")
    t = tick_s * 1_000_000
    h = horizon_s * 1_000_000
    us = F.unix_micros("ts")
    # First and last tick (in micros) whose range [tau - H, tau] holds ts.
    first = (us + F.lit(t - 1)) - F.pmod(us + F.lit(t - 1), F.lit(t))
    last = (us + F.lit(h)) - F.pmod(us + F.lit(h), F.lit(t))
    buy, sell = _side_amounts()
    groups = trades.groupBy("account", first.alias("_lo"), last.alias("_hi")).agg(
        F.sum(buy).alias("_b"), F.sum(sell).alias("_s")
    )
    block = F.floor(F.col("_lo") / F.lit(block_ticks * max(h, t)))
    # Small groups fan out to one row per tick: keep the configured parallelism.
    parts = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = groups.repartition(parts, "account", block).where(F.col("_lo") <= F.col("_hi"))
    live = groups.select(
        "account", "_b", "_s", F.lit(1).alias("_live"),
        F.explode(F.sequence("_lo", "_hi", F.lit(t))).alias("_tick"),
    )
    closing = groups.select(
        "account", _zero().alias("_b"), _zero().alias("_s"), F.lit(0).alias("_live"),
        (F.col("_hi") + F.lit(t)).alias("_tick"),
    )
    ticks = live.unionByName(closing).groupBy("account", "_tick").agg(
        F.sum("_b").cast("decimal(38,8)").alias("buy"),
        F.sum("_s").cast("decimal(38,8)").alias("sell"),
        F.max("_live").alias("_is_live"),
    )
    zero = F.lit(0).cast("decimal(38,8)")
    is_live = F.col("_is_live") == 1
    return ticks.select(
        F.timestamp_micros(F.col("_tick")).alias("tick_ts"),
        "account",
        F.when(is_live, F.col("buy")).otherwise(zero).alias("buy"),
        F.when(is_live, F.col("sell")).otherwise(zero).alias("sell"),
        F.when(is_live, either_side_tier(F.col("buy"), F.col("sell"), tiers))
        .otherwise(F.lit(str(tiers.t1)).cast("decimal(18,2)")).alias("threshold"),
    )


def buy_sell_peaks(rows: DataFrame) -> DataFrame:
    """Per account: the largest trailing buy and sell amounts and when each first occurred.

    ``rows`` are buy/sell monitor rows (one per trade).  A grouped
    aggregation with ``max_by``, so a busy account is reduced map-side.
    """
    first = -F.unix_micros("ts")
    return rows.groupBy("account").agg(
        F.max("buy").alias("peak_buy"),
        F.max_by(F.col("ts"), F.struct(F.col("buy"), first)).alias("peak_buy_ts"),
        F.max("sell").alias("peak_sell"),
        F.max_by(F.col("ts"), F.struct(F.col("sell"), first)).alias("peak_sell_ts"),
        F.count(F.lit(1)).alias("trades"),
    )
