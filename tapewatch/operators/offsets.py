"""Read positions: offset ranges, end offsets, lateness, saved positions and lag.

All of these work on the envelope columns (topic, partition, offset,
timestamp) and never on values, so scans read only those columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import segment_name

PARTITION_KEY = ["topic", "partition"]


def distinct_records(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies collapse."""
    cols = ["topic", "partition", "offset", *(extra or [])]
    return messages.select(*cols).dropDuplicates(["topic", "partition", "offset"])


def offset_manifest(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range held, distinct records and segment name.

    Columns: topic, partition, from_offset, until_offset (exclusive), records,
    segment.
    """
    stats = messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    )
    return stats.withColumn(
        "segment", segment_name(F.col("partition"), F.col("from_offset"), F.col("until_offset"))
    )


def partition_end_offsets(messages: DataFrame) -> DataFrame:
    """End offset (greatest + 1) of every topic partition holding rows."""
    return messages.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Earliest retained offset and end offset per topic partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset")
    )


def late_records(messages: DataFrame, max_delay_s: int = 60, block_offsets: int = 1_000_000) -> DataFrame:
    """Records whose timestamp lags the partition's earlier maximum by more than the delay.

    The running maximum over lower offsets is computed in offset blocks: each
    block's maximum feeds a small prefix over blocks, and a window within each
    (topic, partition, block) finishes the job, so a large partition is split
    into bounded tasks.

    Columns: topic, partition, offset, timestamp, lateness_ms.
    """
    recs = distinct_records(messages, ["timestamp"]).withColumn(
        "_blk", F.floor(F.col("offset") / F.lit(block_offsets))
    )
    block_max = recs.groupBy(*PARTITION_KEY, "_blk").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy(*PARTITION_KEY).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*PARTITION_KEY, "_blk", F.max("_bmax").over(before).alias("_carry"))
    within = (
        Window.partitionBy(*PARTITION_KEY, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = recs.join(carry, on=[*PARTITION_KEY, "_blk"], how="left")
    prev = F.greatest(F.col("_carry"), F.max("timestamp").over(within))
    lag_us = F.unix_micros(prev) - F.unix_micros(F.col("timestamp"))
    return (
        joined.select("topic", "partition", "offset", "timestamp", lag_us.alias("_lag"))
        .where(F.col("_lag") > F.lit(max_delay_s * 1_000_000))
        .select("topic", "partition", "offset", "timestamp", F.floor(F.col("_lag") / 1000).alias("lateness_ms"))
    )


def saved_positions(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition); ties go to the larger offset.

    Columns: group_id, topic, partition, saved_offset, committed_at.
    """
    latest = F.max_by(F.struct("offset", "committed_at"), F.struct("committed_at", "offset"))
    return commits.groupBy("group_id", *PARTITION_KEY).agg(latest.alias("_l")).select(
        "group_id", "topic", "partition",
        F.col("_l.offset").alias("saved_offset"), F.col("_l.committed_at").alias("committed_at"),
    )


def consumer_lag(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """How far each group's saved position trails the end of its partition."""
    saved = saved_positions(commits)
    joined = saved.join(bounds, on=PARTITION_KEY, how="inner")
    return joined.select(
        "group_id", "topic", "partition", "saved_offset", "committed_at", "end_offset",
        (F.col("end_offset") - F.col("saved_offset")).alias("lag"),
        (F.col("end_offset") - F.greatest("saved_offset", "earliest")).alias("retained_lag"),
    )


def resume_positions(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Where each group resumes every partition of each topic it committed to.

    A saved position below the earliest retained offset moves up to it
    ('expired').  If the group lacks a position for any partition of a topic,
    the whole topic restarts at the earliest offsets ('reset').
    """
    saved = saved_positions(commits)
    group_topics = commits.select("group_id", "topic").distinct()
    wanted = group_topics.join(bounds, on="topic", how="inner")
    both = wanted.join(saved.select("group_id", *PARTITION_KEY, "saved_offset"),
                       on=["group_id", *PARTITION_KEY], how="left")
    complete = F.min(F.col("saved_offset").isNotNull().cast("int")).over(
        Window.partitionBy("group_id", "topic")
    ) == 1
    reason = (
        F.when(~complete, F.lit("reset"))
        .when(F.col("saved_offset") >= F.col("earliest"), F.lit("saved"))
        .otherwise(F.lit("expired"))
    )
    start = F.when(reason == "saved", F.col("saved_offset")).otherwise(F.col("earliest"))
    return both.select("group_id", "topic", "partition", start.alias("start_offset"), reason.alias("reason"))


def first_positions(messages: DataFrame, launched_at: dt.datetime, reset: str) -> DataFrame:
    """Where a group without saved positions starts each partition: topic, partition, start_offset.

    'smallest' starts at the least retained offset.  'largest' starts after the
    greatest offset the partition held when the group was launched, or at the
    least one if it held none.
    """
    if reset not in ("smallest", "largest"):
        raise ValueError("reset must be 'smallest' or 'largest'")
    held = F.max(F.when(F.col("timestamp") < F.lit(launched_at), F.col("offset"))) + 1
    start = F.min("offset") if reset == "smallest" else F.coalesce(held, F.min("offset"))
    return messages.groupBy(*PARTITION_KEY).agg(start.alias("start_offset"))


def resume_ranges(records: DataFrame, starts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per partition: start offset, end offset and the distinct records in between.

    ``records`` holds distinct (topic, partition, offset) rows; ``starts`` one
    start offset per topic partition.
    """
    ranges = starts.join(bounds.select(*PARTITION_KEY, "end_offset"), on=PARTITION_KEY, how="inner")
    counted = records.join(ranges.select(*PARTITION_KEY, "start_offset"), on=PARTITION_KEY, how="inner") \
        .where(F.col("offset") >= F.col("start_offset")) \
        .groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("records"))
    return ranges.join(counted, on=PARTITION_KEY, how="left").select(
        "topic", "partition", "start_offset", "end_offset",
        F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"),
    )
