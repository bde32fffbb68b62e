"""Read-position jobs: manifests, end offsets, lateness, lag and resume points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import offsets
from ..sources import tables


def _envelopes(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    cols = ["topic", "partition", "offset"] + (["timestamp"] if with_time else [])
    return tables.trade_messages(spark, data_dir).select(*cols).unionByName(
        tables.quote_messages(spark, data_dir).select(*cols)
    )


def offset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, distinct records and segment name per topic partition."""
    return offsets.offset_manifest(_envelopes(spark, data_dir))


def partition_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset of every topic partition, to check a load."""
    return offsets.partition_end_offsets(_envelopes(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than a minute behind what their partition had delivered."""
    return offsets.late_records(_envelopes(spark, data_dir, with_time=True))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition, how far the saved position trails the end."""
    bounds = offsets.partition_bounds(_envelopes(spark, data_dir))
    return offsets.consumer_lag(tables.consumer_offsets(spark, data_dir), bounds)


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group resumes each partition, expired positions repaired."""
    bounds = offsets.partition_bounds(_envelopes(spark, data_dir))
    return offsets.resume_positions(tables.consumer_offsets(spark, data_dir), bounds)
