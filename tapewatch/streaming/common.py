"""Shared pieces of the continuous jobs: event time, redelivery, batch output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import STREAM_WATERMARK
from ..sources.topics import drop_markers, is_marker
from ..sources.watchlist import sized
from .redelivery import unseen_records

RECORD_KEY = ["topic", "partition", "offset"]
#: Parts that a stream's state has at least, unless the session is set to fewer.
LEAST_STATE_PARTITIONS = 12
#: Records of a micro-batch that make it worth while to open a part of the state.
RECORDS_PER_PART = 5_000


def watched_records(envelopes: DataFrame, classify: Callable[[DataFrame], DataFrame], key: str, ids: DataFrame | None,
                    watermark: str = STREAM_WATERMARK) -> DataFrame:
    """Valid records of watched IDs, as ``classify`` parses them, with redelivered copies removed.

    Event time is the envelope timestamp.  Copies of a record are identical
    rows, so the timestamp is part of the deduplication key, which lets the
    watermark expire the seen-record state.  That state holds only the records
    asked for.  End-of-input markers must get past the filter too, or they
    would not advance the watermark; they are dropped last.
    """
    parsed = classify(envelopes.withWatermark("timestamp", watermark)).drop("value")
    wanted = F.col("reason").isNull()
    if ids is not None:
        # Not a semi join: that would drop the markers, and before they are seen.
        parsed = parsed.join(sized(ids), F.col(key) == F.col("id"), "left")
        wanted &= F.col("id").isNotNull()
    kept = parsed.where(wanted | is_marker()).drop("id")
    return drop_markers(kept.dropDuplicates([*RECORD_KEY, "ts"]))


def all_records(envelopes: DataFrame) -> DataFrame:
    """Envelopes with redelivered copies removed, never dropping a late record.  Needs a ``state_session``."""
    return unseen_records(drop_markers(envelopes))


def state_session(spark: SparkSession, most_records: int | None = None) -> SparkSession:
    """A session for streams with stateful processors, sharing the cluster.

    It uses the RocksDB state store, which the processors require and which
    keeps large state on local disk.  Every micro-batch opens and commits each
    part of the state, even one without records, so there are no more parts
    than the cluster has cores.  Where a rate cap bounds a micro-batch to
    ``most_records``, there are no more than these records need.
    Commits write what has changed; Spark uploads whole snapshots in between.
    """
    session = spark.newSession()
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))
    if most_records is not None:
        parts = min(parts, max(1, -(-most_records // RECORDS_PER_PART)))
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return session


def batch_folder(root: str, batch_id: int) -> str:
    """A micro-batch's own output folder; rewriting a batch replaces only it."""
    return f"{root.rstrip('/')}/batch-{batch_id:09d}"


def start(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          trigger: dict | None = None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start a query whose micro-batches go to ``on_batch``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "1 second"}`` or ``{"availableNow": True}``.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def read_batches(spark, root: str, fmt: str = "parquet") -> DataFrame:
    """Read every micro-batch folder written under ``root``."""
    return spark.read.format(fmt).option("recursiveFileLookup", "true").load(root)
