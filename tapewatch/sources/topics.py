"""Topic sources and offline publishing.

A topic is read as a stream of envelope rows: key, value, topic, partition,
offset, timestamp.  Two sources give that shape:

* Kafka, through Spark's Kafka connector (``read_kafka``).  The connector is
  not bundled with Spark, so this path only builds options here.
* A *file topic*: a folder of envelope Parquet files, the offline stand-in for
  a broker.  Files are read in arrival order, and ``max_files_per_trigger``
  caps how much one micro-batch takes.

The rate cap of a monitor is given per partition and second; Kafka's
``maxOffsetsPerTrigger`` is a total per micro-batch, so it is the rate times
the number of partitions times the batch interval.

A stream that must flush its last event-time windows when the input ends can
be sent an end-of-input marker: an envelope on a reserved topic with a
far-future timestamp.  It advances the watermark and is then dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .tables import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, read_if_written

END_OF_INPUT_TOPIC = "__end_of_input__"
END_OF_INPUT_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def offsets_per_trigger(rate_per_partition_s: int, partitions: int, interval_s: int) -> int:
    """Kafka's per-batch total for a per-partition, per-second rate cap."""
    return rate_per_partition_s * partitions * interval_s


def kafka_options(brokers: str, topics: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = False) -> dict:
    """Options for Spark's Kafka source.

    ``starting_offsets`` is 'earliest', 'latest' or a JSON map of saved
    positions; with ``fail_on_data_loss`` off, positions that have expired
    move up to the earliest retained record instead of failing the query.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, options: dict) -> DataFrame:
    """Stream a Kafka topic set as envelope rows with string key and value."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def read_file_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a file topic: envelope Parquet files, oldest first."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def end_of_input_marker(spark: SparkSession) -> DataFrame:
    """One envelope row that advances event time far into the future."""
    return spark.createDataFrame(
        [(None, None, END_OF_INPUT_TOPIC, 0, 0, END_OF_INPUT_TIME)], ENVELOPE_SCHEMA
    )


def is_marker() -> Column:
    return F.col("topic") == F.lit(END_OF_INPUT_TOPIC)


def drop_markers(envelopes: DataFrame) -> DataFrame:
    return envelopes.where(~is_marker())


def assign_partitions(records: DataFrame, partitions: int, keyed: bool = True, ends: DataFrame | None = None) -> DataFrame:
    """Pick a partition per record: by key hash, or spread by file and line when unkeyed.

    ``ends`` lists the partitions that topics already have (topic, partition);
    records of such a topic go to one of those, others to 0 .. partitions - 1.
    """
    spread = F.hash(F.col("file_name"), F.col("line_no"))
    place = F.when(F.col("key").isNotNull(), F.hash(F.col("key"))).otherwise(spread) if keyed else spread
    part = F.pmod(place, F.lit(partitions))
    if ends is not None:
        # One row per topic.
        held = ends.groupBy("topic").agg(F.sort_array(F.collect_set("partition")).alias("_held"))
        records = records.join(F.broadcast(held), on="topic", how="left")
        part = F.coalesce(F.get("_held", F.pmod(place, F.size("_held"))), part)
    out = records.withColumn("partition", part.cast("int")).drop("_held")
    return out if keyed else out.withColumn("key", F.lit(None).cast("string"))


def assign_offsets(records: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Number records per (topic, partition), keeping pass order and line order within each file.

    Records are counted per (topic, partition, file); a prefix sum over files
    gives each file its first offset, and a window per (topic, partition, file)
    numbers its lines.  No single task sees a whole partition.  If records have
    a ``pass_no``, each pass over a file counts as a file of its own, and
    earlier passes come first.  ``ends`` optionally gives the next free offset
    (end_offset) per (topic, partition).
    """
    key = ["topic", "partition"]
    file = [c for c in ("pass_no", "file_name") if c in records.columns]
    counts = records.groupBy(*key, *file).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy(*file).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*key, *file, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    if ends is not None:
        starts = starts.join(ends.select(*key, "end_offset"), on=key, how="left") \
            .withColumn("_start", F.col("_start") + F.coalesce(F.col("end_offset"), F.lit(0))).drop("end_offset")
    line_rank = F.row_number().over(Window.partitionBy(*key, *file).orderBy("line_no")) - 1
    return records.join(starts, on=[*key, *file], how="inner") \
        .withColumn("offset", (F.col("_start") + line_rank).cast("long")).drop("_start")


def topic_ends(spark: SparkSession, topic_root: str) -> DataFrame:
    """(topic, partition, end_offset) of the file topics under a root; no rows for a new root."""
    held = read_if_written(spark, topic_root, "partition int, offset long, topic string")
    return held.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def publish_to_file_topic(records: DataFrame, topic_root: str, partitions: int = 12, keyed: bool = True,
                          compression: str = "snappy") -> DataFrame:
    """Publish (file_name, line_no, topic, key, value) records to file topics.

    Each topic lands in its own folder under ``topic_root`` as envelope
    Parquet, compressed with ``compression`` ('snappy' or 'gzip'); the
    timestamp is the record's own ``timestamp`` column when given, else the
    publish time.  New records go behind those that a topic holds already, in
    its own partitions.  An optional ``pass_no`` column numbers repeated passes
    over the files.  Returns the number of records published per file, topic
    and pass.
    """
    if compression not in ("snappy", "gzip"):
        raise ValueError("compression must be 'snappy' or 'gzip'")
    # The ends are written down first: they must not see what is about to be published.
    ends_path = run_folder(records.sparkSession, "topic-ends")
    topic_ends(records.sparkSession, topic_root).write.parquet(ends_path)
    ends = records.sparkSession.read.parquet(ends_path)
    placed = assign_offsets(assign_partitions(records, partitions, keyed, ends), ends)
    created = F.current_timestamp()
    if "timestamp" in records.columns:
        created = F.coalesce(F.col("timestamp"), created)
    source = [c for c in ("pass_no", "file_name") if c in records.columns]
    placed.select(*[c for c in ENVELOPE_COLUMNS if c != "timestamp"], created.alias("timestamp"), *source,
                  F.col("line_no").alias("file_line")) \
        .write.mode("append").option("compression", compression).partitionBy("topic").parquet(topic_root)
    return records.groupBy(*source, "topic").agg(F.count(F.lit(1)).alias("records"))


def file_topic_path(topic_root: str, topic: str) -> str:
    """Folder of one topic inside a root written by ``publish_to_file_topic``."""
    return f"{topic_root.rstrip('/')}/topic={topic}"


def read_file_topic_with_name(spark: SparkSession, topic_root: str, topic: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one topic of a published root, restoring its topic column."""
    reader = spark.readStream.schema(
        "key string, value string, partition int, offset bigint, timestamp timestamp, file_name string"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_topic_path(topic_root, topic)).select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp"
    )


def publish_to_kafka(records: DataFrame, brokers: str, topic: str, keyed: bool = True,
                     compression: str = "snappy") -> None:
    """Publish (key, value) records to a Kafka topic with Spark's Kafka sink.

    The connector must be on the classpath; it is not bundled with Spark.
    Unkeyed publishing drops the key, leaving partition choice to the
    producer.
    """
    if compression not in ("snappy", "gzip"):
        raise ValueError("compression must be 'snappy' or 'gzip'")
    cols = [F.col("key").cast("string").alias("key")] if keyed else []
    (
        records.select(*cols, F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("kafka.compression.type", compression)
        .option("topic", topic)
        .save()
    )
