"""Offline publishing of feed files: routing, keys, order and compression."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tapewatch.operators.feed import published_records
from tapewatch.plans import archive
from tapewatch.sources import tables, topics


def test_publish_keeps_line_order_per_partition(spark, small_dir, tmp_path):
    records = published_records(tables.feed_lines(spark, small_dir))
    root = str(tmp_path / "topics")
    counts = topics.publish_to_file_topic(records, root, partitions=4, keyed=True, compression="gzip")
    assert counts.groupBy().sum("records").first()[0] == records.count()
    for topic in ("trade_transfer", "quote_snapshot"):
        landed = spark.read.parquet(topics.file_topic_path(root, topic))
        want = records.where(F.col("topic") == topic)
        assert landed.count() == want.count()
        # Offsets are dense per partition and follow line order within each file.
        per_part = landed.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                                   F.count(F.lit(1)).alias("n"))
        assert per_part.where("lo != 0 OR hi != n - 1").count() == 0
        ranks = landed.join(want.select("file_name", "value", "line_no").distinct(), ["file_name", "value"]) \
            .withColumn("_r1", F.rank().over(Window.partitionBy("file_name", "partition").orderBy("offset"))) \
            .withColumn("_r2", F.rank().over(Window.partitionBy("file_name", "partition").orderBy("line_no")))
        assert ranks.where("_r1 != _r2").count() == 0
        # Keyed trades carry the account field as key.
        if topic == "trade_transfer":
            keyed = landed.where(F.col("key").isNotNull())
            assert keyed.where(F.split("value", r"\^\|").getItem(3) != F.col("key")).count() == 0


def test_unkeyed_publish_drops_keys(spark, small_dir, tmp_path):
    records = published_records(tables.feed_lines(spark, small_dir))
    root = str(tmp_path / "unkeyed")
    topics.publish_to_file_topic(records, root, partitions=3, keyed=False)
    landed = spark.read.parquet(topics.file_topic_path(root, "quote_snapshot"))
    assert landed.where(F.col("key").isNotNull()).count() == 0
    assert landed.count() == records.where(F.col("topic") == "quote_snapshot").count()


def test_repeated_publishing_goes_on_behind_what_a_topic_holds(spark, small_dir, tmp_path):
    records, root = published_records(tables.feed_lines(spark, small_dir)), str(tmp_path / "twice")
    for partitions in (4, 7):  # the second time, the topics' own four partitions count
        topics.publish_to_file_topic(records, root, partitions)
    landed = spark.read.parquet(root)
    assert landed.select("topic", "partition", "offset").distinct().count() == 2 * records.count()
    spans = landed.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                                     F.count(F.lit(1)).alias("n"))
    assert spans.where("lo != 0 or hi != n - 1 or partition > 3").count() == 0


def test_load_test_appends_five_ordered_passes(spark, small_dir):
    rows = archive.append_feed_files(spark, small_dir).cache()
    records = published_records(tables.feed_lines(spark, small_dir))
    assert [r["count"] for r in rows.groupBy("pass_no").count().collect()] == [records.count()] * 5
    held = tables.trade_messages(spark, small_dir).unionByName(tables.quote_messages(spark, small_dir))
    ends = held.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    spans = rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count_distinct("offset").alias("n"),
        F.count(F.lit(1)).alias("all")).join(ends, ["topic", "partition"], "left")
    assert spans.where("end is null or lo != end or hi != lo + n - 1 or n != all").count() == 0
    before = Window.partitionBy("topic", "partition").orderBy("offset")
    steps = rows.withColumn("last_pass", F.lag("pass_no").over(before)).withColumn("last_line", F.lag("line_no").over(
        Window.partitionBy("topic", "partition", "pass_no", "file_name").orderBy("offset")))
    assert steps.where("last_pass > pass_no or last_line >= line_no").count() == 0
    assert rows.where("key is not null").groupBy("topic", "key").agg(F.count_distinct("partition").alias("n")) \
        .where("n > 1").count() == 0
