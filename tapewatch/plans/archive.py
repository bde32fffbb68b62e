"""Publishing and archiving jobs over the flat feed files.

Publishing turns non-blank feed lines into topic records (trades keyed by
account, quotes by security code) and lands them in file topics, the offline
form of the broker.  The archiver then lands a topic stream in dated text
files, resumably; reading the archive back returns every published line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Tiers
from ..functions.fields import field, split_fields
from ..operators import feed, parse
from ..session import run_folder
from ..sinks import archive as arch
from ..sources import tables, topics
from ..sources.watchlist import keep_watched
from ..streaming import common
from . import inputs
from .amount import amount_alerts_for

# Landing date the round-trip job names for the feed files' trading day.
FEED_LANDING_DATE = "2026-03-09"
MARKET_OFFSET = "+08:00"
# How often the load test publishes each file.
LOAD_TEST_PASSES = 5


def publish_feed(spark: SparkSession, data_dir: str, topic_root: str, keyed: bool = True,
                 compression: str = "snappy", partitions: int = 12, stamp_trade_time: bool = False) -> DataFrame:
    """Publish the feed files to file topics; return records published per file.

    With ``stamp_trade_time`` each trade record carries its own trade time
    (fields 0 and 5, market time) as the create time, as a producer pacing
    the file would; otherwise every record carries the publish time.
    """
    records = feed.published_records(tables.feed_lines(spark, data_dir))
    if stamp_trade_time:
        records = records.withColumn("timestamp", trade_line_time(F.col("value")))
    return topics.publish_to_file_topic(records, topic_root, partitions, keyed, compression)


def _published(spark: SparkSession, topic_root: str, columns: str) -> DataFrame:
    """Records of a topic root that came from feed files, with their place in the file."""
    schema = "pass_no int, file_name string, file_line long, topic string, partition int, offset long, key string, value string"
    return spark.read.schema(schema).parquet(topic_root).where("file_name is not null") \
        .withColumnRenamed("file_line", "line_no").select(*columns.split())


def publish_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed files, print how many records each gave, and return the records."""
    root = run_folder(spark, "publish-feed")
    for row in publish_feed(spark, data_dir, root).orderBy("file_name").toLocalIterator():
        print(f"{row['file_name']}: {row['records']} records to {row['topic']}")
    return _published(spark, root, "file_name line_no topic key value")


def append_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load test: publish the feed files five times over, behind the records both topics hold."""
    root = run_folder(spark, "append-feed")
    held = tables.trade_messages(spark, data_dir).unionByName(tables.quote_messages(spark, data_dir))
    held.write.partitionBy("topic").parquet(root)
    records = feed.published_records(tables.feed_lines(spark, data_dir)) \
        .withColumn("pass_no", F.explode(F.sequence(F.lit(1), F.lit(LOAD_TEST_PASSES))))
    for row in topics.publish_to_file_topic(records, root).orderBy("pass_no", "file_name").toLocalIterator():
        print(f"pass {row['pass_no']}, {row['file_name']}: {row['records']} records to {row['topic']}")
    return _published(spark, root, "pass_no file_name line_no topic partition offset key value")


#: Tiers for the amounts that a few trade files reach.
FEED_FILE_TIERS = Tiers(1_000_000, 2_000_000, 5_000_000)


def trade_line_time(line) -> F.Column:
    """The trade's local date and time (fields 0 and 5) as an instant; null if unreadable."""
    f = split_fields(line, parse.TRADE_MIN_FIELDS + 1)
    date, clock = field(f, 0), field(f, 5)
    ok = date.rlike(r"\A[0-9]{8}\z") & clock.rlike(r"\A[0-9]{8}\z")
    secs = (F.substring(clock, 5, 2).cast("int") + F.substring(clock, 7, 2).cast("int") / 100).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        F.substring(date, 1, 4).cast("int"), F.substring(date, 5, 2).cast("int"), F.substring(date, 7, 2).cast("int"),
        F.substring(clock, 1, 2).cast("int"), F.substring(clock, 3, 2).cast("int"), secs, F.lit(MARKET_OFFSET),
    )
    return F.when(ok, ts)


def archive_file_topics(spark: SparkSession, topic_root: str, out_root: str, checkpoint: str,
                        trad_date: str) -> None:
    """Archive both published topics of ``topic_root`` until caught up."""
    session = common.state_session(spark)
    stream = topics.read_file_topic_with_name(session, topic_root, feed.TRADE_TOPIC).unionByName(
        topics.read_file_topic_with_name(session, topic_root, feed.QUOTE_TOPIC)
    )
    query = common.start(common.all_records(stream), checkpoint, arch.archive_writer(out_root, trad_date),
                         {"availableNow": True})
    common.run_to_end(query)


def feed_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed files, archive the topics and read the archive back."""
    root = run_folder(spark, "feed-round-trip")
    publish_feed(spark, data_dir, f"{root}/topics")
    archive_file_topics(spark, f"{root}/topics", f"{root}/archive", f"{root}/checkpoint", FEED_LANDING_DATE)
    return arch.read_archive(spark, f"{root}/archive").select("topic", "value", "trad_date")


def feed_file_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trade files, then run the amount monitor on the topic.

    Records carry their trade time, so windows follow the trading clock of
    the files.  Files hold a part of a day's trades, so the tiers are lower than
    those of the deployed monitor.
    """
    root = run_folder(spark, "feed-file-alerts")
    publish_feed(spark, data_dir, f"{root}/topics", stamp_trade_time=True)
    published = spark.read.schema(
        "key string, value string, partition int, offset bigint, timestamp timestamp"
    ).parquet(topics.file_topic_path(f"{root}/topics", feed.TRADE_TOPIC)).select(
        "key", "value", F.lit(feed.TRADE_TOPIC).alias("topic"), "partition", "offset", "timestamp")
    trades = parse.parse_trades(published)
    watched = keep_watched(trades, "account", inputs.account_ids(spark, data_dir))
    return amount_alerts_for(watched, tiers=FEED_FILE_TIERS)
