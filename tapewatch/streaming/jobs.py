"""Starting the continuous jobs with their deployed settings.

Each ``start_*`` function reads a topic, builds the job, and starts one query
with its own checkpoint.  Restarting with the same checkpoint resumes read
positions, windows and per-key state.  Output goes into per-micro-batch
folders under ``out_root`` (typed rows and text lines), which are kept across
restarts; a replayed micro-batch replaces only its own folder.

Deployed settings: the monitors run 1 s micro-batches, capped at 3,000
(amount) or 10,000 (volatility) records per partition per second; the
archiver runs 10 s micro-batches capped at 80,000.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..config import (
    AMOUNT_MONITOR_RATE,
    ARCHIVER_RATE,
    DEPLOYED_AMOUNT_TIERS,
    DEPLOYED_HORIZON_S,
    DEPLOYED_TICK_S,
    DEPLOYED_VOLATILITY_TIERS,
    DEPLOYED_WINDOW,
    VOLATILITY_MONITOR_RATE,
)
from ..sinks import archive as arch
from ..sources import topics
from . import common, monitors, state


@dataclass(frozen=True)
class TopicSource:
    """Where a job reads its topic: Kafka brokers and topics, or a file topic folder.

    ``partitions`` is the topic's partition count, used to turn a
    per-partition rate into Kafka's per-batch total.  A file topic is capped
    by ``files_per_trigger`` instead.
    """

    brokers: str | None = None
    topic_names: str | None = None
    path: str | None = None
    partitions: int = 12
    files_per_trigger: int | None = 1

    def read(self, spark: SparkSession, rate_per_partition_s: int | None = None, interval_s: int = 1,
             starting_offsets: str = "earliest") -> DataFrame:
        if self.brokers:
            cap = (topics.offsets_per_trigger(rate_per_partition_s, self.partitions, interval_s)
                   if rate_per_partition_s else None)
            return topics.read_kafka(spark, topics.kafka_options(self.brokers, self.topic_names or "",
                                                                 starting_offsets, cap))
        if not self.path:
            raise ValueError("a topic source needs brokers or a path")
        return topics.read_file_topic(spark, self.path, self.files_per_trigger)


def _trigger(interval_s: int, until_caught_up: bool) -> dict:
    return {"availableNow": True} if until_caught_up else {"processingTime": f"{interval_s} seconds"}


def start_amount_monitor(spark: SparkSession, source: TopicSource, ids: DataFrame | None, out_root: str,
                         checkpoint: str, window=DEPLOYED_WINDOW, tiers=DEPLOYED_AMOUNT_TIERS,
                         console: bool = True, until_caught_up: bool = False) -> StreamingQuery:
    """Amount monitor: 1 s batches, 3,000 records per partition per second."""
    session = monitors.stream_session(spark)
    alerts = monitors.amount_alert_stream(source.read(session, AMOUNT_MONITOR_RATE, 1), ids, window, tiers)
    return common.start(alerts, checkpoint, monitors.amount_alert_writer(out_root, console),
                        _trigger(1, until_caught_up), name="amount_monitor")


def start_volatility_monitor(spark: SparkSession, source: TopicSource, ids: DataFrame | None, out_root: str,
                             checkpoint: str, window=DEPLOYED_WINDOW, tiers=DEPLOYED_VOLATILITY_TIERS,
                             console: bool = True, until_caught_up: bool = False, mode: str = "cumulative") -> StreamingQuery:
    """Volatility monitor: 1 s batches, 10,000 records per partition per second."""
    session = monitors.stream_session(spark)
    alerts = state.volatility_alert_stream(source.read(session, VOLATILITY_MONITOR_RATE, 1), ids, window, tiers, mode=mode)
    return common.start(alerts, checkpoint, state.volatility_alert_writer(out_root, console),
                        _trigger(1, until_caught_up), name="volatility_monitor")


def start_buy_sell_monitor(spark: SparkSession, source: TopicSource, ids: DataFrame | None, out_root: str,
                           checkpoint: str, horizon_s: int = DEPLOYED_HORIZON_S, tiers=DEPLOYED_AMOUNT_TIERS,
                           console: bool = True, until_caught_up: bool = False) -> StreamingQuery:
    """Buy/sell monitor: 1 s batches; report lines on the console."""
    session = monitors.stream_session(spark)
    rows = state.buy_sell_monitor_stream(source.read(session, None, 1), ids, horizon_s, tiers)
    return common.start(rows, checkpoint, state.buy_sell_writer(out_root, console),
                        _trigger(1, until_caught_up), name="buy_sell_monitor")


def start_buy_sell_ticks(spark: SparkSession, source: TopicSource, ids: DataFrame | None, out_root: str,
                         checkpoint: str, horizon_s: int = DEPLOYED_HORIZON_S, tick_s: int = DEPLOYED_TICK_S,
                         tiers=DEPLOYED_AMOUNT_TIERS, until_caught_up: bool = False) -> StreamingQuery:
    """Per-second buy/sell report with closing zero rows."""
    session = monitors.stream_session(spark)
    rows = state.buy_sell_tick_stream(source.read(session, None, 1), ids, horizon_s, tiers, tick_s)
    return common.start(rows, checkpoint, state.buy_sell_writer(out_root, False),
                        _trigger(1, until_caught_up), name="buy_sell_ticks")


def start_parser(spark: SparkSession, source: TopicSource, kind: str, typed_root: str, quarantine_root: str,
                 checkpoint: str, until_caught_up: bool = False) -> StreamingQuery:
    """Parse a topic into a typed table and a quarantine, each record once."""
    records = monitors.parse_stream_input(source.read(common.state_session(spark), None, 1))
    return common.start(records, checkpoint, monitors.parsed_record_writer(kind, typed_root, quarantine_root),
                        _trigger(1, until_caught_up), name=f"parse_{kind}")


def start_archiver(spark: SparkSession, sources: list[TopicSource], out_root: str, checkpoint: str,
                   trad_date: str, rate_per_partition_s: int = ARCHIVER_RATE,
                   until_caught_up: bool = False) -> StreamingQuery:
    """Archiver: 10 s batches, capped per partition; every record lands once."""
    session = common.state_session(spark)
    streams = [s.read(session, rate_per_partition_s, 10) for s in sources]
    both = streams[0]
    for s in streams[1:]:
        both = both.unionByName(s)
    return common.start(common.all_records(both), checkpoint, arch.archive_writer(out_root, trad_date),
                        _trigger(10, until_caught_up), name="archiver")
