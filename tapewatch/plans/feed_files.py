"""Flat feed file jobs: line statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feed
from ..sources import tables

# Substrings counted by the line-count job.
COUNTED_TEXTS = ("a", "b")
# Text picked out by the line-filter job.
PICKED_TEXT = "NaN"


def feed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed lines contain 'a' and 'b', in one pass."""
    return feed.line_counts(tables.feed_lines(spark, data_dir), COUNTED_TEXTS)


def feed_lines_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that contain 'NaN'."""
    return feed.lines_containing(tables.feed_lines(spark, data_dir), PICKED_TEXT)
