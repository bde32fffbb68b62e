"""Ratio thresholds and rankings hold at the last decimal place."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapewatch.functions.measures import ratio_at_least, ratio_below, ratio_order
from tapewatch.sources.watchlist import keep_watched


@pytest.mark.parametrize("bound", ["0.001", "0.05", "0.2", "1"])
def test_ratio_just_below_at_and_above_a_bound(spark, bound):
    den = Decimal("1000.0000")
    num = den * Decimal(bound)
    rows = [(num, den + Decimal("0.0001")), (num, den), (num + Decimal("0.0001"), den)]
    df = spark.createDataFrame(rows, "n decimal(28,4), d decimal(38,4)")
    got = df.select(ratio_at_least(F.col("n"), F.col("d"), bound), ratio_below(F.col("n"), F.col("d"), bound)).collect()
    assert [tuple(r) for r in got] == [(False, True), (True, False), (True, False)]


def test_ratio_order_tells_close_ratios_apart(spark):
    # 99999998/99999999 and 99999997/99999998 share their first 15 decimals; at 4 more places even more.
    rows = [(Decimal("99999998.0001"), Decimal("99999999.0001")), (Decimal("99999998.0002"), Decimal("99999999.0002")),
            (Decimal("0.5000"), Decimal("1.0000")), (Decimal("3.0000"), Decimal("2.0000"))]
    df = spark.createDataFrame(rows, "n decimal(13,4), d decimal(12,4)")
    got = [tuple(r) for r in df.orderBy(ratio_order(F.col("n"), F.col("d"))).collect()]
    assert got == sorted(rows, key=lambda r: int(r[0] * 10**4) * 10**60 // int(r[1] * 10**4))


def test_empty_watchlist_keeps_no_rows_and_no_limit(spark):
    rows = spark.createDataFrame([("1",)], "account string")
    kept = keep_watched(rows, "account", spark.createDataFrame([], "id string"))
    assert kept.count() == 0
    assert "Limit" not in kept._jdf.queryExecution().analyzed().toString()
