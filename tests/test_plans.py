"""Physical plan checks: broadcast watchlists, no Python in batch jobs, pruned scans, sliding sums as runs."""

from __future__ import annotations

import importlib

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    from tapewatch.plans import offsets
    text = offsets.partition_end_offsets(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in text
