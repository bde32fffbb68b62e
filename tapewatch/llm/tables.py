"""Intermediate tables, sampled training rows and runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a read of the files, not a
    second computation, and every later use sees the same rows.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key: str, modulus: int) -> Column:
    """crc32 of a key's text modulo a number: a fixed split into folds.  Null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """(text, label) of about per_label documents of each label, in a fixed order and each text once.

    labels has doc_id and label.  Documents are picked by a hash of their id, so
    the number of rows is bounded by per_label times the number of labels,
    whatever the size of the tables.  Rows without id, label or text are left out.
    """
    known = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    counts = known.groupBy("label").count().collect()
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r[1]))])
    drawn = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    picked = known.where(drawn < share[F.col("label")]).distinct()
    found = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").collect()
    return sorted({r["text"]: r["label"] for r in sorted(found, key=lambda r: (r["text"], str(r["label"])))}.items())


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same non-null key, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[key].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for lo, hi in zip(edges, edges[1:]):
            if held and values[lo] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = values[lo]
    if held:
        yield pa.Table.from_batches(held)
