"""Nearest vectors by largest inner product, with collision-counting hashing.

Every vector is projected on a number of random lines.  A query opens a window
around its own projection on every line.  A vector that lies in the windows of
many lines is probably near: those with the most collisions have their inner
products computed exactly.  Lines are cut into cells, and which vectors a window
around each cell holds is worked out once for all queries, so a query only adds
up one row of flags for every line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.tables import stored

#: Lines (their collisions are counted in a byte), and share of vectors (and least number) to verify.
LINES, VERIFIED, LEAST = 240, 0.2, 256
#: Half-width of the windows, width and number of cells, in standard deviations of the projections.
HALF_WIDTH, CELL, CELLS = 0.9, 0.2, 31
#: Queries that are sent to the executors at a time, and vectors that one index holds.
QUERY_BLOCK, INDEX_VECTORS = 4096, 4096


class CollisionIndex:
    """Which of some vectors each window of each line holds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 11) -> None:
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        # One more coordinate makes all vectors equally long, so the largest inner product is the least distance.
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0.0, 1 - (scaled ** 2).sum(axis=1)))
        places = np.ascontiguousarray((np.hstack([scaled, rest[:, None]]) @ self.lines).T, np.float32)
        self.held = np.empty((LINES, CELLS, len(ids)), np.uint8)
        for cell in range(CELLS):
            self.held[:, cell] = np.abs(places - np.float32((cell - CELLS // 2) * CELL)) <= HALF_WIDTH

    def collisions(self, place: np.ndarray) -> np.ndarray:
        """On how many lines each vector lies in the window around the query's projection."""
        cell = np.clip(np.rint(place / CELL).astype(np.int64) + CELLS // 2, 0, CELLS - 1)
        return self.held[np.arange(LINES), cell].sum(axis=0, dtype=np.uint8)

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest vectors found, without those of the query's own id."""
        collisions = self.collisions(np.append(query / np.sqrt(query @ query), 0.0) @ self.lines)
        wanted = min(len(self.ids), max(count + LEAST, int(VERIFIED * len(self.ids))))
        # So many collisions are asked for that enough vectors have them.
        enough = np.searchsorted(np.cumsum(np.bincount(collisions, minlength=LINES + 1)[::-1]), wanted)
        found = np.flatnonzero(collisions >= LINES - enough)
        found = found[self.ids[found] != query_id]
        scores = np.einsum("ij,j->i", self.vectors[found], query)
        if len(found) > count:
            least = np.partition(scores, -count)[-count]
            found, scores = found[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[found], -scores))[:count]
        return self.ids[found[best]], scores[best]


def _search(queries, longest: float, count: int):
    """The nearest of each partition's vectors, for every query of the block."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, vectors = queries.value
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in keys]

        def look(held: list[pa.RecordBatch]) -> None:
            part = pa.Table.from_batches(held).combine_chunks()
            flat = part["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
            index = CollisionIndex(part["vec_id"].to_numpy(), flat.reshape(part.num_rows, -1), longest)
            for i in range(len(keys)):
                near, scores = index.nearest(ids[i], vectors[i], count)
                near, scores = np.append(best[i][0], near), np.append(best[i][1], scores)
                keep = np.lexsort((near, -scores))[:count]
                best[i] = near[keep], scores[keep]

        held, rows = [], 0
        for batch in batches:
            for lo in range(0, batch.num_rows, INDEX_VECTORS):
                held.append(batch.slice(lo, INDEX_VECTORS))
                rows += held[-1].num_rows
                if rows >= INDEX_VECTORS:
                    look(held)
                    held, rows = [], 0
        if held:
            look(held)
        sizes = [len(near) for near, _ in best]
        if sum(sizes):
            yield pa.record_batch([pa.array(np.repeat(keys, sizes)), pa.array(np.repeat(ids, sizes)),
                                   pa.array(np.concatenate([near for near, _ in best])),
                                   pa.array(np.concatenate([scores for _, scores in best]))],
                                  names=["query", "query_id", "vec_id", "score"])
    return work


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest vectors found for each query, nearest first.

    Both tables have vec_id and embedding.  score is the inner product in double
    precision; ties go to the smaller vec_id.  Rows with a null id, and vectors
    that are null, zero, or hold null or non-finite numbers take no part, nor do
    those of another length than most.  A query row that repeats another is
    answered once.  All vectors are searched; queries go to the executors in
    blocks of bounded size.
    """
    spark = embeddings.sparkSession
    value = F.col("embedding").cast("array<double>").alias("embedding")
    usable = F.expr("forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)")
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), value).where("vec_id is not null").where(usable)
    common = clean(embeddings).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query long, query_id long, vec_id long, score double"
    found = spark.createDataFrame([], schema)
    if common:
        fits = F.size("embedding") == common["size"]
        vectors = clean(embeddings).where(fits)
        longest = vectors.agg(F.max(F.expr("sqrt(aggregate(embedding, 0D, (a, x) -> a + x * x))"))).first()[0]
        asked = stored(clean(queries).where(fits).distinct(), "nearest-queries")
        blocks = asked.count() // QUERY_BLOCK + 1
        for block in range(blocks):
            rows = asked.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)) == block).collect()
            if not rows:
                continue
            rows.sort()
            keys = np.arange(len(rows)) + (block << 32)
            shared = spark.sparkContext.broadcast((keys, np.array([r[0] for r in rows]), np.array([r[1] for r in rows])))
            found = found.unionByName(vectors.mapInArrow(_search(shared, longest, count), schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
