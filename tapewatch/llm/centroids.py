"""Centroid clustering of vectors by bit planes.

A vector of 64 small integers is packed into a few 64-bit numbers: plane i holds
bit i of every component, the last plane their signs (two's complement).  The
dot product of two vectors is then a weighted sum of the set bits that their
planes have in common, so a distance takes some AND and popcount steps on whole
machine words and is exact.  The packed table is about a fifth of the original
and is all that the rounds read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.tables import stored

#: Components of a vector: one bit of a 64-bit number for each.
COMPONENTS = 64
#: Components of this size or more would let a squared distance exceed a long.
LARGEST = 1 << 27
#: Vectors compared with all centroids at a time.
BLOCK = 4096


def to_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes (rows, planes) of integers (rows, 64), as few as the largest of them needs."""
    n = int(max(values.max(initial=0), -1 - values.min(initial=-1))).bit_length() + 1
    out = np.empty((len(values), n), np.uint64)
    for i in range(n):
        bits = ((values >> i) & 1).astype(np.uint8)
        out[:, i] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def plane_weights(n: int) -> np.ndarray:
    """Powers of two; the last plane, of the signs, counts negative."""
    weights = 1 << np.arange(n, dtype=np.int64)
    weights[-1] *= -1
    return weights


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers (rows, 64) that were packed."""
    out = np.zeros((len(planes), COMPONENTS), np.int64)
    for i, weight in enumerate(plane_weights(planes.shape[1])):
        bits = np.unpackbits(np.ascontiguousarray(planes[:, i]).view(np.uint8), bitorder="little")
        out += bits.reshape(-1, COMPONENTS) * weight
    return out


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products (rows of a, rows of b) of packed vectors."""
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(plane_weights(a.shape[1])):
        for j, y in enumerate(plane_weights(b.shape[1])):
            out += np.bitwise_count(a[:, i, None] & b[None, :, j]) * (x * y)
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it; ties go to the smaller number."""
    packed, squares = to_planes(centroids), (centroids ** 2).sum(axis=1)
    own = np.zeros(len(planes), np.int64)
    for i, x in enumerate(weights := plane_weights(planes.shape[1])):
        for j, y in enumerate(weights):
            own += np.bitwise_count(planes[:, i] & planes[:, j]) * (x * y)
    distances = own[:, None] + squares - 2 * dot_products(planes, packed)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _packed_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, planes) of the packed vectors of a batch, in blocks with equally many planes."""
    column = batch["planes"].cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) // 8
    words, sizes = np.frombuffer(data, np.uint64, at[-1]), np.diff(at)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for lo in range(0, len(rows), BLOCK):
            some = rows[lo: lo + BLOCK]
            yield some, words[at[some][:, None] + np.arange(size)]


def packed_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, planes) of vectors with 64 finite components x, each as the integer floor(scale * x).

    ``vectors`` has vec_id and embedding.  Vectors that are null, have another
    length, or a component that is null, not finite or of 2**27 or more after
    scaling take no part.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            values = np.floor(flat.reshape(-1, COMPONENTS) * scale)
            fits = (values < LARGEST).all(axis=1) & (values >= -LARGEST).all(axis=1)
            values = values[fits].astype(np.int64)
            # A few widths, so that one large vector does not widen all others.
            width = np.maximum(np.abs(values).max(axis=1, initial=0), 1)
            planes: list = [None] * len(values)
            for step in np.unique(np.log2(width).astype(int)):
                rows = np.flatnonzero(np.log2(width).astype(int) == step)
                for row, packed in zip(rows.tolist(), to_planes(values[rows])):
                    planes[row] = packed.tobytes()
            yield pa.record_batch([batch["vec_id"].filter(pa.array(fits)), pa.array(planes, pa.binary())], ["vec_id", "planes"])

    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) \
        .where((F.size("embedding") == COMPONENTS) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return whole.mapInArrow(pack, "vec_id long, planes binary")


def _first_centroids(packed: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors with the least hashes of seed and vec_id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = packed.orderBy(order.asc_nulls_last(), "planes").limit(k).collect()
    return np.array([from_planes(np.frombuffer(r["planes"], np.uint64)[None])[0] for r in rows], np.int64).reshape(-1, COMPONENTS)


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of the vectors nearest to it, rounded down; one without vectors stays.

    A task adds up its own vectors, so it passes on one row per centroid.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, planes in _packed_blocks(batch):
                cluster, _ = nearest(planes, centroids)
                np.add.at(sums, cluster, from_planes(planes))
                counts += np.bincount(cluster, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used], pa.int64()),
                               "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    totals = packed.mapInArrow(add_up, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(COMPONENTS)]).alias("sums"))
    out = centroids.copy()
    for r in totals.collect():
        out[r["cluster"]] = [x // r["n"] for x in r["sums"]]
    return out


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign every vector to the nearest of k centroids after some rounds of k-means on integers.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256 (of the
    centroid's components).  ``packed_vectors`` says which vectors take part;
    with fewer than k of them there are fewer centroids, and without any no rows.
    Vectors without vec_id count but come last as first centroids.
    """
    packed = stored(packed_vectors(vectors, scale), "vector-planes")
    centroids = _first_centroids(packed, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.int64)
            for rows, planes in _packed_blocks(batch):
                cluster[rows], distance[rows] = nearest(planes, centroids)
            yield pa.record_batch([batch["vec_id"], pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c in sorted(inertia)]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
