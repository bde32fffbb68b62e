"""Groups of near-duplicate documents, by SuperMinHash, banding and exact verification.

Documents whose word shingles have a Jaccard similarity of at least a threshold
are linked; a group is what can be reached over links.

1. Each text becomes a set of shingle hashes, a fingerprint of the set and a
   SuperMinHash signature.  Equal sets fall together by fingerprint, so any
   number of exact copies costs one row from here on.
2. Sets that share a signature band are candidates.  Each is tied to the least
   set of its band, never to all others, and what hangs together is one
   candidate group.
3. In a small candidate group one task compares the full sets.  In a large one
   every set is first compared with a central set.  Jaccard distance is a
   metric, so this settles most pairs; the sets it leaves open are compared in
   blocks of bounded size.  Only links are kept that join two groups.
4. Union-find and star contraction turn links into groups.

Joins of tables that grow with the corpus are merge joins at every size, so the
plan of a small run is that of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.components import UnionFind, connected_components
from tapewatch.llm.superminhash import bands, signature
from tapewatch.llm.tables import runs, stored
from tapewatch.llm.words import BLANK_SEPARATED, hashed_words, mix, row_slices, windows

#: Signature places and places in a band: a pair at similarity 0.8 shares a band but for 3 in 100,000 cases.
PLACES, BAND_ROWS = 80, 4
#: Sets and shingles that one task compares at a time.
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 21


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending."""
    for lo, hi in row_slices(texts):
        first, hashes = windows(*hashed_words(texts[lo:hi], BLANK_SEPARATED), words)
        for i in range(hi - lo):
            yield np.unique(hashes[first[i]: first[i + 1]])


def _fingerprint(elements: np.ndarray) -> int:
    """64 bits that tell sets apart as well as their shingle hashes do."""
    return int(mix(elements ^ np.uint64(len(elements))).sum(dtype=np.uint64).view(np.int64))


def _describe(words: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, signatures = [], [], []
            for elements in _sets(batch["text"], words):
                sizes.append(len(elements))
                prints.append(_fingerprint(elements) if len(elements) else None)
                if len(elements):
                    signatures.append(signature(elements, PLACES))
            hashes = bands(np.array(signatures, np.uint64).reshape(-1, PLACES), BAND_ROWS).view(np.int64)
            ends = np.cumsum([0] + [PLACES // BAND_ROWS * (n > 0) for n in sizes]).astype(np.int32)
            yield pa.record_batch([batch["doc_id"], batch["row_key"], batch["text_hash"], pa.array(sizes, pa.int64()),
                                   pa.array(prints, pa.int64()), pa.ListArray.from_arrays(ends, hashes.reshape(-1))],
                                  names=["doc_id", "row_key", "text_hash", "n_shingles", "node", "bands"])
    return work


def _shingle_sets(words: int):
    """Shingle sets of the rows whose set is the wanted one."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sets(batch["text"], words))
            keep = [i for i, x in enumerate(found) if _fingerprint(x) == batch["node"][i].as_py()]
            yield pa.record_batch([batch["node"].take(keep), batch["family"].take(keep),
                                   pa.array([found[i].tobytes() for i in keep], pa.binary())],
                                  names=["node", "family", "elements"])
    return work


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Jaccard distance of each set from its family's central one."""
    for batch in batches:
        out = []
        for x, y in zip(batch["elements"], batch["central"]):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(1 - shared / (len(x) + len(y) - shared))
        yield pa.record_batch([*(batch[c] for c in ("node", "family", "elements", "hub", "blocks")),
                               pa.array(out, pa.float64())],
                              names=["node", "family", "elements", "hub", "blocks", "distance"])


def _links(percent: int):
    """Links (a, b) that join the groups of each block, found by comparing probes with all sets of the block."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            nodes = block["node"].to_pylist()
            found = [np.frombuffer(x.as_py(), np.uint64) for x in block["elements"]]
            sizes = np.array([len(x) for x in found])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            distinct, codes = np.unique(np.concatenate(found), return_inverse=True)
            marked = np.zeros(len(distinct), np.uint8)
            groups = UnionFind()
            for i in np.flatnonzero(block["probe"].to_numpy()):
                root = groups.find(nodes[i])
                if all(groups.find(x) == root for x in nodes):
                    continue
                own = codes[starts[i]: starts[i] + sizes[i]]
                marked[own] = 1
                shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
                marked[own] = 0
                for k in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared)):
                    groups.union(nodes[i], nodes[k])
            if groups.parent:
                yield pa.record_batch([pa.array(list(groups.parent), pa.int64()),
                                       pa.array([groups.find(x) for x in groups.parent], pa.int64())],
                                      names=["a", "b"])
    return work


def _candidate_families(described: DataFrame) -> DataFrame:
    """(node, row_key, family, blocks, hub): sets that hang together over shared bands."""
    # Equal sets have equal bands, so only different sets make a band shared.
    banded = described.where("node is not null").select("node", F.explode("bands").alias("band")).distinct()
    banded = stored(banded, "band-rows")
    shared = banded.groupBy("band").agg(F.count("*").alias("sharing"), F.min("node").alias("least")).where("sharing > 1")
    tied = stored(banded.join(shared.hint("merge"), "band").groupBy("node", "least")
                  .agg(F.sum("sharing").alias("sharing")), "band-ties")
    families = connected_components(tied.select(F.col("node").alias("a"), F.col("least").alias("b")))
    rows = described.where("node is not null").groupBy("node") \
        .agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n"))
    members = tied.groupBy("node").agg(F.sum("sharing").alias("sharing")) \
        .join(families.withColumnRenamed("component", "family"), "node").join(rows, "node")
    # The set that shares most bands with most others lies at the centre of its family.
    hubs = members.groupBy("family").agg(
        F.max(F.struct("sharing", "node"))["node"].alias("hub"),
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return members.select("node", "row_key", "family").join(hubs, "family")


def _verified_links(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different sets whose similarity, on the full sets, reaches the threshold."""
    chosen = texts.join(families.hint("merge"), "row_key").select("text", "node", "family")
    sets = stored(chosen.mapInArrow(_shingle_sets(words), "node long, family long, elements binary")
                  .dropDuplicates(["node"]), "shingle-sets")
    sizes = families.select("family", "hub", "blocks").distinct()
    sets = sets.join(sizes, "family")
    small = sets.where("blocks = 1").select(F.xxhash64("family").alias("block"), F.lit(True).alias("probe"),
                                            "node", "elements")

    central = sets.where("blocks > 1 and node = hub").select("family", F.col("elements").alias("central"))
    measured = stored(sets.where("blocks > 1").join(central, "family").mapInArrow(
        _distances, "node long, family long, elements binary, hub long, blocks int, distance double"),
        "hub-distances")
    apart = 1 - percent / 100
    near = F.col("distance") <= apart + 1e-12
    to_hub = measured.where(near & (F.col("node") != F.col("hub"))).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    # A set linked to the hub matters to an open one only if their distances from the hub differ by no more than a link.
    closest = measured.where(~near).groupBy("family").agg(F.min("distance").alias("closest"))
    open_sets = measured.join(closest, "family").where(F.col("distance") >= F.col("closest") - apart - 1e-12)
    part = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pool = open_sets.withColumn("pool_part", part).withColumn("probe_part", every).withColumn("probe", F.lit(False))
    probes = open_sets.where(~near).withColumn("probe_part", part).withColumn("pool_part", every) \
        .withColumn("probe", F.lit(True))
    large = pool.unionByName(probes).select(F.xxhash64("family", "pool_part", "probe_part").alias("block"),
                                            "probe", "node", "elements")

    blocks = small.unionByName(large).repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(_links(percent), "a long, b long").unionByName(to_hub)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of documents (doc_id, text); other columns are ignored.

    Words are separated by white space, with A-Z lower-cased.  Two documents
    are linked if 100 * shared shingles >= percent * all their shingles.  A text
    with fewer words than a shingle is one shingle; a null, empty or blank text
    has none and is linked with nothing.

    Returns a row for each document row: doc_id, n_shingles, component_id (the
    least doc_id of the group), kept (doc_id = component_id) and text_hash.  Rows that
    repeat a doc_id are separate documents.  Where doc_id is null, kept is null
    and component_id is the least doc_id of the group, if there is one; where
    nothing is linked, component_id is the row's own doc_id.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"),
                             F.xxhash64("text").alias("text_hash"), "text")
    described = stored(texts.mapInArrow(_describe(words), "doc_id {}, row_key long, text_hash long, n_shingles long, node long, "
                                        "bands array<long>".format(texts.schema["doc_id"].dataType.simpleString())),
                       "signatures")
    families = stored(_candidate_families(described), "families")
    groups = connected_components(_verified_links(texts.select("row_key", "text"), families, words, percent))

    members = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    known = members.join(least, "component").select("node", "component_id")
    out = described.select("doc_id", "text_hash", "n_shingles", "node").join(known.hint("merge"), "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"),
                      "text_hash")
