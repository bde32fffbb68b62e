"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.tables import stored

#: Edges that one task can join by union-find.
TASK_EDGES = 1 << 19


class UnionFind:
    """Disjoint sets whose root is their least member."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def find(self, x):
        path = []
        while (up := self.parent.get(x, x)) != x:
            path.append(x)
            x = up
        for y in path:
            self.parent[y] = x
        return x

    def union(self, x, y) -> None:
        x, y = self.find(x), self.find(y)
        if x != y:
            self.parent[max(x, y)] = min(x, y)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by one edge from each node to its least connected node."""
    sets = UnionFind()
    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            sets.union(a, b)
    if sets.parent:
        nodes = list(sets.parent)
        yield pa.record_batch([pa.array(nodes, schema.field("a").type),
                               pa.array([sets.find(x) for x in nodes], schema.field("b").type)], schema=schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge (a, b); component is the least node connected.

    Each partition contracts its edges by union-find.  While the rest is too
    much for one task, every node's larger neighbours, and after them its
    smaller ones, are linked to the least neighbour, until nothing changes.
    These steps are joins and minima, so no task ever holds a whole component
    of a large graph.  Edges with a null end are left out.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a <> b and a is not null and b is not null")
    links = stored(links.mapInArrow(_contract, links.schema).distinct(), "component-edges")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] <= TASK_EDGES:
            links = stored(links.repartition(1).mapInArrow(_contract, links.schema), "component-edges")
            break
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.toDF("a", "b")).distinct(), "component-edges")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").unionByName(roots)
