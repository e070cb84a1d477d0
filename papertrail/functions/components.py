"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.runtime import reliable_checkpoint


def _short_links(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, with each batch's chains cut short: every node links to one of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above: dict = {}

            def top(node):
                while (up := above.setdefault(node, node)) != node:
                    above[node] = above[up]
                    node = up
                return node

            for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                low, high = sorted((top(a), top(b)))
                above[high] = low
            nodes = [node for node in above if top(node) != node]
            columns = [pa.array(side, batch.schema.field(0).type) for side in (nodes, map(top, nodes))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return links.mapInArrow(run, links.schema)


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour instead."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(low.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them. Links have a > b."""
    low = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(low.hint("merge"), "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)`` but each component's smallest.

    Nodes are numbers or texts; ``component`` is the smallest node reachable.
    Links may repeat or join a node to itself. Each round is stored in the
    shared checkpoint folder, so a lost executor costs a stage and not the
    history, and the number of rounds grows with the logarithm of a component's
    length. Links are joined where they lie: none is collected by the driver to
    be broadcast, so its memory does not depend on them.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, mark = reliable_checkpoint(_short_links(ordered.distinct())), None
    while True:
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        seen = current.agg(F.count(F.lit(1)), total).first()
        if seen == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = seen
        current = reliable_checkpoint(_small_star(_large_star(current)))
