"""Citation-graph files: adjacency text, node lists, and the stored graph.

* Adjacency text: one line per citing article, its id and then the ids it
  cites, separated by spaces.
* Node list: ids separated by single spaces (each followed by one), for
  articles without id references. Every task writes its own part file; a
  reader takes all parts of the folder, so no single task ever holds the list.
* Stored graph: ``vertices`` and ``edges`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions.text import WHITE_SPACE, strip_white_space
from papertrail.operators.graph import ATTRIBUTES, Graph


def write_adjacency(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a ``line`` column as text, one line per row (``mode`` as in Spark writers)."""
    lines.select("line").write.mode(mode).text(path)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency text to ``(src, dst)``: distinct edges, plus ``(vertex, null)`` for lone vertices.

    Tokens are split on runs of spaces (empty tokens dropped). A line with one
    token names a vertex; it gets a row only if it is in no edge.
    """
    tokens = F.filter(F.split(F.col("value"), " +"), lambda t: t != "")
    rows = spark.read.text(path).select(tokens.alias("t")).filter(F.size("t") > 0)
    edges = rows.select(
        F.get(F.col("t"), 0).alias("src"),
        F.explode(F.filter(F.col("t"), lambda x, i: i > 0)).alias("dst"),
    ).distinct()
    ends = edges.select(F.col("src").alias("vertex")).unionByName(edges.select(F.col("dst").alias("vertex")))
    lone = (
        rows.filter(F.size("t") == 1)
        .select(F.get(F.col("t"), 0).alias("vertex"))
        .distinct()
        .join(ends, "vertex", "left_anti")
        .select(F.col("vertex").alias("src"), F.lit(None).cast("string").alias("dst"))
    )
    return edges.unionByName(lone)


def write_node_list(ids: DataFrame, path: str, column: str = "pmid", mode: str = "errorifexists") -> None:
    """Write ids space-separated, each followed by a space (``mode`` as in Spark writers)."""
    ids.select(F.col(column).cast("string")).write.mode(mode).option("lineSep", " ").text(path)


def read_node_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-blank ids of a node-list folder or file, as ``vertex``."""
    tokens = spark.read.option("lineSep", " ").text(path)
    parts = tokens.select(F.explode(F.split(F.col("value"), f"[{WHITE_SPACE}]+")).alias("vertex"))
    return parts.select(strip_white_space(F.col("vertex")).alias("vertex")).filter(F.col("vertex") != "").distinct()


def save_graph(g: Graph, path: str, mode: str = "errorifexists") -> None:
    """Write ``<path>/vertices`` and ``<path>/edges`` as Parquet (``mode`` as in Spark writers)."""
    g.vertices.write.mode(mode).parquet(f"{path}/vertices")
    g.edges.write.mode(mode).parquet(f"{path}/edges")


def load_graph(spark: SparkSession, path: str, attributes: bool = True) -> Graph:
    """Read a stored graph; without ``attributes`` every attribute column is null."""
    vertices = spark.read.parquet(f"{path}/vertices")
    if not attributes:
        vertices = vertices.select(
            *[
                F.lit(None).cast(vertices.schema[c].dataType).alias(c) if c in ATTRIBUTES else F.col(c)
                for c in vertices.columns
            ]
        )
    return Graph(vertices, spark.read.parquet(f"{path}/edges"))
