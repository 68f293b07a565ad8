"""Connected components of an edge table, computed by repeated star contraction.

Each round first links every node's larger neighbours to the smallest node in its
neighbourhood, then links a node's smaller neighbours to the smallest of them. Both steps
keep the components as they are and shorten paths quickly, so long chains need few
rounds. Rounds go on until nothing changes; there is no limit on their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``node, component`` for every node that has an edge to another node.

    ``first`` and ``second`` name the two ends of an edge; both have the same ordered type.
    A component is named by its smallest node. Loops, repeated edges and edges with a null
    end add nothing. Every round is written to the shared checkpoint folder.
    """
    ends = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b")
    links = stored(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    before = _fingerprint(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "components")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
