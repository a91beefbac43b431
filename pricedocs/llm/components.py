"""Connected components of a link table, by repeated star contraction.

Each round points every node's larger neighbours at its smallest neighbour, then every
node's smaller neighbours likewise. Long chains shorten by halves, so the rounds grow with
the logarithm of the longest one. Links stay distributed; each round is checkpointed, so a
lost executor costs no more than the round it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedocs.session import work_root

Pairs = DataFrame


def _contracted(links: Pairs, larger: bool) -> Pairs:
    """Point the neighbours on one side of each node at the least of its neighbours."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if larger else links
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = around.filter(F.col("b") > F.col("a")) if larger else links
    moved = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Columns node and component, the least node it is linked to directly or indirectly.

    Nodes are non-null values of one orderable type. Only nodes with a link to another node
    appear; links with a null end, repeated links and links of a node to itself say nothing.
    """
    work_root(links.sparkSession)
    links = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"),
                          (F.col(first) != F.col(second)).alias("counts"))
             .filter("counts").drop("counts").distinct().checkpoint())
    digest = None
    while True:
        links = _contracted(_contracted(links, larger=True), larger=False).checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == digest:
            break
        digest = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
