"""Connected components of a graph given as a table of links, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links`` (``a``, ``b``: long).

    Each round first hangs every node's larger neighbours below its smallest
    neighbour, then its smaller neighbours too, until the links form stars
    around their smallest nodes; the number of rounds grows with the logarithm
    of the longest path. Each round is written to the checkpoint folder.
    Direction, repeats and self-links do not matter; an empty table gives no rows.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    edges = edges.where("node > parent").distinct().checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select("node", F.col("parent").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """A digest of the links that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent")), F.sum(F.col("parent").cast("decimal(38,0)"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("smallest"))
    larger = edges.select(F.col("parent").alias("at"), F.col("node").alias("larger"))
    return (
        larger.join(smallest, larger["at"] == smallest["node"])
        .select(F.col("larger").alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    moved = edges.join(smallest, "node").select(F.col("parent").alias("node"), F.col("smallest").alias("parent"))
    own = smallest.select("node", F.col("smallest").alias("parent"))
    return moved.where("node > parent").unionByName(own).distinct()
