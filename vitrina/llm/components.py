"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Checkpoint ``links`` and return them with a digest of their rows."""
    seen = Observation()
    links = links.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("digest"))
    links = links.checkpoint()
    return links, (seen.get["n"], seen.get["digest"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``edges``.

    ``edges`` has two columns of one integer type; direction, repeats and
    loops don't matter, and rows with a null are ignored.  Nodes without a
    link to another node are not returned.

    Large-star and small-star steps alternate (Kiveris et al., 2014): every
    node hands its neighbours to the smallest of them until each component is
    a star around its smallest node.  The number of links never grows, each
    step is a grouped minimum and a join, and a hub's links stay separate rows.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    links, state = _stored(links.where("u > v").distinct())
    before = None
    while state[0] and state != before:
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = links.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("link")).select("link.*").where("u > v").distinct()
        links, state = _stored(links)
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(links.select("v", "v").distinct())
