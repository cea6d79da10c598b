"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from soundframe.session import work_root


def summary(links: DataFrame) -> Row:
    """Tells whether a step has changed any link."""
    return links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")).first()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)``: for each id in ``links`` (``a``, ``b``), the smallest id it is connected with.

    Every step hooks each node's neighbours to the smallest node it knows, first those above the node
    and then those below it. Links only ever move towards smaller ids, and long chains halve. Minima
    are combined before they travel, and the joins back can be split, so a hub may have any number of
    links. Each step is checkpointed.
    """
    work_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    state = summary(links)
    while state["n"]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = small.select("l.*").where("a <> b").distinct().checkpoint()
        # Done once every node has one link, to a node that has none: then nothing moves any more.
        before, state = state, summary(links)
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
