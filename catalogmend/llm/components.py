"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.tables import written


def _stars(links: DataFrame) -> DataFrame:
    """One round of contraction: hang larger neighbours, then smaller ones, on the smallest."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    large = (
        both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
    )
    smallest = large.groupBy("high").agg(F.min("low").alias("root"))
    inner = large.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return inner.unionAll(smallest.select("high", F.col("root").alias("low"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; the component is its smallest node.

    ``links`` has two BIGINT columns, taken in either direction. Alternating contraction
    (large star, small star) needs a few rounds even for long chains. Each round is written
    to the shared folder, so it is computed once. Only two numbers per round reach the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    links, before = written(links, "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        links, before = written(_stars(links), "components"), state
