"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.llm.store import settle


def _to_least(links: DataFrame) -> DataFrame:
    """Link each ``a`` and its neighbours ``b`` to the least of them all."""
    least = settle(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    joined = links.join(least, "a")
    return joined.select("b", "least").union(least.select("a", "least")).where("b != least").distinct().toDF("a", "b")


def component_roots(links: DataFrame) -> DataFrame:
    """``a, b``: for every linked ``a`` but the least of its component, that least one as ``b``.

    Each round moves the links of all larger neighbours, then of all smaller ones, to the least
    neighbour, so every component shrinks to a star around its least member in a number of rounds
    that grows with the logarithm of its size. A link of a value with itself counts for nothing.
    """
    links = links.toDF("a", "b").where("a != b")
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before = links.agg(mark).first()
    while before[0][0]:
        both_ways = links.union(links.select("b", "a"))
        least = settle(both_ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        larger = both_ways.where("b > a").join(least, "a").select("b", "least").where("b != least").distinct().toDF("a", "b")
        links = settle(_to_least(settle(larger, "larger-links")), "links")
        after = links.agg(mark).first()
        if after == before:
            break
        before = after
    return links
