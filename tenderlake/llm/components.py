"""Connected components of links kept as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import written


def connected(links: DataFrame) -> DataFrame:
    """The smallest member reachable from every linked one.

    ``links`` has the columns ``a`` and ``b``. Returns ``member`` and
    ``component`` for members other than the smallest ones of their components.
    Links are turned towards the smallest neighbour, first from the larger and
    then from the smaller ends, until every component is a star. The number of
    rounds grows with the logarithm of the longest chain. No task gathers the
    neighbours of a member: their minimum is found with partial sums, and rows
    meet it in a join that Spark can split.
    """

    def turned(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link each neighbour of ``a`` on one side of it to the smallest of ``a`` and its neighbours."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("of", "least").alias("least"))
        met = pairs.join(least, pairs["a"] == least["of"])
        if larger:
            return met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return met.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b")

    state = lambda pairs: pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = written(stars, "links"), None
    while (now := state(stars)) != before and now[0]:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars, before = written(turned(turned(both, True).distinct(), False).distinct(), "links"), now
    return stars.select(F.col("a").alias("member"), F.col("b").alias("component"))
