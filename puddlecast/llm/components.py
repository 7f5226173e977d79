"""Connected components of a link table, by alternating star contractions.

Each pass links every node to the smallest node it can see and drops links
that this makes redundant; chains shrink by half and stars settle at once.
All steps are joins and partial aggregations, so a node with very many links
is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = (both.groupBy("high").agg(F.min("low").alias("least"))
             .select("high", F.least("high", "least").alias("least")))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _through_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(least, "high").where("low != least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has columns ``high`` and ``low`` with ``high > low``.  Returns
    ``node`` and ``component`` for every node that is not itself the smallest
    of its component; an empty table gives an empty result.
    """
    seen = None
    while True:
        links = stored(_through_smallest(_towards_smallest(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
