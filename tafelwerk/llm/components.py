"""Connected components of a link table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tafelwerk.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    Every round hangs each node's larger neighbours below its smallest one, then
    does the same to its smaller neighbours, until every component is a star around
    its smallest node. A chain of n links needs about log2(n) rounds. Each round ends
    in a checkpoint and returns one row, the state's fingerprint, to the driver.
    Links with a null end or between equal nodes are ignored.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = materialize(links.filter(F.col(a) != F.col(b)).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(links.select("v", "v").distinct()))
        state = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        larger = (both.filter("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        links = materialize(larger.join(least, "u").filter("v != least")
                            .select(F.col("v").alias("u"), F.col("least").alias("v"))
                            .union(least).distinct())
