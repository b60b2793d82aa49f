"""Connected components of a link table, by alternating star contractions.

Every round points the larger neighbours of each node at its smallest neighbour,
then does the same among the smaller ones. Rounds are joins and grouped minima on
link rows; a node with very many links is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinsift.session import cut_lineage


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    Links are undirected; repeated links, links of a node to itself and null ends are
    ignored. A table without links gives no rows.
    """
    x, y = F.col(a), F.col(b)
    stars = cut_lineage(links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
                        .distinct())
    seen = _signature(stars)
    while seen[0]:
        both = stars.union(stars.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w"))
        larger = (both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("w").alias("v"))
                  .distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("w"))
        smaller = (larger.join(lowest, "u").where("v <> w").select(F.col("v").alias("u"), F.col("w").alias("v"))
                   .union(lowest).distinct())
        stars = cut_lineage(smaller)
        now = _signature(stars)
        if now == seen:
            break
        seen = now
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(stars.select("v", "v").distinct()))
