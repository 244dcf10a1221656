"""Connected groups of linked values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest member of each group of linked values, for links in two columns ``a`` and ``b`` of one type.

    One row ``(node, root)`` for every linked value that is not the smallest
    of its group. Each pass points all neighbours of a value, first the larger
    and then the smaller ones, at the smallest, until every group is a star;
    the number of passes grows with the logarithm of the longest chain.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars, before = materialize(stars.distinct(), "groups"), None
    while (state := stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()) != before and state[0]:
        before = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        larger = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        others = larger.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = materialize(others.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct(), "groups")
    return stars
