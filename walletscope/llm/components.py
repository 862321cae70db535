"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.llm.storage import Workspace


def connected_components(ws: Workspace, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) of every linked id but the smallest.

    ``links`` has columns ``a`` and ``b``, in any order, repeated or not.  Each
    round joins every id's larger neighbours to its smallest one, then its
    smaller neighbours to the smallest of them, until every component is a star
    around its smallest id.  The rounds grow with the logarithm of the longest
    chain; no id's neighbours are gathered in one place.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    stars = ws.save(ordered.distinct())
    while not _is_stars(stars):
        both = stars.union(stars.select("component", "id"))
        # Stored, so that the join below can split the rows of an id with very many neighbours.
        least = ws.save(both.groupBy("id").agg(F.least(F.min("component"), "id").alias("least")))
        large = ws.save(both.join(least, "id").where("component > id").select(F.col("component").alias("id"), F.col("least").alias("component")).distinct())
        least = large.groupBy("id").agg(F.min("component").alias("least"))
        small = large.join(least, "id").where("component != least").select(F.col("component").alias("id"), F.col("least").alias("component"))
        stars = ws.save(small.union(least).distinct())
    return stars


def _is_stars(links: DataFrame) -> bool:
    """Whether every id has one component and is none itself."""
    roles = links.select("id", F.lit(1).alias("member"), F.lit(0).alias("centre")).union(links.select("component", F.lit(0), F.lit(1)))
    return roles.groupBy("id").agg(F.sum("member").alias("member"), F.max("centre").alias("centre")).where("member + centre > 1").isEmpty()
