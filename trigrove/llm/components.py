"""Connected components of a table of links, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize, materialize_counted


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links``,
    which has the columns ``a`` and ``b``.

    In each round every id moves to the neighbour with the smallest hash, and links
    become links between the new places, until none is left between two of them.
    A new hash each round keeps long chains short.
    """
    edges = links.select(F.col("a").alias("u"), F.col("b").alias("v")).filter("u != v")
    edges, left = materialize_counted(edges.union(edges.select("v", "u")).distinct(), "edges")
    places, seed = edges.select(F.col("u").alias("id")).distinct().withColumn("place", F.col("id")), 0
    while left:
        seed += 1
        own = F.struct(F.xxhash64(F.lit(seed), "u").alias("h"), F.col("u").alias("to"))
        near = F.struct(F.xxhash64(F.lit(seed), "v").alias("h"), F.col("v").alias("to"))
        moves = edges.groupBy("u").agg(F.min(F.least(own, near)).alias("best"))
        moves = materialize(moves.select("u", F.col("best.to").alias("to")), "moves")
        moved = places.join(moves, places["place"] == moves["u"], "left")
        # Stored each round: a chain of joins over many rounds would be too deep a plan.
        places = materialize(moved.select("id", F.coalesce("to", "place").alias("place")), "places")
        to_u = moves.select("u", F.col("to").alias("new_u"))
        to_v = moves.select(F.col("u").alias("v"), F.col("to").alias("new_v"))
        moved = edges.join(to_u, "u").join(to_v, "v").filter("new_u != new_v")
        edges, left = materialize_counted(
            moved.select(F.col("new_u").alias("u"), F.col("new_v").alias("v")).distinct(), "edges"
        )
    smallest = places.groupBy("place").agg(F.min("id").alias("component"))
    return places.join(smallest, "place").select("id", "component")
