"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(id, component) for every id in ``links``; component is the smallest id reachable.

    Each round every id moves to the neighbour (or itself) that comes first in a
    random order drawn anew for the round, and links are rewritten between the ids
    that remain. The graph shrinks by a constant share per round whatever its shape,
    so even a chain of n ids takes about log n rounds. The moves of all rounds are then
    replayed backwards. Links with a NULL end and links of an id to itself are ignored.

    Nothing is collected but a row count per round, and a hub with very many links is
    only ever aggregated map-side or joined, never gathered.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    moves = []
    while edges.take(1):
        order = F.lit(len(moves))
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", order).alias("rank"), F.col("b").alias("id"))).alias("near")
        own = F.struct(F.xxhash64("a", order).alias("rank"), F.col("a").alias("id"))
        step = materialize(both.groupBy("a").agg(first)
                           .select(F.col("a").alias("id"), F.least("near", own)["id"].alias("to")))
        moves.append(step)
        to_a, to_b = (step.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b"))
        edges = materialize(edges.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                            .distinct())
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("id").alias("to"), F.col("to").alias("_end"))
        found = moves.pop().join(later, "to", "left").select("id", F.coalesce("_end", "to").alias("to"))
    found = materialize(found)
    smallest = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(smallest, "to").select("id", "component")
