"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.session import materialize


def _neighbours_to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id that occurs in ``links(a, b)``.

    component_id is the smallest id reachable over the links. Two steps that
    pull neighbours towards their smallest id alternate until the links form
    stars, which takes a few passes even for long chains. Self-links and
    repeated links are allowed; ids are numbers or texts and must not be NULL. Each pass is written to
    the shared checkpoint folder, so a lost executor costs no earlier pass.
    """
    current = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        proper = current.where("a > b")
        # Two different link tables agree on this digest only by a 64-bit chance.
        digest = proper.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == seen:
            break
        seen = digest
        current = materialize(_smaller_to_smallest(_neighbours_to_smallest(proper)))
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return ids.join(proper.withColumnsRenamed({"a": "id", "b": "root"}), "id", "left").select(
        "id", F.coalesce("root", "id").alias("component_id")
    )
