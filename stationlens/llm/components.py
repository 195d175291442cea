"""Connected components of a table of links, without collecting any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """Map every node of links (a, b) to the smallest node of its component, as (node, root).

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node it knows. Every step
    aggregates before it shuffles, so a node with very many links is no hot
    spot, and the links are checkpointed, so a lost executor costs little.
    """
    shared_dir(links.sparkSession)
    links = _ordered(links).checkpoint()
    seen = _digest(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        links = _ordered(_to_smallest(both, "b > a"))
        links = _ordered(_to_smallest(links.select(F.col("b").alias("a"), F.col("a").alias("b")), "b < a", itself=True)).checkpoint()
        now = _digest(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node first; links of a node to itself go."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _to_smallest(neighbours: DataFrame, which: str, itself: bool = False) -> DataFrame:
    """Link the chosen neighbours b of each node a, and with itself a as well, to the smallest of a and its neighbours."""
    smallest = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    out = neighbours.where(which).join(smallest, "a").select(F.col("root").alias("a"), "b")
    return out.union(smallest.select(F.col("root").alias("a"), F.col("a").alias("b"))) if itself else out


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
