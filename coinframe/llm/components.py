"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.sources import workspace


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every linked id
    except the smallest of each component.

    ``links`` has two long columns; nulls and self-links are ignored. Each round
    points every node at the smallest id among its neighbours, seen first from
    all its links and then from those to smaller ids, until nothing changes:
    a number of rounds that grows with the logarithm of the graph. Only
    minima are gathered per node, so a hub costs no more than its links.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = _kept(edges), None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least"))
        large = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        large = large.distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = _kept(small.unionByName(smallest.withColumnRenamed("least", "low")).distinct())
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _kept(edges: DataFrame) -> DataFrame:
    return workspace.materialize(edges, workspace.fresh_dir(edges.sparkSession, "components"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("high", "low"), 20))).head())
