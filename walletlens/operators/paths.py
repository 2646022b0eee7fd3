"""Paths and groups in very large graphs, in a number of passes that grows with the logarithm of their length.

Every pass ends in a reliable checkpoint, so joins read both sides from files. Adaptive execution can then split
a node that a large share of the rows points at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def followed(links: DataFrame) -> DataFrame:
    """Follow the one link that each node has, to the end: ``node, at, steps``.

    ``links`` has ``node``, the node ``at`` that it leads to, the ``steps`` this takes, and ``open``: whether the
    path goes on there. Then ``at`` must have a row of its own. Paths must not run in circles. Each pass joins
    every open path with the one that starts at its end, which doubles its length.
    """
    paths = links.select("node", "at", "steps", "open").checkpoint()
    while not paths.where("open").isEmpty():
        ahead = paths.select(F.col("node").alias("at"), F.col("at").alias("end"), F.col("steps").alias("more"),
                             F.col("open").alias("on"))
        longer = paths.where("open").join(ahead, "at").select(
            "node", F.col("end").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("on").alias("open"))
        paths = paths.where("not open").unionByName(longer).checkpoint()
    return paths.drop("open")


def groups_by_shared_keys(pairs: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to through shared keys: ``node, least``.

    ``pairs`` has ``node`` and ``key``, neither NULL. Each pass points a group at the smallest group that it
    shares a key with, follows these pointers to the end, and goes on with the merged groups. A key that very many
    nodes share is left with one row after the first pass.
    """
    pairs = pairs.select("node", "key").distinct().checkpoint()
    groups = pairs.select("node", F.col("node").alias("least")).distinct().checkpoint()
    while True:
        smallest = pairs.groupBy("key").agg(F.min("node").alias("to")).checkpoint()
        moves = pairs.join(smallest, "key").groupBy("node").agg(F.min("to").alias("at")).where("at < node").checkpoint()
        if moves.isEmpty():
            return groups
        ends = followed(moves.join(moves.select(F.col("node").alias("at"), F.lit(True).alias("on")), "at", "left").select(
            "node", "at", F.lit(1).alias("steps"), F.coalesce("on", F.lit(False)).alias("open"))).drop("steps")
        pairs = pairs.join(ends, "node", "left").select(F.coalesce("at", "node").alias("node"), "key").distinct().checkpoint()
        groups = groups.join(ends.withColumnRenamed("node", "least"), "least", "left").select(
            "node", F.coalesce("at", "least").alias("least")).checkpoint()
