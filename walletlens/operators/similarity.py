"""Nearest wallets by Euclidean distance between feature vectors, without all pairs.

Many wallets share one feature vector, so the search runs over distinct vectors:

* A vector shared by more than ``k`` wallets answers its own members: each
  member's k nearest are k other members at distance 0, the smallest addresses
  first. Only the ``k + 1`` smallest addresses of each vector are kept, with a
  window group limit that trims every map partition before the shuffle, so a
  vector shared by a third of all wallets never lands whole in one task. Vectors
  above ``hot_members`` wallets are broadcast (their number is bounded by
  wallets / ``hot_members``) so their members are not shuffled onto one key.
* Wallets of vectors shared by at most ``k`` wallets search other vectors block by
  block. A block is a box of about ``level0_points`` distinct vectors, so dense
  clusters are cut into many blocks and a vector meets few others wherever it lies.
  Its own block gives a radius that holds k vectors. The blocks within that radius
  then give the exact answer, as no other block can hold a nearer vector.

The approximate search takes the answer of the vector's own block. Both return true
distances.

Wallets outside the searched set ask the same blocks: ``nearest_indexed`` takes the
vector groups of an earlier search and returns neighbours among those wallets only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTPUT = ["wallet", "neighbour", "distance", "rn"]
#: The borders of the blocks are drawn from about this many vectors at most. Every vector is searched.
BORDER_VECTORS = 100_000
#: Distances that a task holds at once.
_DISTANCES_AT_ONCE = 500_000


def _keep(df: DataFrame) -> DataFrame:
    """Cut lineage between steps of the search with a reliable checkpoint."""
    return df.checkpoint(eager=True)


def _vectors(features: DataFrame) -> DataFrame:
    return features.select(
        F.col("address").alias("wallet"),
        # x + 0.0 turns -0.0 into 0.0 so equal vectors group together.
        F.transform("features", lambda x: x + F.lit(0.0)).alias("v"),
    )


def vector_groups(features: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """``(wallets, groups)``: wallets with a normalised vector, and one row per vector.

    ``groups`` holds the member count ``n`` and the ``k + 1`` smallest member
    addresses ``top`` in ascending order.
    """
    wallets = _vectors(features)
    sizes = wallets.groupBy("v").agg(F.count("*").alias("n"))
    first = Window.partitionBy("v").orderBy("wallet")
    top = (
        wallets.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k + 1)
        .groupBy("v")
        .agg(F.array_sort(F.collect_list("wallet")).alias("top"))
    )
    return wallets, sizes.join(top, "v")


def _shared_vector_rows(wallets: DataFrame, big: DataFrame, k: int, hot_members: int) -> DataFrame:
    """Neighbours of wallets whose vector has more than k members: all at distance 0."""
    hot = big.where(F.col("n") >= hot_members).select("v", "top")
    # At most wallets / hot_members vectors, each with k + 1 addresses.
    n_hot = hot.count()
    rest = big.where(F.col("n") < hot_members).select("v", "top")
    if n_hot:
        hot_b = F.broadcast(hot)
        joined = wallets.join(hot_b, "v").unionByName(
            wallets.join(hot_b, "v", "left_anti").join(rest, "v")
        )
    else:
        joined = wallets.join(rest, "v")
    others = F.slice(F.filter("top", lambda a: a != F.col("wallet")), 1, k)
    return joined.select("wallet", F.posexplode(others).alias("_p", "neighbour")).select(
        "wallet",
        "neighbour",
        F.lit(0.0).alias("distance"),
        (F.col("_p") + 1).cast("int").alias("rn"),
    )


def _borders(points: np.ndarray, least: int, numbers: Iterator[int]):
    """Halve ``points`` again and again: ``(axis, value, below, above)``, or the number of a block.

    Each half keeps at least ``least`` points. The axis on which the points lie widest apart goes first.
    """
    if len(points) >= 2 * least:
        for axis in np.argsort(-np.ptp(points, axis=0), kind="stable"):
            column = np.sort(points[:, axis])
            middle = column[len(column) // 2]
            # Where many points share the middle value, the border may have to lie above it.
            for value in (middle, *column[column > middle][:1]):
                below = points[:, axis] < value
                if least <= below.sum() <= len(points) - least:
                    return (int(axis), float(value), _borders(points[below], least, numbers),
                            _borders(points[~below], least, numbers))
    return next(numbers)


def _block_numbers(borders, points: np.ndarray) -> np.ndarray:
    if isinstance(borders, int):
        return np.full(len(points), borders)
    axis, value, below, above = borders
    low = points[:, axis] < value
    out = np.empty(len(points), int)
    out[low], out[~low] = _block_numbers(below, points[low]), _block_numbers(above, points[~low])
    return out


def _distances(queries: np.ndarray, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Distances of all points from a few queries at a time, with the number of the first of these queries."""
    axes = [j for j in range(points.shape[1]) if (points[:, j] != points[0, j]).any() or (queries[:, j] != points[0, j]).any()]
    step = max(1, _DISTANCES_AT_ONCE // len(points))
    for start in range(0, len(queries), step):
        part = queries[start : start + step]
        squares = np.zeros((len(part), len(points)))
        for j in axes:
            gap = part[:, j, None] - points[:, j]
            squares += gap * gap
        yield start, np.sqrt(squares)


def _block_search(groups: DataFrame, queries: DataFrame, k: int, exact: bool, level0_points: float) -> DataFrame:
    """``(qv, v, distance, top)``: candidate vectors that settle each query vector.

    A query (``v``, ``n``) asks for ``k + 1 - n`` wallets of other vectors. Its vector need not be in ``groups``.
    """
    size = groups.agg(F.count("*").alias("vectors"), F.max(F.size("v")).alias("dims")).first()
    if not size["vectors"]:
        return groups.sparkSession.createDataFrame(
            [], "qv array<double>, v array<double>, distance double, top array<string>")
    share = min(1.0, BORDER_VECTORS / size["vectors"])
    drawn = groups.where(F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < share * 1_000_000).select("v").collect()
    numbers = itertools.count()
    # With more than k vectors in every block, each query finds a radius in its own.
    borders = _borders(np.array([r["v"] for r in drawn], float).reshape(-1, size["dims"]),
                       max(k + 1, int(level0_points * share)), numbers)
    blocks = next(numbers)

    @F.pandas_udf("long")
    def block_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(_block_numbers(borders, np.array(vectors.tolist(), float).reshape(len(vectors), -1)))

    def radius(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """How far the k nearest other vectors of the same block reach."""
        reach = np.full(len(asked), np.inf)
        if len(asked) and len(held) > k:
            for start, far in _distances(np.array(asked["qv"].tolist()), np.array(held["v"].tolist())):
                reach[start : start + len(far)] = np.partition(far, k, axis=1)[:, k]
        return asked[["qv", "need"]].assign(radius=reach)

    def near(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The vectors of one block within each query's radius, only the nearest if there are more than asked for."""
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(asked) and len(held):
            reach = asked["radius"].to_numpy()
            for start, far in _distances(np.array(asked["qv"].tolist()), np.array(held["v"].tolist())):
                limit = reach[start : start + len(far)].copy()
                many = np.flatnonzero((far <= limit[:, None]).sum(axis=1) > k + 1)
                if len(many):
                    limit[many] = np.partition(far[many], k, axis=1)[:, k]
                query, vector = np.nonzero(far <= limit[:, None])
                found.append((query + start, vector, far[query, vector]))
        query, vector, distance = (np.concatenate(part) for part in zip(*found))
        rows = asked[["qv", "need"]].iloc[query].reset_index(drop=True)
        return rows.assign(v=held["v"].to_numpy()[vector], m=held["m"].to_numpy()[vector], distance=distance)

    def by_block(asked: DataFrame):
        # The work lies in the comparisons, not in the few bytes of a block, so the number of tasks is given.
        return asked.repartition(min(blocks, 1000), "block").groupBy("block")

    held = groups.select("v", F.least(F.col("n"), F.lit(k)).alias("m"), block_of("v").alias("block"))
    asked = queries.select(F.col("v").alias("qv"), (F.lit(k + 1) - F.col("n")).alias("need"), block_of("v").alias("block"))
    if exact:
        dims = range(size["dims"])
        boxes = held.groupBy("block").agg(*[F.min(F.col("v")[j]).alias(f"lo{j}") for j in dims],
                                          *[F.max(F.col("v")[j]).alias(f"hi{j}") for j in dims])
        gaps = [F.greatest(F.col(f"lo{j}") - F.col("qv")[j], F.col("qv")[j] - F.col(f"hi{j}"), F.lit(0.0)) for j in dims]
        reach = by_block(asked).cogroup(by_block(held)).applyInPandas(radius, "qv array<double>, need long, radius double")
        asked = reach.join(F.broadcast(boxes), F.sqrt(sum((g * g for g in gaps), F.lit(0.0))) <= F.col("radius")).select(
            "qv", "need", "radius", "block")
    else:
        asked = asked.withColumn("radius", F.lit(float("inf")))
    pairs = by_block(asked).cogroup(by_block(held)).applyInPandas(
        near, "qv array<double>, need long, v array<double>, m long, distance double").where(F.col("v") != F.col("qv"))
    by_q = Window.partitionBy("qv").orderBy("distance")
    # Every vector has a wallet, so the k nearest (and those at the same distance) suffice.
    pairs = pairs.withColumn("_place", F.rank().over(by_q)).where(F.col("_place") <= k).drop("_place")
    # Vectors count up to the distance at which the nearer ones hold as many wallets as needed.
    nearer = F.coalesce(F.sum("m").over(by_q.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    same = F.sum("m").over(Window.partitionBy("qv", "distance"))
    found = _keep(pairs.withColumn("_nearer", nearer - same).where(F.col("_nearer") < F.col("need")).select(
        "qv", "v", "distance"))
    return found.join(groups.select("v", "top"), "v").select("qv", "v", "distance", "top")


def nearest_wallets(features: DataFrame, k: int = 10, exact: bool = True, hot_members: int = 100_000,
                    level0_points: float = 2048.0, groups: DataFrame | None = None) -> DataFrame:
    """For every wallet, its k nearest other wallets: ``wallet, neighbour, distance, rn``.

    Ordered by distance, ties by neighbour address; rn is the 1-based place. ``groups`` may bring the
    stored vector groups of the same features and ``k``.
    """
    wallets = _vectors(features)
    if groups is None:
        groups = _keep(vector_groups(features, k)[1])
    big = groups.where(F.col("n") > k)
    shared = _shared_vector_rows(wallets, big, k, hot_members)

    small = groups.where(F.col("n") <= k)
    found = _block_search(groups, small.select("v", "n"), k, exact, level0_points)
    far = found.select(
        "qv", F.explode("top").alias("neighbour"), "distance"
    ).withColumn("_r", F.row_number().over(Window.partitionBy("qv", "distance").orderBy("neighbour"))).where(
        F.col("_r") <= k
    ).drop("_r")
    # Wallets of small vectors: their own vector's other members at 0, then what the blocks hold.
    members = wallets.join(small.select("v", "top"), "v")
    own = members.select("wallet", F.explode("top").alias("neighbour"), F.lit(0.0).alias("distance")).where(
        F.col("neighbour") != F.col("wallet")
    )
    others = members.select("wallet", F.col("v").alias("qv")).join(far, "qv").select("wallet", "neighbour", "distance")
    place = Window.partitionBy("wallet").orderBy("distance", "neighbour")
    solo = (
        own.unionByName(others)
        .withColumn("rn", F.row_number().over(place))
        .where(F.col("rn") <= k)
        .select("wallet", "neighbour", "distance", F.col("rn").cast("int").alias("rn"))
    )
    return shared.unionByName(solo).select(*OUTPUT)


def nearest_indexed(features: DataFrame, groups: DataFrame, k: int = 10, hot_members: int = 100_000,
                    level0_points: float = 2048.0) -> DataFrame:
    """For every wallet of ``features``, its k nearest wallets among those of ``groups``, as ``nearest_wallets``.

    ``groups`` are the vector groups of other wallets, made with the same ``k``. Each distinct vector is searched
    once; vectors of at least ``hot_members`` asking wallets are broadcast with their answers, at most
    wallets / ``hot_members`` of them.
    """
    wallets = _vectors(features)
    asked = _keep(wallets.groupBy("v").agg(F.count("*").alias("asking")).join(groups, "v", "left").select(
        "v", "asking", (F.coalesce("n", F.lit(0)) + 1).alias("n"), "top"))
    found = _block_search(groups, asked.where(F.col("n") <= k).select("v", "n"), k, True, level0_points)
    near = asked.select("v", F.explode("top").alias("neighbour"), F.lit(0.0).alias("distance")).unionByName(
        found.select(F.col("qv").alias("v"), F.explode("top").alias("neighbour"), "distance"))
    place = F.row_number().over(Window.partitionBy("v").orderBy("distance", "neighbour"))
    answers = near.withColumn("rn", place).where(F.col("rn") <= k).groupBy("v").agg(
        F.collect_list(F.struct("neighbour", "distance", "rn")).alias("near"))
    answers = _keep(answers.join(asked.select("v", "asking"), "v"))
    hot = F.broadcast(answers.where(F.col("asking") >= hot_members))
    rest = answers.where(F.col("asking") < hot_members)
    joined = wallets.join(hot, "v").unionByName(wallets.join(hot, "v", "left_anti").join(rest, "v"))
    return joined.select("wallet", F.inline("near")).select(*OUTPUT)
