"""Hard negatives for contrastive training, found with the threshold algorithm over sorted lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.staging import written
from walletlens.sources.store import TableStore

SCALE = 256
#: A row with a larger scaled component takes no part, so that scores of up to 4,096 dimensions fit into 64 bits.
LARGEST_COMPONENT = 2**25
POSITIVES = 5
NEGATIVES = 3
#: Shares of the positive's score between which a hard negative's score lies, in percent.
LOW_PERCENT, HIGH_PERCENT = 50, 95
#: Anchors are searched for in batches of about this many, which bounds the memory of a task.
ANCHORS_AT_ONCE = 16384
_SCORED_AT_ONCE = 512
_FIRST_DEPTH = 8


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows that take part, as ``vec_id``, ``label`` and ``vector``, the components as integers.

    Rows with a null id, label, vector or component, or one that is not finite or over 131,072, take no part. Of rows with
    the same id the one with the smallest label, then the smallest vector counts. Shorter vectors end in zeros.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE <= LARGEST_COMPONENT, F.lit(False)))
    rows = written(
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector"))).alias("row"))
        .select("vec_id", "row.*"), "vectors")
    size = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0), size)), 1, size)
    return rows.withColumn("vector", F.when(F.size("vector") == size, F.col("vector")).otherwise(padded))


class SortedLists:
    """A block of vectors as one sorted list for each dimension.

    ``turn`` lists the rows in the order in which sorted access from both ends of all lists meets them;
    the first ``met[t]`` of them are met within depth t.
    """

    def __init__(self, vectors: np.ndarray):
        order = np.argsort(vectors, axis=0)
        self.ascending = np.take_along_axis(vectors, order, axis=0)
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(len(vectors))[:, None], axis=0)
        depth = np.minimum(place, len(vectors) - 1 - place).min(axis=1)
        self.turn = np.argsort(depth, kind="stable")
        self.met = np.searchsorted(depth[self.turn], np.arange(len(vectors) + 1))

    def threshold(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """Highest score that a row not met within ``depth`` can have: each list is read from its anchor's end."""
        return (np.maximum(anchors, 0) @ self.ascending[-depth]) + (np.minimum(anchors, 0) @ self.ascending[depth - 1])


class Search:
    """The ``most`` best rows so far for every anchor and window of scores.

    ``low`` and ``high`` bound the scores of each anchor's windows, both included. With ``alike``, only other
    rows of the anchor's label count, else only rows of different labels.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 alike: bool, most: int):
        self.ids, self.labels, self.vectors, self.alike, self.most = ids, labels, vectors, alike, most
        self.low, self.high = low, high
        self.bar = low.copy()
        self.open = low <= high
        self.best = tuple(np.empty(0, np.int64) for _ in range(4))

    def _add(self, found: list[tuple[np.ndarray, ...]]) -> None:
        """Keep the best rows of each window: higher scores first, ties by smaller id."""
        anchor, window, score, row = (np.concatenate(part) for part in zip(self.best, *found))
        order = np.lexsort((row, -score, window, anchor))
        anchor, window, score, row = (part[order] for part in (anchor, window, score, row))
        group = anchor * self.low.shape[1] + window
        first = np.searchsorted(group, group)
        place = np.arange(len(group)) - first
        last = place == self.most - 1
        self.bar[anchor[last], window[last]] = score[last]
        self.best = tuple(part[place < self.most] for part in (anchor, window, score, row))

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search one block of rows, reading its lists deeper until no window can gain from what is left."""
        lists = SortedLists(vectors)
        for start in range(0, len(self.ids), _SCORED_AT_ONCE):
            active = start + np.flatnonzero(self.open[start : start + _SCORED_AT_ONCE].any(axis=1))
            done, depth = 0, _FIRST_DEPTH
            while len(active) and done < len(ids):
                depth = min(depth, len(ids))
                rows = lists.turn[done : lists.met[depth]]
                self._score(active, ids[rows], labels[rows], vectors[rows])
                limit = lists.threshold(self.vectors[active], depth)
                active = active[(self.open[active] & (limit[:, None] >= self.bar[active])).any(axis=1)]
                done, depth = lists.met[depth], depth * 2

    def _score(self, active: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[active] @ vectors.T
        fits = (self.labels[active][:, None] == labels) == self.alike
        if self.alike:
            fits &= self.ids[active][:, None] != ids
        lowest = (np.finfo if scores.dtype.kind == "f" else np.iinfo)(scores.dtype).min
        scores = np.where(fits, scores, lowest)
        found = []
        for window in range(self.low.shape[1]):
            inside = np.where(scores <= self.high[active, window][:, None], scores, lowest)
            bar = self.bar[active, window]
            if len(ids) > self.most:
                bar = np.maximum(bar, np.partition(inside, -self.most, axis=1)[:, -self.most])
            anchor, row = np.nonzero((inside >= bar[:, None]) & (inside > lowest) & self.open[active, window][:, None])
            found.append((active[anchor], np.full(len(anchor), window), inside[anchor, row].astype(np.int64), ids[row]))
        self._add(found)


def _number_type(rows: DataFrame) -> type:
    """The fastest number type in which all scores, and the sums on the way to them, are exact."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    largest = rows.agg(F.max(square)).first()[0] or 0
    return np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64


def _best_rows(rows: DataFrame, anchors: pd.DataFrame, number: type, windows: list[list[tuple[int, int]]] | None,
               most: int) -> DataFrame:
    """The ``most`` best rows for each anchor and window (``anchor_id``, ``window``, ``score``, ``vec_id``, ``place``).

    Without ``windows``, the best other rows of the anchor's own label.
    """
    ids, labels = anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    vectors = np.array(anchors["vector"].tolist(), number)
    least, largest = (-np.inf, np.inf) if number != np.int64 else (-(2**63) + 1, 2**63 - 1)
    width = max(map(len, windows), default=1) if windows is not None else 1
    low, high = np.full((len(ids), width), 1, number), np.full((len(ids), width), 0, number)
    if windows is None:
        low[:], high[:] = least, largest
    for k, bounds in enumerate(windows or []):
        for j, (lowest, highest) in enumerate(bounds):
            low[k, j], high[k, j] = lowest, highest

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Search(ids, labels, vectors, low.copy(), high, windows is None, most)
        for batch in batches:
            if len(batch) and len(ids):
                search.read(batch["vec_id"].to_numpy(np.int64), batch["label"].to_numpy(np.int64),
                            np.array(batch["vector"].tolist(), number))
        anchor, window, score, row = search.best
        yield pd.DataFrame({"anchor_id": ids[anchor], "window": window, "score": score, "vec_id": row})

    found = rows.mapInPandas(run, "anchor_id long, window int, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(embeddings: DataFrame, anchors_every: int = 50, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its positives do.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored, and
    :func:`scaled_vectors` says which rows take part. A score is the inner product of two integer vectors.
    Anchors are the rows whose id is divisible by ``anchors_every``. Their positives are the 5 best other rows
    of their label. Each positive's negatives are the 3 best rows of other labels that score between 50 and 95
    percent of it. Equal scores go by the smaller id. Positives without any negative have no row.

    Every block of rows is kept as one sorted list for each dimension. All lists are read from both ends at
    once; rows are scored when first met, and an anchor stops once no row further down its lists can enter
    any of its windows. Anchors are taken in batches, each of which reads all rows once for its positives
    and once for its negatives.
    """
    spark, rows = embeddings.sparkSession, scaled_vectors(embeddings)
    number = _number_type(rows)
    anchors = rows.where(F.col("vec_id") % anchors_every == 0)
    batches = max(1, -(-anchors.count() // anchors_at_once))
    path = TableStore(spark).scratch("negatives")
    for k in range(batches):
        batch = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == k).toPandas()
        positives = written(_best_rows(rows, batch, number, None, POSITIVES).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
            (F.col("place") - 1).alias("window")), "positives")
        scores = positives.select("anchor_id", "window", "positive_score").toPandas().sort_values("window")
        of = scores.groupby("anchor_id")["positive_score"].apply(list).to_dict()
        windows = [[(-(-LOW_PERCENT * int(s) // 100), HIGH_PERCENT * int(s) // 100) for s in of.get(a, [])]
                   for a in batch["vec_id"]]
        negatives = _best_rows(rows, batch, number, windows, NEGATIVES)
        negatives.join(positives, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{path}/{k}")
    return spark.read.parquet(f"{path}/*")


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of the embeddings; every seventh row first gets the next label, as label noise."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark.read.parquet(f"{root}/embeddings.parquet").withColumn("label", noisy))
