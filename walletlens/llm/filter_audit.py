"""Audit of document filters: what each one removes, in every order in which they could run."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.words import words

#: The filters by letter. Filter k of this list sets bit k of a document's failure mask.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 percent of its words are different",
    "C": "over 5 percent of its characters are capitals A to Z",
    "D": "holds one of # $ % & * |",
    "E": "has the text of a document with a smaller id",
}
COPY = 1 << list(FILTERS).index("E")
_SYMBOL = re.compile(rb"[#$%&*|]")


def own_failures(text: bytes) -> int:
    """Failure mask of the filters A to D, which need no other document."""
    found, codes = words(text).hash, np.frombuffer(text, np.uint8)
    chars = len(codes) - np.count_nonzero((codes & 0xC0) == 0x80)
    capitals = np.count_nonzero((codes >= ord("A")) & (codes <= ord("Z")))
    failed = (len(found) < 50, 100 * len(np.unique(found)) < 65 * len(found), 100 * capitals > 5 * chars,
              _SYMBOL.search(text) is not None)
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` and failure ``mask``: ``docs``, and of these the ``good`` and the ``toxic``.

    Documents with the same text are counted together before any of them meet, so a text that very many
    documents share is as cheap as others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array([own_failures(t) for t in texts], pa.int32()),
                 pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
                ["doc_id", "part", "mask", "content"])

    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(run, "doc_id long, part string, mask int, content binary")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["content", "part", "mask", "good", "toxic"]
    by_id = measured.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    alike = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("first_n"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("without_id"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("content"))
    originals = F.coalesce("without_id", F.lit(0)) + F.when(is_first, F.col("first_n")).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("mask"), F.col("originals").alias("docs")),
                             F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - F.col("originals")).alias("docs"))))
    return alike.withColumn("originals", originals).select("part", "good", "toxic", split).where("docs > 0").groupBy(
        "part", "mask").agg(F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
                            F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))


class Node(NamedTuple):
    """Documents that reach a level of the diagram, and its branches for those that pass or fail the level's filter."""

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


@lru_cache(maxsize=1 << 16)
def node(passed: Node | None, failed: Node | None) -> Node | None:
    """The one node with these branches; None where no document comes."""
    counts = [branch.counts for branch in (passed, failed) if branch]
    return Node(tuple(map(sum, zip(*counts))), passed, failed) if counts else None


def build(masks: dict[int, tuple[int, ...]], size: int) -> Node | None:
    """Diagram of counted failure masks of ``size`` filters, filter 0 on top."""

    def branch(level: int, mask: int) -> Node | None:
        if level == size:
            return Node(masks[mask]) if mask in masks else None
        return node(branch(level + 1, mask), branch(level + 1, mask | 1 << level))

    return branch(0, 0)


def swap(top: Node | None, level: int) -> Node | None:
    """The diagram with the filters of ``level`` and the level below exchanged."""
    if top is None:
        return None
    if level:
        return node(swap(top.passed, level - 1), swap(top.failed, level - 1))
    (_, both, second), (_, first, neither) = top.passed or Node(()), top.failed or Node(())
    return node(node(both, first), node(second, neither))


def neighbour_swaps(size: int) -> list[int]:
    """Places to exchange with their successor so that all orders of ``size`` things come up once each."""
    if size < 2:
        return []
    swaps, down, up = [], list(range(size - 2, -1, -1)), list(range(size - 1))
    for k, inner in enumerate([*neighbour_swaps(size - 1), None]):
        swaps += up if k % 2 else down
        if inner is not None:
            swaps.append(inner + 1 - k % 2)
    return swaps


def audit_orders(masks: dict[int, tuple[int, ...]], filters: str) -> pd.DataFrame:
    """One row for every order of ``filters`` and step.

    ``masks`` counts documents, good and toxic ones by failure mask. Each order is one exchange of neighbours
    away from the order before; what it removes is read off the path of documents that pass everything.
    """
    order, top, rows = list(range(len(filters))), build(masks, len(filters)), []
    fails = [sum(n for mask, (n, *_) in masks.items() if mask >> k & 1) for k in order]
    none = Node((0, 0, 0))
    for place in [None, *neighbour_swaps(len(filters))]:
        if place is not None:
            order[place], order[place + 1] = order[place + 1], order[place]
            top = swap(top, place)
        at, name = top or none, "".join(filters[k] for k in order)
        for step, k in enumerate(order, 1):
            kept, removed = at.passed or none, (at.failed or none).counts
            rows.append((name, step, k, kept.counts[0], removed[0], fails[k] - removed[0],
                         masks.get(1 << k, (0,))[0], removed[1], removed[2]))
            at = kept
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    return out.drop(columns="filter")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the ``FILTERS`` removes from each source, for all orders of the filters.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``; other
    columns are ignored. Null texts are empty, null sources the part ''. A document without an id never counts
    as a copy. Of rows with one id and text, none is a copy of the others. An id with several labels is good
    or toxic if any of them says so.

    Returns one row per ``part``, ``filter_order`` and ``step``: the documents ``kept`` after the step and
    ``removed`` by it, those that fail its filter but were removed before (``redundant``) or fail no other
    (``unique_fails``), the good and the toxic ones among the removed, and ``shapley``, what the filter removes
    summed over all orders.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        masks = {m: tuple(c) for m, *c in part[["mask", "docs", "good", "toxic"]].itertuples(index=False)}
        return audit_orders(masks, "".join(FILTERS)).assign(part=part["part"].iloc[0])

    return failure_counts(docs, labels).groupBy("part").applyInPandas(
        run, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
             "good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The filter audit of all documents."""
    return audit(*[spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")])
