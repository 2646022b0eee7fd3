"""Benchmark items inside long documents: size-partitioned MinHash search with exact containment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.staging import written
from walletlens.llm.words import mix, shingles

COORDINATES = 64
#: Coordinates that a window must share with the benchmark. At the lowest similarity of a window with an
#: item that it holds four fifths of, fewer agree once in several thousand cases.
LEAST_HITS = 3
#: Items below this size class (2 to this power shingles) are looked up by each of their shingles.
FIRST_CLASS = 3
FILTER_BITS = 25
_FACTORS = np.random.default_rng(2).integers(1, 2**31, COORDINATES, dtype=np.uint32) * 2 + 1


def window_minima(items: np.ndarray, size_class: int) -> Iterator[tuple[int, np.ndarray]]:
    """MinHash of windows over a text's shingles, for each size class up to ``size_class``.

    Windows of class c cover four times 2**c shingles and start every two times 2**c, so a run of twice the
    class's smallest item always lies within one. Each class merges the block minima of the one below.
    """
    block = 2 << FIRST_CLASS
    short = (items >> np.uint64(32)).astype(np.uint32)
    columns = np.ascontiguousarray(np.pad(short, (0, -len(short) % block), mode="edge").reshape(-1, block).T)
    minima = columns[0] * _FACTORS[:, None]
    for column in columns[1:]:
        np.minimum(minima, column * _FACTORS[:, None], out=minima)
    for level in range(FIRST_CLASS, size_class + 1):
        yield level, np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima
        minima = np.pad(minima, ((0, 0), (0, minima.shape[1] % 2)), mode="edge")
        minima = np.minimum(minima[:, 0::2], minima[:, 1::2])


def coordinate_keys(minima: np.ndarray, size_class: int) -> np.ndarray:
    """Join keys of sketch values: the class, the coordinate and the value in one integer."""
    place = (np.arange(COORDINATES, dtype=np.uint64) + np.uint64(size_class * COORDINATES)) << np.uint64(32)
    return place[:, None] | minima.astype(np.uint64)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def _filter(slots: DataFrame) -> np.ndarray:
    """Bit set of the given slot numbers; its size is fixed, however many there are."""
    words = slots.groupBy(F.shiftright("slot", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _has(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def _class_of(size: int) -> int:
    return max(size, 1).bit_length() - 1


def _indexed(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Shingles, size class and search keys of every distinct benchmark item."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingles(t, shingle_words)) for t in batch["text"]]
            keys = []
            for items in sets:
                level = _class_of(len(items))
                if level < FIRST_CLASS:
                    keys.append(items)
                else:
                    least = ((items >> np.uint64(32)).astype(np.uint32) * _FACTORS[:, None]).min(axis=1)
                    keys.append(coordinate_keys(least[:, None], level).ravel())
            yield pd.DataFrame({
                "item_id": batch["item_id"], "size_class": [_class_of(len(s)) for s in sets],
                "shingles": [s.view(np.int64) for s in sets], "keys": [k.view(np.int64) for k in keys],
                "slots": [np.concatenate([_slots(k), _slots(s)]).view(np.int64) for k, s in zip(keys, sets)],
            })

    return benchmark.select("item_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, size_class int, shingles array<long>, "
             "keys array<long>, slots array<long>").where(F.size("shingles") > 0)


def _probed(docs: DataFrame, bits: np.ndarray, classes: list[int], shingle_words: int) -> DataFrame:
    """Documents with a window that looks like a benchmark item: its keys, and shingles the benchmark may have."""
    tiny, largest = min(classes) < FIRST_CLASS, max(classes)

    def probe(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        items = shingles(text, shingle_words)
        found = []
        if len(items) and largest >= FIRST_CLASS:
            for level, minima in window_minima(items, largest):
                if level in classes:
                    keys = coordinate_keys(minima, level)
                    hits = _has(bits, _slots(keys))
                    found.append(keys[hits & (hits.sum(axis=0) >= LEAST_HITS)])
        if tiny or any(map(len, found)):
            items = np.unique(items[_has(bits, _slots(items))])
            found.append(items if tiny else items[:0])
        return np.unique(np.concatenate(found)) if found else items[:0], items

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *probe(t)) for i, t in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame([(i, k.view(np.int64), s.view(np.int64)) for i, k, s in rows if len(k)],
                               columns=["doc_id", "keys", "shingles"])

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
    ).mapInPandas(run, "doc_id long, keys array<long>, shingles array<long>")


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item of whose shingles the document has at least ``containment``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``item_id`` and ``containment``, each pair once. Words are compared with A-Z
    lower-cased. Items under five words match documents that consist of just these words. Null and
    wordless texts match nothing; rows without an id are left out, as no pair could name them.

    Items are grouped by size, and documents are searched with windows fitted to each group, since the
    similarity of a whole long document with a short item is next to nothing. A bit set of fixed size
    holds the benchmark's keys, so only windows that resemble an item leave the scan of the documents.
    """
    items = written(_indexed(benchmark.where("item_id is not null"), shingle_words), "benchmark")
    classes = [r["size_class"] for r in items.select("size_class").distinct().collect()]
    schema = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, containment double"
    if not classes:
        return docs.sparkSession.createDataFrame([], schema)
    bits = _filter(items.select(F.explode("slots").alias("slot")))
    probed = written(_probed(docs, bits, classes, shingle_words).withColumn("row", F.monotonically_increasing_id()),
                     "probed")
    pairs = probed.select("row", F.explode("keys").alias("key")).join(
        items.select("item_id", F.explode("keys").alias("key")), "key").select("row", "item_id").distinct()
    share = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    return (
        pairs.join(probed.select("row", "doc_id", "shingles"), "row")
        .join(items.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
        .select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"),
                        spark.read.parquet(f"{root}/benchmark.parquet"))
