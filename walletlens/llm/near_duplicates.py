"""Near-duplicate documents by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.components import components
from walletlens.llm.staging import written
from walletlens.llm.words import mix, shingles

COORDINATES = 256
MISSED_LINKS = 1e-4
PARITY_WORDS = 8
FILTER_BITS = 25
_ROUND_SEEDS = np.random.default_rng(8).integers(0, 2**63, 2 * COORDINATES, dtype=np.uint64)
_BIN_BITS = np.uint64(64 - COORDINATES.bit_length() + 1)
_VALUE_BITS = np.uint64(48)
_VALUE = np.uint64(2**48 - 1)


def sketch(items: np.ndarray) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes.

    In each round every item is hashed to one coordinate with a value that ranks after all values of
    earlier rounds, and a coordinate keeps its smallest value. Rounds go on until every coordinate is
    filled; after as many rounds as coordinates, a round hashes all items into one fixed coordinate, so
    none stays empty. Two sets agree in a coordinate with probability equal to their Jaccard similarity,
    with the concentration of independent hash functions.
    """
    out = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    at, step = 0, max(1, 2000 // len(items))
    empty = np.arange(COORDINATES)
    while len(empty) and at < COORDINATES:
        rounds = np.arange(at, min(at + step, COORDINATES), dtype=np.uint64)
        hashes = mix(items[None, :] ^ _ROUND_SEEDS[rounds][:, None])
        values = (rounds[:, None] << _VALUE_BITS) | (hashes & _VALUE)
        np.minimum.at(out, (hashes >> _BIN_BITS).ravel(), values.ravel())
        at += step
        empty = np.flatnonzero(out == np.iinfo(np.uint64).max)
    for coordinate in empty:
        last = COORDINATES + coordinate
        out[coordinate] = (np.uint64(last) << _VALUE_BITS) | (mix(items ^ _ROUND_SEEDS[last]) & _VALUE).min()
    return out


def rows_per_band(similarity: float) -> int:
    """Most coordinates a band can have while a pair just at ``similarity`` almost surely shares a band."""
    fits = [r for r in range(1, COORDINATES + 1)
            if (1 - similarity**r) ** (COORDINATES // r) <= MISSED_LINKS]
    return max(fits, default=1)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` coordinates."""
    bands = values[: len(values) // rows * rows].reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys ^ bands[:, k])
    return keys


def parity(items: np.ndarray) -> np.ndarray:
    """For each of 512 slots, whether an odd number of ``items`` falls into it, packed into 64-bit words.

    Every item that only one of two sets has flips one slot, so the parities of two sets differ in no more
    slots than there are such items.
    """
    odd = np.bincount(items & np.uint64(64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_similar(similarity: float) -> Column:
    """False only for pairs whose sets, by their sizes and parities, have too little in common."""
    differ = sum(F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_WORDS))
    percent = round(100 * similarity)
    return (100 + percent) * differ <= (100 - percent) * (F.col("size_a") + F.col("size_b"))


def _sketched(docs: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Size, identity, parity and band keys of each document's shingle set."""
    rows = rows_per_band(similarity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingles(text, shingle_words)) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "parity": [parity(s) if len(s) else None for s in sets],
                "bands": [band_keys(sketch(s), rows).view(np.int64) if len(s) else None for s in sets],
            })

    return docs.mapInPandas(run, "id long, n_shingles long, set_id binary, parity array<long>, bands array<long>")


def _slots(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """Packed bit set of the slots that ``ids`` fall into; its size is fixed, however many there are."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slot": _slots(batch["id"].to_numpy())})

    words = ids.mapInPandas(run, "slot long").groupBy(F.shiftright("slot", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bits


def _similar(pairs: DataFrame, docs: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough.

    Only documents in a pair are compared. A bit set of their ids turns most others away within the scan, so
    their texts are not shuffled; the join with the ids then removes the few that share a slot.
    """
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
    bits = _id_filter(wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = _slots(batch["id"].to_numpy())
            batch = batch[(bits[slots >> 5] >> (slots & 31).astype(np.uint32)) & np.uint32(1) > 0]
            sets = [np.unique(shingles(text, shingle_words)).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "items": pd.Series(sets, batch.index, object)})

    sets = written(docs.where("id is not null").mapInPandas(run, "id long, items array<long>")
                   .join(wanted, "id", "left_semi").dropDuplicates(["id"]), "shingle-sets")
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
        .where(100 * common >= round(100 * similarity) * (F.size("items_a") + F.size("items_b") - common))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have at least ``similarity`` in common (Jaccard).

    Returns one row for each row of ``docs``: the id column, ``n_shingles``, ``component_id`` (smallest id
    reachable over links, its own included) and ``kept`` (the row has that smallest id).

    Documents with equal shingle sets are folded into one representative before the search. Each
    representative is checked against the smallest member of each of its buckets; members that are then
    still apart from others in a bucket are checked against those others, unless the parities of their sets
    prove too large a difference. So every similar pair that shares a band is either checked or already
    connected, and a bucket of merely related texts does not produce all its pairs.

    Null and wordless texts have no shingles and stand alone. Rows with a null id stand alone with a null
    component and are kept. Repeated ids count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    sketched = written(_sketched(docs, similarity, shingle_words), "sketches")
    classes = sketched.where("id is not null and set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("representative"))
    owners = written(sketched.select("id", "n_shingles", "set_id").join(classes, "set_id", "left"), "owners")
    chosen = classes.select(F.col("representative").alias("id")).distinct()
    keys = sketched.join(chosen, "id", "left_semi").select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    buckets = written(keys.join(shared.select("key", "hub"), "key"), "buckets")

    first = written(buckets.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(),
                    "pairs")
    links = written(_similar(first, docs, similarity, shingle_words), "links")
    found = components(links)

    placed = buckets.select("key", "id").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("key")
    apart = written(placed.join(split, "key").join(
        sketched.where("id is not null").select("id", F.col("n_shingles").alias("size"), "parity").dropDuplicates(["id"]),
        "id"), "apart")
    side = lambda end: apart.select("key", F.col("id").alias(end), *[
        F.col(name).alias(f"{name}_{end}") for name in ("component", "size", "parity")])
    rest = written(side("a").join(side("b"), "key").where("component_a > component_b").where(
        _may_be_similar(similarity)).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        more = written(_similar(rest, docs, similarity, shingle_words), "links")
        if not more.isEmpty():
            found = components(links.unionByName(more))

    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "representative", "id"))
    return (
        owners.join(found.withColumnRenamed("node", "representative"), "representative", "left")
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table at 85% common shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), similarity=0.85)
