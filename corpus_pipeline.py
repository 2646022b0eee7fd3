"""Prepare a text corpus for language-model training, from raw documents to the training mix.

Stages run in order. Each takes all documents that its predecessor kept, and its result is written to shared
storage before the next one reads it. A row is one document, whatever its id: rows with a null or repeated
``doc_id`` are judged by their own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.contamination import contaminated
from walletlens.llm.mixing import mixed_texts
from walletlens.llm.near_duplicates import near_duplicates
from walletlens.llm.secrets import redact, scan, shared_ledger
from walletlens.llm.staging import written
from walletlens.llm.toxicity import drop_toxic, learn_from_labels


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels of ``root``, does not reject."""
    return drop_toxic(docs, learn_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, null ids last."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")),
                   "numbered")
    groups = near_duplicates(rows.select("row", "doc.text"), id_column="row").select("row", "component_id")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    chosen = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(
        F.min("order")["row"].alias("row"))
    return rows.join(chosen, "row", "left_semi").select("doc.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark table of ``root``."""
    content = F.xxhash64(docs["text"])
    leaks = contaminated(docs.select(content.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    leaked = leaks.select(F.col("doc_id").alias("leaked_content")).distinct()
    return docs.join(leaked, content == leaked["leaked_content"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars`` brought up to date."""
    found = scan(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("content")), shared_ledger(spark))
    clean, hit = redact(F.col("doc.text"), F.col("findings")), F.size("findings") > 0
    changed = {"text": clean, "n_chars": F.when(hit, F.length(clean)).otherwise(F.col("doc.n_chars")).cast(
        docs.schema["n_chars"].dataType)}
    return found.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: pieces of text, to be read in the order of ``slot``."""
    return mixed_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
