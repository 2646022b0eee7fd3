"""Incremental exports to an outside warehouse: gzip JSON lines per run, continued from recorded marks."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from walletlens.sources.loaded import above_marks
from walletlens.sources.sinks import JSON_TIMES
from walletlens.sources.store import TableStore

MARKS = "run_at timestamp, chain string, entity string, after_block bigint, last_block bigint, exported_rows bigint"


def block_column(rows: DataFrame) -> str:
    return "number" if "number" in rows.columns else "block_number"


def _run_of(block: Column, limits: dict[str, list[int | None]]) -> Column:
    """Number of the first run whose limit reaches ``block``, or null where none does."""
    run = F.lit(None).cast("int")
    for chain, upto in sorted(limits.items()):
        for k, limit in reversed(list(enumerate(upto))):
            if limit is not None and limit not in upto[:k]:
                run = F.when((F.col("chain") == chain) & (block <= limit), k).otherwise(run)
    return run


def export_runs(entities: dict[str, DataFrame], blocks: DataFrame, runs: list[datetime], folder: str) -> DataFrame:
    """Export the rows of all ``entities`` that became due with each of the ``runs``; report each run.

    A run exports the rows above the mark that the run before it recorded, up to the last block before its
    time. Rows are dealt out to their runs in one scan, and each entity's files go to
    ``<folder>/<entity>/export=<first run of the call>-<id>/run=<number>/of_chain=<chain>``. Marks are kept in
    ``<folder>/marks``, where the next call reads them, so many runs at once export what single ones would.
    """
    spark, store = blocks.sparkSession, TableStore(blocks.sparkSession, folder)
    before = [F.max(F.when(F.col("timestamp") < F.lit(run).cast("timestamp"), F.col("number"))).alias(f"r{k}") for k, run in enumerate(runs)]
    limits = {r["chain"]: [r[f"r{k}"] for k in range(len(runs))] for r in blocks.groupBy("chain").agg(*before).collect()}
    marks = f"{folder}/marks"
    recorded = spark.read.schema(MARKS).parquet(marks) if store.exists(marks) else spark.createDataFrame([], MARKS)
    known = {(r["entity"], r["chain"]): r["mark"] for r in recorded.groupBy("entity", "chain").agg(
        F.max("last_block").alias("mark")).collect() if r["mark"] is not None}
    counts, start = [], f"{runs[0]:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    for entity, rows in entities.items():
        block, path = F.col(block_column(rows)), f"{folder}/{entity}/export={start}"
        done = {chain: mark for (name, chain), mark in known.items() if name == entity}
        due = rows.where(block.isNotNull() & above_marks(done, block_column(rows))).withColumn("run", _run_of(block, limits)).where(
            "run is not null").withColumn("of_chain", F.col("chain"))
        due.write.partitionBy("run", "of_chain").option("compression", "gzip").option("timestampFormat", JSON_TIMES).json(path)
        back = read_export(rows, path)
        counts.append(back.groupBy("run", "chain").agg(F.count("*").alias("exported_rows"), F.max(block).alias("highest")).withColumn(
            "entity", F.lit(entity)))
    # One row per run, chain and entity, so the driver can carry the marks from run to run.
    found = {(r["entity"], r["chain"], r["run"]): r for r in reduce(DataFrame.unionByName, counts).collect()}
    report = []
    for entity in entities:
        for chain in limits:
            mark = known.get((entity, chain))
            for k, run in enumerate(runs):
                row = found.get((entity, chain, k))
                after, mark = mark, row["highest"] if row else mark
                report.append((run, chain, entity, after, mark, row["exported_rows"] if row else 0))
    out = spark.createDataFrame(report, MARKS).coalesce(1)
    out.write.mode("append").parquet(marks)
    return out


def read_export(like: DataFrame, path: str) -> DataFrame:
    """Exported rows with the columns and types of ``like``, and the ``run`` that exported each.

    ``path`` is the folder of one export or of all exports of an entity.
    """
    schema = StructType([*like.schema.fields, StructField("run", IntegerType())])
    return like.sparkSession.read.schema(schema).option("timestampFormat", JSON_TIMES).json(path)
