"""Raw tables that grow by loads: the folder where extractors land files, plus what loads appended since.

A loaded folder can stand wherever jobs take the folder of raw tables, so every model reads what was loaded::

    <folder>/loads/             one row per load and chain: its number, its folders and the chain's new mark
    <folder>/<table>/<load>/    the rows that the load appended to the table
    <folder>/apart/<kind>/<load>/   rows set apart, such as late ones

Everything is plain Parquet. An append writes new files and leaves others alone. The files of a load count once
its rows in ``loads`` are written, so a load that fails midway shows nowhere and can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.sources.ingest import receipt_rows
from walletlens.sources.store import TableStore

LOADS = "number int, load string, tables array<string>, chain string, mark bigint, source string"
#: Tables whose landed files are the batch itself: only their rows up to the first mark were loaded from the start.
LANDED = {"blocks": "number", "chain_txs": "block_number", "traces": "block_number", "logs": "block_number"}


def above_marks(marks: dict[str, int], column: str = "block_number") -> Column:
    """Rows strictly above their chain's mark, and all rows of chains without one.

    The marks are literals, so the Parquet scan can skip older row groups.
    """
    chain, block = F.col("chain"), F.col(column)
    above = [(chain == name) & (block > mark) for name, mark in sorted(marks.items())]
    return reduce(Column.__or__, above, ~chain.isin(sorted(marks)) if marks else F.lit(True))


def upto_marks(marks: dict[str, int], column: str = "block_number") -> Column:
    """Rows at or below their chain's mark."""
    chain, block = F.col("chain"), F.col(column)
    return reduce(Column.__or__, [(chain == name) & (block <= mark) for name, mark in sorted(marks.items())], F.lit(False))


class LoadedTables:
    """The raw tables of one dataset and everything that loads appended to them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        rows = spark.read.schema(LOADS).parquet(f"{self.folder}/loads").collect()  # a few rows per load
        self.loads = sorted(rows, key=lambda r: r["number"])
        self.source = self.loads[0]["source"]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LoadedTables | None:
        """The loaded tables at ``folder``, or None where it is a plain folder of raw tables."""
        return cls(spark, folder) if TableStore(spark, folder).exists(f"{folder.rstrip('/')}/loads") else None

    @classmethod
    def create(cls, spark: SparkSession, source: str, folder: str | None = None) -> LoadedTables:
        """Start loading into ``folder`` (by default a new one on shared storage) on top of the raw tables at ``source``.

        Each chain's first mark is its greatest block in ``token_transfers``.
        """
        folder = (folder or TableStore(spark).scratch("loaded")).rstrip("/")
        marks = spark.read.parquet(f"{source.rstrip('/')}/token_transfers.parquet").where("chain is not null").groupBy(
            "chain").agg(F.max("block_number").alias("mark")).collect()
        first = [(0, "start", [], r["chain"], r["mark"], source.rstrip("/")) for r in marks if r["mark"] is not None]
        _record(spark, folder, first or [(0, "start", [], None, None, source.rstrip("/"))])
        return cls(spark, folder)

    def marks(self, first: bool = False) -> dict[str, int]:
        """The greatest block loaded so far per chain, or the ``first`` marks, from before any load."""
        return {r["chain"]: r["mark"] for r in self.loads if r["chain"] is not None and (r["number"] == 0 or not first)}

    def appended(self, table: str) -> DataFrame | None:
        """What loads appended to ``table``, or None if they appended nothing."""
        loads = dict.fromkeys(r["load"] for r in self.loads if table in r["tables"])
        return self.spark.read.parquet(*[f"{self.folder}/{table}/{load}" for load in loads]) if loads else None

    def latest(self, table: str) -> DataFrame:
        """The rows that the last load of ``table`` appended to it."""
        load = next(r["load"] for r in reversed(self.loads) if table in r["tables"])
        return self.spark.read.parquet(f"{self.folder}/{table}/{load}")

    def _before_loads(self, table: str) -> DataFrame:
        if table == "receipts":
            return receipt_rows(self._before_loads("chain_txs"))
        rows = self.spark.read.parquet(f"{self.source}/{table}.parquet")
        return rows.where(upto_marks(self.marks(first=True), LANDED[table])) if table in LANDED else rows

    def read(self, table: str) -> DataFrame:
        """The whole table: what was there before the first load, and all appended rows."""
        rows, more = self._before_loads(table), self.appended(table)
        return rows if more is None else rows.unionByName(more, allowMissingColumns=True)

    def append(self, tables: dict[str, DataFrame], apart: dict[str, DataFrame] | None = None,
               check: Callable[[dict[str, DataFrame]], None] | None = None, marked_by: dict[str, str] | None = None) -> LoadedTables:
        """Write one load and return the tables with it.

        ``tables`` are the rows to append, ``apart`` those to keep beside them under a name of their own.
        ``check`` is called with the staged rows of ``tables`` and raises if they mustn't be appended; the load
        then doesn't count. ``marked_by`` names the block columns of tables whose rows raise their chain's mark.
        """
        load = uuid.uuid4().hex
        for name, rows in {**tables, **{f"apart/{kind}": rows for kind, rows in (apart or {}).items()}}.items():
            rows.write.parquet(f"{self.folder}/{name}/{load}")
        staged = {name: self.spark.read.parquet(f"{self.folder}/{name}/{load}") for name in tables}
        if check:
            check(staged)
        marks = self.marks()
        blocks = [staged[name].select("chain", F.col(column).alias("block")) for name, column in (marked_by or {}).items()]
        if blocks:
            highest = reduce(DataFrame.union, blocks).where("chain is not null and block is not null").groupBy("chain").agg(
                F.max("block").alias("mark")).collect()
            marks |= {r["chain"]: max(r["mark"], marks.get(r["chain"], r["mark"])) for r in highest}
        _record(self.spark, self.folder, [
            (self.loads[-1]["number"] + 1, load, [*tables, *(f"apart/{kind}" for kind in apart or {})], chain, mark, self.source)
            for chain, mark in marks.items() or [(None, None)]])
        return LoadedTables(self.spark, self.folder)


def _record(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LOADS).coalesce(1).write.mode("append").parquet(f"{folder}/loads")
