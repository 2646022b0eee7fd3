"""Scoped data tests: every check of a table counted in one pass, with row scopes and tolerated failures."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.functions.addresses import CHAINS


@dataclass
class TableTests:
    """Checks of one table.

    Columns in ``not_null`` must have a value, those in ``starts_0x`` must start with 0x where they have one.
    ``unique`` counts values of a column that several rows share. ``ranges`` maps a column to the condition of
    a bad value. ``block`` names the column whose block must exist. ``tolerated`` maps a check to the failures
    that are let pass. ``scope`` limits the rows that all checks see.
    """

    rows: DataFrame
    not_null: list[str] = field(default_factory=list)
    starts_0x: list[str] = field(default_factory=list)
    unique: str | None = None
    ranges: dict[str, Column] = field(default_factory=dict)
    block: str | None = None
    tolerated: dict[str, int] = field(default_factory=dict)
    scope: Column | None = None


def table_report(name: str, tests: TableTests, blocks: DataFrame | None = None) -> DataFrame:
    """Failures of every check of table ``name``, per chain. Copies of a row count each."""
    rows = tests.rows if tests.scope is None else tests.rows.where(tests.scope)
    bad = {f"not_null:{name}.{c}": F.col(c).isNull() for c in tests.not_null}
    bad |= {f"starts_0x:{name}.{c}": ~F.col(c).startswith("0x") for c in tests.starts_0x}
    bad |= {f"range:{name}.{c}": condition for c, condition in tests.ranges.items()}
    if tests.block:
        known = blocks.select("chain", F.col("number").alias(tests.block), F.lit(True).alias("_landed")).distinct()
        rows = rows.join(known, ["chain", tests.block], "left")
        bad[f"references:{name}.{tests.block}"] = F.col("_landed").isNull()
    counted = [F.count_if(F.coalesce(condition, F.lit(False))).alias(f"_{k}") for k, condition in enumerate(bad.values())]
    if tests.unique:
        per_value = rows.groupBy("chain", tests.unique).agg(F.count("*").alias("_rows"), *counted)
        repeated = F.count_if((F.col("_rows") > 1) & F.col(tests.unique).isNotNull()).alias(f"_{len(bad)}")
        sums = per_value.groupBy("chain").agg(*[F.sum(f"_{k}").alias(f"_{k}") for k in range(len(bad))], repeated)
        names = [*bad, f"unique:{name}.{tests.unique}"]
    else:
        sums, names = rows.groupBy("chain").agg(*counted), [*bad]
    return sums.select("chain", F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.col(f"_{k}").alias("failures"), F.lit(tests.tolerated.get(check, 0)).cast("long").alias("tolerated"))
        for k, check in enumerate(names)]))).unionByName(_zeros(sums, names, tests.tolerated))


def _zeros(sums: DataFrame, names: list[str], tolerated: dict[str, int]) -> DataFrame:
    """A row without failures for every chain and check, as a chain without rows has no counts."""
    return sums.sparkSession.createDataFrame([(chain, name, 0, tolerated.get(name, 0)) for chain in CHAINS for name in names],
                                             "chain string, check string, failures bigint, tolerated bigint")


def run_tests(tables: list[tuple[str, TableTests]], blocks: DataFrame) -> DataFrame:
    """One row per chain and check: its failures, how many are tolerated, and whether it passed.

    A table may come several times, with checks of different scopes.
    """
    parts = [table_report(name, tests, blocks) for name, tests in tables]
    found = reduce(DataFrame.unionByName, parts).where(F.col("chain").isin(*CHAINS)).groupBy("chain", "check", "tolerated").agg(
        F.sum("failures").alias("failures"))
    return found.select("chain", "check", "failures", "tolerated", (F.col("failures") <= F.col("tolerated")).alias("passed"))
