"""Time helpers: as-of instants and block-number cutoffs.

Look-back windows are turned into block numbers once per chain, so that the
large fact tables are filtered on ``block_number`` (pushed down to the Parquet
scan) instead of being joined to block times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens import AS_OF_DEFAULT


def as_of_instant(as_of: str | dt.datetime | None = None) -> dt.datetime:
    """Parse ``as_of`` as a UTC instant (naive text is taken as UTC)."""
    if as_of is None:
        as_of = AS_OF_DEFAULT
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


def as_of_lit(as_of: str | dt.datetime | None = None) -> Column:
    """A timestamp literal for ``as_of`` that does not depend on the session time zone."""
    return F.lit(as_of_instant(as_of)).cast("timestamp")


def block_cutoffs(blocks: DataFrame, days: list[int], as_of=None) -> DataFrame:
    """Per chain and day count, the largest block with ``timestamp < as_of - days``, or -1.

    One aggregate over the blocks table (a few columns, partial aggregation), so the
    result has one row per chain and window; it is tiny and safe to broadcast.
    """
    inst = as_of_instant(as_of)
    aggs = []
    for d in days:
        bound = F.lit(inst - dt.timedelta(days=d)).cast("timestamp")
        aggs.append(
            F.coalesce(F.max(F.when(F.col("timestamp") < bound, F.col("number"))), F.lit(-1))
            .cast("bigint")
            .alias(f"d{d}")
        )
    wide = blocks.groupBy("chain").agg(*aggs)
    stack = ", ".join(f"{d}, d{d}" for d in days)
    return wide.select(
        "chain", F.expr(f"stack({len(days)}, {stack}) as (days, cutoff_block)")
    ).select("chain", F.col("days").cast("int"), F.col("cutoff_block").cast("bigint"))


def chain_cutoff(blocks: DataFrame, days: int | None, as_of=None) -> DataFrame | None:
    """``(chain, cutoff)`` for one window; ``None`` when ``days`` is None (all time)."""
    if days is None:
        return None
    inst = as_of_instant(as_of)
    bound = F.lit(inst - dt.timedelta(days=days)).cast("timestamp")
    return blocks.groupBy("chain").agg(
        F.coalesce(F.max(F.when(F.col("timestamp") < bound, F.col("number"))), F.lit(-1))
        .cast("bigint")
        .alias("cutoff")
    )


def from_cutoff(cutoffs: DataFrame) -> Column:
    """Filter for rows at or after their chain's cutoff block, with the cutoffs as literals.

    Reads the cutoffs, one row per chain, right away, so that the Parquet scan can skip older row groups.
    Chains without a cutoff keep every row.
    """
    chain, block = F.col("chain"), F.col("block_number")
    rows = cutoffs.where("chain is not null").collect()
    keep = chain.isNull() | ~chain.isin([r["chain"] for r in rows])
    for r in rows:
        keep = keep | ((chain == r["chain"]) & (block >= r["cutoff"]))
    return keep


def after_cutoff(df: DataFrame, cutoffs: DataFrame | None, inclusive: bool) -> DataFrame:
    """Rows of ``df`` with ``block_number`` above (or at, if inclusive) their chain's cutoff.

    The cutoff table has one row per chain, so it is broadcast; a chain with no
    blocks at all has no cutoff and, like the -1 case, keeps every row.
    """
    if cutoffs is None:
        return df
    joined = df.join(F.broadcast(cutoffs.withColumnRenamed("chain", "_cchain")),
                     F.col("chain") == F.col("_cchain"), "left")
    cut = F.coalesce(F.col("cutoff"), F.lit(-1))
    cond = F.col("block_number") >= cut if inclusive else F.col("block_number") > cut
    return joined.where(cond).drop("_cchain", "cutoff")


def ms_to_second_ceil(ms: Column) -> Column:
    """Epoch milliseconds rounded up to whole epoch seconds (bigint)."""
    return F.ceil(ms / F.lit(1000)).cast("bigint")


def epoch_seconds_to_utc_date(sec: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(sec / F.lit(86400)).cast("int"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour days from ``start`` to ``end`` (negative if end is earlier)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    day = F.lit(86_400_000_000)
    return F.when(micros >= 0, F.floor(micros / day)).otherwise(-F.floor(-micros / day)).cast("bigint")
