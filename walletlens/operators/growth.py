"""Weekly growth of claimed audiences, from one pass over the transfers instead of one count a week.

Each transfer is dated with the first week end that sees its block. Per wallet and week, the models below keep only
what changed: an amount that rose above zero or fell back, a token that came or went. Summed up over the weeks this
tells when a wallet was a holder. Windows run over the weeks of one wallet or one token, so none grows with the number
of transfers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions import amounts as A
from walletlens.functions.timecut import as_of_lit
from walletlens.operators.tokens import net_limbs

WEEK = 7 * 86_400_000_000


def block_weeks(blocks: DataFrame, as_of=None) -> DataFrame:
    """``chain, low, high, week``: the blocks that each week's end is the first to see.

    Weeks count back from 0, the one that ends at ``as_of``. A week end sees all block numbers up to the greatest
    one with an earlier time. One row per chain and week at most, so the table is small enough to broadcast.
    """
    left = F.unix_micros(as_of_lit(as_of)) - F.unix_micros("timestamp")
    newest = blocks.where(left > 0).groupBy("chain", (-F.floor((left - 1) / F.lit(WEEK))).cast("int").alias("week")).agg(
        F.max("number").alias("number"))
    by_week = Window.partitionBy("chain").orderBy("week")
    seen = newest.withColumn("high", F.max("number").over(by_week))
    return seen.withColumn("low", F.coalesce(F.lag("high").over(by_week) + 1, F.lit(-(2**62)))).where(
        "low <= high").select("chain", "low", "high", "week")


def dated(transfers: DataFrame, weeks: DataFrame) -> DataFrame:
    """Transfers with their ``week``; those that no week end sees are left out."""
    w = F.broadcast(weeks.withColumnRenamed("chain", "of"))
    return transfers.join(w, (F.col("chain") == F.col("of")) & F.col("block_number").between(F.col("low"), F.col("high"))
                          ).drop("of", "low", "high")


def amount_changes(transfers: DataFrame, parts: list[str]) -> DataFrame:
    """Weeks in which a wallet's exact amount of a token (and of each of its ``parts``) became positive or ceased to be."""
    keys = ["chain", "token_address", *parts]
    by_week = Window.partitionBy(*keys, "wallet").orderBy("week")
    net = net_limbs(transfers, [*keys, "week"])
    sums = [F.sum(c).over(by_week.rowsBetween(Window.unboundedPreceding, 0)) for c in A.limb_cols()]
    held = net.select(*keys, "wallet", "week", *[c.alias(f"_l{i}") for i, c in enumerate(sums)]).withColumn(
        "held", (A.sign_of(*A.limb_cols()) > 0).cast("int"))
    change = F.col("held") - F.coalesce(F.lag("held").over(by_week), F.lit(0))
    return held.select("chain", "token_address", "wallet", "week", change.alias("change")).where("change != 0")


def owner_changes(transfers: DataFrame) -> DataFrame:
    """Weeks in which a wallet gained or lost single tokens, by the last transfer of each token in a week."""
    order = F.struct("block_number", "log_index", "transaction_hash")
    keys = ["chain", "token_address", "value"]
    owned = transfers.groupBy(*keys, "week").agg(F.max_by("to_address", order).alias("owner"))
    before = F.lag("owner").over(Window.partitionBy(*keys).orderBy("week"))
    return owned.withColumn("before", before).where(~F.col("owner").eqNullSafe(F.col("before"))).select(
        "chain", "token_address", "week", F.inline(F.array(
            F.struct(F.col("owner").alias("wallet"), F.lit(1).alias("change")),
            F.struct(F.col("before").alias("wallet"), F.lit(-1).alias("change"))))).where("wallet is not null")


def weekly_growth(changes: DataFrame, as_of=None) -> DataFrame:
    """``chain, token_address, week_end, holders, joined, departed`` from the holdings' ``changes``."""
    by_week = Window.partitionBy("chain", "token_address", "wallet").orderBy("week")
    parts = F.sum("change").over(by_week.rowsBetween(Window.unboundedPreceding, 0))
    held = changes.groupBy("chain", "token_address", "wallet", "week").agg(F.sum("change").alias("change")).withColumn(
        "held", (parts > 0).cast("int"))
    turns = held.withColumn("turn", F.col("held") - F.coalesce(F.lag("held").over(by_week), F.lit(0))).where("turn != 0")
    moved = turns.groupBy("chain", "token_address", "week").agg(
        F.count_if(F.col("turn") > 0).alias("joined"), F.count_if(F.col("turn") < 0).alias("departed"))
    weeks = Window.partitionBy("chain", "token_address").orderBy("week")
    total = F.sum(F.col("joined") - F.col("departed")).over(weeks.rowsBetween(Window.unboundedPreceding, 0))
    # Weeks without a change repeat the holders of the last one.
    until = F.coalesce(F.lead("week").over(weeks) - 1, F.lit(0))
    filled = moved.withColumns({"holders": total, "until": until}).select(
        "*", F.explode(F.sequence("week", "until")).alias("shown"))
    here: Column = F.col("shown") == F.col("week")
    return filled.select(
        "chain", "token_address",
        F.timestamp_micros(F.unix_micros(as_of_lit(as_of)) + F.col("shown").cast("bigint") * F.lit(WEEK)).alias("week_end"),
        "holders", F.when(here, F.col("joined")).otherwise(0).alias("joined"),
        F.when(here, F.col("departed")).otherwise(0).alias("departed"),
    ).where("holders + joined + departed > 0")
