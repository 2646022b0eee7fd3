"""Value flows and balances: stablecoin and native-coin movements, fees, dollar caps.

Directions are named ``in`` (received) and ``out`` (sent). Every sum of raw units
is exact: stablecoin and native amounts fit ``decimal(38,0)`` (a wider value fails
loudly under ANSI casts), and dollar conversions shift decimal text instead of
dividing, so truncation never rounds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.decimals import drop_digits, shift_point
from walletlens.functions.timecut import after_cutoff

WEI = 18
UNCALLED = ["delegatecall", "callcode", "staticcall"]
RAW = "decimal(38,0)"


def _legs(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys + [address, direction, value]``: an ``in`` leg to the receiver, ``out`` from the sender."""
    return df.select(
        *keys,
        F.col(value).alias("_v"),
        F.explode(
            F.array(
                F.struct(F.col("to_address").alias("address"), F.lit("in").alias("direction")),
                F.struct(F.col("from_address").alias("address"), F.lit("out").alias("direction")),
            )
        ).alias("_leg"),
    ).select(*keys, "_leg.address", "_leg.direction", F.col("_v").alias("value"))


def token_flows(transfers: DataFrame, tokens: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    """Raw units in and out per (chain, token_address, address) over transfers after the cutoff.

    ``tokens`` is ``(chain, token_address)``; ``cutoffs`` is ``(chain, cutoff)`` or
    None for all time. Transfers must be de-duplicated.
    """
    kept = after_cutoff(
        transfers.select("chain", "token_address", "from_address", "to_address", "value",
                         "block_number"),
        cutoffs, inclusive=False,
    ).join(tokens, ["chain", "token_address"], "left_semi")
    legs = _legs(kept.withColumn("value", F.col("value").cast(RAW)), ["chain", "token_address"])
    return legs.groupBy("chain", "token_address", "address", "direction").agg(
        F.sum("value").cast(RAW).alias("value")
    )


def native_transfers(traces: DataFrame, cutoffs: DataFrame | None, inclusive: bool = False) -> DataFrame:
    """Successful value-moving calls (not delegate, code or static calls) after the cutoff."""
    moving = traces.where(F.col("status") == 1).where(
        F.col("call_type").isNull() | ~F.col("call_type").isin(UNCALLED)
    )
    return after_cutoff(moving, cutoffs, inclusive=inclusive).select(
        "chain", "trace_id", "from_address", "to_address", F.col("value").cast(RAW), "block_number"
    )


def native_flows(transfers: DataFrame) -> DataFrame:
    """Native coin in and out per (chain, address); NULL addresses give no row."""
    legs = _legs(transfers, ["chain"]).where(F.col("address").isNotNull())
    return legs.groupBy("chain", "address", "direction").agg(F.sum("value").cast(RAW).alias("value"))


def _fee() -> F.Column:
    return F.col("receipt_gas_used").cast("decimal(20,0)") * F.col("gas_price").cast("decimal(20,0)")


def fees_paid(transactions: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    """Gas fees per sender (receipt_gas_used * gas_price, exact, failed transactions too)."""
    recent = after_cutoff(
        transactions.select("chain", "from_address", "block_number", "receipt_gas_used", "gas_price"),
        cutoffs, inclusive=False,
    )
    return recent.groupBy("chain", F.col("from_address").alias("address")).agg(
        F.sum(_fee()).cast(RAW).alias("value")
    )


def fees_earned(transactions: DataFrame, blocks: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    """Gas fees per block producer, no base-fee deduction.

    Fees are summed per block first, so the join to blocks carries one row per
    block instead of one per transaction.
    """
    recent = after_cutoff(
        transactions.select("chain", "block_number", "receipt_gas_used", "gas_price"),
        cutoffs, inclusive=False,
    )
    per_block = recent.groupBy("chain", "block_number").agg(F.sum(_fee()).cast(RAW).alias("fee"))
    miners = blocks.select("chain", F.col("number").alias("block_number"), "miner")
    return per_block.join(miners, ["chain", "block_number"]).groupBy(
        "chain", F.col("miner").alias("address")
    ).agg(F.sum("fee").cast(RAW).alias("value"))


def native_totals(flows: DataFrame, paid: DataFrame, earned: DataFrame) -> DataFrame:
    """``in_value`` = received + fees earned, ``out_value`` = sent + fees paid, per (chain, address)."""
    parts = flows.select("chain", "address", "direction", "value").unionByName(
        paid.select("chain", "address", F.lit("out").alias("direction"), "value")
    ).unionByName(earned.select("chain", "address", F.lit("in").alias("direction"), "value"))
    zero = F.lit(0).cast(RAW)
    return parts.groupBy("chain", "address").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == "in", F.col("value"))), zero)
        .cast(RAW).alias("in_value"),
        F.coalesce(F.sum(F.when(F.col("direction") == "out", F.col("value"))), zero)
        .cast(RAW).alias("out_value"),
    )


def trace_volume_by_tx(traces: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
    """Native value of successful value-carrying calls per transaction, block >= cutoff."""
    hashed = traces.where(F.col("transaction_hash").isNotNull())
    moving = after_cutoff(
        hashed.where(F.col("status") == 1).where(
            F.col("call_type").isNull() | ~F.col("call_type").isin(UNCALLED)
        ),
        cutoffs, inclusive=True,
    )
    return moving.groupBy("chain", "transaction_hash").agg(
        F.sum(F.col("value").cast(RAW)).cast(RAW).alias("volume")
    )


def usd_volume(
    flows: DataFrame,
    stablecoins: DataFrame,
    totals: DataFrame | None,
    eth_price: DataFrame | None,
) -> DataFrame:
    """Whole-dollar in and out volume per (chain, address).

    ``flows`` is ``token_flows`` over the dollar coins; ``stablecoins`` gives
    ``(chain, token_address, decimals)``. Each coin's total is truncated to whole
    dollars on its own. ``totals`` (``native_totals``) and the one-row ``eth_price``
    add the Ethereum native part at the whole-dollar price, also truncated.
    """
    scales = stablecoins.select("chain", "token_address", "decimals").distinct()
    coin_parts = flows.join(scales, ["chain", "token_address"]).select(
        "chain", "address", "direction", drop_digits(F.col("value"), F.col("decimals")).alias("usd")
    )
    parts = coin_parts
    if totals is not None and eth_price is not None:
        price = eth_price.select(
            F.lit("ethereum").alias("chain"), F.floor("eth_price").cast(RAW).alias("_p")
        )
        eth = totals.join(F.broadcast(price), "chain")
        native = eth.select(
            "chain",
            "address",
            F.explode(
                F.array(
                    F.struct(F.lit("in").alias("direction"),
                             drop_digits(F.col("in_value") * F.col("_p"), WEI).alias("usd")),
                    F.struct(F.lit("out").alias("direction"),
                             drop_digits(F.col("out_value") * F.col("_p"), WEI).alias("usd")),
                )
            ).alias("_n"),
        ).select("chain", "address", "_n.direction", "_n.usd")
        parts = parts.unionByName(native)
    zero = F.lit(0).cast(RAW)
    return parts.where(F.col("address") != "").groupBy("chain", "address").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == "in", F.col("usd"))), zero)
        .cast(RAW).alias("last_month_in_volume"),
        F.coalesce(F.sum(F.when(F.col("direction") == "out", F.col("usd"))), zero)
        .cast(RAW).alias("last_month_out_volume"),
    )


def stablecoin_balances(transfers: DataFrame, stablecoins: DataFrame) -> DataFrame:
    """All-time positive dollar balance per (chain, wallet, token_address), exact to 18 places."""
    scales = stablecoins.select("chain", "token_address", "decimals").distinct()
    flows = token_flows(transfers, scales.select("chain", "token_address"), None)
    net = flows.groupBy("chain", "token_address", F.col("address").alias("wallet")).agg(
        F.sum(F.when(F.col("direction") == "in", F.col("value")).otherwise(-F.col("value")))
        .cast(RAW).alias("net")
    ).where(F.col("net") > 0)
    return net.join(scales, ["chain", "token_address"]).select(
        "chain", "wallet", "token_address",
        shift_point(F.col("net"), F.col("decimals"), 18).alias("balance"),
    )


def native_balances(balances: DataFrame) -> DataFrame:
    """Wei per address from ``native_balance`` list rows; identical copies count once."""
    return balances.distinct().groupBy(F.col("address").alias("wallet")).agg(
        F.sum(F.col("amount").cast(RAW)).cast(RAW).alias("amount")
    )


def native_balance_usd(balances: DataFrame, eth_price: DataFrame) -> DataFrame:
    """Dollar value (double) of each wallet's native balance at the latest ETH price."""
    wei = native_balances(balances).withColumn("chain", F.lit("ethereum"))
    price = eth_price.withColumn("chain", F.lit("ethereum"))
    return wei.join(F.broadcast(price), "chain").select(
        "wallet",
        (F.col("amount").cast("double") / F.lit(1e18) * F.col("eth_price").cast("double"))
        .alias("balance"),
    )


def wallet_usd_cap(stable: DataFrame, native_wei: DataFrame | None, eth_price: DataFrame | None) -> DataFrame:
    """Whole-dollar cap per (chain, address): stablecoin balances plus Ethereum native coin.

    The native part is ``wei * price / 10^18`` kept exact as the integer
    ``wei * price * 10^8`` over 10^26; the sum with the 18-place stablecoin total is
    truncated toward zero with integer carries only.
    """
    s = stable.groupBy("chain", F.col("wallet").alias("address")).agg(
        F.sum("balance").cast("decimal(38,18)").alias("_s")
    )
    if native_wei is not None and eth_price is not None:
        p8 = eth_price.select(
            F.lit("ethereum").alias("chain"),
            (F.col("eth_price") * F.lit(100000000)).cast(RAW).alias("_p8"),
        )
        n = native_wei.withColumn("chain", F.lit("ethereum")).join(F.broadcast(p8), "chain").select(
            "chain",
            F.col("wallet").alias("address"),
            (F.col("amount") * F.col("_p8")).cast(RAW).alias("_n"),
        )
        both = s.join(n, ["chain", "address"], "full")
    else:
        both = s.withColumn("_n", F.lit(None).cast(RAW))
    s0 = F.coalesce(F.col("_s"), F.lit(0).cast("decimal(38,18)"))
    n0 = F.coalesce(F.col("_n"), F.lit(0).cast(RAW))
    s_int = F.floor(s0).cast(RAW)
    # In two steps, as one factor of 10^18 would need more digits than a decimal has.
    billion = F.lit(10**9).cast("decimal(10,0)")
    fraction = (F.pmod(s0, F.lit(1).cast("decimal(1,0)")) * billion).cast("decimal(19,9)") * billion
    s_frac = fraction.cast(RAW)
    n_int = drop_digits(n0, 26)
    n_frac = (n0 - n_int * F.lit(str(10**26)).cast("decimal(27,0)")).cast(RAW)
    carry = F.when(
        s_frac * F.lit(100000000).cast("decimal(9,0)") + n_frac
        >= F.lit(str(10**26)).cast("decimal(27,0)"), 1
    ).otherwise(0)
    cap = (s_int + n_int + carry).cast("bigint")
    return both.select("chain", "address", cap.alias("wallet_usd_cap")).where(
        F.col("wallet_usd_cap") >= 0
    )
