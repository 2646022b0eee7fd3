"""Market history of NFT collections, in dollars of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions import amounts as A
from walletlens.functions.addresses import BURN_ADDRESS, ZERO_ADDRESS
from walletlens.functions.timecut import epoch_seconds_to_utc_date
from walletlens.operators.prices import prices_at
from walletlens.operators.tokens import net_limbs


def coins_spent(transfers: DataFrame, coins: DataFrame) -> DataFrame:
    """Dollars that changed hands in each transaction: ``chain, transaction_hash, coin_usd``.

    Per coin, a wallet spends what it sent minus what it received, so money that only passes through a wallet
    counts once. Transactions that moved a coin without anyone spending have 0.
    """
    net = net_limbs(transfers, ["chain", "token_address", "transaction_hash"])
    h, m, lo = A.normalized(*[-c for c in A.limb_cols()])
    spent = h.cast("double") * 1e52 + m.cast("double") * 1e26 + lo.cast("double")
    scales = coins.select("chain", "token_address", "decimals").distinct()
    usd = spent / F.pow(F.lit(10.0), F.coalesce("decimals", F.lit(0)))
    return net.join(scales, ["chain", "token_address"]).groupBy("chain", "transaction_hash").agg(
        F.sum(F.when(h >= 0, usd).otherwise(0.0)).alias("coin_usd"))


def collection_sales(nft_transfers: DataFrame, transactions: DataFrame, coin_transfers: DataFrame, coins: DataFrame,
                     ticks: DataFrame) -> DataFrame:
    """Sales, buyers, dollar volume and lowest price per collection and UTC day.

    A sale is an NFT transfer in a transaction that paid native coin or moved one of ``coins``; mints to nobody and
    burns are none. The payment is split equally over the transaction's sales. Takes distinct rows.
    """
    bought = nft_transfers.where(~F.col("to_address").isin(ZERO_ADDRESS, BURN_ADDRESS)).select(
        "chain", "transaction_hash", "token_address", F.col("to_address").alias("buyer"))
    per_tx = bought.groupBy("chain", "transaction_hash").agg(F.count("*").alias("parts"))
    spent = coins_spent(coin_transfers.join(per_tx, ["chain", "transaction_hash"], "left_semi"), coins)
    symbol = F.when(F.col("chain") == "polygon", "MATICUSDT").otherwise("ETHUSDT")
    txs = transactions.select("chain", F.col("hash").alias("transaction_hash"), "value", symbol.alias("symbol_id"),
                              F.col("block_timestamp").alias("at")).join(per_tx, ["chain", "transaction_hash"])
    paid = txs.join(spent, ["chain", "transaction_hash"], "left").where("value > 0 or coin_usd is not null")
    prices = prices_at(paid.where("value > 0"), ticks)
    native = F.coalesce(F.col("value").cast("double") / 1e18 * F.col("price").cast("double"), F.lit(0.0))
    shares = paid.join(prices, ["symbol_id", "at"], "left").select(
        "chain", "transaction_hash", epoch_seconds_to_utc_date(F.unix_seconds("at")).alias("day"),
        ((native + F.coalesce("coin_usd", F.lit(0.0))) / F.col("parts")).alias("usd"))
    # One row per buyer first: a collection with very many sales is summed up before its buyers are counted.
    buyers = bought.join(shares, ["chain", "transaction_hash"]).groupBy("chain", "token_address", "day", "buyer").agg(
        F.count("*").alias("n"), F.sum("usd").alias("total"), F.min("usd").alias("least"))
    return buyers.groupBy("chain", "token_address", "day").agg(
        F.sum("n").alias("sales"), F.count("buyer").alias("buyers"), F.sum("total").alias("volume_usd"),
        F.min("least").alias("lowest_usd"))
