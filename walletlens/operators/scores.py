"""Interest scores from signal tokens, the culture score, and labels exposed as scores.

A signal is ``(chain, score_id, contract, is_fungible, weight)``. Per wallet and
signal contract the points are: non-fungible held ``coalesce(weight, 5.5)``,
non-fungible ever received 1.5, fungible held 3, fungible ever received 0.5;
held and received stack. All scores are computed in one plan: the signal
contracts are reduced to per-(wallet, contract) flags once, then joined to the
signal rows and summed per score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions import amounts as A
from walletlens.operators.tokens import last_receivers, net_limbs
from walletlens.sources.tables import TRANSFER_KEY

SCORE = "decimal(9,1)"

# Minimum score per chain and score id; a score missing on a chain is not computed there.
SCORE_BOUNDS = {
    "ethereum": {
        "developers_score": 8, "crypto_natives_score": 8, "defi_score": 16, "gaming_score": 10,
        "art_score": 8, "fashion_score": 8, "luxury_score": 8, "music_score": 8,
        "professional_score": 8, "investor_score": 16, "donor_score": 4,
    },
    "polygon": {
        "developers_score": 20, "crypto_natives_score": 8, "defi_score": 15, "gaming_score": 10,
        "art_score": 8, "fashion_score": 8, "luxury_score": 8, "music_score": 8,
        "professional_score": 8, "donor_score": 4,
    },
}
CULTURE_SCORES = ["art_score", "fashion_score", "luxury_score", "music_score"]


def bounds_frame(spark, bounds: dict | None = None) -> DataFrame:
    bounds = bounds or SCORE_BOUNDS
    rows = [(c, s, float(b)) for c, m in bounds.items() for s, b in m.items()]
    return spark.createDataFrame(rows, "chain string, score_id string, bound double")


def signal_flags(transfers: DataFrame, signals: DataFrame, contract_set: DataFrame) -> DataFrame:
    """Per (chain, wallet, token_address) of signal contracts: held and received flags.

    ``transfers`` may hold copies, which matter to balances only. Non-fungible holding uses the last receiver
    among transfers to non-contract addresses; fungible holding is an exact
    positive net balance.
    """
    contracts = signals.select("chain", F.col("address").alias("token_address"), "is_fungible").distinct()
    sig = transfers.join(contracts.select("chain", "token_address").distinct(),
                         ["chain", "token_address"], "left_semi")
    fungible = contracts.where(F.col("is_fungible") == F.lit(True)).select("chain", "token_address")
    nonfungible = contracts.where(F.coalesce(F.col("is_fungible"), F.lit(False)) == F.lit(False)).select(
        "chain", "token_address"
    )
    to_people = sig.join(nonfungible, ["chain", "token_address"], "left_semi").join(
        contract_set.select("chain", F.col("address").alias("to_address")),
        ["chain", "to_address"], "left_anti",
    )
    nft_held = last_receivers(to_people).select("chain", "wallet", "token_address").distinct().withColumn(
        "nft_held", F.lit(True)
    )
    received = sig.select("chain", F.col("to_address").alias("wallet"), "token_address").distinct().withColumn(
        "received", F.lit(True)
    )
    moved = sig.join(fungible, ["chain", "token_address"], "left_semi").dropDuplicates(TRANSFER_KEY)
    net = net_limbs(moved, ["chain", "token_address"])
    f_held = net.where(A.sign_of(*A.limb_cols()) > 0).select(
        "chain", "wallet", "token_address", F.lit(True).alias("f_held")
    )
    keys = ["chain", "wallet", "token_address"]
    return received.join(nft_held, keys, "full").join(f_held, keys, "full")


def interest_scores(
    transfers: DataFrame,
    signals: DataFrame,
    contract_set: DataFrame,
    blacklist: DataFrame,
    score_blacklist: DataFrame,
    bounds: DataFrame,
) -> DataFrame:
    """``(chain, score_id, wallet, score)`` kept when ``score >= bound``.

    ``signals``: ``(chain, list_id, address, is_fungible, weight)`` signal rows;
    ``score_blacklist``: ``(chain, list_id, address)``.
    """
    flags = signal_flags(transfers, signals, contract_set)
    sig = signals.select(
        "chain", F.col("list_id").alias("score_id"), F.col("address").alias("token_address"),
        "is_fungible", "weight",
    ).distinct()
    t = F.lit(True)
    nft = F.coalesce(F.col("is_fungible"), F.lit(False)) == F.lit(False)
    points = (
        F.when(nft & (F.col("nft_held") == t), F.coalesce(F.col("weight").cast(SCORE), F.lit(5.5).cast(SCORE)))
        .otherwise(F.lit(0).cast(SCORE))
        + F.when(nft & (F.col("received") == t), F.lit(1.5).cast(SCORE)).otherwise(F.lit(0).cast(SCORE))
        + F.when(~nft & (F.col("f_held") == t), F.lit(3).cast(SCORE)).otherwise(F.lit(0).cast(SCORE))
        + F.when(~nft & (F.col("received") == t), F.lit(0.5).cast(SCORE)).otherwise(F.lit(0).cast(SCORE))
    )
    scored = flags.join(sig, ["chain", "token_address"]).groupBy("chain", "score_id", "wallet").agg(
        F.sum(points).alias("score")
    )
    scored = scored.join(
        contract_set.select("chain", F.col("address").alias("wallet")), ["chain", "wallet"], "left_anti"
    ).join(
        blacklist.select("chain", F.col("address").alias("wallet")), ["chain", "wallet"], "left_anti"
    ).join(
        score_blacklist.select("chain", F.col("list_id").alias("score_id"), F.col("address").alias("wallet")),
        ["chain", "score_id", "wallet"], "left_anti",
    )
    return scored.join(F.broadcast(bounds), ["chain", "score_id"]).where(
        F.col("score") >= F.col("bound")
    ).select("chain", "score_id", "wallet", F.col("score").cast(SCORE))


def culture_score(scores: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Sum of the passed art, fashion, luxury and music scores per (chain, wallet)."""
    culture = scores.where(F.col("score_id").isin(CULTURE_SCORES)).groupBy("chain", "wallet").agg(
        F.sum("score").cast(SCORE).alias("score")
    )
    return culture.join(
        blacklist.select("chain", F.col("address").alias("wallet")), ["chain", "wallet"], "left_anti"
    ).select("chain", F.lit("culture_score").alias("score_id"), "wallet", "score")


def label_audiences(labels: DataFrame) -> DataFrame:
    """One zero score ``label:<name>`` per wallet label, except zombie and passive."""
    return labels.select(
        "chain", F.col("address").alias("wallet"), F.explode("labels").alias("label")
    ).where(~F.col("label").isin("zombie", "passive")).select(
        "chain",
        F.concat(F.lit("label:"), F.col("label")).alias("score_id"),
        "wallet",
        F.lit(0).cast(SCORE).alias("score"),
    )
