"""Behavioural and audience labels of wallets.

Each ``label_*`` returns a set of addresses (``(chain, address)`` or, for
cross-chain labels, ``address``). ``wallet_labels`` gathers them into one
sorted array per wallet and chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.addresses import CHAINS
from walletlens.operators.tokens import drop_contract_wallets, tokens_where
from walletlens.sources.tables import TRANSFER_KEY

# Interest score id and the audience label it turns into.
AUDIENCE_LABELS = {
    "developers_score": "audience:developers",
    "crypto_natives_score": "audience:early_adopters",
    "defi_score": "audience:defi",
    "gaming_score": "audience:gaming",
    "art_score": "audience:culture:art",
    "fashion_score": "audience:culture:fashion",
    "luxury_score": "audience:culture:luxury",
    "music_score": "audience:culture:music",
    "professional_score": "audience:professional",
    "investor_score": "audience:investor",
    "donor_score": "audience:donor",
}


def label_whale(caps: DataFrame, threshold: int = 100_000) -> DataFrame:
    return caps.where(F.col("wallet_usd_cap") > threshold).select("chain", "address")


def label_voter(votes: DataFrame) -> DataFrame:
    return votes.select(F.lower("voter").alias("address")).distinct()


def label_influencer(profiles: DataFrame, threshold: int = 3000) -> DataFrame:
    return profiles.where(F.col("twitter_followers_count") > threshold).select("address").distinct()


def hunter_candidates(transfers: DataFrame, registry: DataFrame, contract_set: DataFrame) -> DataFrame:
    """Non-contract wallets with > 1000 ERC-721 receipts that pass most of them on.

    ``(in - out) / out < 0.75`` is tested as ``4 * (in - out) < 3 * out`` in integers. ``transfers`` may hold
    copies: they can only raise a count, so wallets without enough receipts are left out before copies are removed.
    """
    nfts = tokens_where(registry, F.col("is_erc721") == F.lit(True))
    kept = transfers.join(nfts, ["chain", "token_address"], "left_semi")
    # At most transfers / 1000 wallets.
    busy = kept.groupBy(F.col("chain").alias("_chain"), F.col("to_address").alias("_address")).agg(
        F.count("*").alias("_n")).where(F.col("_n") > 1000)
    legs = kept.select(
        *TRANSFER_KEY,
        F.explode(
            F.array(
                F.struct(F.col("to_address").alias("address"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("from_address").alias("address"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("_l"),
    ).select(*TRANSFER_KEY, "_l.*").join(
        F.broadcast(busy), F.col("chain").eqNullSafe(F.col("_chain")) & F.col("address").eqNullSafe(F.col("_address")), "left_semi"
    ).dropDuplicates([*TRANSFER_KEY, "i"])
    counts = legs.groupBy("chain", "address").agg(
        F.sum("i").cast("bigint").alias("in_count"), F.sum("o").cast("bigint").alias("out_count")
    )
    hunters = counts.where(
        (F.col("in_count") > 1000)
        & (F.col("in_count") >= F.col("out_count"))
        & (F.col("out_count") >= 1)
        & (4 * (F.col("in_count") - F.col("out_count")) < 3 * F.col("out_count"))
    )
    return drop_contract_wallets(hunters, contract_set, "address")


def label_hunter(candidates: DataFrame, caps: DataFrame, influencers: DataFrame,
                 max_cap: int = 1000) -> DataFrame:
    """Cross-chain: a candidate anywhere, total cap <= ``max_cap`` (a cap row is required), not an influencer."""
    total = caps.groupBy("address").agg(F.sum("wallet_usd_cap").alias("_cap")).where(
        F.col("_cap") <= max_cap
    )
    return candidates.select("address").distinct().join(total, "address", "left_semi").join(
        influencers, "address", "left_anti"
    )


def label_nonhuman(
    transactions: DataFrame,
    nft_counts: DataFrame,
    audience_labels: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Bot-like senders; counts come from a two-level aggregate over distinct transactions.

    ``transactions`` may hold copies. They can only raise a count, so they are removed only from the
    transactions of addresses that sent enough with them.
    """
    # At most transactions / 3000 senders.
    busy = F.broadcast(transactions.groupBy("chain", "from_address").agg(F.count("*").alias("_n")).where(F.col("_n") > 3000))
    transactions = transactions.select("chain", "hash", "from_address", "to_address").join(
        busy.select("chain", "from_address", F.lit(True).alias("_sends")), ["chain", "from_address"], "left").join(
        busy.select("chain", F.col("from_address").alias("to_address"), F.lit(True).alias("_receives")), ["chain", "to_address"], "left"
    ).where("_sends or _receives").dropDuplicates(["chain", "hash"])
    pair = transactions.groupBy("chain", "from_address", "to_address").agg(F.count("*").alias("n"))
    sent = pair.groupBy("chain", F.col("from_address").alias("address")).agg(
        F.sum("n").alias("sent"), F.max("n").alias("top")
    )
    received = transactions.where(F.col("to_address").isNotNull()).groupBy(
        "chain", F.col("to_address").alias("address")
    ).agg(F.count("*").alias("received"))
    odd_nfts = nft_counts.where((F.col("nfts_count") < 5) | (F.col("nfts_count") > 300)).select(
        "chain", "address"
    )
    early = audience_labels.where(F.col("label") == "audience:early_adopters").select("chain", "address")
    bots = sent.where(F.col("sent") > 3000).where(5 * F.col("top") > 4 * F.col("sent")).join(
        received, ["chain", "address"]
    ).where((F.col("received") >= 1) & (F.col("sent") > 10 * F.col("received")))
    return (
        bots.join(odd_nfts, ["chain", "address"], "left_semi")
        .join(early, ["chain", "address"], "left_anti")
        .join(profiles.select("address"), "address", "left_anti")
        .select("chain", "address")
    )


def label_nft_trader(trades: DataFrame, contract_set: DataFrame, min_trades: int = 5) -> DataFrame:
    counts = trades.groupBy("address").agg(
        F.count_if(F.col("side") == "buy").alias("buys"),
        F.count_if(F.col("side") == "sell").alias("sells"),
    )
    return counts.where((F.col("buys") >= min_trades) | (F.col("sells") >= min_trades)).select(
        "address"
    ).join(contract_set.select("address"), "address", "left_anti")


def label_passive(receivers: DataFrame, last_out: DataFrame) -> DataFrame:
    return receivers.select("address").distinct().join(
        last_out.select("address"), "address", "left_anti"
    )


def label_zombie(last_out: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Senders whose last send is at or before the chain's cutoff on every chain they used."""
    joined = last_out.join(F.broadcast(cutoffs), "chain", "left")
    cut = F.coalesce(F.col("cutoff"), F.lit(-1))
    return joined.groupBy("address").agg(F.bool_and(F.col("block_number") <= cut).alias("_z")).where(
        "_z"
    ).select("address")


def audience_labels(scores: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """``(chain, address, label)`` for passed interest scores, via a literal map (no join)."""
    mapping = mapping or AUDIENCE_LABELS
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return scores.select(
        "chain", F.col("wallet").alias("address"), lookup[F.col("score_id")].alias("label")
    ).where(F.col("label").isNotNull()).distinct()


def on_every_chain(addresses: DataFrame, label: str, chains=CHAINS) -> DataFrame:
    """A cross-chain label repeated on each chain (a generator, not a join)."""
    return addresses.select(
        F.explode(F.array(*[F.lit(c) for c in chains])).alias("chain"),
        "address",
        F.lit(label).alias("label"),
    )


def wallet_labels(
    whale: DataFrame,
    nonhuman: DataFrame,
    voter: DataFrame,
    influencer: DataFrame,
    hunter: DataFrame,
    nft_trader: DataFrame,
    passive: DataFrame,
    zombie: DataFrame,
    audiences: DataFrame,
    chains=CHAINS,
) -> DataFrame:
    """Sorted distinct labels per (chain, address); at most 19 labels, so the set is bounded."""
    parts = [
        whale.select("chain", "address", F.lit("whale").alias("label")),
        nonhuman.select("chain", "address", F.lit("nonhuman").alias("label")),
        on_every_chain(voter, "voter", chains),
        on_every_chain(influencer, "influencer", chains),
        on_every_chain(hunter, "hunter", chains),
        on_every_chain(nft_trader, "nft_trader", chains),
        on_every_chain(passive, "passive", chains),
        on_every_chain(zombie, "zombie", chains),
        audiences.select("chain", "address", "label"),
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("chain", "address").agg(
        F.sort_array(F.collect_set("label")).alias("labels")
    )


# Voters as plain SQL: every distinct lower-cased voter.
VOTERS_SQL = """
SELECT DISTINCT lower(voter) AS address FROM votes
"""

# Passive wallets as plain SQL: received a transaction, never sent anything on any chain.
PASSIVE_SQL = """
SELECT DISTINCT to_address AS address
FROM chain_txs
WHERE to_address IS NOT NULL AND to_address <> ''
  AND to_address NOT IN (
    SELECT from_address FROM chain_txs WHERE from_address IS NOT NULL
    UNION SELECT from_address FROM token_transfers WHERE from_address IS NOT NULL
  )
"""
