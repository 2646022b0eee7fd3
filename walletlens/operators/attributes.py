"""Wallet attributes: narrow ``(chain, address, value)`` tables, one per attribute.

All are single aggregates keyed by address, so hot senders (exchanges, bots,
the zero address) are handled by partial aggregation rather than a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.addresses import not_blank
from walletlens.functions.timecut import after_cutoff

# Stand-in token given to wallets on the extra member list.
MEMBER_TOKEN = "0x1111111111111111111111111111111111111111"


def first_seen(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Time of the block holding each sender's first transaction (no row if the block is missing)."""
    first = transactions.groupBy("chain", F.col("from_address").alias("address")).agg(
        F.min("block_number").alias("number")
    )
    times = blocks.select("chain", "number", "timestamp")
    return first.join(times, ["chain", "number"]).select(
        "chain", "address", F.col("timestamp").alias("created_at")
    )


def tx_count(transactions: DataFrame) -> DataFrame:
    """Distinct transactions sent per (chain, address), all time; copies count once."""
    return transactions.groupBy("chain", F.col("from_address").alias("address")).agg(
        F.count_distinct("hash").alias("tx_count")
    )


def recent_tx_count(transactions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Distinct transactions sent with ``block_number > cutoff``; idle senders get no row."""
    recent = after_cutoff(transactions.select("chain", "from_address", "hash", "block_number"),
                          cutoffs, inclusive=False)
    return recent.groupBy("chain", F.col("from_address").alias("address")).agg(
        F.count_distinct("hash").alias("last_month_tx_count")
    )


def nft_counts(holdings: DataFrame) -> DataFrame:
    """NFTs held per (chain, wallet): distinct (token, id) per contract type, summed."""
    per_type = holdings.groupBy("chain", "wallet", "contract_type").agg(
        F.count_distinct("token_address", "token_id").alias("n")
    )
    return per_type.groupBy("chain", F.col("wallet").alias("address")).agg(
        F.sum("n").cast("bigint").alias("nfts_count")
    )


def nft_counts_by_standard(holdings: DataFrame) -> DataFrame:
    """NFTs held per (chain, wallet) and token standard; these add up to :func:`nft_counts`."""
    standard = F.when(F.col("contract_type") == "erc721", "erc-721").otherwise("erc-1155").alias("contract_type")
    return holdings.groupBy("chain", F.col("wallet").alias("address"), standard).agg(
        F.count_distinct("token_address", "token_id").alias("nfts_count"))


def whitelist_activity(
    transfers: DataFrame, whitelist: DataFrame, members: DataFrame, member_token: str = MEMBER_TOKEN
) -> DataFrame:
    """Sorted set of whitelisted tokens each address sent or received, plus the member token.

    ``whitelist`` and ``members`` are ``(chain, address)``. The set per address is
    bounded by the size of the whitelist.
    """
    listed = whitelist.select("chain", F.col("address").alias("token_address"))
    touched = transfers.join(listed, ["chain", "token_address"], "left_semi").select(
        "chain",
        "token_address",
        F.explode(F.array("from_address", "to_address")).alias("address"),
    ).distinct()
    member_rows = members.select("chain", "address", F.lit(member_token).alias("token_address"))
    both = touched.unionByName(member_rows)
    return both.groupBy("chain", "address").agg(
        F.sort_array(F.collect_set("token_address")).alias("whitelist_activity")
    )


def receivers(transactions: DataFrame) -> DataFrame:
    """Distinct (chain, to_address) of transactions, without NULL and empty receivers."""
    return transactions.where(not_blank(F.col("to_address"))).select(
        "chain", F.col("to_address").alias("address")
    ).distinct()


def last_outgoing(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Greatest block in which each address sent a transaction or a token."""
    sent = transactions.select("chain", F.col("from_address").alias("address"), "block_number")
    moved = transfers.select("chain", F.col("from_address").alias("address"), "block_number")
    return sent.unionByName(moved).groupBy("chain", "address").agg(
        F.max("block_number").alias("block_number")
    )


def ens_names(names: DataFrame) -> DataFrame:
    """Smallest non-empty ENS name per lower-cased address."""
    kept = names.where(not_blank(F.col("name")) & F.col("address").isNotNull())
    return kept.groupBy(F.lower("address").alias("address")).agg(F.min("name").alias("ens_name"))


def emails(users: DataFrame) -> DataFrame:
    """Smallest non-empty email (``name`` column) per lower-cased address."""
    kept = users.where(not_blank(F.col("name")) & F.col("address").isNotNull())
    return kept.groupBy(F.lower("address").alias("address")).agg(F.min("name").alias("email"))


PROFILE_FIELDS = [
    "twitter_url",
    "twitter_avatar_url",
    "twitter_username",
    "twitter_followers_count",
    "twitter_location",
    "twitter_bio",
    "source",
]
TRUSTED = ["hardcoded", "opensea"]
UNTRUSTED = ["ens", "eth-leaderboard"]


def _pick(rows: DataFrame, order: list[str]) -> DataFrame:
    """First row per address by source rank, then name (NULL last), handle, avatar.

    A ``min`` over a struct whose leading fields are the sort keys, so the choice is
    an aggregate with partial aggregation, safe for a wallet with very many rows.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("source"))
    key = F.struct(
        rank.alias("_rank"),
        F.col("twitter_name").isNull().alias("_name_null"),
        F.col("twitter_name").alias("_name"),
        F.col("twitter_username").alias("_user"),
        F.col("twitter_avatar_url").alias("_avatar"),
        *[F.col(c) for c in PROFILE_FIELDS],
    )
    picked = rows.groupBy(F.col("wallet_address").alias("address")).agg(F.min(key).alias("_p"))
    return picked.select("address", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_FIELDS])


def social_profiles(meta: DataFrame, banned: DataFrame) -> DataFrame:
    """One profile per wallet: trusted sources first; untrusted rows may not reuse a trusted handle."""
    banned_l = banned.where(F.col("name").isNotNull()).select(F.lower("name").alias("_h")).distinct()
    base = meta.where(not_blank(F.col("twitter_username"))).withColumn(
        "_h", F.lower("twitter_username")
    ).join(banned_l, "_h", "left_anti").drop("_h")
    trusted = _pick(base.where(F.col("source").isin(TRUSTED)), TRUSTED)
    handles = trusted.select("twitter_username").distinct()
    rest = base.where(F.col("source").isin(UNTRUSTED)).join(
        trusted.select(F.col("address").alias("wallet_address")), "wallet_address", "left_anti"
    ).join(handles, "twitter_username", "left_anti")
    untrusted = _pick(rest, UNTRUSTED)
    return trusted.unionByName(untrusted)


# What the attribute queries return, stated as plain SQL over the raw tables.
TX_COUNT_SQL = """
SELECT chain, from_address AS address, COUNT(DISTINCT hash) AS tx_count
FROM chain_txs
GROUP BY chain, from_address
"""

RECEIVERS_SQL = """
SELECT DISTINCT chain, to_address AS address
FROM chain_txs
WHERE to_address IS NOT NULL AND to_address <> ''
"""

FIRST_SEEN_SQL = """
WITH first_block AS (
  SELECT chain, from_address, MIN(block_number) AS number
  FROM chain_txs
  GROUP BY chain, from_address
),
block_times AS (
  SELECT DISTINCT chain, number, timestamp FROM blocks
)
SELECT f.chain, f.from_address AS address, b.timestamp AS created_at
FROM first_block f
JOIN block_times b ON b.chain = f.chain AND b.number = f.number
"""

ENS_NAMES_SQL = """
SELECT lower(address) AS address, MIN(name) AS ens_name
FROM address_lists
WHERE list_kind = 'ens_name' AND address IS NOT NULL AND name IS NOT NULL AND name <> ''
GROUP BY lower(address)
"""

EMAILS_SQL = """
SELECT lower(address) AS address, MIN(name) AS email
FROM address_lists
WHERE list_kind = 'user_email' AND address IS NOT NULL AND name IS NOT NULL AND name <> ''
GROUP BY lower(address)
"""

LAST_OUTGOING_SQL = """
SELECT chain, address, MAX(block_number) AS block_number FROM (
  SELECT chain, from_address AS address, block_number FROM chain_txs
  UNION ALL SELECT chain, from_address, block_number FROM token_transfers
)
GROUP BY chain, address
"""
