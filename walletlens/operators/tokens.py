"""Token ownership: contract registry, NFT owners, ERC-1155 balances, fungible balances.

Ownership is decided with aggregates, not windows: the owner of a token id is
``max_by(to_address, (block_number, log_index, transaction_hash))`` over its
transfers, which Spark computes with partial aggregation, so a hot collection or
a hot receiver never lands whole in one task. Copies of a transfer do not change
a maximum, so ownership needs no de-duplication shuffle; sums do, and take the
de-duplicated transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions import amounts as A
from walletlens.functions.addresses import BURN_ADDRESS, ZERO_ADDRESS, hex_key
from walletlens.functions.timecut import after_cutoff
from walletlens.sources.tables import TRANSFER_KEY


def contract_registry(contracts: DataFrame) -> DataFrame:
    """One row per (chain, address); a non-NULL manual flag beats the detected one."""
    manual = F.col("origin") == "manual"
    return contracts.groupBy("chain", "address").agg(
        F.coalesce(
            F.max(F.when(manual, F.col("is_erc20"))), F.max(F.when(~manual, F.col("is_erc20")))
        ).alias("is_erc20"),
        F.coalesce(
            F.max(F.when(manual, F.col("is_erc721"))), F.max(F.when(~manual, F.col("is_erc721")))
        ).alias("is_erc721"),
    )


def tokens_where(registry: DataFrame, condition) -> DataFrame:
    """``(chain, token_address)`` of registry rows meeting ``condition``."""
    return registry.where(condition).select("chain", F.col("address").alias("token_address"))


def last_receivers(transfers: DataFrame, id_col: str = "value") -> DataFrame:
    """Owner of each (chain, token_address, token id): receiver of the latest transfer."""
    order = F.struct("block_number", "log_index", "transaction_hash")
    return transfers.groupBy("chain", "token_address", F.col(id_col).alias("token_id")).agg(
        F.max_by("to_address", order).alias("wallet")
    )


def nft_owners(transfers: DataFrame, registry: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Current owner of every token of a contract whose registry says ``is_erc20 = false``.

    ``blacklist`` is ``(chain, address)``; a blacklisted owner's row is dropped after
    the owner is chosen (the previous owner does not get it back).
    """
    covered = tokens_where(registry, F.col("is_erc20") == F.lit(False))
    owned = last_receivers(transfers.join(covered, ["chain", "token_address"], "left_semi"))
    owned = owned.join(
        blacklist.select("chain", F.col("address").alias("wallet")), ["chain", "wallet"], "left_anti"
    )
    return owned.select(
        "chain", "wallet", "token_address", "token_id", F.lit(1).cast("int").alias("token_qty")
    )


def drop_contract_wallets(df: DataFrame, contract_set: DataFrame, col: str = "wallet") -> DataFrame:
    """Rows whose ``col`` is not an address with a contracts row on the same chain."""
    return df.join(
        contract_set.select("chain", F.col("address").alias(col)), ["chain", col], "left_anti"
    )


def personal_holdings(owners: DataFrame, contract_set: DataFrame) -> DataFrame:
    return drop_contract_wallets(owners, contract_set)


def signed_legs(transfers: DataFrame, keys: list[str], amount_col: str = "value") -> DataFrame:
    """Two legs per transfer: +amount to ``to_address`` and -amount to ``from_address``.

    The output has ``keys``, ``wallet``, ``block_number`` and the limb columns of
    the signed amount; one ``explode`` keeps it a single scan.
    """
    legs = transfers.select(
        *keys,
        "block_number",
        F.col(amount_col).alias("_amt"),
        F.explode(
            F.array(
                F.struct(F.col("to_address").alias("wallet"), F.lit(1).alias("sign")),
                F.struct(F.col("from_address").alias("wallet"), F.lit(-1).alias("sign")),
            )
        ).alias("_leg"),
    ).select(*keys, "block_number", "_amt", "_leg.wallet", "_leg.sign")
    return A.with_limbs(legs, "_amt", "sign").drop("_amt")


def net_limbs(transfers: DataFrame, keys: list[str]) -> DataFrame:
    """Exact signed sums per ``keys + [wallet]`` as limbs plus the last block touched."""
    legs = signed_legs(transfers, keys)
    return legs.groupBy(*keys, "wallet").agg(
        *A.signed_sum_columns(), F.max("block_number").alias("block_number")
    )


def fungible_balances(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Signed raw-unit balance per (chain, token_address, wallet) over ERC-20 tokens."""
    tokens = tokens_where(registry, F.col("is_erc20") == F.lit(True))
    sums = net_limbs(transfers.join(tokens, ["chain", "token_address"], "left_semi"),
                     ["chain", "token_address"])
    return sums.select(
        "chain", "token_address", "wallet", A.to_text(*A.limb_cols()).alias("balance")
    )


def positive_holders(transfers: DataFrame, keys: list[str]) -> DataFrame:
    """``keys + [wallet, balance]`` where received minus sent is above zero (exact)."""
    sums = net_limbs(transfers, keys)
    return sums.where(A.sign_of(*A.limb_cols()) > 0).select(
        *keys, "wallet", A.to_text(*A.limb_cols()).alias("balance")
    )


def _multi_token_kept(multi_transfers: DataFrame, registry: DataFrame) -> DataFrame:
    excluded = tokens_where(
        registry, (F.col("is_erc20") == F.lit(True)) | (F.col("is_erc721") == F.lit(True))
    )
    return multi_transfers.where(A.canonical_u256(F.col("token_id")) != "0").join(
        excluded, ["chain", "token_address"], "left_anti"
    )


def multi_token_balance_limbs(multi_transfers: DataFrame, registry: DataFrame) -> DataFrame:
    kept = _multi_token_kept(multi_transfers, registry)
    return net_limbs(kept, ["chain", "token_address", "token_id"])


def multi_token_balances(multi_transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Net ERC-1155 balance per (chain, token_address, token_id, wallet), zero and negative kept."""
    sums = multi_token_balance_limbs(multi_transfers, registry)
    return sums.select(
        "chain",
        "token_address",
        "token_id",
        "wallet",
        A.to_text(*A.limb_cols()).alias("token_amount"),
        "block_number",
    )


def multi_token_nfts(multi_transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """ERC-1155 ids with exactly one unit among positive holders other than zero and the contract.

    Positive integer amounts sum to 1 only when there is a single holder with 1,
    so one aggregate per id (count and the single row) decides it.
    """
    sums = multi_token_balance_limbs(multi_transfers, registry)
    kept = sums.where(A.sign_of(*A.limb_cols()) > 0).where(
        (F.col("wallet") != ZERO_ADDRESS) & (F.col("wallet") != F.col("token_address"))
    ).withColumn("_amount", A.to_text(*A.limb_cols()))
    per_id = kept.groupBy("chain", "token_address", "token_id").agg(
        F.count("*").alias("_n"),
        F.max("_amount").alias("_amount"),
        F.max("wallet").alias("wallet"),
        F.max("block_number").alias("block_number"),
    )
    return per_id.where((F.col("_n") == 1) & (F.col("_amount") == "1")).select(
        "chain", "token_address", "token_id", "wallet", "block_number"
    )


def all_holdings(owners: DataFrame, multi_nfts: DataFrame) -> DataFrame:
    """ERC-721 style owners and single-unit ERC-1155 holders, tagged by contract type."""
    cols = ["chain", "wallet", "token_address", "token_id"]
    return owners.select(*cols, F.lit("erc721").alias("contract_type")).unionByName(
        multi_nfts.select(*cols, F.lit("erc1155").alias("contract_type"))
    ).withColumn("token_type", F.lit("nft"))


def nft_holder_pairs(holdings: DataFrame) -> DataFrame:
    """Cross-chain distinct (collection, holder) with a prefix and a binary wallet key."""
    pairs = holdings.select(F.col("token_address").alias("token_contract"), "wallet").distinct()
    return pairs.select(
        F.substring("token_contract", 1, 3).alias("contract_prefix"),
        "token_contract",
        "wallet",
        hex_key(F.col("wallet")).alias("wallet_b"),
    )


def payment_transactions(
    transfers: DataFrame, stablecoins: DataFrame, cutoffs: DataFrame, names=("USDC", "USDT")
) -> DataFrame:
    """Distinct (chain, transaction_hash) moving one of ``names`` with block >= cutoff."""
    coins = stablecoins.where(F.col("name").isin(list(names))).select(
        "chain", F.col("address").alias("token_address")
    ).distinct()
    moved = after_cutoff(
        transfers.select("chain", "token_address", "transaction_hash", "block_number"),
        cutoffs, inclusive=True,
    )
    return moved.join(coins, ["chain", "token_address"], "left_semi").select(
        "chain", "transaction_hash"
    ).distinct()


def nft_trades(
    transfers: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    payments: DataFrame,
    cutoffs: DataFrame,
) -> DataFrame:
    """Buy and sell rows of ERC-721 transfers in paid transactions (native value or stablecoin).

    ``transfers`` may hold copies; the join by transaction brings them together, where they are removed.
    """
    nfts = tokens_where(registry, F.col("is_erc721") == F.lit(True))
    recent = after_cutoff(transfers, cutoffs, inclusive=True).join(
        nfts, ["chain", "token_address"], "left_semi"
    )
    paid_native = transactions.where(F.col("value") > 0).select(
        "chain", F.col("hash").alias("transaction_hash")
    )
    paid = paid_native.unionByName(payments.select("chain", "transaction_hash")).distinct()
    trades = recent.join(paid, ["chain", "transaction_hash"], "left_semi").dropDuplicates(TRANSFER_KEY)
    sides = trades.select(
        "chain",
        "token_address",
        F.col("value").alias("token_id"),
        "transaction_hash",
        "log_index",
        F.explode(
            F.array(
                F.struct(F.lit("buy").alias("side"), F.col("to_address").alias("address")),
                F.struct(F.lit("sell").alias("side"), F.col("from_address").alias("address")),
            )
        ).alias("_s"),
    ).select("chain", "_s.side", "_s.address", "token_address", "token_id",
             "transaction_hash", "log_index")
    return sides.where(~F.col("address").isin(ZERO_ADDRESS, BURN_ADDRESS))
