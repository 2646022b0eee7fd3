"""Stored token holdings that follow each load: only what new transfers touch is read and written.

Balances and owners are kept as rows with the ``version`` that wrote them; the newest row of a key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions import amounts as A
from walletlens.operators.tokens import last_receivers, net_limbs, nft_owners, tokens_where
from walletlens.sources.tables import TRANSFER_KEY

BALANCES, OWNERS = "fungible_holdings", "nft_holdings"
BALANCE_KEY = ["chain", "token_address", "wallet"]
OWNER_KEY = ["chain", "token_address", "token_id"]
_LIMBS = ["_l0", "_l1", "_l2"]


def _of_kind(transfers: DataFrame, registry: DataFrame, fungible: bool) -> DataFrame:
    tokens = tokens_where(registry, F.col("is_erc20") == F.lit(fungible))
    return transfers.join(tokens, ["chain", "token_address"], "left_semi")


def first_holdings(transfers: DataFrame, registry: DataFrame, blacklist: DataFrame) -> dict[str, DataFrame]:
    """All balances and owners, counted from ``transfers``, which may hold copies."""
    balances = net_limbs(_of_kind(transfers, registry, True).dropDuplicates(TRANSFER_KEY), ["chain", "token_address"])
    zero = [F.lit(0).cast(A.LIMB).alias(f"{limb}_before") for limb in _LIMBS]
    return {
        BALANCES: balances.select(*BALANCE_KEY, *_LIMBS, *zero, F.lit(0).alias("version")),
        OWNERS: nft_owners(transfers, registry, blacklist).select(
            *OWNER_KEY, "wallet", F.lit(None).cast("string").alias("wallet_before"), F.lit(0).alias("version")),
    }


def newest(rows: DataFrame, keys: list[str], values: list[str], touched: DataFrame | None = None) -> DataFrame:
    """The newest stored row of every key, or only of the keys in ``touched``."""
    if touched is not None:
        rows = rows.join(touched.select(*keys), keys, "left_semi")
    return rows.groupBy(*keys).agg(F.max(F.struct("version", *values)).alias("row")).select(
        *keys, *[F.col(f"row.{name}").alias(name) for name in values])


def changed_holdings(balances: DataFrame, owners: DataFrame, moved: DataFrame, registry: DataFrame, blacklist: DataFrame,
                     version: int) -> dict[str, DataFrame]:
    """The balances and owners that the transfers ``moved`` change, with what they were before.

    ``moved`` holds the new transfers, each once. They are newer than all that ``balances`` and ``owners`` know.
    """
    delta = net_limbs(_of_kind(moved, registry, True), ["chain", "token_address"]).where(A.sign_of(*A.limb_cols()) != 0)
    stored = newest(balances, BALANCE_KEY, _LIMBS, delta).withColumnsRenamed({limb: f"{limb}_before" for limb in _LIMBS})
    before = {limb: F.coalesce(f"{limb}_before", F.lit(0).cast(A.LIMB)) for limb in _LIMBS}
    sums = A.normalized(*[F.col(limb) + before[limb] for limb in _LIMBS])
    received = last_receivers(_of_kind(moved, registry, False))
    barred = blacklist.select("chain", F.col("address").alias("wallet"), F.lit(True).alias("barred"))
    owned = received.join(barred, ["chain", "wallet"], "left").select(
        *OWNER_KEY, F.when(F.col("barred").isNull(), F.col("wallet")).alias("wallet"))
    owned_before = newest(owners, OWNER_KEY, ["wallet"], received).withColumnRenamed("wallet", "wallet_before")
    return {
        BALANCES: delta.join(stored, BALANCE_KEY, "left").select(
            *BALANCE_KEY, *[part.cast(A.LIMB).alias(limb) for part, limb in zip(sums, _LIMBS)],
            *[value.alias(f"{limb}_before") for limb, value in before.items()], F.lit(version).alias("version")),
        OWNERS: owned.join(owned_before, OWNER_KEY, "left").where(~F.col("wallet").eqNullSafe(F.col("wallet_before"))).select(
            *OWNER_KEY, "wallet", "wallet_before", F.lit(version).alias("version")),
    }


def change_list(balances: DataFrame, owners: DataFrame) -> DataFrame:
    """Changed holdings as ``amount_before`` and ``amount_after``; an NFT that moves has a row for each owner."""
    text = lambda suffix: A.to_text(*[F.col(f"{limb}{suffix}") for limb in _LIMBS])
    side = lambda column, before, after: F.struct(
        F.col(column).alias("wallet"), F.lit(before).alias("amount_before"), F.lit(after).alias("amount_after"))
    return balances.select("chain", "token_address", F.lit("").alias("token_id"), "wallet", text("_before").alias("amount_before"),
                           text("").alias("amount_after")).unionByName(
        owners.select(*OWNER_KEY, F.inline(F.array(side("wallet_before", "1", "0"), side("wallet", "0", "1")))).where(
            F.col("wallet").isNotNull()))


def stored_balances(balances: DataFrame) -> DataFrame:
    """Current fungible balances: ``chain``, ``token_address``, ``wallet``, ``balance``."""
    return newest(balances, BALANCE_KEY, _LIMBS).select(*BALANCE_KEY, A.to_text(*A.limb_cols()).alias("balance"))


def stored_owners(owners: DataFrame) -> DataFrame:
    """Current owners of NFTs: ``chain``, ``token_address``, ``token_id``, ``wallet``."""
    return newest(owners, OWNER_KEY, ["wallet"]).where(F.col("wallet").isNotNull())
