"""Claimed audiences (holders of user-registered contracts) and the audience table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions import amounts as A
from walletlens.functions.addresses import CHAINS
from walletlens.operators.tokens import drop_contract_wallets, last_receivers, net_limbs
from walletlens.sources.tables import TRANSFER_KEY

CROSS_CHAIN = "cross-chain"


def only_people(df: DataFrame, contract_set: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Rows whose wallet is neither a contract nor blacklisted on its chain."""
    df = drop_contract_wallets(df, contract_set)
    return df.join(blacklist.select("chain", F.col("address").alias("wallet")), ["chain", "wallet"], "left_anti")


def claimed_contracts(claims: DataFrame, fungible: bool) -> DataFrame:
    return claims.where(F.col("is_fungible") == F.lit(fungible)).select(
        "chain", F.col("address").alias("token_address")
    ).distinct()


def claimed_fungible(transfers: DataFrame, claims: DataFrame, contract_set: DataFrame,
                     blacklist: DataFrame) -> DataFrame:
    """Positive holders (exact balance) of claimed fungible contracts."""
    kept = transfers.join(claimed_contracts(claims, True), ["chain", "token_address"], "left_semi")
    sums = net_limbs(kept, ["chain", "token_address"])
    pos = sums.where(A.sign_of(*A.limb_cols()) > 0).select(
        "chain", "wallet", "token_address", A.to_text(*A.limb_cols()).alias("balance")
    )
    return only_people(pos, contract_set, blacklist)


def claimed_nft(owners: DataFrame, claims: DataFrame, contract_set: DataFrame,
                blacklist: DataFrame) -> DataFrame:
    kept = owners.join(claimed_contracts(claims, False), ["chain", "token_address"], "left_semi")
    return only_people(kept.select("chain", "wallet", "token_address"), contract_set, blacklist).distinct()


def claimed_items(multi_transfers: DataFrame, claims: DataFrame) -> DataFrame:
    """Transfers of claimed fungible ERC-1155 contracts that move something other than token 0."""
    return multi_transfers.join(claimed_contracts(claims, True), ["chain", "token_address"], "left_semi").where(
        (A.canonical_u256(F.col("value")) != "0") & (A.canonical_u256(F.col("token_id")) != "0")
    )


def claimed_multi_token(multi_transfers: DataFrame, claims: DataFrame, contract_set: DataFrame,
                        blacklist: DataFrame) -> DataFrame:
    """Sum of positive per-id nets per (chain, token, wallet) for claimed fungible ERC-1155 contracts."""
    per_id = net_limbs(claimed_items(multi_transfers, claims), ["chain", "token_address", "token_id"])
    pos = per_id.where(A.sign_of(*A.limb_cols()) > 0)
    h, m, lo = A.normalized(*A.limb_cols())
    pos = pos.select("chain", "token_address", "wallet", h.alias("_l0"), m.alias("_l1"), lo.alias("_l2"))
    total = pos.groupBy("chain", "token_address", "wallet").agg(*A.signed_sum_columns()).select(
        "chain", "wallet", "token_address", A.to_text(*A.limb_cols()).alias("balance")
    )
    return only_people(total, contract_set, blacklist)


def all_claimed(fungible: DataFrame, nft: DataFrame, multi: DataFrame) -> DataFrame:
    cols = ["chain", "token_address", F.col("wallet").alias("address")]
    return (
        fungible.select(*cols, F.lit("erc20").alias("contract_type"))
        .unionByName(nft.select(*cols, F.lit("erc721").alias("contract_type")))
        .unionByName(multi.select(*cols, F.lit("erc1155").alias("contract_type")))
        .distinct()
    )


def claimed_export(claimed: DataFrame) -> DataFrame:
    """Serving form: one row per chain, contract and wallet; upper-case chain, binary wallet."""
    return claimed.select(
        F.upper("chain").alias("chain"),
        "token_address",
        F.unhex(F.substring("address", 3, 40)).alias("wallet_b"),
    ).distinct()


def single_claimed(transfers: DataFrame, chain: str, contract: str, is_fungible: bool,
                   contract_set: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Holders of one contract straight from transfers, which may hold repeated rows.

    Rows of other contracts are filtered out in the Parquet scan, before copies are removed.
    """
    token = contract.strip().lower()
    one = transfers.where((F.col("chain") == chain.strip().lower()) & (F.col("token_address") == token))
    one = one.dropDuplicates(TRANSFER_KEY)
    if is_fungible:
        sums = net_limbs(one, ["chain", "token_address"])
        holders = sums.where(A.sign_of(*A.limb_cols()) > 0).select("chain", "wallet", "token_address")
    else:
        holders = last_receivers(one).select("chain", "wallet", "token_address")
    return only_people(holders, contract_set, blacklist).select("wallet", "token_address").distinct()


def validate_claims(requests: DataFrame, contract_set: DataFrame, claims: DataFrame,
                    chains=CHAINS) -> DataFrame:
    """First failing check per request: address shape, chain, contract exists, not yet claimed."""
    req = requests.select(
        F.col("list_id").alias("request_id"), F.lower("chain").alias("chain"), F.lower("address").alias("address")
    ).distinct()
    known = contract_set.select("chain", "address").distinct().withColumn("_known", F.lit(True))
    taken = claims.select("chain", "address").distinct().withColumn("_taken", F.lit(True))
    checked = req.join(known, ["chain", "address"], "left").join(taken, ["chain", "address"], "left")
    reason = (
        F.when(~F.coalesce(F.col("address").rlike("^0x[0-9a-f]{40}$"), F.lit(False)), F.lit("invalid_address"))
        .when(~F.coalesce(F.col("chain").isin(list(chains)), F.lit(False)), F.lit("unknown_chain"))
        .when(F.col("_known").isNull(), F.lit("unknown_contract"))
        .when(F.col("_taken").isNotNull(), F.lit("already_claimed"))
    )
    return checked.select("request_id", "chain", "address", reason.alias("reject_reason"))


def first_claims(checked: DataFrame, times: DataFrame) -> DataFrame:
    """Let only the first accepted request for a contract through; the others find it claimed.

    ``checked`` comes from :func:`validate_claims`, ``times`` has the ``requested_at`` of every ``request_id``;
    requests at the same time go by their id.
    """
    good = checked.where("reject_reason is null").join(times, "request_id")
    first = good.groupBy("chain", "address").agg(F.min(F.struct("requested_at", "request_id"))["request_id"].alias("request_id"))
    return checked.join(first.select("request_id", F.lit(True).alias("_first")), "request_id", "left").select(
        "request_id", "chain", "address", F.when(F.col("reject_reason").isNull() & F.col("_first").isNull(), "already_claimed")
        .otherwise(F.col("reject_reason")).alias("reject_reason"))


def all_audiences(scores: DataFrame, claimed: DataFrame, last_events: DataFrame,
                  fixed_lists: DataFrame) -> DataFrame:
    """Long table of memberships: AUDIENCE, CLAIMED, ANALYTICS and FIXED_LIST rows, distinct."""
    aud = scores.select(
        F.col("score_id").alias("audience_slug"), F.lit("AUDIENCE").alias("audience_type"), "chain",
        F.col("wallet").alias("address"),
    )
    cla = claimed.select(
        F.col("token_address").alias("audience_slug"), F.lit("CLAIMED").alias("audience_type"), "chain", "address"
    )
    ana = last_events.select(
        F.col("tracker_id").alias("audience_slug"), F.lit("ANALYTICS").alias("audience_type"),
        F.lit(CROSS_CHAIN).alias("chain"), "address",
    )
    fix = fixed_lists.where(F.col("address").isNotNull()).select(
        F.col("list_id").alias("audience_slug"), F.lit("FIXED_LIST").alias("audience_type"),
        F.lit(CROSS_CHAIN).alias("chain"), F.lower("address").alias("address"),
    )
    return aud.unionByName(cla).unionByName(ana).unionByName(fix).distinct()


def requested_holders(transfers: DataFrame, requests: DataFrame, checked: DataFrame, contract_set: DataFrame,
                      blacklist: DataFrame) -> DataFrame:
    """Holders of every accepted claim request at once: ``request_id, chain, token_address, wallet``.

    ``requests`` are the raw request rows (``list_id``, ``is_fungible``), ``checked``
    the output of :func:`validate_claims`. All requests run as one job: the
    transfers are filtered to the requested contracts by a keyed join, fungible
    contracts keep wallets with a positive exact balance, the others keep the last
    receiver of each token id. ``transfers`` may hold copies.
    """
    accepted = checked.where(F.col("reject_reason").isNull()).join(
        requests.select(F.col("list_id").alias("request_id"), "is_fungible"), "request_id"
    ).select("request_id", "chain", F.col("address").alias("token_address"),
             F.coalesce(F.col("is_fungible"), F.lit(False)).alias("is_fungible"))
    wanted = accepted.select("chain", "token_address").distinct()
    moved = transfers.join(wanted, ["chain", "token_address"], "left_semi")
    fungible = accepted.where("is_fungible").drop("is_fungible")
    single = moved.join(fungible.select("chain", "token_address").distinct(), ["chain", "token_address"], "left_semi").dropDuplicates(TRANSFER_KEY)
    balances = net_limbs(single.join(fungible, ["chain", "token_address"]), ["request_id", "chain", "token_address"])
    rich = balances.where(A.sign_of(*A.limb_cols()) > 0).select("request_id", "chain", "token_address", "wallet")
    unique = accepted.where(~F.col("is_fungible")).drop("is_fungible")
    owners = last_receivers(moved.join(unique.select("chain", "token_address").distinct(),
                                       ["chain", "token_address"], "left_semi"))
    owned = owners.join(unique, ["chain", "token_address"]).select("request_id", "chain", "token_address", "wallet")
    holders = only_people(rich.unionByName(owned), contract_set, blacklist)
    return holders.select("request_id", "chain", "token_address", "wallet").distinct()
