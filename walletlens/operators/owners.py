"""Who stands behind wallets: where their first money came from, and which of them one person uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.addresses import not_blank
from walletlens.operators.paths import followed, groups_by_shared_keys


def first_fundings(transactions: DataFrame, contract_set: DataFrame) -> DataFrame:
    """``chain, wallet, funder, funded``: the earliest payment to each address that is no contract.

    ``funded`` is the payment's place on the chain. Payments to oneself and failed ones don't count.
    """
    to, sender = F.col("to_address"), F.col("from_address")
    paid = transactions.where((F.col("value") > 0) & (F.col("receipt_status") == 1) & not_blank(to) & (to != sender))
    place = F.struct("block_number", "transaction_index", "hash")
    first = paid.groupBy("chain", to.alias("wallet")).agg(F.min_by("from_address", place).alias("funder"),
                                                          F.min(place).alias("funded"))
    return first.join(contract_set.withColumnRenamed("address", "wallet"), ["chain", "wallet"], "left_anti")


def funding_origins(transactions: DataFrame, contract_set: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Follow each wallet's first funding back to its origin: ``chain, wallet, funder, origin, steps``.

    A path ends at a blacklisted address, such as an exchange, at one that was never funded, and at one that was
    first funded only after it had passed money on. So it always leads back in time and can't run in a circle.
    Only addresses that some path passes through are followed; the others join their funder's path at the end.
    """
    first = first_fundings(transactions, contract_set).checkpoint()
    passed = first.join(blacklist.withColumnRenamed("address", "wallet"), ["chain", "wallet"], "left_anti").select(
        "chain", F.col("wallet").alias("funder"), F.col("funded").alias("before"))
    links = first.join(passed, ["chain", "funder"], "left").select(
        "chain", "wallet", "funder", F.coalesce(F.col("before") < F.col("funded"), F.lit(False)).alias("open")).checkpoint()
    between = links.where("open").select("chain", F.col("funder").alias("wallet")).distinct()
    paths = followed(links.join(between, ["chain", "wallet"], "left_semi").select(
        F.struct("chain", "wallet").alias("node"), F.struct("chain", F.col("funder").alias("wallet")).alias("at"),
        F.lit(1).alias("steps"), "open"))
    ends = paths.select(F.col("node.chain").alias("chain"), F.col("node.wallet").alias("funder"),
                        F.col("at.wallet").alias("origin"), "steps", F.lit(True).alias("open"))
    return links.join(ends, ["chain", "funder", "open"], "left").select(
        "chain", "wallet", "funder", F.coalesce("origin", "funder").alias("origin"),
        (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("steps"))


def wallet_identities(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Wallets grouped into persons by shared emails or handles, in any letter case: ``wallet, person, wallets``.

    ``users`` are rows with an email in ``name``; ``profiles`` is one social profile per wallet. A person is
    named after the smallest of their addresses.
    """
    def keys(rows: DataFrame, column: str, kind: str) -> DataFrame:
        return rows.where(not_blank(F.col(column)) & not_blank(F.col("address"))).select(
            F.lower("address").alias("node"), F.concat(F.lit(kind), F.lower(column)).alias("key"))

    groups = groups_by_shared_keys(keys(users, "name", "email ").unionByName(keys(profiles, "twitter_username", "handle ")))
    sizes = groups.groupBy("least").agg(F.count("*").alias("wallets")).checkpoint()
    return groups.join(sizes, "least").select(F.col("node").alias("wallet"), F.col("least").alias("person"), "wallets")
