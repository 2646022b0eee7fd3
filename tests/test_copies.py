"""Transfers and transactions that landed twice count once; rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from walletlens.operators.labels import hunter_candidates, label_nonhuman


def _moves(spark, sender: str, receiver: str, n: int, copies: int = 1):
    rows = spark.range(n).select(
        F.lit("ethereum").alias("chain"), F.concat_ws("-", F.lit(sender), F.lit(receiver), "id").alias("hash"),
        F.lit(sender).alias("from_address"), F.lit(receiver).alias("to_address"))
    return rows.withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_c")


def test_copies_do_not_make_a_hunter(spark):
    rows = _moves(spark, "mint", "hunter", 1001).unionByName(_moves(spark, "hunter", "buyer", 900)).unionByName(
        _moves(spark, "mint", "twice", 600, 2)).unionByName(_moves(spark, "twice", "buyer", 500, 2))
    transfers = rows.withColumnRenamed("hash", "transaction_hash").withColumns({"log_index": F.lit(1), "token_address": F.lit("nft")})
    registry = spark.createDataFrame([("ethereum", "nft", False, True)], "chain string, address string, is_erc20 boolean, is_erc721 boolean")
    got = hunter_candidates(transfers, registry, registry.select("chain", "address")).collect()
    assert [(r["address"], r["in_count"], r["out_count"]) for r in got] == [("hunter", 1001, 900)]


def test_copies_do_not_make_a_bot(spark):
    rows = _moves(spark, "bot", "shop", 3001).unionByName(_moves(spark, "twice", "shop", 1600, 2)).unionByName(
        _moves(spark, "shop", "bot", 1)).unionByName(_moves(spark, "shop", "twice", 1))
    counts = spark.createDataFrame([("ethereum", "bot", 1), ("ethereum", "twice", 1)], "chain string, address string, nfts_count long")
    labels = spark.createDataFrame([], "chain string, address string, label string")
    got = label_nonhuman(rows, counts, labels, spark.createDataFrame([], "address string")).collect()
    assert [r["address"] for r in got] == ["bot"]
