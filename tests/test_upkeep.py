"""Nightly data tests, warehouse exports, user reloads and counts per token standard."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalized, spark_rows
from tests.test_loading import changed_tables
from walletlens.operators.data_tests import TableTests, run_tests
from walletlens.plans import maintenance, models
from walletlens.sources.exports import read_export
from walletlens.sources.store import TableStore
from walletlens.sources.users import reload_users


def test_failures_are_counted_per_chain_within_their_scope(spark):
    rows = [("ethereum", "0xa", 5), ("ethereum", "0xa", 5), ("ethereum", "b", -1), ("ethereum", None, 6), ("ethereum", None, 99),
            ("polygon", "0xa", None), ("other", "x", 1), ("ethereum", "bad", -7)]
    table = spark.createDataFrame(rows, "chain string, address string, block int")
    blocks = spark.createDataFrame([("ethereum", 5), ("ethereum", 5), ("polygon", 99), ("ethereum", -7)], "chain string, number int")
    report = run_tests([
        ("t", TableTests(table, ["address"], ["address"], unique="address", ranges={"block": F.col("block") < 0}, block="block",
                         tolerated={"not_null:t.address": 1}, scope=F.coalesce(F.col("block") > -5, F.lit(True)))),
        ("empty", TableTests(table.limit(0), ["address"]))], blocks)
    got = {(r["chain"], r["check"]): (r["failures"], r["tolerated"], r["passed"]) for r in report.collect()}
    assert got == {
        ("ethereum", "not_null:t.address"): (2, 1, False), ("ethereum", "starts_0x:t.address"): (1, 0, False),
        ("ethereum", "range:t.block"): (1, 0, False), ("ethereum", "references:t.block"): (3, 0, False), ("ethereum", "unique:t.address"): (1, 0, False),
        ("polygon", "not_null:t.address"): (0, 1, True), ("polygon", "starts_0x:t.address"): (0, 0, True), ("polygon", "range:t.block"): (0, 0, True),
        ("polygon", "references:t.block"): (1, 0, False), ("polygon", "unique:t.address"): (0, 0, True),
        ("ethereum", "not_null:empty.address"): (0, 0, True), ("polygon", "not_null:empty.address"): (0, 0, True)}


def test_a_failed_nightly_check_stops_publishing(spark, small, tmp_path):
    blocks = spark.read.parquet(f"{small}/blocks.parquet").withColumn("base_fee_per_gas", F.coalesce("base_fee_per_gas", F.lit(1)))
    landed = spark.read.parquet(f"{small}/chain_txs.parquet").select("chain", "block_number").unionByName(
        spark.read.parquet(f"{small}/traces.parquet").select("chain", "block_number")).unionByName(
        spark.read.parquet(f"{small}/token_transfers.parquet").select("chain", "block_number")).distinct()
    missing = landed.withColumnRenamed("block_number", "number").join(blocks, ["chain", "number"], "left_anti")
    filled = blocks.unionByName(missing, allowMissingColumns=True).withColumns(
        {"base_fee_per_gas": F.coalesce("base_fee_per_gas", F.lit(1)), "hash": F.coalesce("hash", F.lit("0x1")), "miner": F.coalesce("miner", F.lit("0x2"))})
    good = changed_tables(small, tmp_path / "good", blocks=filled)
    bad = changed_tables(small, tmp_path / "bad", blocks=filled.withColumn("miner", F.lit("nobody")))
    for root, passes in ((good, True), (bad, False)):
        store = TableStore(spark, str(tmp_path / f"store-{passes}"))
        report = maintenance.nightly_data_tests(spark, root, store=store)
        assert report.where("not passed").isEmpty() == passes
        assert (store.read("attributes/tx_count") is not None) == passes


def test_exports_continue_from_their_marks(spark, odd, tmp_path):
    as_of = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    folder = str(tmp_path / "exports")
    once = maintenance.warehouse_export_runs(spark, odd, as_of, 4).collect()
    halves = [r for end in (2, 0) for r in maintenance.warehouse_export_runs(
        spark, odd, as_of - dt.timedelta(days=end), 2, folder).collect()]
    assert normalized(map(tuple, once)) == normalized(map(tuple, halves))
    limits = {r["chain"]: r["n"] for r in spark.read.parquet(f"{odd}/blocks.parquet").where(F.col("timestamp") < F.lit(as_of)).groupBy(
        "chain").agg(F.max("number").alias("n")).collect()}
    for entity, table, block in (("transactions", "chain_txs", "block_number"), ("blocks", "blocks", "number")):
        rows = spark.read.parquet(f"{odd}/{table}.parquet")
        due = [tuple(r) for r in rows.collect() if r[block] is not None and r[block] <= limits.get(r["chain"], -1)]
        back = read_export(rows, f"{folder}/{entity}").select(*rows.columns)
        assert normalized(spark_rows(back)) == normalized(due)
        assert sum(r["exported_rows"] for r in once if r["entity"] == entity) == len(due)


def test_a_reload_leaves_no_former_users(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    spark.createDataFrame([("1", "a@x", " 0xAB"), ("1", "a@x", " 0xab"), ("2", " ", None)], "uid string, mail string, address string").write.parquet(first)
    spark.createDataFrame([("0xCD", "3", "c@x"), (" 0xAB", "1", "a@x")], "wallet string, id string, email string").write.parquet(second)
    names = {first: {"uid": "id", "mail": "email"}, second: {"wallet": "address"}}
    want = [("1", "a@x", " 0xab"), ("2", " ", None), ("3", "c@x", "0xcd")]
    for _ in range(2):
        assert sorted(map(tuple, reload_users(store, names).collect())) == want
    assert sorted(map(tuple, reload_users(store, {second: names[second]}).collect())) == [want[0], want[2]]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_counts_per_standard_add_up(spark, request, which):
    root = request.getfixturevalue(which)
    parts = models.nft_counts_by_standard(spark, root)
    assert {r[0] for r in parts.select("contract_type").distinct().collect()} <= {"erc-721", "erc-1155"}
    total = parts.groupBy("chain", "address").agg(F.sum("nfts_count").alias("nfts_count"))
    assert normalized(spark_rows(total)) == normalized(spark_rows(models.nft_counts(spark, root)))
