"""Loads append once, where every model reads them, and stored holdings follow what was loaded."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, normalized, spark_rows
from walletlens.operators import holdings
from walletlens.plans import loading, maintenance, models
from walletlens.sources.loaded import LoadedTables

TRANSFER, SINGLE, BATCH = (
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62",
    "0x4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb")


def changed_tables(root: str, folder: Path, **tables) -> str:
    """A folder like ``root`` in which the given tables are replaced."""
    folder.mkdir()
    for file in os.listdir(root):
        if file.removesuffix(".parquet") not in tables:
            (folder / file).symlink_to(f"{root}/{file}")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# Landed rows per entity with their block, copies once; transfers and contracts are told from logs and traces.
LANDED_SQL = f"""
WITH rows AS (
  SELECT DISTINCT chain, 'blocks' AS entity, number::varchar AS id, number AS block FROM blocks
  UNION SELECT chain, e, hash, block_number FROM chain_txs, (VALUES ('transactions'), ('receipts')) v(e)
  UNION SELECT chain, 'logs', transaction_hash || log_index, block_number FROM logs
  UNION SELECT chain, 'traces', trace_id, block_number FROM traces
  UNION SELECT chain, 'token_transfers', transaction_hash || log_index, block_number FROM logs
        WHERE topics[1] = '{TRANSFER}' AND len(topics) IN (3, 4)
), marks AS (SELECT chain, max(block_number) AS mark FROM token_transfers GROUP BY chain),
made AS (
  SELECT chain, to_address AS id, min(block_number) AS block FROM traces
  WHERE trace_type = 'create' AND status = 1 AND to_address IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT chain, entity, id, block, mark IS NULL OR block > mark AS fresh FROM rows LEFT JOIN marks USING (chain)
  UNION ALL SELECT chain, 'contracts', id, block, NOT EXISTS (
    SELECT 1 FROM contracts c WHERE c.chain = made.chain AND c.address = made.id) FROM made
)
SELECT chain, entity, count(j.id), count(j.id) FILTER (fresh), max(block) FILTER (fresh)
FROM (SELECT DISTINCT chain FROM blocks) CROSS JOIN (VALUES ('blocks'), ('transactions'), ('receipts'), ('logs'), ('traces'),
     ('token_transfers'), ('contracts')) v(entity) LEFT JOIN judged j USING (chain, entity)
GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert normalized(spark_rows(loading.load_chain_batch(spark, root))) == normalized(duck_rows(root, LANDED_SQL))


def test_a_second_load_appends_what_landed_since_and_nothing_twice(spark, small, tmp_path):
    logs = spark.read.parquet(f"{small}/logs.parquet")
    root = changed_tables(small, tmp_path / "tables", logs=logs)
    first = loading.load_batch(LoadedTables.create(spark, root))
    files = {p for p in Path(first.folder).rglob("*.parquet")}
    again = loading.load_batch(LoadedTables(spark, first.folder))
    assert all(again.latest(table).isEmpty() for table, *_ in loading.ENTITIES.values())
    assert files <= {p for p in Path(first.folder).rglob("*.parquet")}

    top, before = first.marks()["ethereum"], again.read("token_transfers").count()
    new = logs.where((F.col("chain") == "ethereum") & (F.size("topics") == 3)).limit(1)
    new.select(*[{"block_number": F.lit(top + 1), "transaction_hash": F.lit("0xnew")}.get(c, F.col(c)).alias(c) for c in logs.columns]
               ).write.mode("append").parquet(f"{root}/logs.parquet")
    new.select(*[{"block_number": F.lit(top), "transaction_hash": F.lit("0xlate")}.get(c, F.col(c)).alias(c) for c in logs.columns]
               ).write.mode("append").parquet(f"{root}/logs.parquet")
    third = loading.load_batch(LoadedTables(spark, first.folder))
    assert [r["transaction_hash"] for r in third.latest("logs").collect()] == ["0xnew"]
    assert "0xlate" in {r["transaction_hash"] for r in third.latest("apart/late_logs").collect()}
    assert third.marks()["ethereum"] == top + 1
    assert spark.read.parquet(f"{root}/token_transfers.parquet").count() < before <= third.read("token_transfers").count()


def test_models_read_what_was_loaded(spark, small):
    loaded = LoadedTables.create(spark, small)
    added = maintenance.ingest_token_transfers(spark, small, loaded)
    assert added.count() > 0 and models.fungible_balances(spark, small).count() < models.fungible_balances(spark, loaded.folder).count()


def test_holding_changes_lead_from_the_old_holdings_to_the_new(spark, odd):
    root = odd
    loaded = LoadedTables.create(spark, root)
    changes = loading.holding_changes_after_load(spark, root, loaded).collect()

    def all_holdings(folder):
        held = {(r["chain"], r["token_address"], "", r["wallet"]): int(r["balance"])
                for r in models.fungible_balances(spark, folder).collect() if r["balance"] != "0"}
        return held | {(r["chain"], r["token_address"], r["token_id"], r["wallet"]): 1 for r in models.nft_owners(spark, folder).collect()}

    old, new = all_holdings(root), all_holdings(loaded.folder)
    want = {(*key, str(old.get(key, 0)), str(new.get(key, 0))) for key in old | new if old.get(key) != new.get(key)}
    assert {tuple(r) for r in changes} == want and len(changes) == len(want) > 0
    sums = defaultdict(int)
    for r in changes:
        sums[r["chain"], r["token_address"], r["token_id"]] += int(r["amount_after"]) - int(r["amount_before"])
    assert not any(total for (_, _, token_id), total in sums.items() if token_id == "")

    again = loading.holding_changes_after_load(spark, root, LoadedTables(spark, loaded.folder))
    assert again.isEmpty()
    stored = LoadedTables(spark, loaded.folder)
    assert normalized(spark_rows(holdings.stored_balances(stored.appended(holdings.BALANCES)))) == normalized(
        spark_rows(models.fungible_balances(spark, loaded.folder)))
    assert normalized(spark_rows(holdings.stored_owners(stored.appended(holdings.OWNERS)))) == normalized(
        spark_rows(models.nft_owners(spark, loaded.folder).select("chain", "token_address", "token_id", "wallet")))


def word(number: int) -> str:
    return f"{number:064x}"


def batch_data(ids, amounts):
    return "0x" + word(64) + word(96 + 32 * len(ids)) + "".join(word(x) for x in (len(ids), *ids, len(amounts), *amounts))


def test_multi_token_events_decode_item_by_item(spark, small, tmp_path):
    """The events are made up for the test, some of them broken."""
    a, b, top = "0x" + "0" * 24 + "a" * 40, "0x" + "0" * 24 + "b" * 40, 2**256 - 1
    data = {
        "single": (SINGLE, "0x" + word(7) + word(top)), "batch": (BATCH, batch_data([0, 5, 5], [1, top, 3])), "empty": (BATCH, batch_data([], [])),
        "uneven": (BATCH, batch_data([1, 2], [3])), "short": (SINGLE, "0x" + word(7)), "cut": (BATCH, batch_data([1, 2], [3, 4])[:-2]),
        "far": (BATCH, "0x" + word(2**60) + word(2**70)), "none": (BATCH, "0x"), "text": (SINGLE, "0xzz" + word(1) * 3), "other": (TRANSFER, "0x" + word(1) * 2)}
    logs = spark.read.parquet(f"{small}/logs.parquet")
    block = spark.read.parquet(f"{small}/multi_token_transfers.parquet").where("chain = 'ethereum'").agg(F.max("block_number")).first()[0]
    rows = [("ethereum", block + above, k, name + str(above), 0, "0xb", "0xc0de", hexes, [topic, a, a, b])
            for k, (name, (topic, hexes)) in enumerate(data.items()) for above in (0, 1)]
    made = spark.createDataFrame(rows + rows[:4], logs.select(
        "chain", "block_number", "log_index", "transaction_hash", "transaction_index", "block_hash", "address", "data", "topics").schema)
    root = changed_tables(small, tmp_path / "tables", logs=made)
    loaded = LoadedTables.create(spark, root)
    got = loading.load_multi_token_transfers(spark, root, loaded).collect()
    assert {(r["transaction_hash"], r["item"], r["token_id"], r["value"]) for r in got} == {
        ("single1", 0, "7", str(top)), ("batch1", 0, "0", "1"), ("batch1", 1, "5", str(top)), ("batch1", 2, "5", "3")} and len(got) == 4
    assert {(r["from_address"], r["to_address"], r["token_address"]) for r in got} == {("0x" + "a" * 40, "0x" + "b" * 40, "0xc0de")}
    loaded = LoadedTables(spark, loaded.folder)
    assert {r["transaction_hash"] for r in loaded.latest("apart/undecoded_logs").collect()} == {
        f"{name}1" for name in ("uneven", "short", "cut", "far", "none", "text")}
    held = {(r["token_id"], r["wallet"]): r["token_amount"] for r in models.multi_token_balances(spark, loaded.folder).where(
        "token_address = '0xc0de'").collect()}
    assert held["5", "0x" + "b" * 40] == str(top + 3)
    assert loading.load_multi_token_transfers(spark, root, loaded).isEmpty()


def test_late_transfers_are_recovered_once(spark, small, medium):
    for root in (small, medium):
        loaded = LoadedTables.create(spark, root)
        decoded = loading.landed_entities(spark, root)["token_transfers"].distinct().collect()
        target = spark.read.parquet(f"{root}/token_transfers.parquet").select(*decoded[0].asDict()).collect()
        marks, rows, keys = {}, set(map(tuple, target)), {(r["chain"], r["transaction_hash"], r["log_index"]) for r in target}
        for r in target:
            marks[r["chain"]] = max(marks.get(r["chain"], 0), r["block_number"])
        want = {(*r, "loaded" if tuple(r) in rows else "conflict" if (r["chain"], r["transaction_hash"], r["log_index"]) in keys else "recovered")
                for r in decoded if r["block_number"] <= marks.get(r["chain"], -1)}
        got = loading.recover_late_transfers(spark, root, loaded).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
        again = loading.recover_late_transfers(spark, root, LoadedTables(spark, loaded.folder)).collect()
        assert {tuple(r) for r in again} == {(*r[:-1], "loaded" if r[-1] == "recovered" else r[-1]) for r in want}
