"""Scheduled loads: append landed chain data where all models read it, and bring holdings up to date.

Each job takes the folder of raw tables and, as ``into``, the loaded tables to append to. By default it starts a
new set on top of the raw tables. Pass the folder of the loaded tables to any model to run it over what was loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators import holdings as hd
from walletlens.operators import quality as q
from walletlens.operators.tokens import contract_registry, tokens_where
from walletlens.sources import ingest as ing
from walletlens.sources.loaded import LANDED, LoadedTables, above_marks, upto_marks
from walletlens.sources.tables import WalletTables

#: Each entity of a load: the table it belongs to, the columns that identify a row, and those that start with 0x.
ENTITIES = {
    "blocks": ("blocks", ["chain", "number"], ["hash", "miner"]),
    "transactions": ("chain_txs", ["chain", "hash"], ["hash", "from_address"]),
    "receipts": ("receipts", ["chain", "transaction_hash"], ["transaction_hash"]),
    "logs": ("logs", ["chain", "transaction_hash", "log_index"], ["transaction_hash", "address"]),
    "traces": ("traces", ["chain", "trace_id"], ["from_address"]),
    "token_transfers": ("token_transfers", ing.TRANSFER_KEY, ["token_address", "from_address", "to_address", "transaction_hash"]),
    "contracts": ("contracts", ["chain", "address"], ["address"]),
}


def landed_entities(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Rows of every entity that the files landed at ``source`` hold, copies included."""
    t = WalletTables(spark, source)
    return {
        "blocks": t.blocks, "transactions": t.chain_txs, "receipts": ing.receipt_rows(t.chain_txs), "logs": t.logs,
        "traces": t.traces, "token_transfers": ing.decode_transfer_logs(t.logs), "contracts": ing.detect_contracts(t.traces),
    }


def _block_column(entity: str) -> str:
    return LANDED.get(entity, "block_number")


def _check_staged(entities: list[str]):
    """A check that raises unless every staged row has its key, keys are unique and addresses start with 0x."""
    def report(rows: DataFrame, entity: str) -> DataFrame:
        _, key, hexes = ENTITIES[entity]
        suite = q.Suite(not_null=key, starts_0x=hexes, not_empty=[], non_negative=[], unique_key=key, row_count=None)
        return q.quality_report(rows, suite, "key").withColumn("check", F.concat(F.lit(f"{entity} "), F.col("check")))

    def check(staged: dict[str, DataFrame]) -> None:
        q.gate(reduce(DataFrame.unionByName, [report(staged[ENTITIES[entity][0]], entity) for entity in entities]), "staged rows")
    return check


def load_batch(loaded: LoadedTables, entities: list[str] | None = None) -> LoadedTables:
    """Append what landed above the marks to the tables of ``entities`` (by default all).

    Rows of blocks above their chain's mark are appended, contracts if they aren't registered yet, whatever
    their block. Identical copies count once; rows that share a key but differ stop the load. Landed rows at or
    below the mark that no earlier load appended are set apart as late. The marks then move up to the greatest
    block appended, so loading the same files again appends nothing.
    """
    entities = entities or list(ENTITIES)
    landed, marks, first = landed_entities(loaded.spark, loaded.source), loaded.marks(), loaded.marks(first=True)
    new, late = {}, {}
    for entity in entities:
        table, key, _ = ENTITIES[entity]
        rows, block = landed[entity], _block_column(entity)
        if entity == "contracts":
            new[table] = ing.insert_new_keys(loaded.read(table), rows, key)
            continue
        new[table] = rows.where(above_marks(marks, block)).distinct()
        if entity == "token_transfers":
            late[table] = rows.where(upto_marks(marks, block)).distinct()
        elif marks != first:
            missed = rows.where(upto_marks(marks, block) & above_marks(first, block)).distinct()
            known = loaded.appended(table)
            late[table] = missed if known is None else ing.insert_new_keys(known, missed, key)
    return loaded.append(new, {f"late_{table}": rows for table, rows in late.items()}, _check_staged(entities), {
        ENTITIES[entity][0]: _block_column(entity) for entity in entities if entity != "contracts"})


def load_report(loaded: LoadedTables) -> DataFrame:
    """Per chain and entity, how many rows had landed for the last load and how many it appended."""
    landed, parts = landed_entities(loaded.spark, loaded.source), []
    for entity, (table, key, _) in ENTITIES.items():
        name, nothing = F.lit(entity).alias("entity"), F.lit(0).cast("long")
        parts += [
            landed[entity].select(*key).distinct().groupBy("chain").agg(F.count("*").alias("landed_rows")).select(
                "chain", name, "landed_rows", nothing.alias("appended_rows"), F.lit(None).cast("long").alias("last_block")),
            loaded.latest(table).groupBy("chain").agg(F.count("*").alias("n"), F.max(_block_column(entity)).alias("last")).select(
                "chain", name, nothing.alias("landed_rows"), F.col("n").alias("appended_rows"), F.col("last").alias("last_block")),
            landed["blocks"].select("chain").distinct().select(
                "chain", name, nothing.alias("landed_rows"), nothing.alias("appended_rows"), F.lit(None).cast("long").alias("last_block")),
        ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("chain", "entity").agg(
        F.sum("landed_rows").alias("landed_rows"), F.sum("appended_rows").alias("appended_rows"), F.max("last_block").alias("last_block"))
    return sums.join(landed["blocks"].select("chain").distinct(), "chain", "left_semi")


def load_chain_batch(spark: SparkSession, root: str, into: LoadedTables | None = None) -> DataFrame:
    """Load all seven entities of the landed batch; report what landed and what was appended, per chain and entity."""
    return load_report(load_batch(into or LoadedTables.create(spark, root)))


def holding_changes_after_load(spark: SparkSession, root: str, into: LoadedTables | None = None) -> DataFrame:
    """Load new transfers and contracts, and list each holding that changed, with its amount before and after.

    Balances and owners are stored beside the loaded tables. The first load counts them from all transfers;
    later ones read and write only holdings that the load touches. A contract registered by the load brings
    in the transfers that its token had before.
    """
    loaded = into or LoadedTables.create(spark, root)
    before = WalletTables(spark, loaded.folder)
    known, blacklist = contract_registry(before.contracts), before.chain_addresses("blacklist")
    if loaded.appended(hd.BALANCES) is None:
        loaded = loaded.append(hd.first_holdings(before.token_transfers, known, blacklist))
    after = load_batch(loaded, ["token_transfers", "contracts"])
    fresh = contract_registry(after.latest("contracts"))
    moved = after.latest("token_transfers").join(tokens_where(known, F.lit(True)), ["chain", "token_address"], "left_semi").unionByName(
        after.read("token_transfers").join(tokens_where(fresh, F.lit(True)), ["chain", "token_address"], "left_semi")
        .dropDuplicates(ing.TRANSFER_KEY))
    done = after.append(hd.changed_holdings(
        after.appended(hd.BALANCES), after.appended(hd.OWNERS), moved, known.unionByName(fresh), blacklist, len(after.loads)))
    return hd.change_list(done.latest(hd.BALANCES), done.latest(hd.OWNERS))


def load_multi_token_transfers(spark: SparkSession, root: str, into: LoadedTables | None = None) -> DataFrame:
    """Append the landed ERC-1155 transfers above the marks to ``multi_token_transfers`` and return them.

    A chain's mark is its greatest block in that table. Events that can't be decoded are set apart.
    """
    loaded = into or LoadedTables.create(spark, root)
    marks = {r["chain"]: r["_mark"] for r in ing.high_water_marks(loaded.read("multi_token_transfers")).collect()}
    events = landed_entities(spark, loaded.source)["logs"].where(above_marks(marks)).dropDuplicates(ing.TRANSFER_KEY)
    rows, unread = ing.decode_multi_token_logs(events)
    return loaded.append({"multi_token_transfers": rows}, {"undecoded_logs": unread}).latest("multi_token_transfers")


def recover_late_transfers(spark: SparkSession, root: str, into: LoadedTables | None = None) -> DataFrame:
    """Find landed transfers that loads left out as late, and append those that ``token_transfers`` lacks.

    Late transfers that contradict a loaded one are set apart. Returns every late transfer with its outcome.
    """
    loaded = into or LoadedTables.create(spark, root)
    decoded = landed_entities(spark, loaded.source)["token_transfers"]
    found = loaded.append({"late_transfer_outcomes": ing.late_transfer_outcomes(decoded, loaded.read("token_transfers"))}).latest(
        "late_transfer_outcomes")
    LoadedTables(spark, loaded.folder).append(
        {"token_transfers": found.where("outcome = 'recovered'").drop("outcome")},
        {"conflicting_transfers": found.where("outcome = 'conflict'").drop("outcome")})
    return found
