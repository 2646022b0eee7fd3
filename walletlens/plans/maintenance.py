"""Loading, checking and exporting jobs over the raw chain tables.

These jobs keep the fact tables current (decode landed logs, detect contracts,
plan the next block range), check them before and after loading, and export
them for other stores. Each takes ``(spark, root)`` like the model jobs; what a
job appends or writes goes to the table store on shared storage, so the raw
input folder is only read.
"""

from __future__ import annotations

from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.functions.addresses import ZERO_ADDRESS
from walletlens.functions.timecut import as_of_instant
from walletlens.operators import quality as q
from walletlens.operators.data_tests import TableTests, run_tests
from walletlens.operators.labels import AUDIENCE_LABELS
from walletlens.operators.profile import name_lookup_candidates as _name_lookup_candidates
from walletlens.operators.scores import SCORE_BOUNDS
from walletlens.plans.context import Run
from walletlens.plans.loading import load_batch
from walletlens.sources import exports
from walletlens.sources import ingest as ing
from walletlens.sources import sinks
from walletlens.sources.loaded import LoadedTables
from walletlens.sources.store import TableStore
from walletlens.sources.tables import TRANSFER_KEY
from walletlens.streaming import jobs as streams


# Ingestion ---------------------------------------------------------------------
def ingest_token_transfers(spark: SparkSession, root: str, into: LoadedTables | None = None) -> DataFrame:
    """Decode the landed logs into transfers and append the rows above the high-water mark to ``token_transfers``.

    The rows go to the loaded tables ``into``, by default new ones over ``root``, where all models read them;
    loading the same logs again appends nothing. Staged rows are checked first, and a failed check stops the
    load. Rows at or below the mark are set apart as late. Returns the appended rows.
    """
    return load_batch(into or LoadedTables.create(spark, root), ["token_transfers"]).latest("token_transfers")


def ingest_contracts(spark: SparkSession, root: str, into: LoadedTables | None = None) -> DataFrame:
    """Append contracts created by successful create traces that aren't registered yet to ``contracts``, and return them."""
    return load_batch(into or LoadedTables.create(spark, root), ["contracts"]).latest("contracts")


def next_block_batch(spark: SparkSession, root: str, batch: int = 5000) -> DataFrame:
    r = Run(spark, root, materialize=False)
    return ing.next_block_batch(r.t.blocks, r.t.token_transfers, batch)


def rows_for_transactions(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root, materialize=False)
    return ing.rows_for_transactions(r.t.logs, r.t.chain_txs)


def split_receipts(spark: SparkSession, root: str, after: int = -1) -> DataFrame:
    return ing.split_receipts(Run(spark, root, materialize=False).t.chain_txs, after)


def narrow_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ing.analytic_facts(Run(spark, root, materialize=False).t.chain_txs, "chain_txs")


def upsert_contracts(spark: SparkSession, root: str) -> DataFrame:
    return ing.upsert_contracts(Run(spark, root, materialize=False).t.contracts)


def normalize_votes(spark: SparkSession, root: str, since: int = 0, store: TableStore | None = None,
                    name: str = "votes_loaded") -> DataFrame:
    """Flatten the fetched vote pages created since ``since``; store the votes not yet stored.

    The newest ``created`` time of the stored votes is published as the start of
    the next fetch. Returns every normalised vote of this fetch.
    """
    r = Run(spark, root, store=store, materialize=False)
    fetched = ing.normalize_votes(r.t.votes, since)
    prior = r.store.read(name)
    fresh = fetched if prior is None else ing.insert_new_keys(prior, fetched, ["id"])
    stored = r.store.publish(name, fresh if prior is None else prior.unionByName(fresh))
    r.store.publish(f"{name}_mark", stored.agg(F.max("created").alias("next_since")))
    return fetched


# Streams -----------------------------------------------------------------------
def _stream_name(label: str, root: str) -> str:
    """Where a stream over the tables of ``root`` keeps its progress and output, the same on every run."""
    return f"streams/{label}-{sha256(root.encode()).hexdigest()[:16]}"


def stream_ingest_token_transfers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The log decoder as a stream over the landed logs, from the loaded transfers."""
    r = Run(spark, root, store=store, materialize=False)
    name = _stream_name("token_transfers", r.t.root)
    base = r.t.token_transfers.select(*ing.TRANSFER_COLUMNS)
    return streams.stream_ingest_transfers(spark, f"{r.t.root}/logs.parquet", r.t.logs.schema, base, r.store,
                                           name)


def stream_event_counts(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Daily event counts kept by a stream over the tracker events (source counts beside them)."""
    r = Run(spark, root, store=store, materialize=False)
    name = _stream_name("event_counts", r.t.root)
    daily, _sources = streams.stream_event_counts(spark, f"{r.t.root}/tracker_events.parquet", r.t.tracker_events.schema, r.store, name)
    return daily


def stream_latest_prices(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    r = Run(spark, root, store=store, materialize=False)
    name = _stream_name("latest_prices", r.t.root)
    return streams.stream_latest_prices(spark, f"{r.t.root}/price_ticks.parquet", r.t.price_ticks.schema,
                                        r.store, name)


def stream_votes(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    r = Run(spark, root, store=store, materialize=False)
    name = _stream_name("votes", r.t.root)
    return streams.stream_votes(spark, f"{r.t.root}/votes.parquet", r.t.votes.schema, r.store, name)


# Checks ------------------------------------------------------------------------
def check_block_sequence(spark: SparkSession, root: str) -> DataFrame:
    return q.check_block_sequence(Run(spark, root, materialize=False).t.blocks)


def check_tx_blocks(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root, materialize=False)
    return q.check_tx_blocks(r.t.chain_txs, r.t.blocks)


def check_label_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return q.check_label_coverage(r.labels, r.caps, r.profiles, r.t.votes)


def check_label_scores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return q.check_label_scores(r.labels, r.scores, AUDIENCE_LABELS, SCORE_BOUNDS)


def check_social_profiles(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root, materialize=False)
    return q.check_social_profiles(r.profiles, r.t.address_list("banned_handle"))


def freshness_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Run(spark, root, materialize=False).t
    return q.freshness_report({
        "blocks": (t.blocks, F.col("timestamp")),
        "chain_txs": (t.chain_txs, F.col("block_timestamp")),
        "price_ticks": (t.price_ticks, F.col("load_timest")),
        "tracker_events": (t.tracker_events, F.col("received_at")),
        "votes": (t.votes, F.timestamp_seconds("created")),
        "address_lists": (t.address_lists, F.col("added_at")),
    }, as_of)


def quality_report_transfers(spark: SparkSession, root: str, store: TableStore | None = None,
                             name: str = "token_transfers_checked") -> DataFrame:
    """Run the transfer suite; promote the table to ``name`` only when every check passed.

    Returns one row per check with its failure count.
    """
    r = Run(spark, root, store=store, materialize=False)
    report = q.quality_report(r.t.token_transfers, q.transfer_suite(r.t.blocks))
    rows = report.collect()  # one row per check
    if all(row["passed"] for row in rows):
        r.store.publish(name, r.t.token_transfers)
    return spark.createDataFrame(rows, report.schema)


#: First blocks that the nightly tests look at, and the first one with a base fee.
TESTED_FROM = {"ethereum": 16_000_000, "polygon": 35_000_000}
BASE_FEE_FROM = 12_965_000


def nightly_tables(r: Run) -> tuple[list[tuple[str, TableTests]], dict[str, DataFrame]]:
    """Data tests of the raw and attribute tables, and the attribute tables themselves."""
    t = r.t
    start = lambda column: (F.col("chain") == "ethereum") & (F.col(column) >= TESTED_FROM["ethereum"]) | (
        F.col("chain") == "polygon") & (F.col(column) >= TESTED_FROM["polygon"])
    attributes = {name: r.keep(name, df) for name, df in {
        "first_seen": r.first_seen, "tx_count": r.tx_count, "recent_tx_count": r.recent_tx, "nft_counts": r.nft_counts,
        "wallet_usd_cap": r.caps, "wallet_labels": r.labels}.items()}
    moved, sent, fee, cap = (["token_address", "from_address", "to_address", "transaction_hash"], ["hash", "from_address"],
                             F.col("base_fee_per_gas"), F.col("wallet_usd_cap"))
    tests = [
        ("token_transfers", TableTests(t.token_transfers, moved, moved, block="block_number", scope=start("block_number"))),
        ("chain_txs", TableTests(t.chain_txs, sent, sent, block="block_number", scope=start("block_number"))),
        ("traces", TableTests(t.traces, block="block_number", scope=start("block_number"))),
        ("blocks", TableTests(t.blocks, ["hash", "miner"], ["hash", "miner"], scope=start("number"))),
        ("blocks", TableTests(t.blocks, ranges={"base_fee_per_gas": fee.isNull() | (fee < 0)}, scope=F.col("number") >= BASE_FEE_FROM)),
    ]
    for name, df in attributes.items():
        more = {} if name != "wallet_usd_cap" else {
            "ranges": {"wallet_usd_cap": (cap < 0) & (F.col("address") != ZERO_ADDRESS)},
            "tolerated": {"starts_0x:wallet_usd_cap.address": 2, "range:wallet_usd_cap.wallet_usd_cap": 10}}
        tests.append((name, TableTests(df, ["address"], ["address"], unique="address", **more)))
    return tests, attributes


def nightly_data_tests(spark: SparkSession, root: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Test the raw and attribute tables; publish the attribute tables only if every check passed."""
    r = Run(spark, root, as_of, store=store)
    tests, attributes = nightly_tables(r)
    report = r.keep("data_tests", run_tests(tests, r.t.blocks))
    if report.where("not passed").isEmpty():
        for name, df in attributes.items():
            r.store.publish(f"attributes/{name}", df)
    return report


# Exports -----------------------------------------------------------------------
def warehouse_export_runs(spark: SparkSession, root: str, as_of=None, runs: int = 30, folder: str | None = None) -> DataFrame:
    """Daily exports of all raw entities up to ``as_of``; each continues from the mark that the one before recorded.

    ``folder`` keeps the exported files and marks between calls; by default the exports start anew.
    """
    t = Run(spark, root, materialize=False).t
    last = as_of_instant(as_of)
    return exports.export_runs(
        {"blocks": t.blocks, "transactions": t.chain_txs, "receipts": ing.receipt_rows(t.chain_txs), "traces": t.traces,
         "token_transfers": t.token_transfers, "contracts": t.contracts},
        t.blocks, [last - timedelta(days=k) for k in reversed(range(runs))], folder or TableStore(spark).scratch("warehouse_exports"))


def export_increment(spark: SparkSession, root: str, after: int | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Transactions above ``after`` as gzip JSON lines; the new mark is recorded in the store."""
    r = Run(spark, root, store=store, materialize=False)
    path = r.store.scratch("export_transactions")
    back, mark = sinks.export_increment(r.t.chain_txs, path, "block_number", after)
    r.store.publish("export_transactions_mark",
                    spark.createDataFrame([(mark,)], "block_number bigint"))
    return back


def export_parquet(spark: SparkSession, root: str, table: str = "chain_txs",
                   store: TableStore | None = None) -> DataFrame:
    """A raw table exported as Parquet files (an empty table is refused)."""
    r = Run(spark, root, store=store, materialize=False)
    return sinks.export_parquet(r.t.raw(table), r.store.scratch(f"export_{table}"))


CLUSTER_BUCKET_BLOCKS = 2_000_000


def write_clustered_transfers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Three copies of the distinct transfers, each sorted by one lookup key, by chain and block bucket.

    Returns the copy sorted by sender; the other two are written beside it.
    """
    r = Run(spark, root, store=store, materialize=False)
    rows = r.t.token_transfers.withColumn(
        "block_bucket", F.floor(F.col("block_number") / CLUSTER_BUCKET_BLOCKS).cast("bigint"))
    base = r.store.scratch("clustered_transfers")
    copies = {}
    for key in ("from_address", "to_address", "token_address"):
        copies[key] = sinks.write_clustered(rows, f"{base}/by_{key}", [key], ["chain", "block_bucket"], TRANSFER_KEY)
    return copies["from_address"].withColumn("block_bucket", F.col("block_bucket").cast("bigint")).select(
        *rows.columns)


def address_messages(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One message per NFT-holding wallet, written to a file sink standing in for the topic."""
    r = Run(spark, root, store=store)
    msgs = sinks.address_messages(_name_lookup_candidates(r.nft_counts))
    return sinks.publish_messages(msgs, path=r.store.scratch("address_messages"))
