"""Whole runs: the daily market report, serving replication and the nightly refresh.

Each run builds one ``Run`` so every intermediate (owners, caps, labels, scores,
audiences, the profile) is computed once and shared by all outputs of the run.
Outputs are published to the table store; a run returns a small summary table
(one row per output) read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators import overlap as ov
from walletlens.operators import profile as pf
from walletlens.operators import reports as rp
from walletlens.operators import tokens as tk
from walletlens.plans.context import Run
from walletlens.sources.sinks import serving_form, write_jdbc

# Rows one relational insert batch carries; also the file size of the Parquet copy.
SERVING_BATCH_ROWS = 262_144
BATCH_FILES = {"maxRecordsPerFile": SERVING_BATCH_ROWS}


class RowCountGateError(RuntimeError):
    """An output of a run has fewer rows than its check asks for."""


def _summary(spark: SparkSession, written: dict[str, DataFrame], min_rows: dict[str, int] | None = None) -> DataFrame:
    """``table, rows, min_rows, passed`` for every written output, in one job."""
    min_rows = min_rows or {}
    parts = [
        df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(int(min_rows.get(name, 0))).alias("min_rows")
        )
        for name, df in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("rows") >= F.col("min_rows"))


def _gate(summary: DataFrame) -> DataFrame:
    rows = summary.collect()  # one row per output table
    failed = [r["table"] for r in rows if not r["passed"]]
    if failed:
        raise RowCountGateError(f"row-count checks failed for {failed}")
    return summary.sparkSession.createDataFrame(rows, summary.schema)


# Daily market report -------------------------------------------------------------
REPORT_MIN_ROWS = {
    "cross_chain_totals": 1,
    "activated_wallets": 1,
    "recent_erc20_legs": 1,
    "recent_stablecoin_legs": 1,
    "token_holder_counts": 1,
    "largest_collections": 0,
    "project_users": 0,
}


def market_report_tables(r: Run, min_holders: int = 100_000) -> dict[str, DataFrame]:
    transfers = r.t.distinct_transfers()
    erc20 = tk.tokens_where(r.registry, F.col("is_erc20") == F.lit(True))
    coins = r.t.address_list("stablecoin").select("chain", "address", "name")
    return {
        "cross_chain_totals": rp.cross_chain_totals(r.nft_counts, r.caps, r.recent_tx, r.usd_volume),
        "activated_wallets": rp.activated_wallets(r.t.chain_txs, r.t.token_transfers),
        "recent_erc20_legs": rp.recent_erc20_legs(transfers, erc20, r.cutoff(30)),
        "recent_stablecoin_legs": rp.recent_stablecoin_legs(transfers, coins, r.cutoff(30)),
        "token_holder_counts": rp.token_holder_counts(transfers, r.t.address_list("named_token"), r.contract_set),
        "largest_collections": rp.largest_collections(r.holdings, r.caps, r.recent_tx, min_holders),
        "project_users": rp.project_users(r.t.chain_txs, r.t.token_transfers, r.t.address_list("project_call"),
                                          r.t.address_list("project_token"), r.cutoff(30)),
    }


def daily_market_report(spark: SparkSession, root: str, min_rows: dict[str, int] | None = None,
                        as_of=None) -> DataFrame:
    """Publish every market report table, then gate the run on their row counts.

    Returns ``table, rows, min_rows, passed``; raises when any table is short.
    """
    r = Run(spark, root, as_of)
    written = {
        name: r.store.publish(f"market_report/{name}", df) for name, df in market_report_tables(r).items()
    }
    return _gate(_summary(spark, written, REPORT_MIN_ROWS if min_rows is None else min_rows))


# Serving replication -------------------------------------------------------------
def serving_tables(r: Run) -> dict[str, DataFrame]:
    """Every attribute, label and audience table, keyed by its serving name."""
    r.share("nft_counts", "last_outgoing", "profiles")  # the labels read them too
    return {
        "first_seen": r.first_seen,
        "tx_count": r.tx_count,
        "recent_tx_count": r.recent_tx,
        "nft_counts": r.nft_counts,
        "whitelist_activity": r.whitelist_activity,
        "last_outgoing": r.last_outgoing,
        "wallet_usd_cap": r.caps,
        "usd_volume": r.usd_volume,
        "ens_names": r.ens,
        "emails": r.emails,
        "social_profiles": r.profiles,
        "wallet_labels": r.labels,
        "interest_scores": r.scores,
        "all_audiences": r.audiences,
    }


def _wallet_column(df: DataFrame) -> str:
    for name in ("address", "wallet", "wallet_address"):
        if name in df.columns:
            return name
    raise ValueError(f"no wallet column in {df.columns}")


def replicate(r: Run, tables: dict[str, DataFrame], url: str | None = None) -> dict[str, DataFrame]:
    """Copy each table, restricted to tracked wallets, to the serving store.

    With a JDBC ``url`` the rows go out in batches of ``SERVING_BATCH_ROWS``;
    otherwise (and always as the copy that is read back) they are published as
    Parquet files of at most that many rows.
    """
    r.share("tracked")
    tracked = r.tracked.select(F.lower("address").alias("_wallet"))
    written = {}
    for name, df in tables.items():
        col = _wallet_column(df)
        kept = df.join(tracked, F.lower(F.col(col)) == F.col("_wallet"), "left_semi")
        form = serving_form(kept)
        if url:
            write_jdbc(form, url, name, batchsize=SERVING_BATCH_ROWS)
        written[name] = r.store.publish(f"serving/{name}", form, options=BATCH_FILES)
    return written


def replicate_attributes(spark: SparkSession, root: str, url: str | None = None, as_of=None) -> DataFrame:
    """Replicate all serving tables; returns ``table, rows`` of what was written."""
    r = Run(spark, root, as_of)
    written = replicate(r, serving_tables(r), url)
    return _summary(spark, written).select("table", "rows")


# Nightly refresh ------------------------------------------------------------------
def full_refresh_profiles(spark: SparkSession, root: str, url: str | None = None, as_of=None) -> DataFrame:
    """The whole nightly chain: raw tables to ranked profiles, every output published.

    Ownership, attributes, labels, scores and audiences are intermediates of the
    run; collection overlap, the replicated serving tables, the profile and the
    ranks are its outputs. Returns ``table, rows`` for every output.
    """
    r = Run(spark, root, as_of)
    written = {
        "nft_owners": r.store.publish("nft_owners", r.owners),
        "collection_totals": r.store.publish("collection_totals", ov.collection_totals(r.personal)),
        "top_coheld": r.store.publish("top_coheld", ov.top_coheld(r.personal, 25)),
    }
    # Read by the serving tables and by the profile.
    r.share("first_seen", "tx_count", "recent_tx", "nft_counts", "whitelist_activity", "usd_volume")
    written.update(replicate(r, serving_tables(r), url))
    profile = r.store.publish("wallet_profile", r.profile)
    written["wallet_profile"] = profile
    written["wallet_rank"] = r.store.publish("wallet_rank", pf.wallet_rank(profile, as_of))
    return _summary(spark, written).select("table", "rows")
