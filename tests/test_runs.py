"""Whole runs: report gates, replication restricted to tracked wallets, the nightly refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from walletlens.plans import refresh
from walletlens.plans.context import Run


def test_market_report_publishes_and_gates(spark, small):
    summary = refresh.daily_market_report(spark, small)
    rows = {r.table: r for r in summary.collect()}
    assert set(rows) == set(refresh.REPORT_MIN_ROWS)
    assert all(r.passed and r.rows >= r.min_rows for r in rows.values())
    with pytest.raises(refresh.RowCountGateError):
        refresh.daily_market_report(spark, small, min_rows={"activated_wallets": 10**12})


def test_replication_keeps_only_tracked_wallets(spark, odd):
    r = Run(spark, odd)
    written = refresh.replicate(r, refresh.serving_tables(r))
    tracked = r.tracked.select(F.lower("address").alias("w"))
    assert set(written) == set(refresh.serving_tables(r))
    for name, df in written.items():
        col = refresh._wallet_column(df)
        outside = df.select(F.lower(col).alias("w")).join(tracked, "w", "left_anti")
        assert outside.isEmpty(), name


def test_full_refresh_reports_every_output(spark, small):
    summary = {r.table: r.rows for r in refresh.full_refresh_profiles(spark, small).collect()}
    for name in ("nft_owners", "collection_totals", "top_coheld", "wallet_profile", "wallet_rank"):
        assert name in summary
    assert summary["wallet_rank"] == summary["wallet_profile"]


def test_shared_models_are_written_once(spark, small):
    r = Run(spark, small)
    r.share("ens")
    written = r.ens
    r.share("ens")
    assert r.ens is written and all("/ens/" in file for file in written.inputFiles())
