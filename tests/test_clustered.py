"""Clustered copies of the transfers; rows are made up for the test."""

from __future__ import annotations

from walletlens.sources.sinks import write_clustered
from walletlens.sources.tables import TRANSFER_KEY


def test_clustered_copies_hold_each_transfer_once(spark, tmp_path):
    one = [("ethereum", f"0x{i}", 1, "a" if i % 3 else None, f"b{i % 4}") for i in range(40)]
    rows = spark.createDataFrame(one * 2 + one[:7], "chain string, transaction_hash string, log_index long, from_address string, to_address string")
    back = write_clustered(rows, str(tmp_path / "by_sender"), ["from_address"], ["chain"], TRANSFER_KEY)
    assert sorted(map(str, back.select(*rows.columns).collect())) == sorted(map(str, rows.distinct().collect()))
