"""Pages of the wallet list against a plain sort, shallow and deep."""

from __future__ import annotations

import pytest

from walletlens.operators.profile import segment_page


@pytest.mark.parametrize("gathered", [100_000, 0])
@pytest.mark.parametrize("descending", [True, False])
def test_pages_follow_each_other(spark, gathered, descending):
    rows = [(f"0x{i * 37 % 101:03d}", None if i % 9 == 0 else i % 5, ["whale"] if i % 2 else None) for i in range(101)]
    profile = spark.createDataFrame(rows, "address string, tx_count bigint, labels array<string>")
    ranks = profile.selectExpr("address", "cast(1 as int) as wallet_rank")
    whales = [r for r in rows if r[2]]
    ordered = sorted(whales, key=lambda r: (r[1] is None, (-r[1] if descending else r[1]) if r[1] is not None else 0, r[0]))
    want = [(i + 1, r[0], None if r[1] is None else str(r[1]), 1) for i, r in enumerate(ordered)]
    for offset in (0, 17, 45, 60):
        page = segment_page(profile, ranks, "tx_count", descending, 17, offset, "whale", gathered)
        assert sorted(tuple(r) for r in page.collect()) == want[offset:offset + 17]
