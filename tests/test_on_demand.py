"""The on-demand claim job agrees with one holder list built per accepted request."""

from __future__ import annotations

import pytest
from walletlens.plans import models
from walletlens.sources.loaded import LoadedTables


def test_registered_requests_are_refused_the_next_time(spark, small):
    loaded = LoadedTables.create(spark, small)
    assert not models.on_demand_audience(spark, small, into=loaded).isEmpty()
    assert models.on_demand_audience(spark, small, into=LoadedTables(spark, loaded.folder)).isEmpty()
    checks = models.validate_claims(spark, LoadedTables(spark, loaded.folder).folder)
    assert checks.where("reject_reason is null").isEmpty()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_on_demand_matches_single_lists(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r.request_id, r.chain, r.token_address, r.wallet)
           for r in models.on_demand_audience(spark, root).collect()}
    checks = models.validate_claims(spark, root).where("reject_reason IS NULL").collect()
    raw = {r.list_id: r.is_fungible for r in spark.read.parquet(f"{root}/address_lists.parquet")
           .where("list_kind = 'claim_request'").collect()}
    want = set()
    for c in checks:
        for h in models.single_claimed(spark, root, c.chain, c.address, bool(raw[c.request_id])).collect():
            want.add((c.request_id, c.chain, c.address, h.wallet))
    assert got == want
    rejected = models.validate_claims(spark, root).where("reject_reason IS NOT NULL").select("request_id")
    assert not ({r.request_id for r in rejected.collect()} & {g[0] for g in got})
