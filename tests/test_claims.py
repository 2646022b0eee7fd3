"""Claims last: the first good request registers a contract, and the served lists follow the claims."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from walletlens.plans.context import Run
from walletlens.sources.store import TableStore


def plain_decisions(spark, root):
    """Requests decided one after the other, from the rules alone."""
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    contracts = {(r.chain, (r.address or "").lower()) for r in read("contracts").collect()}
    taken = {(r.chain, (r.address or "").lower()) for r in read("address_lists").where("list_kind = 'claim'").collect()}
    rows = {r.request_id: r for r in read("claim_requests").collect()}
    for r in sorted(rows.values(), key=lambda r: (r.requested_at, r.request_id)):
        chain, address = r.chain and r.chain.lower(), r.address and r.address.lower()
        reason = ("invalid_address" if not re.fullmatch("0x[0-9a-f]{40}", address or "") else "unknown_chain" if chain not in (
            "ethereum", "polygon") else "unknown_contract" if (chain, address) not in contracts else
            "already_claimed" if (chain, address) in taken else None)
        if reason is None:
            taken.add((chain, address))
        yield r.request_id, r.requested_at.astimezone(dt.timezone.utc).date(), chain, address, reason, r.is_fungible


def test_replaced_parts_leave_the_others_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = lambda *rows: spark.createDataFrame(rows, "kind string, value int")
    keys = lambda *kinds: spark.createDataFrame([(k,) for k in kinds], "kind string")
    rows = lambda df: sorted(map(tuple, df.collect()))
    first = store.replace_parts("t", table(("a", 1), ("a", 2), ("b", 3)), keys("a", "b"))
    files = {p for p in tmp_path.rglob("*.parquet")}
    assert rows(first) == [("a", 1), ("a", 2), ("b", 3)]
    second = store.replace_parts("t", table(("a", 9)), keys("a", "c"))
    assert rows(second) == [("a", 9), ("b", 3)] and rows(first) == [("a", 1), ("a", 2), ("b", 3)]
    assert len({p for p in tmp_path.rglob("*.parquet")} - files) == 1
    assert rows(store.replace_parts("t", table().where(F.lit(False)), keys("a", "b"))) == []


def test_owners_of_claimed_contracts_need_no_whole_ownership_table(spark, small):
    r = Run(spark, small)
    claimed = {(c.chain, c.address) for c in r.claims.where("not is_fungible").collect()}
    few = sorted(map(tuple, r.claimed_owners.collect()))
    assert few and "owners" not in vars(r)
    assert few == sorted(tuple(o) for o in r.owners.collect() if (o.chain, o.token_address) in claimed)
