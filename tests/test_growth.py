"""Weekly growth against the claimed audiences counted anew from the transfers known at each week's end."""

from __future__ import annotations

import datetime as dt

import pytest

from walletlens.plans import models

WEEK = dt.timedelta(days=7)
AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def holders_at(moves, items, cut):
    """Holders per contract from raw rows up to each chain's last block, by plain sums."""
    amounts, owners = {}, {}
    for chain, token, token_id, sender, to, value, place, kind in moves + items:
        if place[0] > cut.get(chain, -(10**9)):
            continue
        if kind == "nft":
            owners[chain, token, value] = max(owners.get((chain, token, value), (place, to)), (place, to))
        else:
            for wallet, sign in ((to, 1), (sender, -1)):
                key = (chain, token, kind, token_id, wallet)
                amounts[key] = amounts.get(key, 0) + sign * int(value)
    held = {(k[0], k[1], k[4]) for k, amount in amounts.items() if amount > 0}
    return held | {(chain, token, owner) for (chain, token, _), (_, owner) in owners.items()}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_growth_equals_a_recount_of_every_week(spark, request, which):
    root = request.getfixturevalue(which)
    rows = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    lists = rows("address_lists").select("list_kind", "chain", "address", "is_fungible").distinct().collect()
    claims = {(r.chain, r.address, r.is_fungible) for r in lists if r.list_kind == "claim"}
    left_out = {(r.chain, r.address) for r in lists if r.list_kind == "blacklist"}
    left_out |= {tuple(r) for r in rows("contracts").select("chain", "address").collect()}
    nfts = {(r.chain, r.token_address) for r in models.contract_registry(spark, root).withColumnRenamed(
        "address", "token_address").where("is_erc20 = false").collect()}
    key = ["chain", "transaction_hash", "log_index"]
    moves, items = [], []
    for r in rows("token_transfers").dropDuplicates(key).collect():
        place = (r.block_number, r.log_index, r.transaction_hash)
        if (r.chain, r.token_address, True) in claims:
            moves.append((r.chain, r.token_address, "", r.from_address, r.to_address, r.value, place, "coin"))
        if (r.chain, r.token_address, False) in claims and (r.chain, r.token_address) in nfts:
            moves.append((r.chain, r.token_address, "", r.from_address, r.to_address, r.value, place, "nft"))
    for r in rows("multi_token_transfers").dropDuplicates(key).collect():
        if (r.chain, r.token_address, True) in claims and int(r.token_id) and int(r.value):
            items.append((r.chain, r.token_address, r.token_id, r.from_address, r.to_address, r.value,
                          (r.block_number, r.log_index, r.transaction_hash), "item"))
    blocks = [(r.chain, r.number, r.seconds) for r in rows("blocks").selectExpr(
        "chain", "number", "unix_micros(timestamp) / 1e6 as seconds").collect()]

    want, before = {}, set()
    weeks = int((AS_OF.timestamp() - min(b[2] for b in blocks)) // WEEK.total_seconds()) + 1
    for back in range(weeks, -1, -1):
        end, cut = AS_OF - back * WEEK, {}
        for chain, number, seconds in blocks:
            if seconds < end.timestamp():
                cut[chain] = max(cut.get(chain, number), number)
        now = {h for h in holders_at(moves, items, cut) if (h[0], h[2]) not in left_out}
        for chain, token in {h[:2] for h in now | before}:
            of = lambda held: {h for h in held if h[:2] == (chain, token)}
            want[chain, token, int(end.timestamp())] = (len(of(now)), len(of(now - before)), len(of(before - now)))
        before = now
    got = models.audience_growth(spark, root).selectExpr(
        "chain", "token_address", "unix_seconds(week_end)", "holders", "joined", "departed").collect()
    assert len(got) == len(want) > 0
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want
