"""Funding paths and persons against plain walks over the same rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from walletlens.operators.owners import funding_origins, wallet_identities
from walletlens.plans import models

TXS = ("chain string, hash string, block_number long, transaction_index long, from_address string, "
       "to_address string, value decimal(38,0), receipt_status long")


def walk(txs, contracts, blacklist):
    first = {}
    for chain, h, block, index, sender, to, value, status in txs:
        if value > 0 and status == 1 and to and to != sender and (chain, to) not in contracts:
            first[chain, to] = min(first.get((chain, to), (block, index, h, sender)), (block, index, h, sender))
    out = set()
    for (chain, wallet), funding in first.items():
        at, steps = funding[3], 1
        while (chain, at) not in blacklist and (chain, at) in first and first[chain, at] < funding:
            funding = first[chain, at]
            at, steps = funding[3], steps + 1
        out.add((chain, wallet, first[chain, wallet][3], at, steps))
    return out


def test_paths_of_any_length_end_where_they_should(spark):
    txs = [("ethereum", f"0x{i:03d}", i, 0, f"w{i:03d}", f"w{i + 1:03d}", 5, 1) for i in range(70)]
    txs += [
        ("ethereum", "0xa", 200, 0, "x", "y", 1, 1), ("ethereum", "0xb", 201, 0, "y", "x", 1, 1),  # a circle
        ("ethereum", "0xc", 5, 1, "late", "fed", 1, 1), ("ethereum", "0xd", 5, 2, "fed", "late", 1, 1),
        ("ethereum", "0xe", 300, 0, "bank", "client", 1, 1), ("ethereum", "0xf", 1, 0, "w000", "bank", 1, 1),
        ("ethereum", "0xg", 2, 0, "w001", "code", 1, 1), ("ethereum", "0xh", 3, 0, "code", "paid", 1, 1),
        ("ethereum", "0xi", 0, 0, "w050", "w050", 1, 1), ("ethereum", "0xj", 0, 0, "z", "w060", 1, 0),
        ("ethereum", "0xk", 0, 0, "z", "w060", 0, 1), ("ethereum", "0xl", 0, 0, "z", None, 1, 1),
        ("ethereum", "0xm", 0, 0, "z", "", 1, 1), ("polygon", "0xn", 900, 0, "w070", "w001", 1, 1),
    ]
    txs = [(*t[:6], Decimal(t[6]), t[7]) for t in txs + txs[:5]]
    sets = "chain string, address string"
    got = funding_origins(spark.createDataFrame(txs, TXS), spark.createDataFrame([("ethereum", "code")], sets),
                          spark.createDataFrame([("ethereum", "bank")], sets))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == walk(txs, {("ethereum", "code")}, {("ethereum", "bank")})
    assert ("ethereum", "w070", "w069", "w000", 70) in rows


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_funding_of_the_tables(spark, request, which):
    root = request.getfixturevalue(which)
    rows = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    txs = [tuple(r) for r in rows("chain_txs").select(*[c.split()[0] for c in TXS.split(", ")]).collect()]
    contracts = {tuple(r) for r in rows("contracts").select("chain", "address").collect()}
    blacklist = {tuple(r) for r in rows("address_lists").where("list_kind = 'blacklist'").select("chain", "address").collect()}
    got = [tuple(r) for r in models.funding_origins(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == walk(txs, contracts, blacklist)


def test_people_are_found_through_any_number_of_wallets(spark):
    # Made-up user records and handles.
    chain = [(f"Mail{i}@x", f"0xA{i + j:02d}") for i in range(40) for j in (0, 1)]
    users = chain + [("crowd@x", f"0xc{i:02d}") for i in range(30)] + [
        (None, "0xd"), ("", "0xe"), ("solo@x", "0xf"), ("solo@x", "0xf"), ("lost@x", None), ("name", "0xg"), (" solo@x", "0xh")]
    profiles = [("0xC05", "Bird"), ("0xb", "bird"), ("0xi", "name"), ("0xj", None)]
    got = {r.wallet: (r.person, r.wallets) for r in wallet_identities(
        spark.createDataFrame(users, "name string, address string"),
        spark.createDataFrame(profiles, "address string, twitter_username string")).collect()}
    want = {f"0xa{i:02d}": ("0xa00", 41) for i in range(41)}
    want |= {w: ("0xb", 31) for w in ["0xb"] + [f"0xc{i:02d}" for i in range(30)]}
    want |= {w: (w, 1) for w in ("0xf", "0xg", "0xh", "0xi")}
    assert got == want
