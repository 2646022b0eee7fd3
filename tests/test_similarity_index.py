"""The stored neighbour table: new wallets join it by the figures of the last refresh, as brute force says."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from walletlens.plans import similarity_index as si
from walletlens.sources.store import TableStore

REFRESH = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
WEIGHTS = [0.0, 0.1, 0.3, 0.3, 100.0]


def made_up_wallets(old: int, new: int):
    rnd = random.Random(5)
    rows = []
    for i in range(old + new):
        created = REFRESH + dt.timedelta(hours=i - old) if i % 7 or i >= old else None
        vec = [0.0, 0.0, float(rnd.randint(0, 3)), 0.0, float(rnd.randint(0, 9))]
        rows.append((f"0x{i:03x}", created, vec))
    rows.append(("0xfar", REFRESH, [0.0, 0.0, 90.0, 0.0, -400.0]))  # far outside the indexed vectors
    return rows


def wanted_distances(rows, k):
    known = [r for r in rows if r[1] is None or r[1] < REFRESH]
    columns = list(zip(*[r[2] for r in known]))
    means, devs = [statistics.fmean(c) for c in columns], [statistics.pstdev(c) for c in columns]
    scaled = {a: [(x - m) / d * w if d else 0.0 for x, m, d, w in zip(v, means, devs, WEIGHTS)] for a, _, v in rows}
    return {a: sorted(math.dist(scaled[a], scaled[b]) for b, _, _ in known if b != a)[:k] for a, _, _ in rows}


def check(table, rows, k):
    known = {a for a, created, _ in rows if created is None or created < REFRESH}
    got = {}
    for r in table.orderBy("wallet", "rn").collect():
        assert r.neighbour in known and r.neighbour != r.wallet and r.joined == (r.wallet not in known)
        got.setdefault(r.wallet, []).append(r)
    want = wanted_distances(rows, k)
    assert set(got) == set(want)
    for wallet, distances in want.items():
        assert [r.rn for r in got[wallet]] == list(range(1, len(distances) + 1))
        assert len({r.neighbour for r in got[wallet]}) == len(distances)
        assert [r.distance for r in got[wallet]] == pytest.approx(distances, abs=1e-9)


def frame(spark, rows):
    return spark.createDataFrame(rows, "address string, created_at timestamp, raw array<double>")


def test_wallets_join_in_any_order_without_changing_others(spark, tmp_path):
    rows, k = made_up_wallets(90, 20), 4
    index = TableStore(spark, str(tmp_path))
    before = {tuple(r) for r in si.refresh_index(index, frame(spark, rows), k, REFRESH).collect()}
    si.join_index(index, frame(spark, rows[:90] + rows[100:]))
    table = si.join_index(index, frame(spark, rows))
    check(table, rows, k)
    assert before == {tuple(r) for r in table.where("not joined").collect()}
    assert si.join_index(index, frame(spark, rows)).count() == table.count()


def test_fewer_indexed_wallets_than_asked_for(spark, tmp_path):
    rows = [("a", None, [0.0, 0.0, 1.0, 0.0, 3.0]), ("b", None, [0.0, 0.0, 2.0, 0.0, 3.0]),
            ("c", REFRESH, [0.0, 0.0, 2.0, 0.0, 3.0])]
    index = TableStore(spark, str(tmp_path))
    si.refresh_index(index, frame(spark, rows), 10, REFRESH)
    check(si.join_index(index, frame(spark, rows)), rows, 10)


def test_no_indexed_wallets(spark, tmp_path):
    rows = [("a", REFRESH, [0.0, 0.0, 1.0, 0.0, 3.0])]
    index = TableStore(spark, str(tmp_path))
    si.refresh_index(index, frame(spark, rows), 10, REFRESH)
    assert si.join_index(index, frame(spark, rows)).count() == 0


def test_equals_the_direct_search_without_new_wallets(spark, small):
    from walletlens.plans import models

    table = si.wallet_similarity_index(spark, small, k=3, refreshed_at="2030-01-01")
    got = [(r.wallet, r.rn, round(r.distance, 9)) for r in table.orderBy("wallet", "rn").collect()]
    direct = models.similar_wallets(spark, small, k=3).orderBy("wallet", "rn").collect()
    assert got == [(r.wallet, r.rn, round(r.distance, 9)) for r in direct]
    assert table.where("joined").count() == 0
