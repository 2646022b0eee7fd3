"""Nearest wallets checked against a brute-force search over every pair."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from walletlens.operators import similarity as sim
from walletlens.operators.similarity import nearest_wallets


def brute_force(rows, k):
    out = {}
    for a, va in rows:
        others = sorted(
            (math.dist(va, vb), b) for b, vb in rows if b != a
        )
        out[a] = [(b, d) for d, b in others[:k]]
    return out


def as_lists(df):
    got = {}
    for r in df.orderBy("wallet", "rn").collect():
        got.setdefault(r.wallet, []).append((r.neighbour, r.distance, r.rn))
    return got


def sample_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.3:
            vec = [0.0, -0.0, 0.0, 0.0, 0.0]  # a vector shared by many wallets, with a negative zero
        elif kind < 0.5:
            vec = [0.0, 0.0, float(rnd.randint(0, 2)), 1.0, float(rnd.randint(0, 3))]
        else:
            vec = [0.0, 0.0, rnd.uniform(-2, 2), rnd.uniform(-1, 1), rnd.uniform(-50, 50)]
        rows.append((f"0x{i:04x}", vec))
    rows.append(("0xfar", [0.0, 0.0, 100.0, -100.0, 900.0]))  # an outlier far from the rest
    return rows


@pytest.mark.parametrize("k", [1, 3, 10])
def test_exact_matches_brute_force(spark, k):
    rows = sample_rows(7, 160)
    df = spark.createDataFrame(rows, "address string, features array<double>")
    got = as_lists(nearest_wallets(df, k=k, exact=True, hot_members=20))
    want = brute_force(rows, k)
    assert set(got) == set(want)
    for wallet, expected in want.items():
        have = got[wallet]
        assert [rn for _, _, rn in have] == list(range(1, len(expected) + 1))
        assert [b for b, _, _ in have] == [b for b, _ in expected], wallet
        for (_, d, _), (_, e) in zip(have, expected):
            assert d == pytest.approx(e, abs=1e-9)


def test_fewer_wallets_than_k(spark):
    rows = [("a", [0.0, 0.0, 1.0, 0.0, 0.0]), ("b", [0.0, 0.0, 1.0, 0.0, 0.0]), ("c", [0.0, 0.0, 4.0, 0.0, 4.0])]
    df = spark.createDataFrame(rows, "address string, features array<double>")
    got = as_lists(nearest_wallets(df, k=10))
    assert got["a"] == [("b", 0.0, 1), ("c", 5.0, 2)]
    assert got["c"] == [("a", 5.0, 1), ("b", 5.0, 2)]


def test_single_wallet_has_no_neighbours(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0, 3.0, 4.0, 5.0])], "address string, features array<double>")
    assert nearest_wallets(df, k=5).count() == 0


def test_approximate_keeps_true_distances_and_most_ranks(spark):
    rows = sample_rows(11, 200)
    k = 5
    df = spark.createDataFrame(rows, "address string, features array<double>")
    got = as_lists(nearest_wallets(df, k=k, exact=False))
    want = brute_force(rows, k)
    vec = dict(rows)
    hits = total = 0
    for wallet, expected in want.items():
        have = got.get(wallet, [])
        names = [b for b, _, _ in have]
        assert wallet not in names and len(names) == len(set(names))
        for b, d, _ in have:
            assert d == pytest.approx(math.dist(vec[wallet], vec[b]), abs=1e-9)
        for i, (_, e) in enumerate(expected):
            total += 1
            hits += i < len(have) and have[i][1] <= e + 1e-9
    assert hits >= 0.9 * total


@pytest.mark.parametrize("which", ["small", "odd"])
def test_wallet_tables_match_brute_force(spark, request, which):
    from walletlens.plans import models

    root = request.getfixturevalue(which)
    k = 10
    feats = models.wallet_features(spark, root)
    rows = [(r.address, list(r.features)) for r in feats.collect()]
    got = as_lists(nearest_wallets(feats, k=k, exact=True))
    want = brute_force([(a, [x + 0.0 for x in v]) for a, v in rows], k)
    assert {w for w, e in want.items() if e} == set(got)
    for wallet, expected in want.items():
        if not expected:
            continue
        have = got[wallet]
        assert [b for b, _, _ in have] == [b for b, _ in expected], wallet
        for (_, d, _), (_, e) in zip(have, expected):
            assert d == pytest.approx(e, abs=1e-9)
    approx = as_lists(nearest_wallets(feats, k=k, exact=False))
    hits = total = 0
    for wallet, expected in want.items():
        have = approx.get(wallet, [])
        for i, (_, e) in enumerate(expected):
            total += 1
            hits += i < len(have) and have[i][1] <= e + 1e-9
    assert hits >= 0.9 * total


def test_crowded_cluster_matches_brute_force(spark):
    # A tight cluster of distinct vectors far denser than the rest, so the first
    # grid cells would hold most of the data unless they are narrowed.
    rnd = random.Random(11)
    rows = [(f"0xc{i:04x}", [rnd.uniform(0, 1e-3), rnd.uniform(0, 1e-3)]) for i in range(300)]
    rows += [(f"0xs{i:04x}", [rnd.uniform(-100, 100), rnd.uniform(-100, 100)]) for i in range(40)]
    df = spark.createDataFrame(rows, "address string, features array<double>")
    got = as_lists(nearest_wallets(df, k=3, exact=True))
    want = brute_force(rows, 3)
    assert set(got) == set(want)
    for wallet, expected in want.items():
        assert [b for b, _, _ in got[wallet]] == [b for b, _ in expected], wallet


def test_search_keeps_no_more_candidates_than_asked_for(spark, monkeypatch):
    # Points on a line at growing gaps: no two are equally far from a third.
    rows = [(f"w{i:03d}", [0.0, i + i * i / 1000.0]) for i in range(120)]
    features = spark.createDataFrame(rows, "address string, features array<double>")
    kept, keep = [], sim._keep

    def watched(df):
        out = keep(df)
        if "distance" in out.columns:
            kept.append(out.groupBy("qv").count().agg(F.max("count")).first()[0] or 0)
        return out

    monkeypatch.setattr(sim, "_keep", watched)
    assert sim.nearest_wallets(features, k=2, level0_points=50.0).count() == 240
    assert kept and max(kept) <= 2


def test_uneven_vectors_take_no_more_passes(spark, monkeypatch):
    # Made-up layers that share a coordinate, one of them crowded, and vectors far from all others.
    rnd = random.Random(3)
    rows = [(f"w{i:03d}", [8.0 * (i % 5), rnd.uniform(0, 1e-6) if i % 5 == 2 else rnd.choice([0.0, rnd.random()])])
            for i in range(300)]
    rows += [(f"x{i}", [10.0 ** i, -10.0 ** i]) for i in range(2, 7)]
    features = spark.createDataFrame(rows, "address string, features array<double>")
    passes, keep = [], sim._keep
    monkeypatch.setattr(sim, "_keep", lambda df: passes.append(df) or keep(df))
    got = as_lists(nearest_wallets(features, k=4, level0_points=12.0))
    assert len(passes) <= 2
    assert {w: [(b, d) for b, d, _ in have] for w, have in got.items()} == {
        w: [(b, pytest.approx(d, abs=1e-9)) for b, d in expected] for w, expected in brute_force(rows, 4).items()}
