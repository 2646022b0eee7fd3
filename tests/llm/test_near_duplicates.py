import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from walletlens.llm.near_duplicates import near_duplicates, parity, sketch


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def smallest_reachable(texts, percent):
    """Brute force: compare every pair of full sets, then merge linked documents."""
    sets, root = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def edited(rng, words, changes):
    words = list(words)
    for place in rng.sample(range(len(words)), changes):
        words[place] = f"edit{rng.random()}"
    return " ".join(words)


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 150, 400]))]
        for _ in range(12):
            texts[len(texts)] = edited(rng, base, rng.choice([0, 0, 1, 2, 4, 8]))
    texts |= {900: None, 901: "", 902: "two words", 903: "Two  WORDS", 904: " \n", 905: "x " * 20000}
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()],
                                 "doc_id long, text string, key string, component int")
    got = {r["doc_id"]: r for r in near_duplicates(docs, similarity=0.85).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == smallest_reachable(texts, 85)
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingle_set(t)) for i, t in texts.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()
                  if r["doc_id"]) == [(4, 4, True)]
    assert near_duplicates(docs).where("doc_id is null and kept and component_id is null").count() == 2
    assert near_duplicates(docs.limit(0)).count() == 0


@given(st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)))
def test_parities_never_overstate_a_difference(common, left, right):
    a, b = common | left, common | right
    slots = np.bitwise_xor(*(parity(np.array(sorted(s), np.uint64)) for s in (a, b)))
    assert sum(int(x).bit_count() for x in slots.view(np.uint64)) <= len(a ^ b)


def test_sketch_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 1300, dtype=np.uint64)
    agree = (sketch(items[:1000]) == sketch(items[300:])).mean()
    assert abs(agree - 700 / 1300) < 0.12
    assert len(sketch(items[:1])) == len(sketch(items))
