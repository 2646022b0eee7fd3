import random

from walletlens.llm.contamination import contaminated


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_pairs_match_exact_containment(spark):
    rng = random.Random(5)
    sentence = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    items = [sentence(n) for n in (6, 8, 12, 20, 20, 45, 120, 300)]
    docs = []
    for k, item in enumerate(items * 3):
        inside = list(item)
        if k >= 8:
            inside[rng.randrange(len(inside))] = "changed"
        docs.append(" ".join(sentence(rng.choice([0, 50, 3000])) + inside + sentence(rng.choice([0, 700]))))
    docs += [" ".join(sentence(900)) for _ in range(5)] + [None, "", "tiny"]
    items = [" ".join(i).upper() for i in items] + [None, "", "tiny"]
    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
            if shingle_set(item) and len(shingle_set(item) & shingle_set(doc)) >= 0.8 * len(shingle_set(item))}
    found = contaminated(
        spark.createDataFrame([(d, t, 1) for d, t in enumerate(docs)] + [(None, docs[0], 1)], "doc_id long, text string, keys int"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == sorted(want)
    assert len(want) >= 8


def test_empty_benchmark_matches_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
