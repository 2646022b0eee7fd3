import random

from pyspark.sql import functions as F

from walletlens.llm.mixing import mix_sources, mixed_texts


def wanted_targets(sizes):
    """Share out all words by weight; sources at three times their size leave their excess to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return share | {s: 3 * sizes[s] for s in full}
        full |= above


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(["w"] * rng.randrange(1, 900)), rng.choice(["a", "b", "b", "b", "b", "c", None])) for k in range(400)]
    rows += [(900, None, "a"), (901, "", "b"), (902, "w " * 30000, "c"), (903, "few", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, pieces = mix_sources(docs)
    taken = {r["row"]: r["n"] for r in pieces.groupBy("row").agg(F.sum("n_words").alias("n")).collect()}
    sizes, by_source, targets = {}, {}, {}
    for r in sized.collect():
        assert taken.get(r["row"], 0) <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        by_source[r["source"]] = by_source.get(r["source"], 0) + taken.get(r["row"], 0)
        targets[r["source"]] = r["target"]
    want = wanted_targets(sizes)
    for source in sizes:
        assert abs(targets[source] - want[source]) < 1e-3
        assert abs(by_source[source] - want[source]) <= 1


def test_small_tables_reach_their_targets(spark):
    for rows, want in (([(1, "one two three four five six seven", "a")], {"a": 7}),
                       ([(1, "a b c d e f g", "x"), (2, "a b c d e", "y")], {"x": 9, "y": 3}),
                       ([(1, "word", None), (1, "word", None), (2, "", "a")], {None: 2}), ([(1, None, "a")], {})):
        _, pieces = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        docs = mixed_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        assert {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("n_words").alias("n")).collect()} == want
        assert (pieces.agg(F.sum("n_words")).first()[0] or 0) == sum(want.values())


def test_mix_repeats_itself_and_holds_the_texts_words(spark):
    rows = [(k, f"a{k} b{k}\n c{k} " * (k + 1), "xy"[k % 2]) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mixed_texts(docs).collect()), key=str) for _ in range(2))
    assert first == again
    texts = {k: t.split() for k, t, _ in rows}
    for _, doc, _, start, n, text in first:
        assert text.split() == texts[doc][start : start + n]
    assert mixed_texts(docs.limit(0)).count() == 0
