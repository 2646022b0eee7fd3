import re
from collections import Counter
from itertools import permutations

from walletlens.llm.filter_audit import audit, document_filter_audit, neighbour_swaps


def failing(rows):
    """Source, failed filters, and the marks of every document, each rule applied on its own."""
    for doc_id, text, source, marks in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        fails = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        yield source or "", "".join(k for k in fails if fails[k]), marks


def plain_audit(rows):
    docs, out = list(failing(rows)), []
    for part in {d[0] for d in docs}:
        mine, total, steps = [d[1:] for d in docs if d[0] == part], Counter(), []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                total[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone), sum(name in d[0] for d in mine) - len(gone),
                              sum(d[0] == name for d in mine), sum(d[1][0] for d in gone), sum(d[1][1] for d in gone)))
        out += [(*row, total[name]) for name, *row in steps]
    return sorted(out)


def test_every_order_comes_up_once():
    for size in range(6):
        order = list(range(size))
        seen = {tuple(order)}
        for k in neighbour_swaps(size):
            order[k], order[k + 1] = order[k + 1], order[k]
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(size)))) == len(neighbour_swaps(size)) + 1


def test_audit_matches_running_every_order(spark):
    prose = " ".join(f"word{k}" for k in range(60))
    texts = [prose, prose + " #", "Short", "SHOUT " * 60, prose.upper(), None, "", " \n", "é" * 30, prose, prose, "a b " * 500_000, "Short", "$"]
    rows = [(k, text, source) for k, text in enumerate(texts) for source in ["a"]]
    rows += [(100 + k, text, [None, "", "b"][k % 3]) for k, text in enumerate(texts)]
    rows += [(None, prose, "a"), (None, "Short", None), (0, prose, "a"), (113, "$", "b"), (113, "$", "b")]
    labels = [(0, 1, 0), (0, 0, 1), (2, 1, None), (3, None, 1), (9, 1, 1), (105, 1, 1), (999, 1, 1), (None, 1, 1)]
    marks = {k: (any(q == 1 for i, q, _ in labels if i == k), any(t == 1 for i, _, t in labels if i == k))
             for k, *_ in rows if k is not None}
    got = audit(spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, mask int").repartition(4),
                spark.createDataFrame([(*r, "x") for r in labels], "doc_id long, quality int, toxic int, part string"))
    assert sorted(map(tuple, got.collect())) == plain_audit([(*r, marks.get(r[0], (False, False))) for r in rows])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def test_audit_of_the_documents(spark, small):
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "source").collect()
    rows = [(*r, labels.get(r.doc_id, (False, False))) for r in docs]
    assert sorted(map(tuple, document_filter_audit(spark, small).collect())) == plain_audit(rows)
