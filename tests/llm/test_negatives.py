import math
import random

import pytest
from pyspark.sql import functions as F

from walletlens.llm.negatives import embedding_negatives, hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, score string"


def plain_negatives(rows, every=50):
    kept = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, row), row)
    out = set()
    for anchor in (k for k in kept if k % every == 0):
        label, vector = kept[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), k, lab) for k, (lab, v) in kept.items())
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [r for r in ranked if r[2] != label and 50 * score >= 100 * r[0] >= 95 * score]
            out |= {(anchor, positive, k, n, -score, -s) for k, (s, n, _) in enumerate(near[:3], 1)}
    return out


def random_rows(count, size, spread=1.0, seed=1):
    draw = random.Random(seed)
    return [(k, [max(-131072.0, min(131072.0, draw.gauss(0.05, spread))) for _ in range(size)], draw.randrange(4))
            for k in range(count)]


ODD = [(None, [1.0, 1.0], 1), (2000, None, 1), (2001, [1.0, None], 1), (2002, [math.nan, 1.0], 1), (2003, [math.inf, 0.0], 2),
       (2004, [], 1), (2050, [], 2), (2005, [1.0], None), (2100, [0.5], 1), (2006, [0.5], 2), (2006, [0.5], 1), (-50, [-1.0, 2.0], 3)]


@pytest.mark.parametrize("rows", [
    random_rows(700, 12), random_rows(300, 3, 100.0), random_rows(120, 2, 60000.0), random_rows(110, 40, 90000.0), [], ODD,
    random_rows(250, 2) + ODD + random_rows(60, 2),
    [(k, [1.0 + k % 2, 0.5], k % 3) for k in range(400)],
], ids=["small", "large", "very large", "beyond doubles", "none", "odd", "mixed", "ties"])
def test_negatives_match_scoring_every_pair(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS).repartition(3)
    got = [tuple(r) for r in hard_negatives(table).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)


def test_batches_of_anchors_change_nothing(spark):
    table = spark.createDataFrame([(*r, "x") for r in random_rows(400, 4)], COLUMNS)
    once, batched = (hard_negatives(table, 10, size).collect() for size in (1000, 7))
    assert sorted(once) == sorted(batched) and once


def test_negatives_of_the_embeddings(spark, small):
    rows = [(r.vec_id, [float(x) for x in r.embedding], (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in spark.read.parquet(f"{small}/embeddings.parquet").where(F.col("label").isNotNull()).collect()]
    assert {tuple(r) for r in embedding_negatives(spark, small).collect()} == plain_negatives(rows)
