import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import hard_negatives as hard

ROWS = "vec_id long, label int, vector array<double>, is_anchor boolean, score string, shard string"


def table(spark, ids, labels, vectors, anchors):
    rows = zip(map(int, ids), map(int, labels), (list(map(float, v)) for v in vectors), map(bool, anchors))
    return spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)


def brute_force(ids, labels, vectors, anchors):
    want = {}
    for a in np.flatnonzero(anchors):
        scores = [int(sum(int(p) * int(q) for p, q in zip(vectors[a], v))) for v in vectors]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want |= {(ids[a], ids[p], k): (ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:5], 1)}
    return want


def found(df):
    return {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in df.collect()}


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, size in (("SHARD_ROWS", 60), ("BLOCK_ANCHORS", 15), ("RUN_ROWS", 16), ("REFERENCES", 6)):
        monkeypatch.setattr(hard, name, size)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(5, 8)) * 20
    vectors = np.floor(centres[draw.integers(5, size=500)] + draw.normal(size=(500, 8)) * 6)
    vectors[100:180] = vectors[100]  # many copies make ties
    vectors[180:185] = 0
    vectors[185] = 3e7  # scores beyond what doubles hold exactly
    vectors[186] = 3e7 + 1
    ids, labels = draw.permutation(2000)[:500].tolist(), draw.integers(3, size=500)
    anchors = np.arange(500) % 6 == 0
    anchors[185] = True
    got = found(hard.hard_negatives(table(spark, ids, labels, vectors, anchors)))
    assert got == brute_force(ids, labels, vectors, anchors) and len(got) > 500


def test_odd_tables(spark):
    rows = table(spark, [1, 2, 3, 4, 5], [0, 0, 1, 1, 1], [[2, 2], [2], [1, 1], [], [2, 0]], [1, 0, 0, 0, 0])
    assert found(hard.hard_negatives(rows)) == {(1, 2, 1): (3, 4, 4), (1, 2, 2): (5, 4, 4)}
    assert hard.hard_negatives(rows.where(F.lit(False))).count() == 0
    zeros = table(spark, [1, 2, 3], [0, 0, 1], [[0], [0], [0]], [1, 1, 1])
    assert found(hard.hard_negatives(zeros)) == {(1, 2, 1): (3, 0, 0), (2, 1, 1): (3, 0, 0)}


def test_bounds_hold():
    draw = np.random.default_rng(6)
    x, asked, references = (draw.normal(size=(n, 5)) * 10 for n in (400, 50, 7))
    place = hard.places(x, references)
    asked_place = hard.places(asked, references)
    least, most = hard.score_bounds(asked_place, place, place)
    scores = asked @ x.T
    assert (least <= scores).all() and (scores <= most).all()
    # Without angles, a score lies between minus and plus the product of both lengths.
    assert (most - least).mean() < 0.5 * (2 * asked_place[:, -1:] * place[:, -1]).mean()
