"""Quality scores: gradients, held-out accuracy and odd rows. Short texts are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import quality as Q


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, bag, y = rng.standard_normal((9, 4)), np.array([0, 0, 1, 1, 1, 2, 3, 3, 3]), np.array([0.0, 1, 1, 0])
    size = np.array([2, 1, 0, 3, 1, 1, 4, 0, 2])
    part = Q.Passages(bag, x, size, rng.integers(0, 3, (size.sum(), 2)).astype(np.int16))
    model = Q.AttentionModel(4)
    grads = model.gradients(model.forward(part, 4), part, y)

    def loss():
        p = model.forward(part, 4)["p"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, weights in model.w.items():
        weights[0, 0] += 1e-5
        up = loss()
        weights[0, 0] -= 2e-5
        down = loss()
        weights[0, 0] += 1e-5
        assert abs((up - down) / 2e-5 - grads[name][0, 0]) < 1e-6


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = Q.score_quality(docs, labels).where("held_out").join(labels, "doc_id")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    rows = {r.quality: r for r in found.groupBy("quality").agg(right.alias("right"), F.count("*").alias("n")).collect()}
    assert rows[0].n > 2 and rows[0].right > 0.9 and rows[1].right > 0.97


def test_odd_rows(spark):
    rows = [(i, "plain words about many different quiet things in town today " * 3 + str(i), 1) for i in range(40)]
    rows += [(100 + i, "buy " * 80, 0) for i in range(40)] + [(200, None, 1), (201, "", 0), (202, "a", None), (None, "b", 1), (203, "word " * 200_000, 0)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(0, 0)], "doc_id long, quality int")
    got = Q.score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)
    assert {r.doc_id: r.predicted for r in got}[203] == 0
    assert Q.score_quality(docs.limit(0), labels).collect() == []
    assert {r.score for r in Q.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_texts_that_differ_only_in_their_words(spark):
    """Good and bad words have the same lengths and letters' kinds, so only the words themselves tell them apart."""
    rng = np.random.default_rng(1)
    good, bad, common = (["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(n)] for n in (12, 12, 200))
    rows = []
    for i in range(600):
        text = list(rng.choice(common, 150))
        for at in rng.integers(60, 120, 8):
            text[at] = str(rng.choice(good if i % 2 else bad))
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    found = Q.score_quality(docs, labels).where("held_out").collect()
    assert len(found) > 100 and np.mean([(r.score > 0.5) == r.doc_id % 2 for r in found]) > 0.9


def test_passages_for_learning_come_from_the_whole_text():
    kept = Q.spread(np.repeat([0, 1, 2], [3, 1000, 10]), 10)
    assert kept[:3].all() and kept[1003:].all() and kept[3:1003].sum() == 10
    assert np.diff(np.flatnonzero(kept[3:1003])).tolist() == [100] * 9
