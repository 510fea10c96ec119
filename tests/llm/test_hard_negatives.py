"""Hard negatives against a full matrix of scores."""

import numpy as np
from pyspark.sql import functions as F

from pelagos.llm import hard_negatives as hn


def test_scores_from_bit_planes_are_inner_products():
    draw = np.random.default_rng(1)
    for dimensions, size in ((1, 1), (8, 3), (13, 5000), (64, 2**25)):
        rows, anchors = draw.integers(-size, size + 1, (40, dimensions)), draw.integers(-size, size + 1, (7, dimensions))
        assert (hn.scores(hn.bit_planes(rows), hn.subset_sums(anchors)) == rows @ anchors.T).all()
    assert hn.scores(hn.bit_planes(np.zeros((2, 8), np.int64)), hn.subset_sums(np.ones((3, 8), np.int64))).tolist() == [[0] * 3] * 2


def test_mining_equals_a_full_comparison(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(300, 11)) + 0.4, 1)
    vectors[50:90] = vectors[3]  # copies tie, also across labels
    labels = [int(x) if x < 4 else 0 for x in draw.integers(0, 6, 300)]
    odd = [(900, None, 1), (901, [float("nan")] * 11, 1), (902, [None, 1.0], 1), (903, [1.0] * 11, None), (None, [1.0] * 11, 1), (5, vectors[5].tolist(), labels[5])]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string")
    got = sorted(tuple(r) for r in hn.mine(table, F.col("vec_id") % 10 == 0, anchors_per_task=7, rows_per_task=60).collect())

    whole, want = np.floor(256 * vectors).astype(np.int64), []
    for a in range(0, 300, 10):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            want += [(a, p, k, i, int(score[p]), int(score[i])) for k, i in enumerate(fits, 1)]
    assert got == sorted(want) and len(want) > 500


def test_empty_tables_and_no_anchors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.mine(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hn.mine(one, F.col("vec_id") > 5).collect() == [] == hn.mine(one, F.lit(True)).collect()
