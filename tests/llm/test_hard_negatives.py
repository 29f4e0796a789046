"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm import hard_negatives
from fleetlake.llm.hard_negatives import mine_hard_negatives, tiled


def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch):
    # Made-up vectors around few centres, with ties, repeated vectors and rows that can't take part.
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.3, (6, 5))
    points = np.round(centres[rng.integers(0, 6, 900)] + rng.normal(0, 0.1, (900, 5)), 2)
    points[600:700] = points[600]
    rows = [(i, p.tolist(), int(rng.integers(0, 4))) for i, p in enumerate(points)]
    odd = [(None, [0.1] * 5, 1), (2000, None, 1), (2100, [0.1] * 5, None), (2200, [0.1, None, 0.1, 0.1, 0.1], 1), (2300, [float("nan")] * 5, 1),
           (2400, [float("inf")] * 5, 1), (2500, [0.1], 1), (2600, [], 1)]
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 150)
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("vector", F.lit("x"))
    found = {}
    for r in mine_hard_negatives(df, F.col("vec_id") % 20 == 0).collect():
        found.setdefault((r.anchor_id, r.positive_id, r.positive_score), []).append((r["rank"], r.negative_id, r.negative_score))
    expected = {}
    whole = np.floor(points * 256).astype(int)
    for a in range(0, 900, 20):
        ranked = sorted((-int(whole[a] @ whole[i]), i) for i in range(900) if i != a)
        for score, positive in [x for x in ranked if rows[x[1]][2] == rows[a][2]][:5]:
            fits = [(i, -s) for s, i in ranked if rows[i][2] != rows[a][2] and 30 * -score <= 100 * -s <= 90 * -score][:10]
            if fits:
                expected[a, positive, -score] = [(n + 1, *x) for n, x in enumerate(fits)]
    assert {k: sorted(v) for k, v in found.items()} == expected
    assert mine_hard_negatives(df.limit(0), F.lit(True)).isEmpty() and mine_hard_negatives(df, F.lit(False)).isEmpty()


def test_tiles_hold_every_point_once():
    points = np.random.default_rng(1).random((1000, 3))
    tiles = tiled(points, [0, 1, 2], leaf=16)
    assert sorted(np.concatenate(tiles)) == list(range(1000)) and max(map(len, tiles)) <= 16
    assert len(tiles) <= 2 * math.ceil(1000 / 16)
