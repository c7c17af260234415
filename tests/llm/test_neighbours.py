import numpy as np
from freqmoments.llm import neighbours


def test_recall_against_brute_force_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    draw = np.random.default_rng(4)
    points = (draw.normal(size=(12, 16))[draw.integers(12, size=2000)] + draw.normal(size=(2000, 16))).astype(np.float32)
    points[100:160] = points[0]
    rows = [(i, p.tolist(), i) for i, p in enumerate(points)] + [(7, points[7].tolist(), 0)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    frame = spark.createDataFrame(rows + [(3000 + 100 * i, v, 0) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 2000, 50):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        away = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(2000), away)) if i != query][:10]
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], away[[r.vec_id for r in mine]], rtol=1e-12)
        hits += len({r.vec_id for r in mine} & set(want))
    assert hits / 400 >= 0.95
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(100, 110))
    assert {r.query_id for r in found} == set(range(0, 2000, 50))


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(frame, frame.where("vec_id = 0")).collect()] == [(0, 1)]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0
