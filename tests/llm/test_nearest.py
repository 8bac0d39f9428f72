import numpy as np
from pyspark.sql import functions as F

from skein.llm.nearest import nearest


def _brute(rows, asks, k):
    """Every pair's inner product; ties go to the smaller id."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    return {
        i: sorted(((-float((v * w).sum()), j) for j, w in good if j != i and len(w) == len(v)))[:k] for i, v in good if asks(i)
    }


def test_recall_ties_and_odd_vectors(spark):
    r = np.random.default_rng(1)
    rows = [(i, (r.normal(size=24) * r.uniform(0.2, 3)).astype("float32").tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[10][1]) for i in range(400)]  # one vector with many copies
    rows += [(8000, None), (8010, [0.0] * 24), (8020, [float("nan")] * 24), (8030, [None] * 24), (8040, []), (None, rows[0][1]), (8050, [1.0, 2.0]), (8060, [2.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    want, got = _brute(rows, lambda i: i % 10 == 0, 20), {}
    for x in nearest(vectors, F.col("vec_id") % 10 == 0, 20).collect():
        got.setdefault(x.query_id, []).append((x["rank"], x.vec_id, x.score))
    assert got.keys() == {q for q, w in want.items() if w}
    hits = total = 0
    for q, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, len(want[q]) + 1))
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        hits += len({i for _, i, _ in found} & {i for _, i in want[q]})
        total += len(want[q])
    assert hits >= 0.9 * total
    assert {i for _, i, _ in got[5000]} <= {10, *range(5001, 5400)} or got[5000][0][2] > got[5000][-1][2]
    assert [i for _, i, _ in got[8050]] == [8060]


def test_every_query_gets_its_rows(spark):
    r = np.random.default_rng(3)
    rows = [(i, r.normal(size=16).tolist()) for i in range(600)] + [(600, (r.normal(size=16) * 1e5).tolist())]
    rows += [(1000 + i, r.normal(size=8).tolist()) for i in range(15)]  # fewer than a query asks for
    want, got = _brute(rows, lambda i: i % 5 == 0, 20), {}
    for x in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, 20).collect():
        got.setdefault(x.query_id, set()).add(x.vec_id)
    assert {q: len(w) for q, w in want.items()} == {q: len(f) for q, f in got.items()}
    assert all(got[q] == {i for _, i in want[q]} for q in want if q >= 1000)
    assert sum(len(got[q] & {i for _, i in want[q]}) for q in want) >= 0.9 * sum(map(len, want.values()))


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
