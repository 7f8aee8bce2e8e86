import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, copies string"


def brute_whitening(vectors, components=8, fit=None):
    """Deviation of each vector and its whitened form, with Python numbers and one dense covariance."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000
    fit = x if fit is None else np.unique(x, axis=0)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    deviation = [sum((n * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]
    mean = np.array(sums) / n
    spread = (fit - mean).T @ (fit - mean) / n
    variance, axes = np.linalg.eigh(spread)
    order = np.argsort(-variance)[:components]
    return n, deviation, (x - mean) @ axes[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


def assert_whitened(found, vectors, **settings):
    n, deviation, white, explained = brute_whitening(vectors, **settings)
    got = np.array([r.whitened for r in found])
    assert {r.n for r in found} == {n} and [int(r.deviation) for r in found] == deviation
    signs = np.sign((got * white).sum(axis=0))
    assert np.allclose(got, white * signs, atol=1e-8) and np.allclose(found[0].explained, explained, rtol=1e-9)
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


def made_vectors(rows=700, size=12):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(rows, size)) * np.linspace(0.05, 0.5, size)).astype(np.float32)
    vectors[: rows // 3] = vectors[0]  # a third of all rows are copies
    vectors[-40:] = vectors[-80:-40]
    return vectors.tolist()


def test_whitening_matches_dense_covariance(spark):
    vectors = made_vectors()
    odd = [None, [], [None] + vectors[0][1:], [float("nan")] + vectors[0][1:], [float("inf")] + vectors[0][1:], vectors[0][1:]]
    rows = [(k, v, "x", "y") for k, v in enumerate(vectors)] + [(None, v, "x", "y") for v in odd]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for weigh_copies in (True, False):
        found = sorted(whitening.whiten_vectors(docs, weigh_copies=weigh_copies).collect(), key=lambda r: r.vec_id)
        assert [r.vec_id for r in found] == list(range(len(vectors)))
        if weigh_copies:
            assert_whitened(found, vectors)
        else:
            n, deviation, *_ = brute_whitening(vectors, fit="distinct")
            assert {r.n for r in found} == {n} and [int(r.deviation) for r in found] == deviation


def test_far_entries_stay_exact(spark):
    vectors = [[3e9 * k, float(k % 7), -2e9 * (k % 3)] for k in range(60)]
    docs = spark.createDataFrame([(k, v, "x", "y") for k, v in enumerate(vectors)], SCHEMA)
    found = sorted(whitening.whiten_vectors(docs, components=2).collect(), key=lambda r: r.vec_id)
    assert [int(r.deviation) for r in found] == brute_whitening(vectors)[1] and found[0].identity_error < 1e-4
    huge = spark.createDataFrame([(1, [3e38, 1.0], "", ""), (2, [-3e38, 2.0], "", "")], SCHEMA)
    assert whitening.whiten_vectors(huge).count() == 2


def test_vectors_without_variance(spark):
    docs = spark.createDataFrame([(k, [0.5, 1.0], "x", "y") for k in (1, 1, None)], SCHEMA)
    found = whitening.whiten_vectors(docs).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in found] == [(3, 0, [])] * 3
    assert whitening.whiten_vectors(docs.limit(0)).collect() == []


def test_report_covers_every_vector(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding IS NOT NULL").where(~F.exists("embedding", lambda c: c.isNull() | F.isnan(c)))
    found = whitening.whitening_report(spark, odd).toPandas()
    ids, vectors = zip(*[(r.vec_id, r.embedding) for r in rows.collect()])
    n, deviation, white, explained = brute_whitening(vectors)
    assert len(found) == 8 * len(ids) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    wide = found.pivot_table(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.abs(wide.loc[list(ids)].to_numpy()), np.abs(white), atol=1e-8)
    assert dict(zip(found.vec_id, found.deviation)) == dict(zip(ids, deviation))
