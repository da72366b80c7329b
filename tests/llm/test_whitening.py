"""Whitening of embedding vectors against exact whole-number sums on made-up vectors."""

import math

import numpy as np

from kestrel.llm.whitening import fit_whitening, product_sums, whiten, whitening_report

ROWS = "vec_id long, embedding array<float>, n string, whitened int, key int, vector int"


def vectors(count, dims=6, seed=3):
    pick = np.random.default_rng(seed)
    mix = pick.normal(size=(dims, dims))
    return (pick.normal(size=(count, dims)) @ mix).astype(np.float32)


def frame(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [None if c is None else float(c) for c in v], "x", 1, 2, 3)
                                  for k, v in rows], ROWS)


def test_product_sums_are_exact():
    pick = np.random.default_rng(1)
    for x in (pick.integers(-9, 10, (130, 3)), pick.integers(-(1 << 45), 1 << 45, (5, 2)), np.full((64, 2), 7)):
        wide = [[int(v) for v in row] + [1] for row in x]
        assert product_sums(x).tolist() == [[sum(r[i] * r[j] for r in wide) for j in range(len(wide[0]))] for i in range(len(wide[0]))]


def test_report_equals_exact_sums(spark):
    good = vectors(500)
    odd = [(900, None), (901, [None] * 6), (902, [1, 2, math.nan, 4, 5, 6]), (903, [math.inf] * 6), (904, []), (905, [1.0, 2.0]), (906, [1e30] * 6)]
    rows = [*enumerate(good), (3, good[3]), *odd]  # one row is repeated
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v in rows[:501]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    found = whitening_report(frame(spark, rows), 4).collect()
    assert len(found) == 4 * n and {r.vec_id for r in found} == set(range(500)) and {r.n for r in found} == {n}
    deviation = {k: sum((n * c - s) ** 2 for c, s in zip(row, sums)) for (k, _), row in zip(rows, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in found)

    centred = np.array(x, float) - np.array(sums) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    for component in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == component}
        expected = centred @ axes[:, -component] / math.sqrt(variances[-component])
        got = np.array([own[k].whitened for k, _ in rows[:501]])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-8
        assert math.isclose(own[0].explained, variances[-component] / variances.sum(), rel_tol=1e-9)
        assert own[0].identity_error < 1e-9


def test_vectors_that_vary_in_one_direction_have_one_component(spark):
    rows = frame(spark, [(k, [k, 2 * k, 5]) for k in range(9)])
    assert {r.component for r in whitening_report(rows).collect()} == {1}
    same = frame(spark, [(k, [1, 2, 3]) for k in range(9)])
    assert whitening_report(same).count() == 0
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 9


def test_no_vectors(spark):
    assert whitening_report(frame(spark, [])).count() == 0
    assert whitening_report(frame(spark, [(1, None), (2, [math.nan])])).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = frame(spark, [(k, [k * 2.0 ** 36, 0]) for k in range(4)])
    assert {r.deviation for r in whitening_report(rows).collect()} == {None}
