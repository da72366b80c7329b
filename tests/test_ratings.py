import numpy as np
import pytest

from kestrel.ml import factors
from kestrel.plans import ratings
from tests.conftest import rows_of, sql_rows

CASES = [
    (ratings.ratings_clean, ratings.RATINGS_CLEAN_SQL),
    (ratings.ratings_summary, ratings.RATINGS_SUMMARY_SQL),
    (ratings.ratings_split_modulo, ratings.RATINGS_SPLIT_MODULO_SQL),
    (ratings.ratings_baseline_rmse, ratings.RATINGS_BASELINE_RMSE_SQL),
    (ratings.rating_titles, ratings.RATING_TITLES_SQL),
    (ratings.user_cosine_similarity, ratings.USER_COSINE_SIMILARITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(fn(spark, path)) == sql_rows(path, sql)


def test_grid_search_laws(spark, sf001):
    rows = factors.factor_grid_search(spark, sf001).collect()
    assert len(rows) == 8
    assert sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.val_rmse == min(r.val_rmse for r in rows)
    assert best.test_rmse is not None
    assert all(r.test_rmse is None for r in rows if not r.best)
    by = {(r.rank, r.reg, r.iterations): r.val_rmse for r in rows}
    for (rank, reg, it), v in by.items():
        if reg == 10.0:
            assert v > by[(rank, 0.1, it)]


def test_recommend_unseen_laws(spark, sf001):
    recs = factors.recommend_unseen(spark, sf001).collect()
    assert [r.rank for r in recs] == list(range(1, 11))
    scores = [r.score for r in recs]
    assert scores == sorted(scores, reverse=True)
    clean = ratings.clean(spark, sf001)
    target = ratings.most_active_user(clean).first().user_id
    rated = {r.movie_id for r in clean.where(clean.user_id == target).collect()}
    assert not rated & {r.movie_id for r in recs}


def test_factor_recommend_is_argmax(spark, sf001):
    clean = ratings.clean(spark, sf001)
    result, model, idx = factors.factor_recommend_of(clean)
    got = {r.user_id: (r.movie_id, r.score) for r in result.collect()}
    assert set(got) == {r.user_id for r in clean.select("user_id").distinct().collect()}
    users = {r.u: r.user_id for r in idx.users.collect()}
    films = {r.i: r.movie_id for r in idx.films.collect()}
    uf = {users[r.id]: np.array(r.features) for r in model.userFactors.collect()}
    items = [(films[r.id], np.array(r.features)) for r in model.itemFactors.collect()]
    for user, (movie, score) in got.items():
        best = max(float(uf[user] @ v) for _, v in items)
        assert score >= best - 1e-4 * max(1.0, abs(best))
        assert movie in films.values()


def test_movie_recommend_laws_and_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    recs = factors.movie_recommend(spark, sf001, out=out).collect()
    assert [r.rank for r in recs] == list(range(1, 11))
    assert [r.score for r in recs] == sorted((r.score for r in recs), reverse=True)
    for part in ("quarantine", "summary", "grid", "baseline"):
        assert spark.read.parquet(f"{out}/{part}") is not None
    grid = spark.read.parquet(f"{out}/grid").collect()
    best = [g for g in grid if g.best][0]
    base = spark.read.parquet(f"{out}/baseline").first()
    assert abs(base.gain_pct - (base.baseline_rmse - best.test_rmse) / base.baseline_rmse * 100) < 1e-9


def test_films_for_a_new_user(spark, sf0001, tmp_path):
    out = str(tmp_path / "new_user")
    found = factors.personal_film_recommend(spark, sf0001, out=out).orderBy("rank").collect()
    rated = {film for film, rating in factors.NEW_USER_RATINGS if rating > 0}
    assert [r["rank"] for r in found] == list(range(1, 11)) and not rated & {r.movie_id for r in found}
    assert all(a.score >= b.score and a.title for a, b in zip(found, found[1:]))
    sizes = {r.split: r.ratings for r in spark.read.parquet(f"{out}/sizes").collect()}
    before = dict(ratings.ratings_split_modulo(spark, sf0001).groupBy("split").count().collect())
    assert sizes == {**before, "train": before["train"] + len(rated)}
    assert spark.read.parquet(f"{out}/grid").count() == 8 and spark.read.parquet(f"{out}/baseline").first().gain_pct is not None
    with pytest.raises(ValueError):
        factors.personal_film_recommend(spark, sf0001, [(1, 0), (2, -1)])
