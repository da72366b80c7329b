"""Rating factorisation with ``pyspark.ml`` ALS: grid search and recommendations.

ALS fits a vector per user and per film whose dot product predicts the
rating, minimising squared error plus ``reg`` times (each user's rating
count times its squared vector length, plus the same for films). ALS needs
integer ids, so user and film ids are first mapped to dense indices by a
distributed numbering (no id is assumed to fit in 32 bits).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import with_global_position
from kestrel.plans import ratings as R
from kestrel.session import cut_lineage, run_folder
from kestrel.sources.tables import read_table

GRID_RANKS = (8, 12)
GRID_REGS = (0.1, 10.0)
GRID_ITERS = (10, 20)
SEED = 42


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map each distinct value of ``col`` to a 0-based int ``out``, in value order."""
    ids = df.select(col).distinct()
    return with_global_position(ids, [col], "__pos").select(
        col, (F.col("__pos") - 1).cast("int").alias(out))


@dataclass
class Indexed:
    """Clean ratings with dense ids, and the id maps to translate back."""
    ratings: DataFrame
    users: DataFrame
    films: DataFrame


def index_ratings(clean_df: DataFrame) -> Indexed:
    users = cut_lineage(dense_index(clean_df, "user_id", "u"))
    films = cut_lineage(dense_index(clean_df, "movie_id", "i"))
    rated = (clean_df.join(users, "user_id").join(films, "movie_id"))
    return Indexed(rated, users, films)


def als(rank: int, reg: float, iterations: int, seed: int = SEED) -> ALS:
    blocks = max(10, SparkSession.active().sparkContext.defaultParallelism)
    return ALS(rank=rank, regParam=reg, maxIter=iterations, userCol="u", itemCol="i", numUserBlocks=blocks, numItemBlocks=blocks,
               ratingCol="rating", coldStartStrategy="drop", seed=seed,
               checkpointInterval=5)


def rmse_of(model: ALSModel, rows: DataFrame) -> tuple[float | None, int]:
    """RMSE over the rows whose user and film the model knows, and their count."""
    scored = model.transform(rows)
    r = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
                   F.count("*").alias("n")).first()
    return r.rmse, r.n


def grid_search(split_df: DataFrame, ranks=GRID_RANKS, regs=GRID_REGS, iters=GRID_ITERS,
                seed: int = SEED):
    """Fit every grid point on train and score it on validation.

    Returns (grid rows, best model, indexed data). The best point has the
    lowest validation RMSE, the first in (rank, reg, iterations) order on ties.
    The split rows are persisted because every grid point reads them.
    """
    idx = index_ratings(split_df)
    data = idx.ratings.persist()
    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "validation")
    test = data.where(F.col("split") == "test")
    results = []
    models = {}
    for rank, reg, it in itertools.product(sorted(ranks), sorted(regs), sorted(iters)):
        model = als(rank, reg, it, seed).fit(train)
        val_rmse, scored = rmse_of(model, val)
        results.append((rank, reg, it, scored, val_rmse))
        models[(rank, reg, it)] = model
    scoreable = [r for r in results if r[4] is not None]
    best = min(scoreable, key=lambda r: (r[4], r[0], r[1], r[2])) if scoreable else None
    best_model = models[best[:3]] if best else None
    test_rmse = rmse_of(best_model, test)[0] if best_model else None
    rows = [(r[0], float(r[1]), r[2], int(r[3]), r[4], r is best, test_rmse if r is best else None)
            for r in results]
    data.unpersist()
    return rows, best_model, idx


GRID_SCHEMA = ("rank int, reg double, iterations int, scored bigint, val_rmse double, "
               "best boolean, test_rmse double")


def factor_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of each grid point, the best flagged, its test RMSE."""
    rows, _, _ = grid_search(R.ratings_split_modulo(spark, folder))
    return spark.createDataFrame(rows, GRID_SCHEMA)


def factor_recommend_of(clean_df: DataFrame, rank: int = 2, reg: float = 0.01, iterations: int = 5):
    """Fit the small model on all clean ratings; per user the best-scored film.

    Returns (result, model, indexed ids). ``recommendForAllUsers`` scores
    blocks of users against blocks of films and keeps a top-1 per user, so
    no table of all pairs is built.
    """
    idx = index_ratings(clean_df)
    model = als(rank, reg, iterations).fit(idx.ratings)
    top = model.recommendForAllUsers(1).select("u", F.col("recommendations")[0].alias("r"))
    # Films with equal factors tie for every user; the one with the smallest id stands for them.
    factors = model.itemFactors.join(idx.films, F.col("id") == F.col("i")).select("i", "movie_id", "features")
    smallest = factors.groupBy("features").agg(F.min("movie_id").alias("movie_id"))
    named = factors.drop("movie_id").join(smallest, "features").select("i", "movie_id")
    result = (top.join(idx.users, "u")
              .join(named, F.col("r.i") == F.col("i"))
              .select("user_id", "movie_id", F.col("r.rating").cast("double").alias("score")))
    return result, model, idx


def factor_recommend(spark: SparkSession, folder: str, rank: int = 2, reg: float = 0.01,
                     iterations: int = 5) -> DataFrame:
    """Per user, the film with the highest predicted score, rated films included."""
    return factor_recommend_of(R.clean(spark, folder), rank, reg, iterations)[0]


def recommend_unseen_of(model: ALSModel, idx: Indexed, clean_df: DataFrame, titles: DataFrame,
                        target: int | None = None, n: int = 10) -> DataFrame:
    """The ``n`` best-scored films the target has not rated, with titles.

    Candidates are one user crossed with the films the model knows, a set
    bounded by the catalogue.
    """
    spark = clean_df.sparkSession
    if target is None:
        t = R.most_active_user(clean_df)
    else:
        t = spark.createDataFrame([(int(target),)], "user_id bigint")
    tu = t.join(idx.users, "user_id").select("u").scalar()
    rated = clean_df.join(F.broadcast(t), "user_id").select("movie_id")
    films = idx.films.join(rated, "movie_id", "left_anti")
    pairs = films.where(tu.isNotNull()).withColumn("u", tu)
    scored = model.transform(pairs).where(~F.isnan("prediction"))
    ranked = (scored.orderBy(F.col("prediction").desc(), F.col("movie_id").asc()).limit(n)
              .withColumn("rank", F.row_number().over(
                  Window.orderBy(F.col("prediction").desc(), F.col("movie_id").asc()))))
    return (ranked.join(titles.select("movie_id", "title"), "movie_id", "left")
            .select(F.col("rank").cast("int"), "movie_id", "title",
                    F.col("prediction").cast("double").alias("score")))


def recommend_unseen(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Ten unseen films for the target user from the best grid model."""
    split_df = R.ratings_split_modulo(spark, folder)
    _, model, idx = grid_search(split_df)
    titles = read_table(spark, folder, "movie_titles")
    return recommend_unseen_of(model, idx, split_df.drop("split"), titles, target)


# Made-up ratings of a new user; 0 stands for a film not seen.
NEW_USER_RATINGS = ((1, 5), (2, 1), (3, 4), (4, 0), (5, 5), (6, 2), (8, 4))


def personal_film_recommend(spark: SparkSession, folder: str, personal: Sequence[tuple[int, float]] = NEW_USER_RATINGS, n: int = 10,
                            out: str | None = None) -> DataFrame:
    """The film-rating job for a new user: ``n`` unseen films, by a model trained with the user's own ratings.

    ``personal`` has the user's (movie_id, rating) pairs; those rated 0 or less
    count as not seen, and at least one must be left. All join the training
    part. Writes the sizes of the parts (``sizes``), each grid point's
    validation error (``grid``) and the comparison with the mean rating
    (``baseline``) to ``out``.
    """
    kept = [(int(film), float(rating)) for film, rating in personal if rating > 0]
    if not kept:
        raise ValueError("no film is rated above 0")
    out = out or run_folder(spark, "personal_film_recommend")
    known = cut_lineage(R.ratings_split_modulo(spark, folder).select("user_id", "movie_id", "rating", "split"))
    new_user = (known.agg(F.max("user_id")).first()[0] or 0) + 1
    own = spark.createDataFrame([(new_user, film, rating, "train") for film, rating in kept], known.schema)
    split_df = known.unionByName(own)
    split_df.groupBy("split").agg(F.count("*").alias("ratings")).write.mode("overwrite").parquet(f"{out}/sizes")
    rows, model, idx = grid_search(split_df)
    spark.createDataFrame(rows, GRID_SCHEMA).write.mode("overwrite").parquet(f"{out}/grid")
    best = [r for r in rows if r[5]]
    R.baseline_rmse_of(split_df, best[0][6] if best else None).write.mode("overwrite").parquet(f"{out}/baseline")
    # Only films of the catalogue that the model was trained on are ranked.
    titles = read_table(spark, folder, "movie_titles").select("movie_id", "title")
    trained = split_df.where("split = 'train'").select("movie_id").distinct().join(titles.select("movie_id"), "movie_id", "left_semi")
    films = idx.films.join(trained, "movie_id", "left_semi")
    return recommend_unseen_of(model, Indexed(idx.ratings, idx.users, films), own, titles, new_user, n)


def movie_recommend(spark: SparkSession, folder: str, target: int | None = None,
                    out: str | None = None) -> DataFrame:
    """The whole film-rating job; reports go to ``out``, recommendations are returned.

    Writes the quarantined ratings, the rating summary, each grid point's
    validation error and the baseline comparison.
    """
    out = out or run_folder(spark, "movie_recommend")
    clean_df = cut_lineage(R.ratings_clean(spark, folder, quarantine=f"{out}/quarantine"))
    R.ratings_summary(spark, folder).write.mode("overwrite").parquet(f"{out}/summary")
    split_df = R.split_modulo_of(clean_df)
    rows, model, idx = grid_search(split_df)
    spark.createDataFrame(rows, GRID_SCHEMA).write.mode("overwrite").parquet(f"{out}/grid")
    best = [r for r in rows if r[5]]
    R.baseline_rmse_of(split_df, best[0][6] if best else None).write.mode("overwrite").parquet(
        f"{out}/baseline")
    titles = read_table(spark, folder, "movie_titles")
    return recommend_unseen_of(model, idx, clean_df, titles, target)
