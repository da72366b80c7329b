"""Film ratings: cleaning, summaries, splits, baselines and similarity.

Table ``movie_ratings`` (user_id, movie_id, rating, rated_at epoch seconds)
holds re-ratings and repeated rows; ``movie_titles`` (movie_id unique,
title, genres) is the catalogue, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.tables import read_table

RATING_MIN, RATING_MAX = 0.5, 5.0


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings")


def is_valid_rating(col: str = "rating"):
    return F.coalesce(F.col(col).between(RATING_MIN, RATING_MAX), F.lit(False))


def clean_ratings_of(ratings: DataFrame) -> DataFrame:
    """Valid ratings, the latest per (user, film). Rows equal in (user, film, time)
    are copies, so the latest time picks one rating."""
    return (ratings.where(is_valid_rating())
            .groupBy("user_id", "movie_id")
            .agg(F.max_by(F.struct("rating", "rated_at"), "rated_at").alias("v"))
            .select("user_id", "movie_id", "v.rating", "v.rated_at"))


def ratings_clean(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Clean ratings; invalid rows are written unchanged to a quarantine table."""
    ratings = load_ratings(spark, folder)
    (ratings.where(~is_valid_rating())
     .write.mode("overwrite").parquet(quarantine or run_folder(spark, "ratings_quarantine")))
    return clean_ratings_of(ratings)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ratings_of(load_ratings(spark, folder))


def ratings_summary_of(ratings: DataFrame) -> DataFrame:
    """Rows and exact distinct users and films."""
    return ratings.agg(F.count("*").alias("ratings"),
                       F.count_distinct("user_id").alias("users"),
                       F.count_distinct("movie_id").alias("movies"))


def ratings_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_summary_of(load_ratings(spark, folder))


def split_of(rated_at: str = "rated_at"):
    """'train' for last digit 0-5, 'validation' for 6-7, 'test' for 8-9."""
    d = F.pmod(F.col(rated_at), F.lit(10))
    return F.when(d <= 5, "train").when(d <= 7, "validation").otherwise("test")


def split_modulo_of(clean_df: DataFrame) -> DataFrame:
    return clean_df.withColumn("split", split_of())


def ratings_split_modulo(spark: SparkSession, folder: str) -> DataFrame:
    return split_modulo_of(clean(spark, folder))


def baseline_rmse_of(split_df: DataFrame, model_rmse: float | None = None) -> DataFrame:
    """RMSE of predicting the train-plus-validation mean on test, and a model's gain."""
    mean = split_df.where(F.col("split") != "test").agg(F.avg("rating")).scalar()
    test = split_df.where(F.col("split") == "test")
    out = test.agg(mean.alias("mean_rating"), F.count("*").alias("test_ratings"),
                   F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("baseline_rmse"))
    gain = (F.lit(None).cast("double") if model_rmse is None else
            (F.col("baseline_rmse") - F.lit(float(model_rmse))) / F.col("baseline_rmse") * 100)
    return out.select("mean_rating", "test_ratings", "baseline_rmse", gain.alias("gain_pct"))


def ratings_baseline_rmse(spark: SparkSession, folder: str,
                          model_rmse: float | None = None) -> DataFrame:
    return baseline_rmse_of(ratings_split_modulo(spark, folder), model_rmse)


def rating_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings with the catalogue title, null when the film is not listed."""
    titles = read_table(spark, folder, "movie_titles").select("movie_id", "title")
    return (clean(spark, folder).join(titles, "movie_id", "left")
            .select("user_id", "movie_id", "rating", "title"))


def most_active_user(clean_df: DataFrame) -> DataFrame:
    """One-row table: the user with the most clean ratings, ties by smallest id."""
    return (clean_df.groupBy("user_id").agg(F.count("*").alias("n"))
            .orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select("user_id"))


def user_cosine_similarity_of(clean_df: DataFrame, target: int | None = None) -> DataFrame:
    """Cosine between the target user's rating vector and every user's.

    Only the target's ratings meet every user's ratings (one user's films,
    bounded by the catalogue, which adaptive execution broadcasts when
    small), so no pairs of other users are formed. Norms cover each user's
    own films; no shared film gives 0.
    """
    if target is None:
        t = most_active_user(clean_df)
    else:
        t = clean_df.sparkSession.createDataFrame([(int(target),)], "user_id bigint")
    t = F.broadcast(t.select(F.col("user_id").alias("user_a")))
    target_ratings = (clean_df.join(t, clean_df.user_id == t.user_a)
                      .select("user_a", "movie_id", F.col("rating").alias("r_a")))
    dots = (clean_df.join(target_ratings, "movie_id")
            .groupBy("user_a", "user_id").agg(F.sum(F.col("rating") * F.col("r_a")).alias("dot")))
    norms = clean_df.groupBy("user_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    user_a = t.select("user_a").scalar()
    norm_a = norms.join(t, norms.user_id == t.user_a).select("norm").scalar()
    return (norms.where(norm_a.isNotNull()).withColumn("user_a", user_a)
            .join(dots, ["user_a", "user_id"], "left")
            .select(F.col("user_a"), F.col("user_id").alias("user_b"),
                    F.coalesce(F.col("dot") / (norm_a * F.col("norm")), F.lit(0.0)).alias("cosine")))


def user_cosine_similarity(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    return user_cosine_similarity_of(clean(spark, folder), target)


# Exact DuckDB statements of the same reports, used by the tests.
RATINGS_CLEAN_SQL = """
SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, max(rated_at) AS rated_at
FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5 GROUP BY user_id, movie_id
"""

RATINGS_SUMMARY_SQL = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM movie_ratings
"""

RATINGS_SPLIT_MODULO_SQL = f"""
WITH c AS ({RATINGS_CLEAN_SQL})
SELECT *, CASE WHEN rated_at % 10 <= 5 THEN 'train' WHEN rated_at % 10 <= 7 THEN 'validation'
               ELSE 'test' END AS split FROM c
"""

RATINGS_BASELINE_RMSE_SQL = f"""
WITH s AS ({RATINGS_SPLIT_MODULO_SQL}),
     m AS (SELECT avg(rating) AS mean_rating FROM s WHERE split <> 'test')
SELECT m.mean_rating, count(*) AS test_ratings,
       sqrt(avg((s.rating - m.mean_rating) * (s.rating - m.mean_rating))) AS baseline_rmse,
       CAST(NULL AS DOUBLE) AS gain_pct
FROM s, m WHERE s.split = 'test' GROUP BY m.mean_rating
"""

RATING_TITLES_SQL = f"""
WITH c AS ({RATINGS_CLEAN_SQL})
SELECT c.user_id, c.movie_id, c.rating, t.title FROM c LEFT JOIN movie_titles t ON c.movie_id = t.movie_id
"""

USER_COSINE_SIMILARITY_SQL = f"""
WITH c AS ({RATINGS_CLEAN_SQL}),
     t AS (SELECT user_id FROM c GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
     n AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM c GROUP BY user_id),
     d AS (SELECT b.user_id, sum(a.rating * b.rating) AS dot FROM c a JOIN c b ON a.movie_id = b.movie_id
           WHERE a.user_id = (SELECT user_id FROM t) GROUP BY b.user_id)
SELECT (SELECT user_id FROM t) AS user_a, n.user_id AS user_b,
       coalesce(d.dot, 0) / ((SELECT norm FROM n WHERE user_id = (SELECT user_id FROM t)) * n.norm) AS cosine
FROM n LEFT JOIN d ON n.user_id = d.user_id
"""
