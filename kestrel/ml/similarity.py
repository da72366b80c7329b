"""Films that the same users rate alike, from a sparse matrix product in blocks.

The similarity of two films needs the sum of products of their ratings over
all users. Listing the pairs of every user's films would take space with the
square of their number, so films are cut into blocks and users into parts. A
task gets the ratings of one part for two blocks of films and multiplies them as
matrices. A very active user has at most one block's films on either side of a task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml.factors import dense_index
from kestrel.operators.relational import top_n_per_group
from kestrel.plans import ratings as R
from kestrel.session import cut_lineage

BLOCK_FILMS = 500
PART_RATINGS = 1_000_000
USERS_AT_ONCE = 2_000


def multiply_blocks(block_films: int, users_at_once: int, key: tuple, rows: pa.Table) -> pa.Table:
    """Sums of rating products and numbers of common users for the film pairs of two blocks."""
    left, right = (k.as_py() for k in key[:2])
    user = np.unique(rows["user_id"].to_numpy(), return_inverse=True)[1]
    film, rating = rows["film"].to_numpy(), rows["rating"].to_numpy()
    order = np.argsort(user, kind="stable")
    user, film, rating = user[order], film[order], rating[order]
    products, common = np.zeros((2, block_films, block_films))
    for begin in range(0, int(user[-1]) + 1, users_at_once):
        some = slice(*np.searchsorted(user, (begin, begin + users_at_once)))
        sides = []
        for block in (left, right):
            own = film[some] // block_films == block
            matrix = np.zeros((users_at_once, block_films))
            matrix[user[some][own] - begin, film[some][own] % block_films] = rating[some][own]
            sides.append(matrix)
        products += sides[0].T @ sides[1]
        common += (sides[0] > 0).astype(float).T @ (sides[1] > 0).astype(float)
    a, b = np.nonzero(common)
    later = (a < b) | (left < right)
    a, b = a[later], b[later]
    return pa.table({"a": a + left * block_films, "b": b + right * block_films, "product": products[a, b],
                     "common": common[a, b].astype(np.int64)})


def film_pairs(indexed: DataFrame, n_ratings: int, n_films: int, block_films: int = BLOCK_FILMS) -> DataFrame:
    """``product`` and ``common`` for each two films (``a`` < ``b``) of ``indexed`` (``user_id``, ``film``, ``rating``) with a common user.

    ``film`` is a number below ``n_films``; each user rates a film once, above 0.
    """
    blocks, parts = -(-n_films // block_films), -(-n_ratings // PART_RATINGS)
    own = F.floor(F.col("film") / block_films).cast("int")
    # A rating goes to every pair of blocks that has its film's block.
    pairs = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda k: F.struct(F.least(k, own).alias("left"), F.greatest(k, own).alias("right")))
    copies = (indexed.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
              .select("user_id", "film", "rating", "part", F.explode(pairs).alias("p")).select("p.left", "p.right", "part", "user_id", "film", "rating"))
    multiply = partial(multiply_blocks, block_films, USERS_AT_ONCE)
    return (copies.groupBy("left", "right", "part").applyInArrow(lambda key, rows: multiply(key, rows), "a long, b long, product double, common long")
            .groupBy("a", "b").agg(F.sum("product").alias("product"), F.sum("common").alias("common")))


def similar_films(spark: SparkSession, folder: str, n: int = 10, block_films: int = BLOCK_FILMS) -> DataFrame:
    """For each film, the ``n`` films with the highest cosine similarity of ratings, ties by smaller id.

    Only films with a common user are similar. Similarities have six decimals.
    """
    clean = cut_lineage(R.clean(spark, folder).select("user_id", "movie_id", "rating"))
    films = cut_lineage(dense_index(clean, "movie_id", "film"))
    pairs = film_pairs(clean.join(films, "movie_id").select("user_id", "film", "rating"), clean.count(), films.count(), block_films)
    lengths = (clean.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
               .join(films, "movie_id"))
    side = lambda name, film: lengths.select(F.col("film").alias(name), F.col("movie_id").alias(film), F.col("length").alias(f"length_{name}"))
    scored = (pairs.join(side("a", "movie_id"), "a").join(side("b", "other_id"), "b")
              .select("movie_id", "other_id", F.round(F.col("product") / (F.col("length_a") * F.col("length_b")), 6).alias("similarity"), "common"))
    both = scored.unionByName(scored.select(F.col("other_id").alias("movie_id"), F.col("movie_id").alias("other_id"), "similarity", "common"))
    ranked = top_n_per_group(both, "movie_id", [F.col("similarity").desc(), F.col("other_id").asc()], n)
    return ranked.select("movie_id", F.col("rank").cast("int"), "other_id", "similarity", "common")


SIMILAR_FILMS_SQL = f"""
WITH c AS ({R.RATINGS_CLEAN_SQL}),
     l AS (SELECT movie_id, sqrt(sum(rating * rating)) AS length FROM c GROUP BY movie_id),
     p AS (SELECT a.movie_id, b.movie_id AS other_id, sum(a.rating * b.rating) AS product, count(*) AS common
           FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
     s AS (SELECT p.movie_id, p.other_id, round(p.product / (x.length * y.length), 6) AS similarity, common
           FROM p JOIN l x ON p.movie_id = x.movie_id JOIN l y ON p.other_id = y.movie_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) AS rank FROM s)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_id, similarity, common FROM r WHERE rank <= 10
"""
