"""Models over labelled feature vectors and sales points.

Table ``feature_points`` (point_id, label 0/1, target, features array of 10
doubles). Training runs on ``pyspark.ml`` where its objective is the one
wanted, and on exact sufficient statistics (``kestrel.ml.stats``) where a
closed form exists. Only model-sized values (weights, centres, a few
statistics) come back to the driver; scoring is a column expression or a
model ``transform`` on the executors.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml import stats
from kestrel.plans import sales
from kestrel.session import cut_lineage, run_folder
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_libsvm, write_libsvm

SEED = 11


def load_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_points")


def _with_vector(df: DataFrame, col: str = "features", out: str = "fv") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def _write_report(spark: SparkSession, name: str, report: dict, out: str | None = None) -> str:
    """Write a small model report as one JSON line and return its folder."""
    out = out or run_folder(spark, name)
    spark.createDataFrame([(json.dumps(report, default=float),)], "value string") \
        .write.mode("overwrite").text(out)
    return out


# --- k-means ---------------------------------------------------------------

def _sq_dist(col: str, centre) -> Column:
    expr = None
    for i, c in enumerate(centre):
        t = F.pow(F.col(col)[i] - F.lit(float(c)), 2)
        expr = t if expr is None else expr + t
    return expr


def _assign(df: DataFrame, col: str, centres) -> DataFrame:
    """Nearest centre (lowest index on ties) and its squared distance."""
    dists = F.array(*[F.struct(_sq_dist(col, c).alias("d"), F.lit(i).alias("k"))
                      for i, c in enumerate(centres)])
    best = F.array_min(dists)
    return df.withColumn("cluster", best["k"].cast("int")).withColumn("dist2", best["d"])


def _means(assigned: DataFrame, col: str, d: int) -> dict[int, list[float]]:
    rows = (assigned.groupBy("cluster")
            .agg(*[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(d)]).collect())
    return {r.cluster: [r[f"m{i}"] for i in range(d)] for r in rows}


def stable_kmeans(df: DataFrame, col: str = "features", k: int = 2, max_iter: int = 20,
                  seed: int = SEED):
    """k-means whose final partition is stable: every row's nearest mean is its own.

    ``pyspark.ml`` KMeans (k-means|| start, at most ``max_iter`` rounds) gives
    the centres; Lloyd rounds on the executors then continue until the
    assignment stops changing, so the returned centres are exactly the means
    of their rows. Returns (assigned rows with ``cluster`` and ``dist2``,
    centres by cluster).
    """
    d = stats.width(df, col)
    data = df.persist()
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="__v", tol=0.0).fit(
        _with_vector(data, col, "__v"))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    seen = set()
    while str(centres) not in seen:  # equal means: no row changed its cluster
        seen.add(str(centres))
        means = _means(_assign(data, col, centres), col, d)
        centres = [means[i] for i in sorted(means)]
    data.unpersist()
    assigned = _assign(df, col, centres)
    return assigned, {i: c for i, c in enumerate(centres)}


def kmeans_fit(spark: SparkSession, folder: str, k: int = 2, max_iter: int = 20) -> DataFrame:
    """Cluster centres (means of their points) and sizes."""
    assigned, centres = stable_kmeans(load_points(spark, folder), "features", k, max_iter)
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"))
    cdf = spark.createDataFrame([(i, c) for i, c in centres.items()], "cluster int, centre array<double>")
    return cdf.join(sizes, "cluster")


def kmeans_assign(spark: SparkSession, folder: str, k: int = 2, max_iter: int = 20,
                  report: str | None = None) -> DataFrame:
    """Each point's cluster and squared distance; the total cost is reported."""
    assigned, centres = stable_kmeans(load_points(spark, folder), "features", k, max_iter)
    cost = assigned.agg(F.sum("dist2").alias("c")).first().c
    _write_report(spark, "kmeans_cost", {"cost": cost, "centres": centres}, report)
    return assigned.select("point_id", "cluster", "dist2")


def kmeans_cost(spark: SparkSession, folder: str, k: int = 2, max_iter: int = 20) -> DataFrame:
    """The clustering cost as one row: points, clusters and total squared distance.

    The sum of every point's squared distance to its own centre (the
    ``dist2`` of ``kmeans_assign``), aggregated on the executors.
    """
    assigned, _ = stable_kmeans(load_points(spark, folder), "features", k, max_iter)
    return assigned.agg(F.count("*").alias("points"),
                        F.countDistinct("cluster").cast("int").alias("clusters"),
                        F.coalesce(F.sum("dist2"), F.lit(0.0)).alias("cost"))


def segment_locations(spark: SparkSession, folder: str, k: int = 3, max_iter: int = 20) -> DataFrame:
    """Order locations clustered by unscaled (total quantity, total amount)."""
    orders, details, _ = sales.load_star(spark, folder)
    totals = (sales.location_totals_of(orders, details)
              .where(F.col("qty").isNotNull() & F.col("amount").isNotNull())
              .withColumn("__p", F.array(F.col("qty").cast("double"), F.col("amount"))))
    assigned, _ = stable_kmeans(totals, "__p", k, max_iter)
    return assigned.select("location", "qty", "amount", "cluster")


# --- trees -----------------------------------------------------------------

def _root_feature(model) -> int | None:
    for line in model.toDebugString.splitlines():
        line = line.strip()
        if line.startswith("If (feature "):
            return int(line.split()[2])
    return None


def decision_tree(spark: SparkSession, folder: str, depth: int = 5, bins: int = 3,
                  report: str | None = None) -> DataFrame:
    """Entropy tree, depth at most 5 and 3 bins; root split and size are reported."""
    pts = _with_vector(load_points(spark, folder))
    model = DecisionTreeClassifier(impurity="entropy", maxDepth=depth, maxBins=bins,
                                   featuresCol="fv", labelCol="label", seed=SEED).fit(pts)
    _write_report(spark, "decision_tree", {"root_feature": _root_feature(model),
                                           "nodes": model.numNodes, "depth": model.depth}, report)
    return model.transform(pts).select("point_id", F.col("prediction").cast("int").alias("prediction"))


def random_forest(spark: SparkSession, folder: str, trees: int = 3,
                  report: str | None = None) -> DataFrame:
    """Three trees on random feature subsets; the prediction is their majority vote.

    Each tree scores in turn on the same rows (narrow transforms, no
    shuffle), then the votes are counted per row.
    """
    pts = _with_vector(load_points(spark, folder))
    model = RandomForestClassifier(numTrees=trees, featureSubsetStrategy="sqrt",
                                   featuresCol="fv", labelCol="label", seed=SEED).fit(pts)
    scored = pts
    for i, tree in enumerate(model.trees):
        tree = tree.copy()
        tree.setPredictionCol(f"__p{i}").setRawPredictionCol(f"__r{i}").setProbabilityCol(f"__q{i}")
        scored = tree.transform(scored).drop(f"__r{i}", f"__q{i}")
    votes = sum(F.col(f"__p{i}") for i in range(len(model.trees)))
    _write_report(spark, "random_forest", {"trees": len(model.trees),
                                           "nodes": sum(t.numNodes for t in model.trees)}, report)
    return scored.select("point_id", F.when(votes * 2 > len(model.trees), 1).otherwise(0)
                         .cast("int").alias("prediction"))


# --- regression ------------------------------------------------------------

def linear_regression_regularized(spark: SparkSession, folder: str, penalty: str = "l2",
                                  lam: float = 0.01) -> DataFrame:
    """Linear regression without intercept, penalised, on an 80/20 split by point id.

    The fit minimises (1/2n)|y - Xw|^2 plus (lam/2)|w|^2 (L2) or lam|w|_1 (L1)
    over the training rows, from their exact moments.
    """
    pts = load_points(spark, folder).where(F.col("target").isNotNull())
    is_test = F.pmod(F.col("point_id"), F.lit(5)) == 0
    train = pts.where(~is_test)
    n, _, g, c = stats.moments(train, "features", "target")
    if penalty == "l1":
        w = stats.lasso(g, c, n, lam)
    elif penalty == "l2":
        w = stats.ridge(g, c, n, lam)
    else:
        w = stats.ridge(g, c, n, 0.0)
    test = pts.where(is_test)
    err = test.agg(F.sqrt(F.avg(F.pow(F.col("target") - stats.dot("features", w), 2))).alias("rmse"),
                   F.count("*").alias("n")).first()
    return spark.createDataFrame([([float(v) for v in w], err.rmse, n, int(err.n))],
                                 "weights array<double>, test_rmse double, n_train bigint, n_test bigint")


def linear_regression_predict(spark: SparkSession, folder: str,
                              new_point: tuple[float, float] = (1.0, 3.0)) -> DataFrame:
    """Least squares target = a * x1 + b * x2 (no intercept) and a prediction."""
    pts = (load_points(spark, folder).where(F.col("target").isNotNull())
           .select(F.array(F.col("features")[0], F.col("features")[1]).alias("x"), "target"))
    n, _, g, c = stats.moments(pts, "x", "target", d=2)
    a, b = np.linalg.solve(g, c)
    pred = a * new_point[0] + b * new_point[1]
    return spark.createDataFrame([(float(a), float(b), float(pred))], "a double, b double, prediction double")


def logistic_regression(spark: SparkSession, folder: str, max_iter: int = 50,
                        new_case: list[float] | None = None, report: str | None = None) -> DataFrame:
    """Unpenalised logistic regression without intercept on a 70/30 split by point id.

    Reports test accuracy and the probability of ``new_case``.
    """
    pts = _with_vector(load_points(spark, folder))
    is_train = F.pmod(F.col("point_id"), F.lit(10)) < 7
    model = LogisticRegression(maxIter=max_iter, regParam=0.0, fitIntercept=False,
                               standardization=False, tol=1e-12, featuresCol="fv",
                               labelCol="label").fit(pts.where(is_train))
    w = model.coefficients.toArray()
    margin = stats.dot("features", w)
    prob = 1.0 / (1.0 + F.exp(-margin))
    scored = pts.where(~is_train).select(
        "point_id", "label", prob.alias("probability"),
        F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"))
    scored = cut_lineage(scored)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first().a
    case = new_case or [1.0] * len(w)
    p_new = 1.0 / (1.0 + math.exp(-float(np.dot(w, case))))
    _write_report(spark, "logistic_regression", {"accuracy": acc, "weights": list(map(float, w)),
                                                 "new_case": case, "new_case_probability": p_new}, report)
    return scored.select("point_id", "probability", "prediction")


def logistic_gradient_descent_of(points: DataFrame, steps: int = 5, w0=None) -> list[tuple]:
    """Full-batch steps w -= sum x*y*(s(y*w.x) - 1) with y = +-1; one aggregation per step."""
    d = stats.width(points, "features")
    w = np.zeros(d) if w0 is None else np.asarray(w0, dtype=float)
    y = F.when(F.col("label") == 1, 1.0).otherwise(-1.0)
    data = points.select("features", y.alias("y")).persist()
    out = []
    for t in range(1, steps + 1):
        margin = F.col("y") * stats.dot("features", w)
        scale = F.col("y") * (1.0 / (1.0 + F.exp(-margin)) - 1.0)
        r = data.agg(*[F.sum(F.col("features")[j] * scale).alias(f"g{j}") for j in range(d)]).first()
        g = np.array([r[f"g{j}"] for j in range(d)])
        w = w - g
        out.extend((t, j, float(w[j])) for j in range(d))
    data.unpersist()
    return out


def logistic_gradient_descent(spark: SparkSession, folder: str, steps: int = 5, w0=None) -> DataFrame:
    rows = logistic_gradient_descent_of(load_points(spark, folder), steps, w0)
    return spark.createDataFrame(rows, "iteration int, dim int, weight double")


# --- feature selection and reduction ---------------------------------------

def chi_square_scores(points: DataFrame, col: str = "features", label: str = "label") -> list[tuple]:
    """Per feature j: (j, statistic, dof, logarithm of the p-value) of Pearson's test on halved values.

    Contingency counts per (feature, category, label) are one aggregation;
    the statistic uses sum(o^2 / e) - n over the observed cells only.
    """
    halved = points.select(F.posexplode(F.transform(col, lambda v: v / 2)).alias("j", "v"), label)
    cells = halved.groupBy("j", "v", label).agg(F.count("*").alias("o"))
    n = points.count()
    rows_t = cells.groupBy("j", "v").agg(F.sum("o").alias("r"))
    cols_t = cells.groupBy("j", label).agg(F.sum("o").alias("c"))
    stat = (cells.join(rows_t, ["j", "v"]).join(cols_t, ["j", label])
            .groupBy("j").agg((F.sum(F.col("o") * F.col("o") * F.lit(float(n)) /
                                     (F.col("r") * F.col("c"))) - F.lit(float(n))).alias("stat")))
    shape = (cells.groupBy("j").agg(F.count_distinct("v").alias("cats"),
                                    F.count_distinct(label).alias("labels")))
    n_labels = points.select(label).distinct().count()
    res = []
    for r in stat.join(shape, "j").collect():
        dof = (r.cats - 1) * (n_labels - 1)
        res.append((int(r.j), float(max(r.stat, 0.0)), int(dof), stats.chi2_log_sf(max(r.stat, 0.0), dof)))
    return sorted(res)


def chi_square_select(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Points with the halved values of the ``k`` features most related to the label."""
    pts = load_points(spark, folder)
    scores = chi_square_scores(pts)
    chosen = sorted(j for j, _, _, p in sorted(scores, key=lambda s: (s[3], s[0]))[:k])
    return pts.select("point_id", "label",
                      F.array(*[F.col("features")[j] / 2 for j in chosen]).alias("selected"))


def pca_project(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Uncentred rows projected on the top ``k`` principal components."""
    pts = _with_vector(load_points(spark, folder))
    model = PCA(k=k, inputCol="fv", outputCol="pcv").fit(pts)
    return model.transform(pts).select("point_id", vector_to_array("pcv").alias("pc"))


def svd_of(points: DataFrame, k: int = 2):
    """Top ``k`` singular values and right vectors of the row matrix, from A^T A."""
    _, _, g, _ = stats.moments(points, "features")
    vals, vecs = stats.sym_eig_desc(g)
    sig = np.sqrt(np.clip(vals[:k], 0, None))
    return sig, vecs[:, :k]


def svd(spark: SparkSession, folder: str, k: int = 2, out: str | None = None) -> DataFrame:
    """Singular values and right vectors; U (one row per point) is written to ``out``."""
    pts = load_points(spark, folder)
    sig, v = svd_of(pts, k)
    u = pts.select("point_id", *[(stats.dot("features", v[:, i]) / F.lit(float(sig[i]))).alias(f"u{i + 1}")
                                 for i in range(k)])
    u.write.mode("overwrite").parquet(out or run_folder(spark, "svd_u"))
    return spark.createDataFrame([(i + 1, float(sig[i]), [float(x) for x in v[:, i]]) for i in range(k)],
                                 "idx int, sigma double, v array<double>")


def split_random(spark: SparkSession, folder: str, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """Repeatable random split by a hash of (point_id, seed), independent of partitioning."""
    pts = load_points(spark, folder)
    u = (F.pmod(F.xxhash64(F.col("point_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    share = weights[0] / float(sum(weights))
    return pts.select("point_id", F.when(u < share, "train").otherwise("test").alias("part"))


def frequent_itemsets(spark: SparkSession, folder: str, support: float = 0.5) -> DataFrame:
    """Item sets in at least ceil(support x baskets) orders; a basket is an order's distinct items."""
    details = read_table(spark, folder, "stock_details")
    baskets = details.groupBy("order_id").agg(F.collect_set("item_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def purchase_rules(spark: SparkSession, folder: str, support: float = 0.005, confidence: float = 0.1) -> DataFrame:
    """Which item tends to be in orders that hold certain others.

    Every frequent item set gives a rule for each of its items: the rest of the
    set is the ``antecedent``, itself a frequent set whose frequency is known.
    """
    sets = cut_lineage(frequent_itemsets(spark, folder, support))
    baskets = read_table(spark, folder, "stock_details").agg(F.count_distinct("order_id")).scalar()
    rules = (sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq"))
    known = rules.join(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")), "antecedent")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_freq"))
    return (known.withColumn("confidence", F.col("freq") / F.col("antecedent_freq")).where(F.col("confidence") >= confidence)
            .join(single, "consequent").withColumn("baskets", baskets)
            .select("antecedent", "consequent", "freq", (F.col("freq") / F.col("baskets")).alias("support"), "confidence",
                    (F.col("confidence") / (F.col("consequent_freq") / F.col("baskets"))).alias("lift")))


def libsvm_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the labelled points as LIBSVM text and read the folder back (10 features)."""
    out = out or run_folder(spark, "libsvm")
    pts = load_points(spark, folder)
    write_libsvm(pts, out, "label", "features")
    return read_libsvm(spark, out, 10)
