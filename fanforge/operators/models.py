"""Customer models: k-means segments of the score parts, and churn risk.

Both train with Spark MLlib on DataFrames of one row per customer, built by
ordinary aggregates, so training data never passes through the driver. Only
model parameters do (four centroids; a few regression coefficients).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanforge.config import ENGAGEMENT_TYPES

SCORE_PARTS = ("recency_score", "freq_score", "monetary_score", "engage_score")
CENTROID_COLUMNS = ("c_recency", "c_freq", "c_monetary", "c_engage")
MAX_LLOYD_ROUNDS = 200


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Each point's nearest centre (lowest index on ties), by squared distance."""
    dists = [sum((F.col(f"x{j}") - F.lit(c[j])) ** 2 for j in range(len(c))) for c in centers]
    nearest = F.lit(0)
    best = dists[0]
    for i in range(1, len(dists)):
        nearest = F.when(dists[i] < best, F.lit(i)).otherwise(nearest)
        best = F.least(best, dists[i])
    return points.withColumn("segment", nearest.cast("int"))


def _means(assigned: DataFrame, k: int, dims: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(f"x{j}").alias(f"m{j}") for j in range(dims)]).collect()
    return {r["segment"]: [r[f"m{j}"] for j in range(dims)] for r in rows}


def _farthest_point(assigned: DataFrame, centers: list[list[float]], cols: list[str]) -> list[float]:
    """The point farthest from its own centre (to re-seed an empty segment)."""
    dist = None
    for i, c in enumerate(centers):
        d = sum((F.col(col) - F.lit(c[j])) ** 2 for j, col in enumerate(cols))
        dist = F.when(F.col("segment") == i, d) if dist is None else dist.when(F.col("segment") == i, d)
    row = assigned.select(*cols, dist.alias("_d")).orderBy(F.col("_d").desc()).first()
    return [row[c] for c in cols]


def kmeans_segments(points: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, list[list[float]]]:
    """A k-means fixed point: (customer_id, segment, x0..) and the centroids.

    MLlib's k-means|| finds the starting centres; Lloyd rounds then run until
    the centroids stop moving, so that every centroid is the mean of its
    members and every point is nearest its own centroid. An empty segment is
    re-seeded with the point farthest from its centroid.
    """
    dims = len([c for c in points.columns if c.startswith("x")])
    cols = [f"x{j}" for j in range(dims)]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    for _ in range(MAX_LLOYD_ROUNDS):
        assigned = _assign(points, centers)
        means = _means(assigned, k, dims)
        for i in range(k):
            if i not in means:
                means[i] = _farthest_point(assigned, centers, cols)
        new = [means[i] for i in range(k)]
        moved = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
        centers = new
        if moved <= 1e-12:
            break
    else:
        raise RuntimeError(f"centroids did not settle in {MAX_LLOYD_ROUNDS} rounds")
    return _assign(points, centers), centers


def rfm_segments(scores: DataFrame, k: int = 4) -> DataFrame:
    """One row per customer: its k-means segment over the four score parts and
    that segment's centroid."""
    points = scores.select("customer_id", *[F.col(c).cast("double").alias(f"x{j}") for j, c in enumerate(SCORE_PARTS)])
    points = points.persist()
    try:
        assigned, centers = kmeans_segments(points, k)
        spark = scores.sparkSession
        table = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centers)],
                                      "segment int, " + ", ".join(f"{c} double" for c in CENTROID_COLUMNS))
        out = assigned.join(F.broadcast(table), "segment").select("customer_id", "segment", *CENTROID_COLUMNS)
        return out
    finally:
        points.unpersist()


# --- churn -------------------------------------------------------------------------

def churn_features(activity: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per customer with activity at or before ``cutoff``: recency, tenure and
    activity counts over trailing windows, from rows at or before it only."""
    c = F.lit(cutoff).cast("timestamp")
    rows = activity.where(F.col("customer_id").isNotNull() & (F.col("order_ts") <= c))
    age_days = (F.unix_micros(c) - F.unix_micros(F.col("order_ts"))) / F.lit(86_400_000_000)

    def within(days: int):
        return age_days <= days

    return rows.groupBy("customer_id").agg(
        F.min(age_days).alias("days_since_last"),
        F.max(age_days).alias("days_since_first"),
        F.count_if(within(30)).cast("double").alias("n_30"),
        F.count_if(within(90)).cast("double").alias("n_90"),
        F.count_if(within(180)).cast("double").alias("n_180"),
        F.count(F.lit(1)).cast("double").alias("n_all"),
        F.count_if(within(90) & (F.col("activity_type") == "purchase")).cast("double").alias("purchases_90"),
        F.count_if(within(90) & F.col("activity_type").isin(*ENGAGEMENT_TYPES)).cast("double").alias("engage_90"),
        F.coalesce(F.sum(F.when(within(180), F.col("total_amount"))), F.lit(0)).cast("double").alias("spend_180"),
        F.count_distinct(F.when(within(90), F.to_date("order_ts"))).cast("double").alias("active_days_90"),
    )


def churn_labels(activity: DataFrame, cutoff: dt.datetime, horizon_days: int = 90) -> DataFrame:
    """1.0 when an eligible customer has no activity in (cutoff, cutoff + horizon]."""
    c = F.lit(cutoff).cast("timestamp")
    end = c + F.expr(f"INTERVAL {horizon_days} DAYS")
    after = (activity.where(F.col("customer_id").isNotNull() & (F.col("order_ts") > c) & (F.col("order_ts") <= end))
             .select("customer_id").distinct().withColumn("_active", F.lit(True)))
    eligible = activity.where(F.col("customer_id").isNotNull() & (F.col("order_ts") <= c)).select("customer_id").distinct()
    return eligible.join(after, "customer_id", "left").select(
        "customer_id", F.when(F.col("_active"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"))


MODEL_INPUTS = ("log_days_since_last", "log_gaps_since_last", "log_monthly_rate")


def churn_inputs(features: DataFrame) -> DataFrame:
    """Scale-free model inputs, comparable between cutoffs of different history length:
    log recency, recency in units of the customer's own mean gap between
    activities, and log activities per 30 days of tenure."""
    rate = F.col("n_all") / (F.col("days_since_first") + 1)
    mean_gap = (F.col("days_since_first") - F.col("days_since_last")) / F.greatest(F.col("n_all") - 1, F.lit(1))
    return features.select(
        "*",
        F.log1p("days_since_last").alias("log_days_since_last"),
        F.log1p(F.col("days_since_last") / (mean_gap + 1)).alias("log_gaps_since_last"),
        F.log1p(rate * 30).alias("log_monthly_rate"))


def churn_risk(activity: DataFrame, train_cutoff: dt.datetime, predict_cutoff: dt.datetime,
               horizon_days: int = 90) -> DataFrame:
    """Train a logistic regression on (inputs, label) at ``train_cutoff`` and
    score every customer eligible at ``predict_cutoff``."""
    assembler = VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features")
    train = churn_inputs(churn_features(activity, train_cutoff)).join(
        churn_labels(activity, train_cutoff, horizon_days), "customer_id")
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                               regParam=0.01).fit(assembler.transform(train))
    scored = model.transform(assembler.transform(churn_inputs(churn_features(activity, predict_cutoff))))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("p_churn"))
