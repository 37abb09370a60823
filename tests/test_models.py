"""Identity clusters, k-means segments, churn risk and the approximate feed summaries."""

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fanforge.functions.text import strip
from fanforge.operators import models as M
from fanforge.operators import orders as O
from fanforge.plans import loads, models, scoring
from fanforge.sources import tables

T0 = dt.datetime(2025, 1, 1)


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        if r["phone_e164"] is not None:
            groups[("p", r["phone_e164"])].append(r["customer_id"])
        if r["first_name"] is not None and r["last_name"] is not None and r["dob"] is not None:
            groups[("n", r["first_name"].lower(), r["last_name"].lower(), r["dob"])].append(r["customer_id"])
    for members in groups.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = defaultdict(list)
    for x in list(parent):
        comp[find(x)].append(x)
    return {m: (min(ms), len(ms)) for ms in comp.values() if len(ms) > 1 for m in ms}


def test_identity_clusters_match_union_find(spark, sf001):
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in models.customer_identity_clusters(spark, sf001).collect()}
    assert got == _union_find_clusters(tables.customers(spark, sf001).collect())


def test_identity_clusters_chain_transitively(spark):
    # Made-up customers: a-b share a phone, b-c share name and birth date, d is alone,
    # and e-f-g share one phone (a group, not a list of pairs).
    day = dt.date(1990, 1, 1)
    rows = [("a", "+1", "Ann", "Lee", None), ("b", "+1", "ann", "LEE", day), ("c", None, "Ann", "Lee", day),
            ("d", "+2", "Ann", "Lee", None), ("e", "+3", None, None, None), ("f", "+3", None, None, None),
            ("g", "+3", "X", None, day)]
    df = spark.createDataFrame(rows, "customer_id string, phone_e164 string, first_name string, last_name string, "
                                     "dob date")
    from fanforge.operators.identity import customer_identity_clusters
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 3), "f": ("e", 3), "g": ("e", 3)}


def test_rfm_segments_are_a_kmeans_fixed_point(spark, sf001):
    seg = models.rfm_segments(spark, sf001)
    scores = scoring.customer_fan_scores(spark, sf001)
    pts = {r["customer_id"]: [float(r[c]) for c in M.SCORE_PARTS] for r in scores.collect()}
    rows = seg.collect()
    assert sorted(r["customer_id"] for r in rows) == sorted(pts)
    centers = {}
    members = defaultdict(list)
    for r in rows:
        centers[r["segment"]] = [r[c] for c in M.CENTROID_COLUMNS]
        members[r["segment"]].append(pts[r["customer_id"]])
    assert sorted(centers) == [0, 1, 2, 3]
    for s, ms in members.items():
        mean = [sum(p[j] for p in ms) / len(ms) for j in range(4)]
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for a, b in zip(mean, centers[s]))
    for r in rows:
        p = pts[r["customer_id"]]
        d = {s: sum((a - b) ** 2 for a, b in zip(p, c)) for s, c in centers.items()}
        assert d[r["segment"]] <= min(d.values()) + 1e-12


def test_churn_model_ranks_held_out_customers(spark, sf001):
    pred = models.churn_risk_model(spark, sf001)
    act = tables.activity(spark, sf001)
    truth = M.churn_labels(act, models.PREDICT_CUTOFF)
    joined = pred.join(truth, "customer_id")
    assert joined.count() == pred.count() == truth.count()
    assert pred.where((F.col("p_churn") < 0) | (F.col("p_churn") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_churn", labelCol="label").evaluate(joined)
    assert auc >= 0.75


def test_top_active_customers_within_bounds(spark, sf001):
    feed = O.feed_records(tables.order_records(spark, sf001))
    n = feed.count()
    ids = [r[0] for r in feed.select(strip(F.col("customer_external_id"))).collect()]
    exact = Counter(i for i in ids if i)
    got = {r["customer_external_id"]: r["records_est"] for r in loads.approx_top_active_customers(spark, sf001).collect()}
    assert len(got) <= 20
    assert all(k in got for k, c in exact.items() if c > n / 100)
    assert all(abs(exact[k] - v) <= n / 1000 for k, v in got.items())


def test_arrival_lag_quantiles_within_rank_bounds(spark, sf001):
    from fanforge.functions import parsing as P
    feed = O.feed_records(tables.order_records(spark, sf001))
    ts, st = P.order_timestamp(strip(F.col("order_ts")))
    lags = defaultdict(list)
    for r in feed.select("batch_id", "received_at", ts.alias("ts"), st.alias("st")).collect():
        if r["st"] == "ok":
            lags[r["batch_id"]].append((r["received_at"] - r["ts"]).total_seconds())
    for r in loads.approx_arrival_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[r["batch_id"]])
        assert r["records"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(v < r[col] for v in values)
            hi = sum(v <= r[col] for v in values)
            target = q * len(values)
            assert lo - (0.01 * len(values) + 1) <= target <= hi + 0.01 * len(values) + 1


def test_merge_candidates_keep_the_busiest_latest_then_smallest(spark):
    from fanforge.operators.identity import customer_merge_candidates
    clusters = spark.createDataFrame(
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2)],
        "customer_id string, cluster_id string, cluster_size bigint")
    acts = spark.createDataFrame(
        [("o1", "b", T0), ("o2", "c", T0 + dt.timedelta(days=1)), ("o3", "x", T0)],
        "order_id string, customer_id string, order_ts timestamp")
    got = {r["customer_id"]: (r["activities"], r["keep"]) for r in customer_merge_candidates(clusters, acts).collect()}
    assert got == {"a": (0, False), "b": (1, False), "c": (1, True), "d": (0, True), "e": (0, False)}
