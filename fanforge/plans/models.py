"""Customer identity clusters, k-means segments and churn risk over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fanforge.config import utc
from fanforge.operators import identity as I
from fanforge.operators import models as M
from fanforge.plans.scoring import AS_OF, customer_fan_scores
from fanforge.sources import tables

TRAIN_CUTOFF = utc(2025, 6, 1)
PREDICT_CUTOFF = utc(2025, 10, 7)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.customer_identity_clusters(tables.customers(spark, data_dir))


def customer_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = I.customer_identity_clusters(tables.customers(spark, data_dir))
    return I.customer_merge_candidates(clusters, tables.activity(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return M.rfm_segments(customer_fan_scores(spark, data_dir, as_of))


def churn_risk_model(spark: SparkSession, data_dir: str, train_cutoff: dt.datetime = TRAIN_CUTOFF,
                     predict_cutoff: dt.datetime = PREDICT_CUTOFF) -> DataFrame:
    return M.churn_risk(tables.activity(spark, data_dir), train_cutoff, predict_cutoff)


# Components as the smallest id reachable over shared-attribute links (DuckDB,
# recursive closure over star edges; fine for small tables).
CUSTOMER_IDENTITY_CLUSTERS_SQL = """WITH RECURSIVE
k AS (SELECT customer_id, 'phone:' || phone_e164 AS key FROM customer_snapshot WHERE phone_e164 IS NOT NULL
      UNION ALL
      SELECT customer_id, 'person:' || lower(first_name) || chr(31) || lower(last_name) || chr(31) || CAST(dob AS VARCHAR)
      FROM customer_snapshot WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL),
hub AS (SELECT key, min(customer_id) AS hub FROM k GROUP BY key HAVING count(*) > 1),
e AS (SELECT k.customer_id AS a, hub.hub AS b FROM k JOIN hub USING (key) WHERE k.customer_id <> hub.hub),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (SELECT a, a FROM u UNION SELECT u.b, r.other FROM reach r JOIN u ON u.a = r.node),
comp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS customer_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM comp"""

CUSTOMER_MERGE_CANDIDATES_SQL = f"""WITH c AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
a AS (SELECT customer_id, count(*) AS n, max(order_ts) AS last_activity FROM order_activity
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.cluster_id, c.customer_id, c.cluster_size, CAST(coalesce(a.n, 0) AS BIGINT) AS activities, a.last_activity,
       row_number() OVER (PARTITION BY c.cluster_id ORDER BY coalesce(a.n, 0) DESC, a.last_activity DESC NULLS LAST,
                          c.customer_id) = 1 AS keep
FROM c LEFT JOIN a USING (customer_id)"""
