"""Probable duplicate customers: connected components of shared attributes.

Two customers are linked when they share a phone, or a lower-cased first
name, last name and birth date. Pairs inside a group are never listed: each
group links every member to the group's smallest customer id (a star), which
has the same components with one edge per member, so a phone shared by a
third of all customers costs one edge per customer, not a square.

Components are found by min-label propagation: every node starts with its
own id, takes the smallest label among itself and its neighbours, then jumps
to its label's label. The jump halves chain lengths, so few rounds are
needed. Edges and the result of each round are checkpointed, so lineage stays
one round long and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanforge.session import checkpoint_root

MAX_ROUNDS = 64


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) for each linking attribute a customer has."""
    phone = customers.where(F.col("phone_e164").isNotNull()).select(
        "customer_id", F.concat(F.lit("phone:"), F.col("phone_e164")).alias("key"))
    named = customers.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                            & F.col("dob").isNotNull())
    person = named.select("customer_id", F.to_json(F.array(F.lower("first_name"), F.lower("last_name"),
                                                           F.col("dob").cast("string"))).alias("key"))
    return phone.unionByName(person.select("customer_id", F.concat(F.lit("person:"), F.col("key")).alias("key")))


def star_edges(keys: DataFrame) -> DataFrame:
    """Edges (src, dst) from each member to its group's smallest id."""
    hubs = keys.groupBy("key").agg(F.min("customer_id").alias("hub"), F.count(F.lit(1)).alias("_n"))
    return (keys.join(hubs.where(F.col("_n") > 1), "key")
            .where(F.col("customer_id") != F.col("hub"))
            .select(F.col("customer_id").alias("src"), F.col("hub").alias("dst")))


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, label) of every node of ``edges`` (src, dst): label is the smallest node id of its component.

    Edges may be given in one direction only. They are checkpointed once, so
    no round rebuilds them. Each round reads labels from a checkpoint, which
    leaves adaptive execution free to split a label that many nodes share.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = (edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_least"))
              .select("node", F.least("node", "_least").alias("label")).checkpoint())
    for _ in range(max_rounds):
        neighbour = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                     .select(F.col("src").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType)
                             .alias("_old")))
        best = (labels.withColumn("_old", F.col("label")).unionByName(neighbour)
                .groupBy("node").agg(F.min("label").alias("label"), F.min("_old").alias("_old")).checkpoint())
        if best.where(F.col("label") != F.col("_old")).isEmpty():
            return best.select("node", "label")
        ups = best.select(F.col("node").alias("label"), F.col("label").alias("_up"))
        labels = (best.join(ups, "label", "left")
                  .select("node", F.least("label", "_up").alias("label")).checkpoint())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers in clusters of two or more, with the cluster's smallest id and size."""
    comp = connected_components(star_edges(identity_keys(customers)))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "label").select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"),
                                            "cluster_size")


def customer_merge_candidates(clusters: DataFrame, activity: DataFrame) -> DataFrame:
    """Members of each probable-duplicate cluster with their activity, and the one to keep.

    The kept account is the one with the most activity rows, then the latest
    activity, then the smallest id. Everything is aggregates and joins on
    the cluster id, never a window: one shared phone can make a cluster of a
    large share of all customers, and partial aggregation splits such a
    cluster over all tasks. Activity is counted per customer before the join.
    """
    per = (activity.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("activities"), F.max("order_ts").alias("last_activity")))
    j = clusters.join(per, "customer_id", "left").withColumn(
        "activities", F.coalesce(F.col("activities"), F.lit(0)).cast("long"))
    # Structs compare field by field with nulls lowest, so the maximum is the
    # most activity, then the latest activity (none counts as oldest).
    rank = F.struct(F.col("activities"), F.col("last_activity"))
    best = j.groupBy("cluster_id").agg(F.max(rank).alias("_best"))
    keep = (j.join(best, "cluster_id").where(rank.eqNullSafe(F.col("_best")))
            .groupBy("cluster_id").agg(F.min("customer_id").alias("_keep")))
    return j.join(keep, "cluster_id").select(
        "cluster_id", "customer_id", "cluster_size", "activities", "last_activity",
        (F.col("customer_id") == F.col("_keep")).alias("keep"))
