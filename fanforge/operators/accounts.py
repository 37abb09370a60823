"""Merging the accounts of one person.

A redirect table names the kept account of every merged one. Applied to the
stored tables it removes the merged customers and moves their activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_redirects(candidates: DataFrame) -> DataFrame:
    """(customer_id, kept_id) of every account that gives way to another of its cluster."""
    kept = candidates.where("keep").select("cluster_id", F.col("customer_id").alias("kept_id"))
    return candidates.where("not keep").join(kept, "cluster_id").select("customer_id", "kept_id")


def merged_customers(customers: DataFrame, redirects: DataFrame) -> DataFrame:
    """The customers that stay, each with its own attributes."""
    return customers.join(redirects, "customer_id", "left_anti").select(*customers.columns)


def merged_activity(activity: DataFrame, redirects: DataFrame) -> DataFrame:
    """All activity, that of merged accounts under the kept one."""
    return activity.join(redirects, "customer_id", "left").select(
        *[F.coalesce("kept_id", "customer_id").alias(c) if c == "customer_id" else F.col(c) for c in activity.columns])


def merged_persons(scores: DataFrame, activity: DataFrame, redirects: DataFrame) -> DataFrame:
    """One row per person: the kept account's scores, with the number of accounts and of activity rows."""
    accounts = redirects.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("_merged"))
    rows = activity.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return scores.join(accounts, "customer_id", "left").join(rows, "customer_id", "left").select(
        "customer_id", "country", (F.coalesce("_merged", F.lit(0)) + 1).alias("accounts"),
        F.coalesce("_rows", F.lit(0)).alias("activities"),
        "recency_days", "freq_90d", "engage_90d", "monetary_usd_180", "fan_score")
