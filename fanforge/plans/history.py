"""What the loads of a data folder change: customer versions and fan scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.config import utc
from fanforge.operators import customers as C
from fanforge.operators import history as H
from fanforge.operators import orders as O
from fanforge.operators import timeline
from fanforge.session import checkpoint_root
from fanforge.sources import pages as PG
from fanforge.sources import tables
from fanforge.sources import xml as X
from fanforge.sources.rates import currency_rates

FIRST, NOW = utc(2025, 1, 1), utc(2026, 2, 1)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = tables.customer_pages(spark, data_dir, spread_scan=False)
    return PG.flatten_customers(PG.explode_customer_pages(PG.pages_until_empty(pages)))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    records = C.clean_customers(_users(spark, data_dir)).where(C.has_usable_id(F.col("customer_id")))
    return H.customer_versions(tables.customers(spark, data_dir), records)


def fan_score_changes_by_load(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Customer loads, then feed loads, then XML loads, each by batch on top of those before it.

    An order goes to the first load that holds a valid record of it, so all batches
    are validated together and no load has to run for itself.
    """
    checkpoint_root(spark)
    stored, activity = tables.customers(spark, data_dir), tables.activity(spark, data_dir)
    new = (_users(spark, data_dir).where(C.has_usable_id(F.col("customer_id"))).groupBy("customer_id")
           .agg(F.min("batch_id").alias("batch_id")).join(stored, "customer_id", "left_anti"))
    customers = stored.select("customer_id", H.load_key("stored", F.lit(""))).unionByName(
        new.select("customer_id", H.load_key("customers", F.col("batch_id")))).checkpoint()

    def inserted(kind: str, records: DataFrame, held: DataFrame) -> DataFrame:
        by_load = records.withColumn("seq", F.struct("batch_id", "seq"))
        orders = O.new_orders(O.classify_orders(by_load, customers, now), held, now)
        return orders.withColumn("load", H.load_key(kind, F.col("batch_id"))).select(*columns, "load").checkpoint()

    columns = ("order_id", "customer_id", "order_ts", "activity_type", "total_amount", "currency")
    raw, docs = tables.order_records(spark, data_dir, spread_scan=False), tables.order_xml(spark, data_dir)
    held = activity.select(*columns, H.load_key("stored", F.lit("")))
    held = held.unionByName(inserted("feed", O.feed_records(raw), held))
    held = held.unionByName(inserted("xml", X.xml_records(docs), held))
    loads = [table.select(H.load_key(kind, F.col("batch_id"))) for kind, table in (
        ("customers", tables.customer_pages(spark, data_dir, spread_scan=False)), ("feed", raw), ("xml", docs))]
    return H.fan_score_changes_by_load(customers, held, loads[0].unionByName(loads[1]).unionByName(loads[2]),
                                       currency_rates(spark), now)


def fan_periods(spark: SparkSession, data_dir: str, first: dt.datetime = FIRST, last: dt.datetime = NOW) -> DataFrame:
    return timeline.fan_periods(tables.customers(spark, data_dir), tables.activity(spark, data_dir), currency_rates(spark),
                                first, last)
