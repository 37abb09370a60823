"""Erasing customers on request from every table that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.operators import erasure as E
from fanforge.session import new_run_root
from fanforge.sources import tables

REQUESTED = ("user-1", "user-2", "user-17", "user-0")


def write_without_customers(spark: SparkSession, data_dir: str, root: str, ids=REQUESTED) -> DataFrame:
    """Write all five tables anew below ``root``, and count the records removed per id and table.

    The tables in ``data_dir`` stay as they are until their owner replaces them, so a run
    that fails can be run again into another folder.
    """
    ids = list(ids)
    erased = {
        "customer_snapshot": E.erase_rows(tables.customers(spark, data_dir), F.col("customer_id"), ids),
        "customer_pages": E.erase_users(tables.customer_pages(spark, data_dir), ids),
        "order_activity": E.erase_rows(tables.activity(spark, data_dir), F.col("customer_id"), ids),
        "order_records": E.erase_orders(tables.order_records(spark, data_dir, spread_scan=False), ids),
        "order_xml": E.erase_xml_orders(tables.order_xml(spark, data_dir), ids),
    }
    counts = spark.createDataFrame([(i, name, 0) for i in ids for name in erased], "customer_id string, table_name string, records long")
    for name, (kept, removed) in erased.items():
        kept.write.parquet(f"{root}/{name}.parquet")
        counts = counts.unionByName(removed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
                                    .withColumn("table_name", F.lit(name)))
    return counts.groupBy("customer_id", "table_name").agg(F.sum("records").alias("records"))


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_without_customers(spark, data_dir, new_run_root(spark, "erase_customers"))
