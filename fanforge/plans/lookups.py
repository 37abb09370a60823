"""Publishing what the lookup endpoints read: customers, their fan scores and their activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fanforge.plans import scoring
from fanforge.session import new_run_root
from fanforge.sources import lookups, tables


def write_lookup_tables(spark: SparkSession, data_dir: str, root: str, as_of: dt.datetime = scoring.AS_OF) -> dict[str, DataFrame]:
    """Write the three tables below ``root`` and read them back."""
    written = {"customers": (tables.customers(spark, data_dir), None),
               "fan_scores": (scoring.customer_fan_scores(spark, data_dir, as_of), None),
               "activity": (tables.activity(spark, data_dir), "order_ts")}
    for name, (df, then) in written.items():
        lookups.write_lookup_table(df, f"{root}/{name}", then)
    return {name: spark.read.parquet(f"{root}/{name}") for name in written}


def publish_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables and list their files with the ids each holds."""
    found = [lookups.lookup_files(table, name) for name, table in
             write_lookup_tables(spark, data_dir, new_run_root(spark, "lookup_tables")).items()]
    return found[0].unionByName(found[1]).unionByName(found[2])
