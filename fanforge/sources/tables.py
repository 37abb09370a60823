"""Reading the stored and landed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanforge.session import prepare

PROFILE_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone_e164",
    "country", "state", "city", "postcode", "dob",
)
CUSTOMER_COLUMNS = PROFILE_COLUMNS + ("created_at", "updated_at")
ACTIVITY_COLUMNS = (
    "order_id", "customer_id", "order_ts", "activity_type", "channel",
    "items", "total_amount", "currency",
)
ORDER_FIELDS = (
    "order_id", "customer_external_id", "order_ts", "activity_type",
    "channel", "items", "total_amount", "currency",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Only the columns a plan later selects are read: Parquet column pruning
    and filter pushdown apply because the scan stays declarative.
    """
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it arrives in fewer splits than there are cores.

    Raw feeds are parsed row by row (text, JSON, XML), which is CPU work done
    before any shuffle; a feed stored as a few large row groups would
    otherwise be parsed by a few tasks. The partition count comes from file
    planning only, so no data is read to decide. A scan that is already
    split at least that finely (the normal case for a large table) is
    returned unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_snapshot")


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_activity")


def order_records(spark: SparkSession, data_dir: str, spread_scan: bool = True) -> DataFrame:
    """The raw order feed; ``spread_scan=False`` when a shuffle (such as the
    copy removal) follows at once and spreads the rows anyway."""
    raw = read_table(spark, data_dir, "order_records")
    return spread(raw) if spread_scan else raw


def order_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "order_xml"))


def customer_pages(spark: SparkSession, data_dir: str, spread_scan: bool = True) -> DataFrame:
    """Landed customer pages; ``spread_scan=False`` when a shuffle follows at once."""
    raw = read_table(spark, data_dir, "customer_pages")
    return spread(raw) if spread_scan else raw
