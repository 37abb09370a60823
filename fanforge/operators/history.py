"""What loads changed: versions of customers, and fan scores before and after each load.

Both number the changes of one customer with windows that hold a row per load
at most, however much activity the customer has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanforge.config import DEFAULT_SCORE, ScoreConfig
from fanforge.operators.scoring import activity_in_usd, fan_cents, rollup_by_customer_and_load, score_rollup

VERSIONED = ("first_name", "last_name", "email", "country", "state", "city", "postcode", "dob")

# Kinds of loads in the order in which they run, after what was stored before them.
LOAD_KINDS = ("stored", "customers", "feed", "xml")


def customer_versions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of every customer, with the batches from and up to which it held.

    The stored row comes first, then the customer's last record of each batch in
    source order. A state that equals the one before it (null equals null) is no new
    version; one that returns to earlier values is.
    """
    state = F.struct(*VERSIONED).alias("state")
    last = records.groupBy("customer_id", "batch_id").agg(F.max_by(state, F.col("seq")).alias("state"))
    states = stored.select("customer_id", F.lit(None).cast("string").alias("batch_id"), state).unionByName(last)
    by_batch = Window.partitionBy("customer_id").orderBy(F.col("batch_id").asc_nulls_first())
    changed = (states.withColumn("_before", F.lag("state").over(by_batch))
               .where(F.col("_before").isNull() | ~F.col("state").eqNullSafe(F.col("_before"))))
    return changed.select("customer_id", F.row_number().over(by_batch).alias("version"), F.col("batch_id").alias("from_batch"),
                          F.lead("batch_id").over(by_batch).alias("to_batch"), "state.*")


def load_key(kind: str, batch_id: Column) -> Column:
    """A load as a value that sorts in the order in which loads run."""
    return F.struct(F.lit(LOAD_KINDS.index(kind)).alias("kind"), batch_id.cast("string").alias("batch_id")).alias("load")


def fan_score_changes_by_load(customers: DataFrame, activity: DataFrame, loads: DataFrame, rates: DataFrame,
                              as_of: dt.datetime, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """How many customers each load added, and whose fan score it moved.

    ``customers`` and ``activity`` have the ``load`` that brought each row, and ``loads``
    lists every load, also those that brought none. Each load's activity is reduced to one
    row per customer, and running sums over these give the customer's rollup after
    each load. So only customers that a load touches are scored for it.
    """
    new = rollup_by_customer_and_load(
        activity_in_usd(activity.where(F.col("customer_id").isNotNull() & (F.col("order_ts") <= F.lit(as_of)))
                        .select("customer_id", "order_ts", "activity_type", "total_amount", "currency", "load"), rates),
        as_of, config)
    touched = new.join(customers.select("customer_id", "load", F.lit(True).alias("_arrives")), ["customer_id", "load"], "full")
    by_load = Window.partitionBy("customer_id").orderBy("load")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rollup = touched.select(
        "customer_id", "load", F.max("last_activity").over(so_far).alias("last_activity"),
        *[F.sum(c).over(so_far).cast(new.schema[c].dataType).alias(c) for c in ("freq_90d", "engage_90d", "monetary_usd_180")],
        F.max("_arrives").over(so_far).alias("_known"))
    scored = (score_rollup(rollup, as_of, config).where("_known")
              .select("customer_id", "load", fan_cents(F.col("fan_score")).alias("_after"))
              .withColumn("_before", F.lag("_after").over(by_load)))
    fan = int(config.fan_threshold * 100)
    was, is_now = F.coalesce(F.col("_before") >= fan, F.lit(False)), F.col("_after") >= fan
    counts = {"added": F.col("_before").isNull(), "rose": F.col("_after") > F.col("_before"),
              "fell": F.col("_after") < F.col("_before"), "gained_fans": is_now & ~was, "lost_fans": was & ~is_now}
    per_load = scored.groupBy("load").agg(*[F.count_if(when).alias(name) for name, when in counts.items()])
    every = (loads.select("load").distinct().join(per_load, "load", "full")
             .select("load", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts]))
    # One row per load: few enough to add up in one place.
    fans = F.sum(F.col("gained_fans") - F.col("lost_fans")).over(Window.orderBy("load")).alias("fans_after")
    return every.select("*", fans).where("load.kind > 0").select(
        F.element_at(F.array(*map(F.lit, LOAD_KINDS)), F.col("load.kind") + 1).alias("load"), "load.batch_id", *counts, "fans_after")
