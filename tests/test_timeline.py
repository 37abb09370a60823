"""Periods of being a fan against the fan scores of many moments, those around their ends included."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fanforge.config import utc
from fanforge.operators import scoring, timeline
from fanforge.plans import history
from fanforge.sources import tables
from fanforge.sources.rates import currency_rates

from .conftest import data_root

MICROSECOND = dt.timedelta(microseconds=1)


def agree(customers, activity, rates, periods, moments):
    """At each moment, the customers inside a period are those whose score makes them fans."""
    scores = scoring.scores_at_dates(customers, activity, rates, moments).where("fan_score >= 60")
    want = {(r.t, r.customer_id) for r in scores.select(F.unix_micros("as_of").alias("t"), "customer_id").collect()}
    micros = [round(m.timestamp() * 1_000_000) for m in moments]
    held = periods.select("customer_id", F.unix_micros("fan_from").alias("a"), F.unix_micros("fan_until").alias("b")).collect()
    got = {(t, r.customer_id) for r in held for t in micros if r.a <= t and (r.b is None or t < r.b)}
    assert got == want and want
    by_customer = {}
    for r in sorted(held, key=lambda r: (r.customer_id, r.a)):
        assert by_customer.get(r.customer_id, -1) < r.a < (r.b or 1 << 62)  # neither overlapping nor touching
        by_customer[r.customer_id] = r.b or 1 << 62


def test_periods_equal_the_scores_of_stored_customers(spark):
    small = os.path.join(data_root(), "sf0.001")
    periods = history.fan_periods(spark, small).persist()
    ends = [r.t for r in periods.where("fan_until is not null").orderBy(F.xxhash64("customer_id")).limit(12)
            .select(F.explode(F.array("fan_from", "fan_until")).alias("t")).collect()]
    ends = [dt.datetime.fromtimestamp(t.timestamp(), dt.timezone.utc).replace(microsecond=t.microsecond) for t in ends]
    moments = {m for t in ends for m in (t - MICROSECOND, t, t + MICROSECOND) if history.FIRST <= m <= history.NOW}
    agree(tables.customers(spark, small), tables.activity(spark, small), currency_rates(spark), periods,
          sorted(moments | {history.FIRST, history.NOW, utc(2025, 7, 1)}))
    periods.unpersist()


def test_windows_end_where_scores_say(spark):
    """A made-up customer with ten likes at once and one purchase, one without activity, and unknown ids."""
    t = utc(2025, 3, 1, 12)
    rows = [("a", t + i * MICROSECOND, "like", 0, None) for i in range(10)] + [
        ("a", t, "purchase", 600, "USD"), ("a", t + dt.timedelta(days=200), "like", 0, None), (None, t, "like", 0, None), ("x", t, "like", 0, None)]
    activity = spark.createDataFrame(rows, "customer_id string, order_ts timestamp, activity_type string, total_amount int, currency string")
    activity = activity.withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)"))
    customers = spark.createDataFrame([("a", "France"), ("b", None)], "customer_id string, country string")
    periods = timeline.fan_periods(customers, activity, currency_rates(spark), utc(2025, 1, 1), utc(2026, 1, 1))
    assert {r.customer_id for r in periods.collect()} == {"a", "b"}
    month = dt.timedelta(days=90)
    moments = [utc(2025, 1, 1), t - MICROSECOND, *[t + i * MICROSECOND for i in range(12)], t + month,
               *[t + month + i * MICROSECOND for i in range(12)], t + 2 * month, t + 2 * month + MICROSECOND, utc(2026, 1, 1)]
    agree(customers, activity, currency_rates(spark), periods, moments)
