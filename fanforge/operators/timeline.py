"""When each customer was a fan, to the microsecond.

A score changes as activity enters and leaves its windows, and decays in between
with the time since the last activity. So a sweep over those moments gives, for each
stretch between two of them, constant counts, and the exact moment at which the decay
takes the score below the threshold.

Running sums are built in two steps, over the days of a customer and within each day, and
so are the periods. No task ever holds more of one customer than a day's activity
or one row for each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanforge.config import DEFAULT_SCORE, ENGAGEMENT_TYPES, MICROS_PER_DAY, ScoreConfig
from fanforge.operators.scoring import activity_in_usd, inactive_cents, score_weights

SUMS = ("n", "engaged", "money")


def window_changes(activity: DataFrame, rates: DataFrame, config: ScoreConfig) -> DataFrame:
    """What each activity adds when it happens, and takes away when it leaves a window: one row per change.

    A window includes its first moment, so activity counts until the microsecond after it.
    """
    usd = activity_in_usd(activity.where(F.col("customer_id").isNotNull())
                          .select("customer_id", "order_ts", "activity_type", "total_amount", "currency"), rates)
    engaged = F.col("activity_type").isin(*ENGAGEMENT_TYPES).cast("long")
    money = F.when(F.col("activity_type") == "purchase", F.col("amount_usd")).otherwise(0).cast("decimal(25,8)")
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast("decimal(25,8)")

    def change(at, last, n, engaged, money):
        return F.struct(at.alias("at"), last.alias("last"), n.alias("n"), engaged.alias("engaged"), money.alias("money"))

    ts, never = F.unix_micros("order_ts"), F.lit(None).cast("long")
    changes = F.array(
        change(ts, ts, F.lit(1).cast("long"), engaged, money),
        change(ts + config.lookback_days * MICROS_PER_DAY + 1, never, F.lit(-1).cast("long"), -engaged, no_money),
        change(ts + config.monetary_days * MICROS_PER_DAY + 1, never, none, none, (-money).cast("decimal(25,8)")))
    return usd.select("customer_id", F.inline(changes))


def touching(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods (starts, ends) of the same keys, joined where one ends as the next starts."""
    in_order = Window.partitionBy(*keys).orderBy("starts")
    new = F.coalesce(F.lag("ends").over(in_order) != F.col("starts"), F.lit(True))
    return (periods.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(in_order))
            .groupBy(*keys, "_run").agg(F.min("starts").alias("starts"), F.max("ends").alias("ends")).drop("_run"))


def fan_periods(customers: DataFrame, activity: DataFrame, rates: DataFrame, first: dt.datetime, last: dt.datetime,
                config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Every unbroken period of being a fan from ``first`` to ``last``, both included.

    ``fan_from`` is its first microsecond, ``fan_until`` the first one after it, null if the
    customer is still a fan at the end. Before any activity a customer has the score of inactive ones.
    """
    start, end = (round(t.timestamp() * 1_000_000) for t in (first, last))
    # What happened before the start counts from the start on. Every customer has a row there.
    begins = customers.select("customer_id", F.lit(start).alias("at"), F.lit(None).cast("long").alias("last"),
                              *[F.lit(0).cast(t).alias(c) for c, t in zip(SUMS, ("long", "long", "decimal(25,8)"))])
    changes = window_changes(activity, rates, config).where(F.col("at") <= end).withColumn("at", F.greatest("at", F.lit(start)))
    at_once = (begins.unionByName(changes).groupBy("customer_id", "at")
               .agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in SUMS])
               .withColumn("day", F.expr(f"at div {MICROS_PER_DAY}")))

    # Per day: what all days before it add up to, and when the next change after it comes.
    days = Window.partitionBy("customer_id").orderBy("day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    carried = (at_once.groupBy("customer_id", "day")
               .agg(F.min("at").alias("_first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in SUMS])
               .select("customer_id", "day", F.lead("_first").over(days).alias("_next"), F.max("last").over(before).alias("_last"),
                       *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in SUMS]))
    moments = Window.partitionBy("customer_id", "day").orderBy("at")
    so_far = moments.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = at_once.join(carried, ["customer_id", "day"]).select(
        "customer_id", "day", F.col("at").alias("starts"),
        F.coalesce(F.lead("at").over(moments), "_next", F.lit(end + 1)).alias("_until"),
        F.greatest(F.max("last").over(so_far), "_last").alias("last"),
        *[(F.sum(c).over(so_far) + F.col(f"_{c}")).alias(c) for c in SUMS])

    # A score rounds to the threshold once its exact sum reaches `needed`; recency must make up what the rest lacks.
    decay = config.recency_days * MICROS_PER_DAY
    weights, denominator = score_weights(config, decay)
    needed = -((1 - 2 * int(config.fan_threshold * 100)) * denominator // 2)
    lacking = F.expr(
        f"{needed} - {weights['freq']} * least(n, {config.freq_cap}) - {weights['engage']} * least(engaged, {config.engage_cap})"
        f" - {weights['money']} * cast(least(money, {config.monetary_cap}) * 100000000 as decimal(20, 0))")
    recency = F.when(lacking <= 0, 0).otherwise(F.expr(f"(_lacking + {weights['recency'] - 1}) div {weights['recency']}"))
    inactive = inactive_cents(config) >= config.fan_threshold * 100
    ends = (F.when(F.col("last").isNull(), F.col("_until") if inactive else F.col("starts"))
            .when(F.col("_recency") <= 0, F.col("_until"))
            .otherwise(F.least("_until", F.col("last") + decay - F.col("_recency") + 1)))
    fans = (stretches.withColumn("_lacking", lacking).withColumn("_recency", recency).withColumn("ends", ends)
            .where(F.col("ends") > F.col("starts")).select("customer_id", "day", "starts", "ends"))
    periods = touching(touching(fans, "customer_id", "day").drop("day"), "customer_id")
    return periods.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", F.timestamp_micros("starts").alias("fan_from"),
        F.when(F.col("ends") <= end, F.timestamp_micros("ends")).alias("fan_until"))
