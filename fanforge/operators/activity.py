"""Activity analytics: monthly country figures, lifetime value, channel mix,
currency exposure, cohort retention, email domains, and the approximate
(sketch-based) variants meant for dashboards at scale.

Skew: one customer may own a large share of activity. Every per-customer
step here is an aggregate (partial aggregation collapses the hot key on the
map side) and joins to the customer table happen only after the activity
has been reduced to at most one row per customer and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanforge.operators.scoring import activity_in_usd


def month_of(col) -> F.Column:
    """First day of the UTC calendar month (session time zone UTC)."""
    return F.trunc(F.to_date(col), "month")


def _per_customer_month(activity: DataFrame, rates: DataFrame) -> DataFrame:
    usd = activity_in_usd(activity.select("customer_id", "order_ts", "activity_type", "total_amount", "currency"),
                          rates)
    is_purchase = F.col("activity_type") == "purchase"
    return usd.groupBy(month_of("order_ts").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("amount_usd"))).alias("purchase_usd"))


def _with_country(per: DataFrame, customers: DataFrame) -> DataFrame:
    return per.join(customers.select("customer_id", "country"), "customer_id", "left")


def monthly_activity_by_country(activity: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Per (month, customer country): activities, purchases, distinct active
    customers and purchase dollars (0 if none).

    Activity is first reduced to one row per (month, customer), so distinct
    customers become a plain count and the customer join sees reduced rows.
    """
    per = _with_country(_per_customer_month(activity, rates), customers)
    return per.groupBy("month", "country").agg(
        F.sum("activities").cast("long").alias("activities"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.count("customer_id").cast("long").alias("active_customers"),
        F.coalesce(F.sum("purchase_usd"), F.lit(0)).cast("decimal(35,8)").alias("purchase_usd"))


def approx_active_customers_by_country_month(activity: DataFrame, customers: DataFrame,
                                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active customers per (month, country).

    Activity is reduced to one row per customer holding the set of months it
    was active in (at most one entry per month of the data's span, so a busy
    customer costs no more than a quiet one). Only those rows meet the
    customer table, so the country join moves one row per customer instead of
    one per customer and month; the months are then exploded and counted
    with a mergeable sketch.
    """
    months = activity.groupBy("customer_id").agg(F.collect_set(month_of("order_ts")).alias("_months"))
    with_c = months.join(customers.select("customer_id", "country"), "customer_id", "left")
    pairs = with_c.select(F.explode("_months").alias("month"), "country", "customer_id")
    return pairs.groupBy("month", "country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("active_customers_est"))


def customer_lifetime_value(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """All-time purchases, first and last purchase, items and dollars per customer."""
    usd = activity_in_usd(
        activity.where((F.col("activity_type") == "purchase") & F.col("customer_id").isNotNull())
        .select("customer_id", "order_ts", "items", "total_amount", "currency"), rates)
    return usd.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        F.min("order_ts").alias("first_purchase"),
        F.max("order_ts").alias("last_purchase"),
        F.sum("items").cast("long").alias("items"),
        F.sum("amount_usd").cast("decimal(35,8)").alias("total_usd"))


def channel_activity_mix(activity: DataFrame) -> DataFrame:
    """Rows, share of the channel's rows and distinct customers per (channel, type)."""
    mix = activity.groupBy("channel", "activity_type").agg(
        F.count(F.lit(1)).cast("long").alias("activities"),
        F.countDistinct("customer_id").cast("long").alias("customers"))
    totals = mix.groupBy(F.col("channel").alias("_ch")).agg(F.sum("activities").alias("_total"))
    joined = mix.join(totals, F.col("channel").eqNullSafe(F.col("_ch")))
    return joined.select("channel", "activity_type", "activities",
                         (F.col("activities") / F.col("_total")).cast("double").alias("share"), "customers")


def currency_exposure(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchase count, original total and dollar total per stored currency text."""
    usd = activity_in_usd(activity.where(F.col("activity_type") == "purchase")
                          .select("currency", "total_amount"), rates)
    return usd.groupBy("currency").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
        F.bool_or("rate_found").alias("rate_found"),
        F.sum("amount_usd").cast("decimal(35,8)").alias("total_usd"))


def customer_cohort_retention(activity: DataFrame) -> DataFrame:
    """Active customers per (first-activity month, months since).

    Activity is reduced to one row per customer holding its set of active
    months (bounded by the months the data spans), whose earliest entry is
    the cohort; exploding the set gives the (cohort, offset) pairs with no
    join back to the activity.
    """
    per = (activity.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.collect_set(month_of("order_ts")).alias("_months"))
           .select(F.array_min("_months").alias("cohort_month"), "_months"))
    offsets = per.select("cohort_month", F.explode("_months").alias("month"))
    offset = F.months_between("month", "cohort_month").cast("int")
    active = offsets.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).cast("long").alias("active"))
    sizes = per.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "month_offset", "cohort_size", "active")


def email_domain_counts(customers: DataFrame) -> DataFrame:
    """Customers per lower-cased email domain (text after the last @) and their share."""
    with_at = customers.where(F.col("email").contains("@"))
    domains = with_at.groupBy(F.lower(F.substring_index("email", "@", -1)).alias("domain")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"))
    total = with_at.agg(F.count(F.lit(1))).scalar()
    return domains.select("domain", "customers", (F.col("customers") / total).cast("double").alias("share"))


def approx_purchase_amount_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact purchase count and sketch quantiles of the amount per currency text."""
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = (activity.where(F.col("activity_type") == "purchase")
           .groupBy("currency").agg(F.count(F.lit(1)).cast("long").alias("purchases"), q.alias("_q")))
    return agg.select("currency", "purchases",
                      *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def late_loaded_activity(activity: DataFrame, late_days: int = 30) -> DataFrame:
    """Per month of activity: rows, rows loaded more than ``late_days`` after
    their activity time, their share, and the longest load delay in days.

    Late rows change fan scores of dates already published, so this shows
    which months' marts were computed on incomplete activity.
    """
    lag_days = (F.unix_micros("created_at") - F.unix_micros("order_ts")) / F.lit(86_400_000_000)
    late = lag_days > late_days
    return (activity.select(month_of("order_ts").alias("month"), lag_days.alias("_lag"), late.alias("_late"))
            .groupBy("month").agg(
                F.count(F.lit(1)).cast("long").alias("activities"),
                F.count_if("_late").cast("long").alias("late_loaded"),
                (F.count_if("_late") / F.count(F.lit(1))).cast("double").alias("late_share"),
                F.max("_lag").cast("double").alias("max_delay_days")))


def engagement_conversion(activity: DataFrame, within_days: int = 30) -> DataFrame:
    """Per engagement type and channel: engagements, those followed by a purchase of the same customer
    within ``within_days``, and their share. A purchase at the same instant does not count.

    The next purchase is looked for within the day, then in the first purchases of later days. So the
    rows of a very active customer are spread by day, and only one row per day is ordered per customer.
    """
    day = 86_400_000_000
    rows = activity.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "activity_type", "channel", F.unix_micros("order_ts").alias("at"))
    rows = rows.withColumns({"day": F.floor(F.col("at") / day),
                             "bought": F.when(F.col("activity_type") == "purchase", F.col("at"))})
    later = Window.partitionBy("customer_id", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = (Window.partitionBy("customer_id").orderBy(F.desc("day"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = rows.groupBy("customer_id", "day").agg(F.min("bought").alias("first")).select(
        "customer_id", "day", F.last("first", ignorenulls=True).over(later_days).alias("next_day"))
    engaged = (rows.withColumn("same_day", F.min("bought").over(later))
               .where(F.col("activity_type").isin("wishlist", "review", "like")).join(days, ["customer_id", "day"]))
    converted = F.coalesce("same_day", "next_day") - F.col("at") <= within_days * day
    return engaged.groupBy("activity_type", "channel").agg(
        F.count(F.lit(1)).alias("engagements"), F.count_if(converted).alias("converted"),
        (F.count_if(converted) / F.count(F.lit(1))).alias("share"))
