"""Read queries and activity analytics over a data folder, as ``(spark, data_dir)`` functions.

Parameters default to the values the list and search endpoints are usually
called with; SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.config import utc
from fanforge.operators import activity as A
from fanforge.operators import reads as R
from fanforge.operators import search as S
from fanforge.sources import tables
from fanforge.sources.rates import currency_rates
from fanforge.plans.scoring import _RATES_SQL

SEARCH_COUNTRY, SEARCH_Q = "united", "ka"
PAGE_COUNTRY, PAGE, PAGE_SIZE = "United States", 3, 20
LOOKUP_IDS = ("user-1", "user-17", "USER-2", "user-0")
ORDER_CUSTOMER, ORDER_TYPE = "user-17", "purchase"
ORDER_FROM, ORDER_TO = utc(2025, 6, 1), utc(2025, 12, 31, 23, 59, 59)


def search_customers(spark: SparkSession, data_dir: str, country: str = SEARCH_COUNTRY,
                     q: str = SEARCH_Q) -> DataFrame:
    return R.search_customers(tables.customers(spark, data_dir), country, q)


def bulk_customer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all customers for every last name that occurs."""
    customers = tables.customers(spark, data_dir)
    return S.bulk_customer_search(customers, customers.where("last_name != ''").select(F.col("last_name").alias("q")))


def page_customers(spark: SparkSession, data_dir: str, country: str = PAGE_COUNTRY, page: int = PAGE,
                   page_size: int = PAGE_SIZE) -> DataFrame:
    return R.page_customers(tables.customers(spark, data_dir), country, None, page, page_size)


def lookup_customers(spark: SparkSession, data_dir: str, ids=LOOKUP_IDS) -> DataFrame:
    wanted = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    return R.lookup_customers(tables.customers(spark, data_dir), wanted)


def recent_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_activities(tables.activity(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_profiles(tables.customers(spark, data_dir), tables.activity(spark, data_dir))


def search_orders(spark: SparkSession, data_dir: str, customer_id: str = ORDER_CUSTOMER,
                  from_ts: dt.datetime = ORDER_FROM, to_ts: dt.datetime = ORDER_TO,
                  activity_type: str = ORDER_TYPE) -> DataFrame:
    return R.search_orders(tables.activity(spark, data_dir), customer_id, from_ts, to_ts, activity_type)


def export_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.export_customers(tables.customers(spark, data_dir))


def export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.export_orders(tables.activity(spark, data_dir))


def monthly_activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_activity_by_country(tables.activity(spark, data_dir), tables.customers(spark, data_dir),
                                         currency_rates(spark))


def approx_active_customers_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_active_customers_by_country_month(tables.activity(spark, data_dir),
                                                      tables.customers(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_lifetime_value(tables.activity(spark, data_dir), currency_rates(spark))


def channel_activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.channel_activity_mix(tables.activity(spark, data_dir))


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.currency_exposure(tables.activity(spark, data_dir), currency_rates(spark))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_cohort_retention(tables.activity(spark, data_dir))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.email_domain_counts(tables.customers(spark, data_dir))


def engagement_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often wishlists, reviews and likes lead to a purchase within 30 days, per channel."""
    return A.engagement_conversion(tables.activity(spark, data_dir))


def late_loaded_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_loaded_activity(tables.activity(spark, data_dir))


def approx_purchase_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_purchase_amount_quantiles(tables.activity(spark, data_dir))


# --- The same results as SQL statements (DuckDB) -------------------------------------------------

_PROFILE = "customer_id, first_name, last_name, email, phone_e164, country, state, city, postcode, dob"

SEARCH_CUSTOMERS_SQL = f"""SELECT {_PROFILE} FROM customer_snapshot
WHERE country ILIKE '%united%'
  AND (first_name ILIKE '%ka%' OR last_name ILIKE '%ka%' OR email ILIKE '%ka%')"""

BULK_CUSTOMER_SEARCH_SQL = """SELECT q, count(*) AS customers, min(customer_id) AS first_customer_id
FROM (SELECT DISTINCT last_name AS q FROM customer_snapshot WHERE last_name <> ''), customer_snapshot
WHERE first_name ILIKE '%' || q || '%' OR last_name ILIKE '%' || q || '%' OR email ILIKE '%' || q || '%'
GROUP BY q"""

PAGE_CUSTOMERS_SQL = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position, {_PROFILE}
  FROM customer_snapshot WHERE country ILIKE '%United States%')
WHERE position BETWEEN 41 AND 60 ORDER BY position"""

LOOKUP_CUSTOMERS_SQL = f"""SELECT {_PROFILE} FROM customer_snapshot
WHERE customer_id IN ('user-1', 'user-17', 'USER-2', 'user-0')"""

RECENT_ACTIVITIES_SQL = """SELECT customer_id, CAST(rank AS INTEGER) AS rank, order_id, order_ts, activity_type,
       channel, items, total_amount, currency FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts DESC, order_id ASC) AS rank
  FROM order_activity WHERE customer_id IS NOT NULL) WHERE rank <= 5"""

SEARCH_ORDERS_SQL = """SELECT order_id, customer_id, order_ts, activity_type, channel, items, total_amount, currency
FROM order_activity
WHERE customer_id = 'user-17' AND activity_type = 'purchase'
  AND order_ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND order_ts <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
ORDER BY order_ts DESC, order_id ASC LIMIT 1000"""

MONTHLY_ACTIVITY_BY_COUNTRY_SQL = f"""WITH {_RATES_SQL},
a AS (SELECT o.*, c.country, CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month,
             CAST(o.total_amount * coalesce(r.rate, 1) AS DECIMAL(25,8)) AS usd
      FROM order_activity o LEFT JOIN rates r ON o.currency = r.code
      LEFT JOIN customer_snapshot c ON c.customer_id = o.customer_id)
SELECT month, country, CAST(count(*) AS BIGINT) AS activities,
       CAST(count(*) FILTER (WHERE activity_type = 'purchase') AS BIGINT) AS purchases,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(coalesce(sum(usd) FILTER (WHERE activity_type = 'purchase'), 0) AS DECIMAL(35,8)) AS purchase_usd
FROM a GROUP BY month, country"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {_RATES_SQL}
SELECT o.customer_id, CAST(count(*) AS BIGINT) AS purchases, min(order_ts) AS first_purchase,
       max(order_ts) AS last_purchase, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(CAST(o.total_amount * coalesce(r.rate, 1) AS DECIMAL(25,8))) AS DECIMAL(35,8)) AS total_usd
FROM order_activity o LEFT JOIN rates r ON o.currency = r.code
WHERE o.activity_type = 'purchase' AND o.customer_id IS NOT NULL
GROUP BY o.customer_id"""

CHANNEL_ACTIVITY_MIX_SQL = """SELECT channel, activity_type, CAST(count(*) AS BIGINT) AS activities,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY channel) AS share,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM order_activity GROUP BY channel, activity_type"""

CURRENCY_EXPOSURE_SQL = f"""WITH {_RATES_SQL}
SELECT o.currency, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_amount,
       bool_or(r.code IS NOT NULL) AS rate_found,
       CAST(sum(CAST(o.total_amount * coalesce(r.rate, 1) AS DECIMAL(25,8))) AS DECIMAL(35,8)) AS total_usd
FROM order_activity o LEFT JOIN rates r ON o.currency = r.code
WHERE o.activity_type = 'purchase' GROUP BY o.currency"""

CUSTOMER_COHORT_RETENTION_SQL = """WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM order_activity WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       s.cohort_size, CAST(count(*) AS BIGINT) AS active
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3"""

EMAIL_DOMAIN_COUNTS_SQL = """WITH e AS (SELECT lower(regexp_extract(email, '@([^@]*)$', 1)) AS domain
                 FROM customer_snapshot WHERE email LIKE '%@%')
SELECT domain, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM e) AS share
FROM e GROUP BY domain"""

LATE_LOADED_ACTIVITY_SQL = """SELECT CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS activities,
       CAST(count(*) FILTER (WHERE (epoch_us(created_at) - epoch_us(order_ts)) / 86400000000.0 > 30) AS BIGINT)
         AS late_loaded,
       count(*) FILTER (WHERE (epoch_us(created_at) - epoch_us(order_ts)) / 86400000000.0 > 30) / count(*)
         AS late_share,
       max((epoch_us(created_at) - epoch_us(order_ts)) / 86400000000.0) AS max_delay_days
FROM order_activity GROUP BY 1"""


ENGAGEMENT_CONVERSION_SQL = """WITH e AS (
  SELECT activity_type, channel, EXISTS (
    SELECT 1 FROM order_activity p WHERE p.customer_id = o.customer_id AND p.activity_type = 'purchase'
    AND p.order_ts > o.order_ts AND p.order_ts <= o.order_ts + INTERVAL 720 HOUR) AS converted
  FROM order_activity o WHERE customer_id IS NOT NULL AND activity_type IN ('wishlist', 'review', 'like'))
SELECT activity_type, channel, count(*) AS engagements, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS share
FROM e GROUP BY activity_type, channel"""
