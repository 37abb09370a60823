"""Scoring marts as ready-to-run queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the stored ``customer_snapshot`` and ``order_activity`` tables. The SQL
constants state the same results for DuckDB over those tables (registered as
views under their names); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.config import DEFAULT_SCORE, INACTIVE_ZERO, MICROS_PER_DAY, utc
from fanforge.operators import scoring as S
from fanforge.sources import tables
from fanforge.sources.rates import currency_rates

# The usual scoring time of the stored tables: the start of the load month.
AS_OF = utc(2026, 2, 1)
LOOKUP_IDS = ("user-1", "user-17", "user-2", "user-0")
TREND_FIRST = utc(2025, 2, 1)
CROSSING_BEFORE = utc(2025, 12, 1)


def _inputs(spark: SparkSession, data_dir: str):
    return tables.customers(spark, data_dir), tables.activity(spark, data_dir), currency_rates(spark)


def activity_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    act = tables.activity(spark, data_dir)
    return S.activity_in_usd(act, currency_rates(spark)).select(
        "order_id", "customer_id", "activity_type", "order_ts", "rate", "rate_found", "amount_usd")


def customer_activity_rollup(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.customer_activity_rollup(tables.activity(spark, data_dir), currency_rates(spark), as_of)


def customer_fan_scores(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.customer_fan_scores(*_inputs(spark, data_dir), as_of)


def fan_scores_inactive_zero(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.customer_fan_scores(*_inputs(spark, data_dir), as_of, INACTIVE_ZERO)


def fanbase_by_country(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.fanbase_by_country(customer_fan_scores(spark, data_dir, as_of))


def fanbase_inactive_zero(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.fanbase_by_country(fan_scores_inactive_zero(spark, data_dir, as_of), INACTIVE_ZERO)


def top_countries(spark: SparkSession, data_dir: str, top: int = 5, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.top_countries(S.fanbase_by_country(customer_fan_scores(spark, data_dir, as_of), ordered=False), top)


def lookup_fan_scores(spark: SparkSession, data_dir: str, ids=LOOKUP_IDS, as_of: dt.datetime = AS_OF) -> DataFrame:
    wanted = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    return S.lookup_fan_scores(customer_fan_scores(spark, data_dir, as_of), wanted)


def top_fans_per_country(spark: SparkSession, data_dir: str, n: int = 10, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.top_fans_per_country(customer_fan_scores(spark, data_dir, as_of), n)


def fan_score_histogram(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.fan_score_histogram(customer_fan_scores(spark, data_dir, as_of))


def fan_threshold_crossings(spark: SparkSession, data_dir: str, before: dt.datetime = CROSSING_BEFORE,
                            after: dt.datetime = AS_OF) -> DataFrame:
    return S.fan_threshold_crossings(*_inputs(spark, data_dir), before, after)


def fanbase_monthly_trend(spark: SparkSession, data_dir: str, first: dt.datetime = TREND_FIRST,
                          last: dt.datetime = AS_OF) -> DataFrame:
    return S.fanbase_monthly_trend(*_inputs(spark, data_dir), S.month_starts(first, last))


def fanbase_restatements(spark: SparkSession, data_dir: str, first: dt.datetime = TREND_FIRST,
                         last: dt.datetime = AS_OF) -> DataFrame:
    return S.fanbase_restatements(*_inputs(spark, data_dir), S.month_starts(first, last))


def fan_score_components_by_country(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.fan_score_components_by_country(customer_fan_scores(spark, data_dir, as_of))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.inactive_customers(tables.customers(spark, data_dir), tables.activity(spark, data_dir))


def dormant_customers(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.dormant_customers(tables.customers(spark, data_dir), tables.activity(spark, data_dir), as_of)


def approx_fanbase_medians(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                           accuracy: int = 10_000) -> DataFrame:
    """Fan counts per country with a rank-bounded approximate median.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group
    instead of every value, and returns one of the group's own scores.
    """
    scores = customer_fan_scores(spark, data_dir, as_of)
    is_fan = S.fan_cents(F.col("fan_score")) >= int(DEFAULT_SCORE.fan_threshold * 100)
    return (scores.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count_if(is_fan).cast("long").alias("fans_count"),
        F.percentile_approx(F.when(is_fan, F.col("fan_score")), 0.5, accuracy)
        .cast("decimal(5,2)").alias("approx_median")))


# --- The same results as SQL statements (DuckDB) -------------------------------------------------

def _us(value: dt.datetime) -> int:
    return round(value.timestamp() * 1_000_000)


_RATES_SQL = ("rates(code, rate) AS (VALUES ('USD', 1.000000::DECIMAL(12,6)), ('GBP', 1.250000::DECIMAL(12,6)), "
              "('EUR', 1.100000::DECIMAL(12,6)), ('INR', 0.012000::DECIMAL(12,6)), "
              "('AUD', 0.650000::DECIMAL(12,6)), ('CAD', 0.750000::DECIMAL(12,6)))")


def _rollup_sql(as_of: dt.datetime) -> str:
    t = _us(as_of)
    return f"""{_RATES_SQL},
a AS (
  SELECT o.customer_id, o.activity_type, epoch_us(o.order_ts) AS us, o.order_ts,
         CAST(o.total_amount * coalesce(r.rate, 1) AS DECIMAL(25,8)) AS usd
  FROM order_activity o LEFT JOIN rates r ON o.currency = r.code
  WHERE epoch_us(o.order_ts) <= {t}),
oa AS (
  SELECT customer_id, max(order_ts) AS last_activity, max(us) AS last_us,
         CAST(count(*) FILTER (WHERE us >= {t - 90 * MICROS_PER_DAY}) AS BIGINT) AS freq_90d,
         CAST(count(*) FILTER (WHERE us >= {t - 90 * MICROS_PER_DAY}
                                AND activity_type IN ('wishlist', 'review', 'like')) AS BIGINT) AS engage_90d,
         CAST(coalesce(sum(usd) FILTER (WHERE activity_type = 'purchase' AND us >= {t - 180 * MICROS_PER_DAY}), 0)
              AS DECIMAL(35,8)) AS monetary_usd_180
  FROM a GROUP BY customer_id)"""


def _fan_scores_sql(as_of: dt.datetime, zero: bool) -> str:
    t = _us(as_of)
    d = 90 * MICROS_PER_DAY
    fill_f, fill_m = (0, 0) if zero else (10, 50_000_000_000)
    counts = ("coalesce(oa.freq_90d, 0) AS freq_90d, coalesce(oa.monetary_usd_180, 0) AS monetary_usd_180, "
              "coalesce(oa.engage_90d, 0) AS engage_90d") if zero else \
        "oa.freq_90d, oa.monetary_usd_180, oa.engage_90d"
    return f"""WITH {_rollup_sql(as_of)},
j AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country, {counts},
         oa.last_us IS NOT NULL AS has, {t} - oa.last_us AS age,
         CASE WHEN oa.freq_90d IS NULL THEN {fill_f} ELSE least(oa.freq_90d, 10) END::HUGEINT AS f,
         CASE WHEN oa.engage_90d IS NULL THEN {fill_f} ELSE least(oa.engage_90d, 10) END::HUGEINT AS e,
         CASE WHEN oa.monetary_usd_180 IS NULL THEN {fill_m}
              ELSE CAST(least(oa.monetary_usd_180, 500) * 100000000 AS HUGEINT) END::HUGEINT AS m,
         CASE WHEN oa.last_us IS NULL THEN 0 ELSE {d} - least({t} - oa.last_us, {d}) END::HUGEINT AS r
  FROM customer_snapshot c LEFT JOIN oa ON oa.customer_id = c.customer_id)
SELECT customer_id, first_name, last_name, email, country,
       CASE WHEN has THEN CAST((age + 43200000000) // 86400000000 AS INTEGER) ELSE 9999 END AS recency_days,
       CAST(CAST((r * 2000000 + {d}) // {2 * d} AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6)) AS recency_score,
       freq_90d,
       CAST(CAST((f * 2000000 + 10) // 20 AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6)) AS freq_score,
       monetary_usd_180,
       CAST(CAST((m * 2000000 + 50000000000) // 100000000000 AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6))
         AS monetary_score,
       engage_90d,
       CAST(CAST((e * 2000000 + 10) // 20 AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6)) AS engage_score,
       CAST(CAST((((350 * f + 250 * e) * 25920000000 + 1296 * m + 5 * r) * 2 + 25920000000) // 51840000000
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS fan_score
FROM j"""


def _fanbase_sql(scores_sql: str) -> str:
    return f"""WITH s AS ({scores_sql}),
g AS (
  SELECT country,
         CAST(count(*) FILTER (WHERE fan_score >= 60) AS BIGINT) AS fans_count,
         sum(CAST(fan_score * 100 AS BIGINT)) FILTER (WHERE fan_score >= 60) AS cents,
         quantile_cont(CAST(fan_score AS DECIMAL(18,3)), 0.5) FILTER (WHERE fan_score >= 60) AS med
  FROM s WHERE country IS NOT NULL GROUP BY country)
SELECT country, fans_count,
       CASE WHEN fans_count > 0
            THEN CAST(CAST((2 * cents + fans_count) // (2 * fans_count) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))
       END AS avg_fan_score,
       CAST(CAST(floor(CAST(med AS DECIMAL(18,3)) * 100 + 0.5) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))
         AS median_fan_score
FROM g
ORDER BY avg_fan_score DESC NULLS FIRST, fans_count DESC, country ASC"""


CUSTOMER_ACTIVITY_ROLLUP_SQL = f"""WITH {_rollup_sql(AS_OF)}
SELECT customer_id, last_activity, freq_90d, engage_90d, monetary_usd_180 FROM oa"""

CUSTOMER_FAN_SCORES_SQL = _fan_scores_sql(AS_OF, zero=False)
FAN_SCORES_INACTIVE_ZERO_SQL = _fan_scores_sql(AS_OF, zero=True)
FANBASE_BY_COUNTRY_SQL = _fanbase_sql(CUSTOMER_FAN_SCORES_SQL)
FANBASE_INACTIVE_ZERO_SQL = _fanbase_sql(FAN_SCORES_INACTIVE_ZERO_SQL)

TOP_COUNTRIES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY avg_fan_score DESC NULLS FIRST, fans_count DESC,
                                             country ASC) AS INTEGER) AS rank, *
FROM ({FANBASE_BY_COUNTRY_SQL}) f
ORDER BY rank LIMIT 5"""

ACTIVITY_IN_USD_SQL = f"""WITH {_RATES_SQL}
SELECT o.order_id, o.customer_id, o.activity_type, o.order_ts,
       coalesce(r.rate, 1::DECIMAL(12,6)) AS rate, r.code IS NOT NULL AS rate_found,
       CAST(o.total_amount * coalesce(r.rate, 1) AS DECIMAL(25,8)) AS amount_usd
FROM order_activity o LEFT JOIN rates r ON o.currency = r.code"""

LOOKUP_FAN_SCORES_SQL = f"""SELECT * FROM ({CUSTOMER_FAN_SCORES_SQL}) s
WHERE customer_id IN ('user-1', 'user-17', 'user-2', 'user-0')"""

TOP_FANS_PER_COUNTRY_SQL = f"""SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, fan_score FROM (
  SELECT country, customer_id, fan_score,
         row_number() OVER (PARTITION BY country ORDER BY fan_score DESC, customer_id ASC) AS rank
  FROM ({CUSTOMER_FAN_SCORES_SQL}) s WHERE country IS NOT NULL) WHERE rank <= 10"""

FAN_SCORE_HISTOGRAM_SQL = f"""SELECT country, CAST(least(floor(fan_score / 10) * 10, 90) AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE fan_score >= 60) AS BIGINT) AS fans
FROM ({CUSTOMER_FAN_SCORES_SQL}) s WHERE country IS NOT NULL GROUP BY 1, 2"""

INACTIVE_CUSTOMERS_SQL = """SELECT c.customer_id, c.country, c.email, c.created_at FROM customer_snapshot c
WHERE NOT EXISTS (SELECT 1 FROM order_activity o WHERE o.customer_id = c.customer_id)"""

DORMANT_CUSTOMERS_SQL = f"""WITH p AS (
  SELECT customer_id, max(order_ts) AS last_activity, max(epoch_us(order_ts)) AS last_us,
         CAST(count(*) AS BIGINT) AS activities
  FROM order_activity WHERE epoch_us(order_ts) <= {_us(AS_OF)} AND customer_id IS NOT NULL
  GROUP BY customer_id)
SELECT c.customer_id, c.country, p.last_activity,
       CAST(({_us(AS_OF)} - p.last_us) // {MICROS_PER_DAY} AS INTEGER) AS days_since, p.activities
FROM customer_snapshot c JOIN p ON p.customer_id = c.customer_id
WHERE p.last_us < {_us(AS_OF) - 180 * MICROS_PER_DAY}"""

FAN_THRESHOLD_CROSSINGS_SQL = f"""SELECT b.customer_id, b.country, b.fan_score AS score_before, a.fan_score AS score_after,
       CASE WHEN a.fan_score >= 60 THEN 'gained' ELSE 'lost' END AS change
FROM ({_fan_scores_sql(CROSSING_BEFORE, zero=False)}) b
JOIN ({_fan_scores_sql(AS_OF, zero=False)}) a USING (customer_id)
WHERE (b.fan_score >= 60) <> (a.fan_score >= 60)"""


def _trend_at_sql(as_of: dt.datetime) -> str:
    return f"""SELECT TIMESTAMPTZ '{as_of:%Y-%m-%d %H:%M:%S}+00' AS as_of, country,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE fan_score >= 60) AS BIGINT) AS fans_count,
       CASE WHEN count(*) FILTER (WHERE fan_score >= 60) > 0 THEN
         CAST(CAST((2 * sum(CAST(fan_score * 100 AS BIGINT)) FILTER (WHERE fan_score >= 60)
                    + count(*) FILTER (WHERE fan_score >= 60))
                   // (2 * count(*) FILTER (WHERE fan_score >= 60)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))
       END AS avg_fan_score
FROM ({_fan_scores_sql(as_of, zero=False)}) s WHERE country IS NOT NULL GROUP BY country"""


FANBASE_MONTHLY_TREND_SQL = "\nUNION ALL\n".join(_trend_at_sql(d) for d in S.month_starts(TREND_FIRST, AS_OF))


def _restated_at_sql(as_of: dt.datetime) -> str:
    restated = _fan_scores_sql(as_of, zero=False)
    in_time = f"(SELECT * FROM order_activity WHERE epoch_us(created_at) <= {_us(as_of)}) o"
    return f"""SELECT TIMESTAMPTZ '{as_of:%Y-%m-%d %H:%M:%S}+00' AS as_of, r.country,
       count(*) FILTER (WHERE p.fan_score >= 60) AS fans_published, count(*) FILTER (WHERE r.fan_score >= 60) AS fans_restated,
       count(*) FILTER (WHERE r.fan_score >= 60 AND p.fan_score < 60) AS gained,
       count(*) FILTER (WHERE p.fan_score >= 60 AND r.fan_score < 60) AS lost
FROM ({restated}) r JOIN ({restated.replace("order_activity o", in_time)}) p USING (customer_id)
WHERE r.country IS NOT NULL GROUP BY r.country"""


FANBASE_RESTATEMENTS_SQL = "\nUNION ALL\n".join(_restated_at_sql(d) for d in S.month_starts(TREND_FIRST, AS_OF))

FAN_SCORE_COMPONENTS_BY_COUNTRY_SQL = f"""SELECT country, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE fan_score >= 60) AS BIGINT) AS fans_count,
       CAST(CAST((2 * sum(CAST(recency_score * 1000000 AS BIGINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6)) AS mean_recency_score,
       CAST(CAST((2 * sum(CAST(freq_score * 1000000 AS BIGINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6)) AS mean_freq_score,
       CAST(CAST((2 * sum(CAST(monetary_score * 1000000 AS BIGINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6)) AS mean_monetary_score,
       CAST(CAST((2 * sum(CAST(engage_score * 1000000 AS BIGINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(12,6)) AS mean_engage_score
FROM ({CUSTOMER_FAN_SCORES_SQL}) s WHERE country IS NOT NULL GROUP BY country"""
