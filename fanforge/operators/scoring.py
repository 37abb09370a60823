"""Fan scoring: currency conversion, the per-customer activity rollup, the
customer fan score and the fanbase summary by country.

Plan shape: activity is filtered to ``order_ts <= as_of``, joined to the
broadcast rate table, and reduced to one row per customer in a single
partial + final hash aggregate, so the hot customer collapses map-side before
any shuffle. The rollup then joins the customer table on its own hash
partitioning. Countries are summarised by another partial aggregate whose
state is bounded by the number of distinct scores (at most 10,001).
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanforge.config import DEFAULT_SCORE, ENGAGEMENT_TYPES, MICROS_PER_DAY, ScoreConfig
from fanforge.functions.exact import half_up_div, half_up_div_sql, units_to_decimal

SCORE_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "country",
    "recency_days", "recency_score", "freq_90d", "freq_score",
    "monetary_usd_180", "monetary_score", "engage_90d", "engage_score", "fan_score",
)
FANBASE_COLUMNS = ("country", "fans_count", "avg_fan_score", "median_fan_score")


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        raise ValueError("as_of / now must be timezone-aware")
    return F.lit(value).cast("timestamp")


def _micros(value: dt.datetime) -> int:
    return round(value.timestamp() * 1_000_000)


def activity_in_usd(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """Every activity row with its dollar rate and exact dollar amount.

    Currencies match on exact text; a null or unknown currency uses rate 1
    and ``rate_found`` is false. The rate table is a few rows and is always
    broadcast, so the activity side never shuffles here.
    """
    r = rates.select(F.col("currency_code").alias("_code"), F.col("rate_to_usd").alias("_rate"))
    joined = activity.join(F.broadcast(r), activity["currency"] == r["_code"], "left")
    rate = F.coalesce(F.col("_rate"), F.lit(1).cast("decimal(12,6)"))
    return joined.select(
        *[activity[c] for c in activity.columns],
        rate.alias("rate"),
        F.col("_code").isNotNull().alias("rate_found"),
        (F.col("total_amount") * rate).cast("decimal(25,8)").alias("amount_usd"),
    )


def _as_of_col(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else _ts(as_of)


def _rollup(usd: DataFrame, keys: list[str], as_of, config: ScoreConfig) -> DataFrame:
    as_of_c = _as_of_col(as_of)
    in_freq = F.col("order_ts") >= as_of_c - F.expr(f"INTERVAL {config.lookback_days} DAYS")
    in_money = F.col("order_ts") >= as_of_c - F.expr(f"INTERVAL {config.monetary_days} DAYS")
    purchase_usd = F.when((F.col("activity_type") == "purchase") & in_money, F.col("amount_usd"))
    return usd.groupBy(*keys).agg(
        F.max("order_ts").alias("last_activity"),
        F.count_if(in_freq).cast("long").alias("freq_90d"),
        F.count_if(in_freq & F.col("activity_type").isin(*ENGAGEMENT_TYPES)).cast("long").alias("engage_90d"),
        F.coalesce(F.sum(purchase_usd), F.lit(0)).cast("decimal(35,8)").alias("monetary_usd_180"),
    )


def rollup_by_customer(usd: DataFrame, as_of, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """The per-customer rollup of activity rows that already carry ``amount_usd``.

    Every aggregate is a max, count or sum, so it can also be kept as
    streaming state and updated as rows arrive.
    """
    return _rollup(usd, ["customer_id"], as_of, config)


def rollup_by_customer_and_load(usd: DataFrame, as_of, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """The rollup of what each ``load`` brought for each customer."""
    return _rollup(usd, ["customer_id", "load"], as_of, config)


def customer_activity_rollup(activity: DataFrame, rates: DataFrame, as_of: dt.datetime,
                             config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """One row per customer_id of the activity table (null is one group).

    last_activity is the newest order_ts; freq_90d counts rows in the lookback
    window, engage_90d those of an engagement type, and monetary_usd_180 sums
    purchase dollars over the spend window (0 if none). Rows after as_of are
    ignored and window bounds are inclusive (a day is 86,400 s in UTC).
    """
    usd = activity_in_usd(
        activity.select("customer_id", "order_ts", "activity_type", "total_amount", "currency")
        .where(F.col("order_ts") <= _ts(as_of)),
        rates,
    )
    return _rollup(usd, ["customer_id"], as_of, config)


def score_weights(config: ScoreConfig, window_micros: int):
    """Integer coefficients so that cents = round_half_up(sum(coef * part) / L).

    Parts: capped freq count, capped engagement count, capped dollars in
    1e-8 units, and remaining recency in microseconds.
    """
    coef = {
        "freq": 10_000 * config.w_freq / config.freq_cap,
        "engage": 10_000 * config.w_engage / config.engage_cap,
        "money": 10_000 * config.w_monetary / (config.monetary_cap * 10 ** 8),
        "recency": 10_000 * config.w_recency / window_micros,
    }
    lcm = 1
    for value in coef.values():
        lcm = lcm * value.denominator // math.gcd(lcm, value.denominator)
    return {k: int(v * lcm) for k, v in coef.items()}, lcm


def score_rollup(rollup: DataFrame, as_of, config: ScoreConfig = DEFAULT_SCORE,
                 present: Column | None = None) -> DataFrame:
    """Add recency_days, the four 6-place scores and fan_score to rollup rows.

    ``present`` marks rows that had activity; by default a non-null
    last_activity. Rows without activity follow ``config.inactive``.
    """
    window_micros = config.recency_days * MICROS_PER_DAY
    weights, denom = score_weights(config, window_micros)
    money_units = config.monetary_cap * 10 ** 8
    has = present if present is not None else F.col("last_activity").isNotNull()
    zero = config.inactive == "zero"

    df = rollup.withColumn("_has", has).withColumn(
        "_age", F.unix_micros(_as_of_col(as_of)) - F.unix_micros(F.col("last_activity")))
    # Capped parts as exact integers. A missing count or sum (no activity)
    # takes its cap in capped mode, where the minimum skips nulls, and 0
    # in zero mode. The null test is explicit: least() itself skips nulls.
    fill_f = 0 if zero else config.freq_cap
    fill_e = 0 if zero else config.engage_cap
    fill_m = 0 if zero else money_units

    def capped(col: str, cap: Column, fill: int, scale: int = 1) -> Column:
        value = F.least(F.col(col), cap) * F.lit(scale) if scale != 1 else F.least(F.col(col), cap)
        return F.when(F.col(col).isNull(), F.lit(fill)).otherwise(value.cast("long")).cast("long")

    df = df.select(
        "*",
        capped("freq_90d", F.lit(config.freq_cap), fill_f).alias("_f"),
        capped("engage_90d", F.lit(config.engage_cap), fill_e).alias("_e"),
        capped("monetary_usd_180", F.lit(config.monetary_cap).cast("decimal(35,8)"), fill_m, 10 ** 8).alias("_m"),
        F.when(F.col("_has"), F.lit(window_micros) - F.least(F.col("_age"), F.lit(window_micros)))
         .otherwise(F.lit(0)).cast("long").alias("_r"),
    )
    cents_num = (f"{weights['freq']} * _f + {weights['engage']} * _e "
                 f"+ {weights['money']} * cast(_m as decimal(38,0)) + {weights['recency']} * cast(_r as decimal(38,0))")
    out = df.select(
        *[c for c in rollup.columns],
        F.when(F.col("_has"), half_up_div("_age", MICROS_PER_DAY).cast("int"))
         .otherwise(F.lit(config.no_activity_days)).alias("recency_days"),
        units_to_decimal(half_up_div("cast(_r as decimal(38,0)) * 1000000", window_micros), 6, 12).alias("recency_score"),
        units_to_decimal(half_up_div("_f * 1000000", config.freq_cap), 6, 12).alias("freq_score"),
        units_to_decimal(half_up_div("cast(_m as decimal(38,0)) * 1000000", money_units), 6, 12).alias("monetary_score"),
        units_to_decimal(half_up_div("_e * 1000000", config.engage_cap), 6, 12).alias("engage_score"),
        units_to_decimal(F.expr(half_up_div_sql(cents_num, denom)), 2, 5).alias("fan_score"),
    )
    if zero:
        out = (out.withColumn("freq_90d", F.coalesce("freq_90d", F.lit(0).cast("long")))
                  .withColumn("engage_90d", F.coalesce("engage_90d", F.lit(0).cast("long")))
                  .withColumn("monetary_usd_180",
                              F.coalesce("monetary_usd_180", F.lit(0).cast("decimal(35,8)"))))
    return out


def customer_fan_scores(customers: DataFrame, activity: DataFrame, rates: DataFrame, as_of: dt.datetime,
                        config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """The fan-score view: one row per stored customer, 14 columns.

    The rollup is aggregated before the join (Catalyst will not push an
    aggregate below a join by itself), so the join sees one row per customer.
    """
    rollup = customer_activity_rollup(activity, rates, as_of, config)
    base = customers.select("customer_id", "first_name", "last_name", "email", "country")
    joined = base.join(rollup, "customer_id", "left")
    return score_rollup(joined, as_of, config).select(*SCORE_COLUMNS)


def fan_cents(score: Column) -> Column:
    return (score * 100).cast("long")


def fanbase_by_country(scores: DataFrame, config: ScoreConfig = DEFAULT_SCORE, ordered: bool = True) -> DataFrame:
    """Fans per non-null country with their mean and exact median score.

    A fan has a rounded fan_score at or above the threshold. Countries with no
    fans stay, with 0 and nulls. The mean is rounded half up from the exact
    cent sum; the median is interpolated on cents, where it is a whole or
    half cent, so rounding it is exact too.
    """
    threshold_cents = int(config.fan_threshold * 100)
    cents = fan_cents(F.col("fan_score"))
    grouped = (scores.where(F.col("country").isNotNull())
               .select("country", cents.alias("_c"))
               .groupBy("country").agg(
                   F.count_if(F.col("_c") >= threshold_cents).cast("long").alias("fans_count"),
                   F.sum(F.when(F.col("_c") >= threshold_cents, F.col("_c"))).alias("_sum"),
                   F.percentile(F.when(F.col("_c") >= threshold_cents, F.col("_c")), F.lit(0.5)).alias("_med"),
               ))
    out = _fanbase_figures(grouped)
    return order_fanbase(out) if ordered else out


def _fanbase_figures(grouped: DataFrame) -> DataFrame:
    """Mean and median from the fans' cent sum and median cent."""
    return grouped.select(
        "country", "fans_count",
        F.when(F.col("fans_count") > 0,
               units_to_decimal(F.expr("cast((2 * _sum + fans_count) div (2 * fans_count) as bigint)"), 2, 5))
         .alias("avg_fan_score"),
        units_to_decimal(F.floor(F.col("_med") + F.lit(0.5)).cast("long"), 2, 5).alias("median_fan_score"),
    )


def fanbase_of_histogram(histogram: DataFrame, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """:func:`fanbase_by_country` from the number of ``customers`` per ``country`` and score in ``cents``."""
    n, fan_score_cents = F.col("customers"), F.when(F.col("cents") >= int(config.fan_threshold * 100), F.col("cents"))
    return _fanbase_figures(histogram.groupBy("country").agg(
        F.coalesce(F.sum(F.when(fan_score_cents.isNotNull(), n)), F.lit(0)).alias("fans_count"),
        F.sum(fan_score_cents * n).alias("_sum"), F.percentile(fan_score_cents, F.lit(0.5), n).alias("_med")))


def fanbase_order() -> list[Column]:
    """Ranking of countries: mean descending with nulls first, count descending, name ascending."""
    return [F.col("avg_fan_score").desc_nulls_first(), F.col("fans_count").desc(), F.col("country").asc()]


def order_fanbase(fanbase: DataFrame) -> DataFrame:
    return fanbase.orderBy(*fanbase_order())


def top_countries(fanbase: DataFrame, top: int = 10) -> DataFrame:
    """The first ``top`` countries of the fanbase ranking, with a 1-based rank.

    The limit becomes a top-k (TakeOrderedAndProject); only ``top`` rows ever
    reach the single task that numbers them.
    """
    if top < 1:
        raise ValueError("top must be positive")
    head = fanbase.orderBy(*fanbase_order()).limit(top)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*fanbase_order())).cast("int"))
    return ranked.select("rank", *FANBASE_COLUMNS).orderBy("rank")


def lookup_fan_scores(scores: DataFrame, ids: DataFrame) -> DataFrame:
    """Fan-score rows of the requested ids (exact match); repeats give one row."""
    return scores.join(ids.select(F.col(ids.columns[0]).alias("customer_id")), "customer_id", "left_semi")


def top_fans_per_country(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest fan scores of each non-null country, ties by id as text.

    ``row_number() <= n`` is planned as a WindowGroupLimit on both sides of
    the shuffle, so each task ships at most ``n`` rows per country.
    """
    w = Window.partitionBy("country").orderBy(F.col("fan_score").desc(), F.col("customer_id").asc())
    return (scores.where(F.col("country").isNotNull())
            .select("country", "customer_id", "fan_score", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n)
            .select("country", F.col("rank").cast("int").alias("rank"), "customer_id", "fan_score"))


def fan_score_histogram(scores: DataFrame, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Customers and fans per non-null country in ten-point score buckets (100 goes to 90)."""
    cents = fan_cents(F.col("fan_score"))
    bucket = F.least(F.floor(cents / 1000) * 10, F.lit(90)).cast("int")
    return (scores.where(F.col("country").isNotNull())
            .groupBy("country", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.count_if(cents >= int(config.fan_threshold * 100)).cast("long").alias("fans")))


def inactive_cents(config: ScoreConfig = DEFAULT_SCORE) -> int:
    """The fan score, in cents, of a customer without activity."""
    if config.inactive == "zero":
        return 0
    exact = 10_000 * (config.w_freq + config.w_monetary + config.w_engage)
    return math.floor(exact + Fraction(1, 2))


def scores_at_dates(customers: DataFrame, activity: DataFrame, rates: DataFrame,
                    as_ofs: list[dt.datetime], config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Fan score of every stored customer at each of a short list of as_of dates.

    One scan of the activity table serves all dates: each row is exploded to
    the dates at or after its order_ts (at most ``len(as_ofs)`` copies), and a
    single partial + final aggregate builds every (as_of, customer) rollup.
    Customers likewise expand to one row per date. Columns: as_of,
    customer_id, country, fan_score.
    """
    dates = F.array(*[_ts(d) for d in as_ofs])
    usd = activity_in_usd(
        activity.select("customer_id", "order_ts", "activity_type", "total_amount", "currency")
        .where(F.col("customer_id").isNotNull() & (F.col("order_ts") <= _ts(max(as_ofs)))),
        rates)
    exploded = usd.select("*", F.explode(F.filter(dates, lambda d: F.col("order_ts") <= d)).alias("as_of"))
    rollup = _rollup(exploded, ["as_of", "customer_id"], F.col("as_of"), config)
    scored = score_rollup(rollup, F.col("as_of"), config).select("as_of", "customer_id", "fan_score")
    grid = customers.select("customer_id", "country", F.explode(dates).alias("as_of"))
    joined = grid.join(scored, ["as_of", "customer_id"], "left")
    fallback = units_to_decimal(F.lit(inactive_cents(config)), 2, 5)
    return joined.select("as_of", "customer_id", "country",
                         F.coalesce(F.col("fan_score"), fallback).alias("fan_score"))


def fan_threshold_crossings(customers: DataFrame, activity: DataFrame, rates: DataFrame,
                            before: dt.datetime, after: dt.datetime,
                            config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Customers whose fan status differs between two scoring dates.

    Both scorings come from one scan (``scores_at_dates``) and are paired by
    a per-customer aggregate rather than a self-join.
    """
    threshold_cents = int(config.fan_threshold * 100)
    both = scores_at_dates(customers, activity, rates, [before, after], config)
    paired = both.groupBy("customer_id").agg(
        F.first("country", ignorenulls=True).alias("country"),
        F.max(F.when(F.col("as_of") == _ts(before), F.col("fan_score"))).alias("score_before"),
        F.max(F.when(F.col("as_of") == _ts(after), F.col("fan_score"))).alias("score_after"))
    fan1 = fan_cents(F.col("score_before")) >= threshold_cents
    fan2 = fan_cents(F.col("score_after")) >= threshold_cents
    return (paired.where(fan1 != fan2)
            .select("customer_id", "country", "score_before", "score_after",
                    F.when(fan2, F.lit("gained")).otherwise(F.lit("lost")).alias("change")))


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = cur.replace(year=cur.year + (cur.month == 12), month=cur.month % 12 + 1)
    return out


def fanbase_monthly_trend(customers: DataFrame, activity: DataFrame, rates: DataFrame,
                          as_ofs: list[dt.datetime], config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Customers, fans and mean fan score per non-null country at each as_of date."""
    threshold_cents = int(config.fan_threshold * 100)
    scored = scores_at_dates(customers, activity, rates, as_ofs, config)
    cents = fan_cents(F.col("fan_score"))
    grouped = (scored.where(F.col("country").isNotNull())
               .select("as_of", "country", cents.alias("_c"))
               .groupBy("as_of", "country").agg(
                   F.count(F.lit(1)).cast("long").alias("customers"),
                   F.count_if(F.col("_c") >= threshold_cents).cast("long").alias("fans_count"),
                   F.sum(F.when(F.col("_c") >= threshold_cents, F.col("_c"))).alias("_sum")))
    return grouped.select(
        "as_of", "country", "customers", "fans_count",
        F.when(F.col("fans_count") > 0,
               units_to_decimal(F.expr("cast((2 * _sum + fans_count) div (2 * fans_count) as bigint)"), 2, 5))
         .alias("avg_fan_score"))


def fanbase_restatements(customers: DataFrame, activity: DataFrame, rates: DataFrame,
                         as_ofs: list[dt.datetime], config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Fans per non-null country at each as_of date, as published then and with activity loaded later.

    One scan and one aggregate serve both scorings: each customer's activity up to a date
    is summed apart by whether it was loaded by then. Customers without any are
    never expanded to dates; they are what remains of their country.
    """
    dates = F.array(*[_ts(d) for d in as_ofs])
    usd = activity_in_usd(
        activity.select("customer_id", "order_ts", "activity_type", "total_amount", "currency", "created_at")
        .where(F.col("customer_id").isNotNull() & (F.col("order_ts") <= _ts(max(as_ofs)))), rates)
    dated = usd.select("*", F.explode(F.filter(dates, lambda d: F.col("order_ts") <= d)).alias("as_of"))
    parts = _rollup(dated.withColumn("in_time", F.col("created_at") <= F.col("as_of")), ["as_of", "customer_id", "in_time"],
                    F.col("as_of"), config)
    measures = {"last_activity": F.max, "freq_90d": F.sum, "engage_90d": F.sum, "monetary_usd_180": F.sum}

    def merged(name: str, rows: Column) -> Column:
        return F.struct(*[merge(F.when(rows, F.col(c))).cast(parts.schema[c].dataType).alias(c)
                          for c, merge in measures.items()]).alias(name)

    fans = parts.groupBy("as_of", "customer_id").agg(merged("published", F.col("in_time")), merged("restated", F.lit(True)))
    fan_from = int(config.fan_threshold * 100)
    for name in ("published", "restated"):
        held = [c for c in fans.columns if c != name]
        fans = (score_rollup(fans.select(*held, f"{name}.*"), F.col("as_of"), config)
                .select(*held, (fan_cents(F.col("fan_score")) >= fan_from).alias(name)))
    placed = customers.where(F.col("country").isNotNull()).select("customer_id", "country")
    published, restated = F.col("published"), F.col("restated")
    active = placed.join(fans, "customer_id").groupBy("as_of", "country").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(published).alias("published"), F.count_if(restated).alias("restated"),
        F.count_if(restated & ~published).alias("gained"), F.count_if(published & ~restated).alias("lost"))
    every = placed.groupBy("country").agg(F.count(F.lit(1)).alias("all")).select("*", F.explode(dates).alias("as_of"))
    inactive_fans = (F.col("all") - F.coalesce("active", F.lit(0))) * int(inactive_cents(config) >= fan_from)
    return every.join(active, ["as_of", "country"], "left").select(
        "as_of", "country", *[(inactive_fans + F.coalesce(c, F.lit(0))).alias(f"fans_{c}") for c in ("published", "restated")],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gained", "lost")])


def inactive_customers(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Stored customers whose id matches no activity row (anti join).

    The activity ids are made distinct first: the partial aggregate cuts a hot
    customer down to one row per task before the shuffle, so the join's build
    side holds one row per active customer.
    """
    ids = activity.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ids, "customer_id", "left_anti").select("customer_id", "country", "email", "created_at")


def dormant_customers(customers: DataFrame, activity: DataFrame, as_of: dt.datetime,
                      days: int = 180) -> DataFrame:
    """Customers active once whose newest activity is older than ``days`` before as_of."""
    per = (activity.where(F.col("order_ts") <= _ts(as_of)).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.max("order_ts").alias("last_activity"),
                                       F.count(F.lit(1)).cast("long").alias("activities")))
    per = per.where(F.col("last_activity") < _ts(as_of - dt.timedelta(days=days)))
    return (customers.select("customer_id", "country").join(per, "customer_id")
            .select("customer_id", "country", "last_activity",
                    F.expr(f"cast(({_micros(as_of)} - unix_micros(last_activity)) div {MICROS_PER_DAY} as int)")
                    .alias("days_since"),
                    "activities"))




def fan_score_components_by_country(scores: DataFrame, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Per non-null country: customers, fans, and the mean of each of the four
    score parts (6 places, half up), which shows what drives a market's ranking."""
    is_fan = fan_cents(F.col("fan_score")) >= int(config.fan_threshold * 100)
    parts = ("recency_score", "freq_score", "monetary_score", "engage_score")
    sums = (scores.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(is_fan).cast("long").alias("fans_count"),
        *[F.sum((F.col(p) * 1_000_000).cast("long")).alias(f"_s_{p}") for p in parts]))
    # Means of 6-place scores, rounded half up to 6 places on integers (exact).
    return sums.select("country", "customers", "fans_count", *[
        units_to_decimal(F.expr(f"cast((2 * _s_{p} + customers) div (2 * customers) as bigint)"), 6, 12)
        .alias(f"mean_{p}") for p in parts])
