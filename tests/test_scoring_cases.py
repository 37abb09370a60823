"""Fan scores and the country view on a small built set of customers with hand-computed results."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fanforge.config import INACTIVE_ZERO
from fanforge.operators import scoring as S
from fanforge.sources.rates import currency_rates

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
CUSTOMER_SCHEMA = "customer_id string, first_name string, last_name string, email string, country string"
ACTIVITY_SCHEMA = ("order_id string, customer_id string, order_ts timestamp, activity_type string, "
                   "total_amount decimal(12,2), currency string")


def _days_ago(days):
    return AS_OF - dt.timedelta(days=days)


def _inputs(spark):
    # Made-up customers and activity with hand-computed scores.
    customers = spark.createDataFrame([
        ("user-1", None, None, None, "United States"), ("user-2", None, None, None, "United States"),
        ("user-3", None, None, None, "United States"), ("user-4", None, None, None, "India"),
        ("user-5", None, None, None, "India"), ("user-6", None, None, None, "Canada"),
        ("user-7", None, None, None, "Canada"), ("user-8", None, None, None, None)], CUSTOMER_SCHEMA)
    rows = [("a1", "user-1", _days_ago(1.5), "purchase", Decimal("100.00"), "GBP"),
            ("a2", "user-1", _days_ago(1.5), "like", Decimal("0.00"), None),
            ("a3", "user-1", _days_ago(1.5), "like", Decimal("0.00"), None)]
    rows += [(f"b{i}", "user-2", AS_OF, "purchase", Decimal("50.00"), "USD") for i in range(12)]
    rows += [(f"c{i}", "user-2", AS_OF, "like", Decimal("0.00"), "USD") for i in range(10)]
    rows += [("d1", "user-4", _days_ago(200), "purchase", Decimal("100.00"), "USD"),
             ("e1", "user-5", _days_ago(90), "like", Decimal("0.00"), None),
             ("e2", "user-5", _days_ago(180), "purchase", Decimal("100.00"), "JPY")]
    rows += [(f"f{i}", "user-6", AS_OF, "purchase", Decimal("20.00"), "USD") for i in range(10)]
    rows += [(f"g{i}", "user-7", AS_OF, "purchase", Decimal("20.02"), "USD") for i in range(10)]
    # An orphan row with no customer, and one after as_of: neither may count.
    rows += [("h1", None, AS_OF, "purchase", Decimal("9.00"), "USD"),
             ("h2", "user-4", AS_OF + dt.timedelta(days=1), "purchase", Decimal("9.00"), "USD")]
    return customers, spark.createDataFrame(rows, ACTIVITY_SCHEMA), currency_rates(spark)


WANT = {
    "user-1": (2, 3, 2, Decimal("125"), Decimal("36.50")),
    "user-2": (0, 22, 10, Decimal("600"), Decimal("100.00")),
    "user-3": (9999, None, None, None, Decimal("85.00")),
    "user-4": (200, 0, 0, Decimal("0"), Decimal("0.00")),
    "user-5": (90, 1, 1, Decimal("100"), Decimal("11.00")),
    "user-6": (0, 10, 0, Decimal("200"), Decimal("60.00")),
    "user-7": (0, 10, 0, Decimal("200.20"), Decimal("60.01")),
    "user-8": (9999, None, None, None, Decimal("85.00")),
}


def test_fan_scores(spark):
    scores = S.customer_fan_scores(*_inputs(spark), AS_OF)
    got = {r["customer_id"]: (r["recency_days"], r["freq_90d"], r["engage_90d"], r["monetary_usd_180"],
                              r["fan_score"]) for r in scores.collect()}
    assert got == WANT


def test_country_view_ranks_fanless_countries_first(spark):
    scores = S.customer_fan_scores(*_inputs(spark), AS_OF)
    rows = [tuple(r) for r in S.fanbase_by_country(scores).collect()]
    assert rows == [("India", 0, None, None),
                    ("United States", 2, Decimal("92.50"), Decimal("92.50")),
                    ("Canada", 2, Decimal("60.01"), Decimal("60.01"))]


def test_inactive_zero(spark):
    scores = S.customer_fan_scores(*_inputs(spark), AS_OF, INACTIVE_ZERO)
    got = {r["customer_id"]: r["fan_score"] for r in scores.collect()}
    assert got["user-3"] == got["user-8"] == Decimal("0.00")
    view = {r["country"]: tuple(r)[1:] for r in S.fanbase_by_country(scores, INACTIVE_ZERO).collect()}
    assert view["United States"] == (1, Decimal("100.00"), Decimal("100.00"))


def test_scores_lie_between_0_and_100(spark, sf001):
    from fanforge.plans import scoring
    bad = scoring.customer_fan_scores(spark, sf001).where((F.col("fan_score") < 0) | (F.col("fan_score") > 100))
    assert bad.count() == 0
