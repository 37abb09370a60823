"""Fixed parameters of the scoring model and the loaders."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from fractions import Fraction

UTC = dt.timezone.utc

# Exchange rates to US dollars, as the currency table is seeded:
# code and rate_to_usd, matched on exact text.
CURRENCY_RATES = (
    ("USD", "1.000000"),
    ("GBP", "1.250000"),
    ("EUR", "1.100000"),
    ("INR", "0.012000"),
    ("AUD", "0.650000"),
    ("CAD", "0.750000"),
)

# Activity types the order loader accepts, and the ones that count as engagement.
ACTIVITY_TYPES = ("purchase", "wishlist", "review", "like")
ENGAGEMENT_TYPES = ("wishlist", "review", "like")

# Validation reasons for order records, in the order the rules are applied.
ORDER_REASONS = (
    "missing_order_id",
    "invalid_activity_type",
    "invalid_order_ts",
    "order_ts_without_offset",
    "order_ts_in_future",
    "purchase_invalid_amount_items",
    "non_purchase_has_amount_items",
    "measure_out_of_range",
    "unknown_customer",
)

MICROS_PER_DAY = 86_400 * 1_000_000


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A timezone-aware UTC datetime, the form every as_of / now parameter takes."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=UTC)


@dataclass(frozen=True)
class ScoreConfig:
    """Weights, caps, lookbacks and the fan threshold of the fan score.

    fan_score = 100 * (w_freq * min(freq_90d / freq_cap, 1)
                       + w_monetary * min(monetary_usd / monetary_cap, 1)
                       + w_engage * min(engage_90d / engage_cap, 1)
                       + w_recency * (1 - min(age_days / recency_days, 1)))

    ``inactive`` chooses how customers without activity score: ``"capped"``
    (the default) takes each missing count or sum at its cap, so such a
    customer scores 85.00 and counts as a fan; ``"zero"`` scores them 0.
    """

    w_freq: Fraction = Fraction(35, 100)
    w_monetary: Fraction = Fraction(25, 100)
    w_engage: Fraction = Fraction(25, 100)
    w_recency: Fraction = Fraction(15, 100)
    freq_cap: int = 10
    engage_cap: int = 10
    monetary_cap: int = 500
    lookback_days: int = 90
    monetary_days: int = 180
    recency_days: int = 90
    no_activity_days: int = 9999
    fan_threshold: Fraction = Fraction(60)
    inactive: str = "capped"

    def __post_init__(self):
        if self.inactive not in ("capped", "zero"):
            raise ValueError("inactive must be 'capped' or 'zero'")
        if self.w_freq + self.w_monetary + self.w_engage + self.w_recency != 1:
            raise ValueError("weights must sum to 1")


DEFAULT_SCORE = ScoreConfig()
INACTIVE_ZERO = ScoreConfig(inactive="zero")
