"""The currency-rate dimension."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fanforge.config import CURRENCY_RATES

RATE_SCHEMA = T.StructType([
    T.StructField("currency_code", T.StringType(), False),
    T.StructField("rate_to_usd", T.DecimalType(12, 6), False),
])


def currency_rates(spark: SparkSession, rates=CURRENCY_RATES) -> DataFrame:
    """The rate table: one row per currency code with its rate to US dollars.

    It has a fixed handful of rows, so joins may always broadcast it.
    """
    return spark.createDataFrame([(code, Decimal(rate)) for code, rate in rates], RATE_SCHEMA)
