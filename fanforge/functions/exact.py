"""Exact rounding helpers.

Scores are rounded half up from exact values. Doubles would round some
half-cent ties the wrong way, so ratios are formed on integers and divided
once with SQL's integral ``div``. Products that could pass 2^63 are widened
to 38-digit decimals first. The helpers take SQL text over named columns
because ``div`` has no Column operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_div_sql(numerator_sql: str, denominator: int) -> str:
    """SQL for floor(numerator / denominator + 1/2), numerator >= 0, as a long."""
    return (f"cast((cast(({numerator_sql}) as decimal(38,0)) * 2 + {denominator}) "
            f"div {2 * denominator} as bigint)")


def half_up_div(numerator_sql: str, denominator: int) -> Column:
    return F.expr(half_up_div_sql(numerator_sql, denominator))


def units_to_decimal(units: Column, scale: int, precision: int) -> Column:
    """A long count of 10^-scale units as decimal(precision, scale), exactly."""
    return (units.cast(f"decimal({precision},0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
