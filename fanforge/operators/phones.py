"""Repairing customer phones with a numbering plan.

The customer load keeps international numbers only. Most national ones can be
completed from the customer's country, once the plan says which numbers exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanforge.functions.text import STRIP_CHARS, clean_country, strip

SEPARATORS = "-.()/"
CODE_DIGITS = (1, 2, 3)


def _ranges_by(plan: DataFrame, key: str) -> Column:
    """The plan's distinct number ranges as one map from ``key``; it grows with the countries only."""
    ranges = plan.groupBy(key).agg(F.collect_set(F.struct("calling_code", "lengths", "leading")).alias("ranges"))
    return ranges.agg(F.map_from_entries(F.collect_list(F.struct(key, "ranges")))).scalar()


def _fits(national: Column):
    return lambda r: (F.array_contains(r["lengths"], F.length(national))
                      & F.exists(r["leading"], lambda start: F.startswith(national, start)))


def repair_phones(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``e164`` and ``status`` to records with a raw ``phone`` and ``country``.

    status is ``international`` for a valid number with '+' or '00' before it,
    ``completed`` for a national number valid in the customer's country,
    ``none`` for no phone, else ``invalid``. Where a national number fits ranges
    of several calling codes, the smallest code as text is taken.
    """
    raw = strip(F.col("phone"))
    marked = raw.startswith("+") | raw.startswith("00")
    bare = F.when(raw.startswith("+"), F.substring(raw, 2, 1 << 30)).when(
        raw.startswith("00"), F.substring(raw, 3, 1 << 30)).otherwise(raw)
    digits = F.translate(bare, STRIP_CHARS + SEPARATORS, "")
    rows = records.withColumns({"_marked": marked, "_digits": F.when(digits.rlike(r"^[0-9]+\z"), digits),
                                "_none": raw.isNull() | (raw == ""), "_country": clean_country(F.col("country"))})
    digits, by_code = F.col("_digits"), _ranges_by(plan, "calling_code")
    rows = rows.withColumns({f"_code{n}": F.try_element_at(by_code, F.substring(digits, 1, n)) for n in CODE_DIGITS}
                            | {"_own": F.try_element_at(_ranges_by(plan, "country"), F.col("_country"))})
    known = F.lit(False)
    for n in CODE_DIGITS:
        fits = F.exists(F.col(f"_code{n}"), _fits(F.substring(digits, n + 1, 1 << 30)))
        known = known | F.coalesce(fits, F.lit(False))
    own = F.filter("_own", _fits(digits))
    code = F.array_min(F.transform(own, lambda r: r["calling_code"]))
    e164 = F.when(F.col("_marked"), F.when(known, F.concat(F.lit("+"), digits))).otherwise(
        F.concat(F.lit("+"), code, digits))
    return (rows.withColumn("e164", F.when(~F.col("_none"), e164))
            .withColumn("status", F.when(F.col("_none"), "none").when(F.col("e164").isNull(), "invalid")
                        .when(F.col("_marked"), "international").otherwise("completed"))
            .select(*records.columns, "e164", "status"))
