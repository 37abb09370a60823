"""Typing raw text: birth dates, ISO-8601 order timestamps, item counts and amounts.

Raw feeds carry text. Spark's casts accept forms the loader must reject
(``1996`` as a date, ``2024-1-5T...`` as a timestamp, ``1d`` as a number) and
reject forms it must accept (basic ISO form, comma fractions, ``1_000``), so
each parser first checks the text against a regular expression, then builds
the value from the captured parts with built-in functions. Nothing here runs
Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fanforge.functions.text import strip


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it.

    A column named many times in an expression is otherwise computed as often
    wherever Spark doesn't share common parts, as in filters.
    """
    return F.transform(F.array(value), use)[0]


# --- birth dates -------------------------------------------------------------

BIRTH_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def birth_date(raw: Column) -> tuple[Column, Column]:
    """(dob, invalid) from birthDate text.

    Stripped text year-month-day with a four-digit year (0001 to 9999) and
    one- or two-digit month and day naming a real date gives that date. Any
    other non-null text gives null with invalid true; null gives null with
    invalid false.
    """
    s = strip(raw)
    y, m, d = (F.regexp_extract(s, BIRTH_DATE_PATTERN, i) for i in (1, 2, 3))
    built = F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")
    dob = F.when(s.rlike(BIRTH_DATE_PATTERN) & (y != "0000"), built)
    return dob, raw.isNotNull() & dob.isNull()


# --- order timestamps ----------------------------------------------------------

# Calendar date in extended (YYYY-MM-DD) or basic (YYYYMMDD) form; then
# optionally any one separator character and a time hh[:mm[:ss[.frac]]] or
# hh[mm[ss[.frac]]], the colon used consistently; then optionally an offset.
# Groups: 1 year, 3 month, 4 day, 5 hour, 7 minute, 8 second, 9 fraction, 10 offset.
ORDER_TS_PATTERN = (
    r"^([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:.([0-9]{2})(?:(:?)([0-9]{2})(?:\6([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)
# The form that most texts have. Spark's cast reads it as the loader does, or gives
# null, so only other texts are taken apart, which costs many times as much.
USUAL_TS_PATTERN = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
                    r"(?:Z|[+-][0-9]{2}:?[0-9]{2})\z")
TS_OK, TS_NO_OFFSET, TS_INVALID = "ok", "no_offset", "invalid"
# The captured groups rewritten as one '|'-separated string, so the pattern runs
# once per value: year, month, day, hour, minute, second, fraction, offset.
_TS_PARTS = "$1|$3|$4|$5|$7|$8|$9|$10"


def _int_or_zero(text: Column) -> Column:
    return F.when(text == "", F.lit(0)).otherwise(text.cast("int"))


def order_timestamp(raw: Column) -> tuple[Column, Column]:
    """(ts, status) from order_ts text.

    status is ``ok`` for a valid timestamp with an offset (ts is the
    instant), ``no_offset`` for a valid one without an offset or a bare date
    (ts null), and ``invalid`` otherwise (ts null). The date must exist in
    years 1 to 9999; 24:00:00 is the next midnight; fractions keep six digits.
    """
    s = strip(raw)
    usual = F.when(s.rlike(USUAL_TS_PATTERN), s.try_cast("timestamp"))
    parts = F.split(F.when(s.rlike(ORDER_TS_PATTERN), F.regexp_replace(s, ORDER_TS_PATTERN, _TS_PARTS)), r"\|")
    other = once(parts, _timestamp_of_parts)
    return F.coalesce(usual, other["ts"]), F.when(usual.isNotNull(), F.lit(TS_OK)).otherwise(other["status"])


def _timestamp_of_parts(parts: Column) -> Column:
    """Struct (ts, status) of the captured texts; null stands for text that isn't a timestamp."""
    year, month, day, hour, minute, second, fraction, off = (parts[i] for i in range(8))
    date = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    hh, mi, ss = _int_or_zero(hour), _int_or_zero(minute), _int_or_zero(second)
    micros_frac = _int_or_zero(F.rpad(F.substring(fraction, 1, 6), F.when(fraction == "", 0).otherwise(6), "0"))
    time_ok = (((hh <= 23) | ((hh == 24) & (mi == 0) & (ss == 0) & (micros_frac == 0)))
               & (mi <= 59) & (ss <= 59))
    # Offset: Z, or a sign and hh, hhmm or hh:mm.
    off_digits = F.replace(off, F.lit(":"), F.lit(""))
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h, off_m = _int_or_zero(F.substring(off_digits, 2, 2)), _int_or_zero(F.substring(off_digits, 4, 2))
    off_ok = (off_h <= 23) & (off_m <= 59)
    # Year 0000 has no date in the calendar the loader's ISO parser uses.
    valid = parts.isNotNull() & date.isNotNull() & (year != "0000") & time_ok & off_ok
    local_micros = (F.unix_date(date).cast("long") * 86_400_000_000
                    + (hh.cast("long") * 3600 + mi * 60 + ss) * 1_000_000 + micros_frac)
    offset_micros = sign * (off_h.cast("long") * 3600 + off_m * 60) * 1_000_000
    has_offset = off != ""
    ts = F.when(valid & has_offset, F.timestamp_micros(local_micros - offset_micros))
    status = (F.when(~valid, F.lit(TS_INVALID))
              .when(has_offset, F.lit(TS_OK))
              .otherwise(F.lit(TS_NO_OFFSET)))
    return F.struct(ts.alias("ts"), status.alias("status"))


# --- items and amounts ---------------------------------------------------------

ITEMS_PATTERN = r"^[+-]?[0-9]+(?:_[0-9]+)*$"
# A decimal float as Python's float() reads it (sign, digits with single
# underscores, fraction, exponent), or nan / inf / infinity in any case.
_DIGITS = r"[0-9](?:_?[0-9])*"
AMOUNT_PATTERN = (rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
                  r"|(?i:nan|inf|infinity))$")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Plain decimals, as most amounts are, need no look at the other forms.
USUAL_AMOUNT_PATTERN = r"^[0-9]+(?:\.[0-9]+)?\z"
AMOUNT_LIMIT = 10 ** 10


def items_value(raw: Column) -> Column:
    """Items text as a 38-digit integer; missing or unparseable text gives 0."""
    s = strip(raw)
    parsed = F.regexp_replace(s, "_", "").try_cast("decimal(38,0)")
    return F.coalesce(F.when(s.rlike(ITEMS_PATTERN), parsed), F.lit(0).cast("decimal(38,0)"))


def amount_value(raw: Column) -> Column:
    """Amount text as a double; missing or unparseable text gives 0.0."""
    s = strip(raw)
    low = F.lower(F.regexp_replace(s, "^[+]", ""))
    special = (F.when(low.isin("nan", "-nan"), F.lit(float("nan")))
               .when(low.isin("inf", "infinity"), F.lit(float("inf")))
               .when(low.isin("-inf", "-infinity"), F.lit(float("-inf"))))
    number = F.coalesce(special, F.regexp_replace(s, "_", "").try_cast("double"))
    usual = F.when(s.rlike(USUAL_AMOUNT_PATTERN), s.try_cast("double"))
    return F.coalesce(usual, F.when(s.rlike(AMOUNT_PATTERN), number), F.lit(0.0))


def measure_out_of_range(items: Column, amount: Column) -> Column:
    """Items outside 32 bits, or an amount that is NaN, infinite or >= 10^10 in size."""
    return ((items < INT_MIN) | (items > INT_MAX) | F.isnan(amount)
            | (F.abs(amount) >= float(AMOUNT_LIMIT)))


def round_cents(amount: Column) -> Column:
    """A double rounded to cents from its exact binary value, ties to even.

    ``x * 100`` is split into its rounded product ``p`` and the exact error
    ``e`` (Veltkamp split: every partial product below is exact), so
    ``p + e`` is the true product. Rounding it differs from rounding ``p``
    only when ``p`` lies exactly on a half; then the sign of ``e`` decides,
    and ``e == 0`` is a true tie, rounded to even. Amounts out of range
    (NaN, infinite, at least 10^10 in size) give null.
    """
    x = amount
    p = x * F.lit(100.0)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    e = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    cents = (F.when(on_half & (e > 0), fl + 1)
             .when(on_half & (e < 0), fl)
             .otherwise(F.rint(p)))
    in_range = F.abs(x) < F.lit(float(AMOUNT_LIMIT))
    return F.when(in_range, (cents.cast("decimal(14,0)") / F.lit(100)).try_cast("decimal(12,2)"))
