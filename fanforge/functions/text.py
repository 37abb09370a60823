"""Text cleaning as column expressions: strip, email, names, country, phone.

Every function maps a string Column to a cleaned Column using built-in
functions only, so cleaning stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C to U+001F. Java regex syntax.
_WS = r"\s\x1c-\x1f"
EMAIL_PATTERN = rf"(?U)^[^@{_WS}]+@[^@{_WS}]+\.[^@{_WS}]+\z"
# Runs of cased letters (upper, lower, title case) and runs of anything else.
CASED_RUNS_PATTERN = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
# Spellings of the US abbreviation mapped to the full country name, compared upper-cased.
US_SPELLINGS = ("USA", "U.S.A", "U.S.")


# The 29 characters Python's str.strip() removes (str.isspace() is true), in
# code point order: tab to carriage return, the separators U+001C to U+001F,
# space, next line, no-break space, ogham space, the spaces U+2000 to U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
STRIP_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does.

    A character-set trim, not a regular expression, so it costs one scan of
    each end of the value.
    """
    return F.btrim(col, F.lit(STRIP_CHARS))


def _null_if_empty(col: Column, value: Column) -> Column:
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("string")).otherwise(value)


def clean_email(col: Column) -> Column:
    """Strip and lower-case; null unless one @, no white space and a dotted domain."""
    e = F.lower(strip(col))
    return _null_if_empty(col, F.when(e.rlike(EMAIL_PATTERN), e))


def clean_name(col: Column) -> Column:
    """Strip, then capitalise each run of cased letters (O'Brien, Anne-Marie, A1B).

    Null or '' gives null; a blank name gives ''.
    """
    runs = F.regexp_extract_all(strip(col), F.lit(CASED_RUNS_PATTERN), 0)
    # A run holds no spaces, so initcap gives its first letter title case
    # (Dž for dž, unlike upper) and lower-cases the rest; other runs pass
    # through unchanged since they have no case.
    titled = F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    return _null_if_empty(col, titled)


def clean_country(col: Column) -> Column:
    """Strip; the three US abbreviations become 'United States'; other text unchanged."""
    s = strip(col)
    return _null_if_empty(col, F.when(F.upper(s).isin(*US_SPELLINGS), F.lit("United States")).otherwise(s))


# Country calling codes and the lengths of their national significant
# numbers, for the structural check of international phone numbers.
CALLING_CODES = (
    ("1", 10, 10), ("7", 10, 10), ("20", 9, 10), ("27", 9, 9), ("30", 10, 10), ("31", 9, 9),
    ("32", 8, 9), ("33", 9, 9), ("34", 9, 9), ("36", 8, 9), ("39", 6, 11), ("40", 9, 9),
    ("41", 9, 9), ("43", 7, 13), ("44", 9, 10), ("45", 8, 8), ("46", 7, 9), ("47", 8, 8),
    ("48", 9, 9), ("49", 6, 13), ("51", 8, 9), ("52", 10, 10), ("54", 10, 10), ("55", 10, 11),
    ("56", 9, 9), ("57", 10, 10), ("58", 10, 10), ("60", 8, 10), ("61", 9, 9), ("62", 8, 12),
    ("63", 8, 10), ("64", 8, 10), ("65", 8, 8), ("66", 8, 9), ("81", 9, 10), ("82", 8, 10),
    ("84", 9, 10), ("86", 10, 11), ("90", 10, 10), ("91", 10, 10), ("92", 9, 10), ("94", 9, 9),
    ("212", 9, 9), ("234", 8, 10), ("254", 9, 9), ("351", 9, 9), ("353", 7, 9), ("358", 6, 12),
    ("380", 9, 9), ("420", 9, 9), ("880", 10, 10), ("966", 9, 9), ("971", 8, 9), ("972", 8, 9),
)


# Calling codes of one and two digits; every other code has three. None begins another.
SHORT_CODES = (
    "1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49",
    "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86",
    "90", "91", "92", "93", "94", "95", "98",
)
# Codes whose national numbers may start with 0 in international form too.
ZERO_KEPT = ("39", "225", "241", "242", "378")
# National numbers of countries without lengths above, so that code and number have 15 digits at most.
ANY_LENGTH = (4, 12)


def clean_phone(col: Column, plan=CALLING_CODES) -> Column:
    """International number to E.164 (+digits), else null.

    The number must start with '+'; spaces, dots, dashes, slashes and
    parentheses are dropped; the rest must be digits with a calling code. The
    length of the national part is that of ``plan``, or any usual one for codes
    not in it. This is a structural check, not a full numbering-plan validation:
    national formats, extensions and vanity numbers give null.
    """
    s = strip(col)
    digits = F.regexp_replace(F.substring(s, 2, 1 << 30), r"[\s().\-/]", "")
    code = F.regexp_extract(digits, f"^({'|'.join(SHORT_CODES)}|[2-9][0-9][0-9])", 1)
    national = F.substring(digits, F.length(code) + 1, F.lit(1 << 30))
    lengths = F.create_map(*[x for c, low, high in plan for x in (F.lit(c), F.array(F.lit(low), F.lit(high)))])
    allowed = F.coalesce(F.try_element_at(lengths, code), F.array(*map(F.lit, ANY_LENGTH)))
    ok = (s.startswith("+") & digits.rlike(r"^[0-9]{4,15}\z") & (code != "")
          & F.length(national).between(allowed[0], allowed[1]) & (~national.startswith("0") | code.isin(*ZERO_KEPT)))
    return F.when(col.isNotNull() & ok, F.concat(F.lit("+"), digits))
