"""Column cleaners and parsers on small built rows, checked against plain Python rules."""

import datetime as dt
import math
import re
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanforge.functions import parsing as P
from fanforge.functions import text as T


def _apply(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {schema}")
    out = df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()
    return [r["o"] for r in out]


def py_strip(s):
    return s.strip()


def py_email(s):
    if s is None or s == "":
        return None
    e = s.strip().lower()
    if e.count("@") != 1 or any(c.isspace() for c in e):
        return None
    local, domain = e.split("@")
    if not local or not re.search(r".\..", domain):
        return None
    return e


def py_name(s):
    import itertools
    import unicodedata

    if s is None or s == "":
        return None

    def cased(c):
        return unicodedata.category(c) in ("Lu", "Ll", "Lt")

    out = []
    for is_cased, run in itertools.groupby(s.strip(), key=cased):
        run = "".join(run)
        out.append(run[:1].title() + run[1:].lower() if is_cased else run)
    return "".join(out)


def py_country(s):
    if s is None or s == "":
        return None
    t = s.strip()
    return "United States" if t.upper() in ("USA", "U.S.A", "U.S.") else t


# Made-up emails, names, countries and phones for the tests, including broken ones.
EMAILS = [None, "", "  Kaka.Solves@Mail.TEST ", "no-at-sign.com", "two@@x.com", "a@b@c.com", "in ner@x.com",
          "x@nodot", "x@.com", "@x.com", "x@a.b", " Pad@Example.org ", "   ", "x@y.c\u001f",
          "UPPER@CASE.IO"]
NAMES = [None, "", "   ", "o'brien", "anne-marie", "McDONALD", "a1b", "  kaka  ", "ÉLODIE", "jean  luc", "x"]
# Letters whose title case differs from upper case, and uncased letters inside a name.
ODD_NAMES = ["ǆuro", "ǅ", "ǈubica", "aªb", "中文name", "straße", "ΣΊΣΥΦΟΣ", "o'ǳ"]
COUNTRIES = [None, "", "  ", "USA", "usa", " U.S.A ", "U.S.", "u.s.", "US", "U.S.A.", "united states",
             "United Kingdom", " France\n"]


def test_clean_email(spark):
    assert _apply(spark, EMAILS, T.clean_email) == [py_email(e) for e in EMAILS]


def test_email_ignores_case_and_padding(spark):
    variants = ["Kaka@Mail.Test", "  KAKA@mail.test\t", "kaka@MAIL.TEST"]
    assert set(_apply(spark, variants, T.clean_email)) == {"kaka@mail.test"}


def test_clean_name(spark):
    got = _apply(spark, NAMES, T.clean_name)
    assert got == [None, None, "", "O'Brien", "Anne-Marie", "Mcdonald", "A1B", "Kaka", "Élodie", "Jean  Luc", "X"]
    assert got == [py_name(n) for n in NAMES]


def test_clean_name_title_cases_each_run(spark):
    got = _apply(spark, ODD_NAMES, T.clean_name)
    assert got == [py_name(n) for n in ODD_NAMES]
    assert got[0] == "ǅuro"


def test_clean_country(spark):
    got = _apply(spark, COUNTRIES, T.clean_country)
    assert got == [py_country(c) for c in COUNTRIES]
    assert got[9] == "U.S.A." and got[8] == "US" and got[2] == ""


def test_clean_phone(spark):
    phones = [None, "", "+44 555 969 4885", "+1 (555) 412-5483", "555-412-5483", "0044 5559694885",
              "+0 123", "junk", "+91-55555-56721", "+1 555 412 548"]
    got = _apply(spark, phones, T.clean_phone)
    assert got == [None, None, "+445559694885", "+15554125483", None, None, None, None, "+915555556721", None]


def test_birth_dates(spark):
    values = [None, "1996-05-30", "1996-5-3", " 1996-05-30 ", "1996", "30/05/1996", "1996-02-30", "2000-02-29",
              "1900-02-29", "", "١٩٩٦-05-30", "0000-01-01"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    dob, invalid = P.birth_date(F.col("v"))
    rows = df.select("i", dob.alias("d"), invalid.alias("bad")).orderBy("i").collect()
    want = [(None, False), (dt.date(1996, 5, 30), False), (dt.date(1996, 5, 3), False),
            (dt.date(1996, 5, 30), False), (None, True), (None, True), (None, True), (dt.date(2000, 2, 29), False),
            (None, True), (None, True), (None, True), (None, True)]
    assert [(r["d"], r["bad"]) for r in rows] == want


TS_CASES = {
    "2025-06-01T10:00:00Z": ("ok", dt.datetime(2025, 6, 1, 10)),
    "2025-06-01T10:00:00+02:00": ("ok", dt.datetime(2025, 6, 1, 8)),
    "2025-06-01T10:00:00+0200": ("ok", dt.datetime(2025, 6, 1, 8)),
    "2025-06-01T10:00:00-05": ("ok", dt.datetime(2025, 6, 1, 15)),
    "2025-06-01 10:00:00Z": ("ok", dt.datetime(2025, 6, 1, 10)),
    "2025-06-01T10:00Z": ("ok", dt.datetime(2025, 6, 1, 10)),
    "2025-06-01T10Z": ("ok", dt.datetime(2025, 6, 1, 10)),
    "20250601T100000Z": ("ok", dt.datetime(2025, 6, 1, 10)),
    "2025-06-01T10:00:00.123456Z": ("ok", dt.datetime(2025, 6, 1, 10, 0, 0, 123456)),
    "2025-06-01T10:00:00,5Z": ("ok", dt.datetime(2025, 6, 1, 10, 0, 0, 500000)),
    "2025-06-01T24:00:00Z": ("ok", dt.datetime(2025, 6, 2)),
    "2025-06-01T10:00:00": ("no_offset", None),
    "2025-06-01": ("no_offset", None),
    "2025-02-30T10:00:00Z": ("invalid", None),
    "2025-06-01T25:00:00Z": ("invalid", None),
    "2025-W22-1": ("invalid", None),
    "2025-152": ("invalid", None),
    "01/06/2025": ("invalid", None),
    "2025-6-1T10:00:00Z": ("invalid", None),
    "junk": ("invalid", None),
    "": ("invalid", None),
}


def test_order_timestamps(spark):
    keys = list(TS_CASES) + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(keys)], "i int, v string")
    ts, status = P.order_timestamp(F.col("v"))
    rows = df.select("i", ts.alias("ts"), status.alias("st")).orderBy("i").collect()
    got = {keys[r["i"]]: (r["st"], r["ts"]) for r in rows}
    for k, (st_, want) in TS_CASES.items():
        assert got[k][0] == st_, k
        if want is not None:
            assert got[k][1].replace(tzinfo=None) == want if got[k][1].tzinfo is None else \
                got[k][1].astimezone(dt.timezone.utc).replace(tzinfo=None) == want, k
    assert got[None] == ("invalid", None)


def test_items_and_amounts(spark):
    items = ["3", " 2 ", "0", "1.5", "two", "1_000", "-4", "99999999999", None, "1__0", "+7"]
    assert _apply(spark, items, lambda c: P.items_value(c).cast("long")) == [3, 2, 0, 0, 0, 1000, -4, 99999999999,
                                                                            0, 0, 7]
    amounts = ["12.50", "abc", "1,299.00", "-3", "1e3", "NaN", "inf", "-Infinity", "1e309", ".5", "5.", None,
               "1_0.5", "0x1p3", "1d"]
    got = _apply(spark, amounts, P.amount_value)
    want = [12.5, 0.0, 0.0, -3.0, 1000.0, math.nan, math.inf, -math.inf, math.inf, 0.5, 5.0, 0.0, 10.5, 0.0, 0.0]
    for g, w in zip(got, want):
        assert (math.isnan(g) and math.isnan(w)) or g == w


def test_round_cents_examples(spark):
    values = [2.675, 2.665, 0.125, 0.375, -1.005, 1e10, math.nan, 19.99]
    got = _apply(spark, values, P.round_cents, "v double")
    assert got[0] == Decimal("2.67") and got[5:7] == [None, None]
    assert got[:5] + got[7:] == [Decimal(repr(round(v, 2))).quantize(Decimal("0.01")) for v in values[:5] + values[7:]]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50))
def test_round_cents_is_exact(spark, values):
    got = _apply(spark, values, P.round_cents, "v double")
    want = [Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for v in values]
    assert got == want


def test_strip_matches_python(spark):
    # Every character Python treats as white space, around text and alone.
    spaces = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    values = [None, "", spaces, spaces + "a b" + spaces, "​x​", " é ", "x\n"]
    assert _apply(spark, values, T.strip) == [None if v is None else v.strip() for v in values]


def test_phones_of_any_country(spark):
    cases = {"+39 06 6982 1234": "+390669821234", "+354 555 1234": "+3545551234", "+856 20 5555 1234": "+8562055551234",
             "+44 020 7946 0958": None, "+0 123 4567": None, "+1 212 555 0100": "+12125550100", "+1 212": None}
    df = spark.createDataFrame(list(cases.items()), "raw string, want string")
    assert all(r.got == r.want for r in df.select("want", T.clean_phone(F.col("raw")).alias("got")).collect())
