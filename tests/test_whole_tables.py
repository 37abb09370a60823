"""Whole sf0.01 tables against brute-force Python versions of the same rules.

The Python side reads every row to the driver and applies the rules one
record at a time; it is an independent statement of the rules, not the
library's method.
"""

import calendar
import datetime as dt
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from fanforge.plans import loads
from fanforge.sources import tables
from fanforge.sources.tables import ORDER_FIELDS

from .test_cleaning import py_country, py_email, py_name

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
TYPES = ("purchase", "wishlist", "review", "like")

_TS = re.compile(r"(\d{4})(-?)(\d{2})\2(\d{2})"
                 r"(?:.(\d{2})(?:(:?)(\d{2})(?:\6(\d{2})(?:[.,](\d+))?)?)?(Z|z|[+-]\d{2}(?::?\d{2})?)?)?",
                 re.ASCII)


def py_timestamp(raw):
    """(status, instant) under the loader's ISO-8601 grammar."""
    if raw is None:
        return "invalid", None
    m = _TS.fullmatch(raw.strip())
    if not m:
        return "invalid", None
    y, mo, d, hh, mi, ss, frac, off = (m.group(i) for i in (1, 3, 4, 5, 7, 8, 9, 10))
    y, mo, d = int(y), int(mo), int(d)
    if y == 0 or not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1]):
        return "invalid", None
    hh, mi, ss = int(hh or 0), int(mi or 0), int(ss or 0)
    micros = int((frac or "")[:6].ljust(6, "0")) if frac else 0
    if mi > 59 or ss > 59 or hh > 24 or (hh == 24 and (mi or ss or micros)):
        return "invalid", None
    offset = dt.timedelta(0)
    if off and off not in ("Z", "z"):
        digits = off[1:].replace(":", "")
        oh, om = int(digits[:2]), int(digits[2:4] or 0)
        if oh > 23 or om > 59:
            return "invalid", None
        offset = (1 if off[0] == "+" else -1) * dt.timedelta(hours=oh, minutes=om)
    if not off:
        return "no_offset", None
    local = dt.datetime(y, mo, d) + dt.timedelta(hours=hh, minutes=mi, seconds=ss, microseconds=micros)
    return "ok", (local - offset).replace(tzinfo=dt.timezone.utc)


def py_items(raw):
    s = raw.strip() if raw is not None else None
    return int(s.replace("_", "")) if s and re.fullmatch(r"[+-]?[0-9]+(?:_[0-9]+)*", s, re.ASCII) else 0


def py_amount(raw):
    s = raw.strip() if raw is not None else None
    if not s or not re.fullmatch(r"[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?"
                                 r"|(?i:nan|inf|infinity))", s, re.ASCII):
        return 0.0
    return float(s)


def py_reason(r, customers):
    oid, typ = r["order_id"], r["activity_type"]
    oid = oid.strip() if oid is not None else None
    typ = typ.strip() if typ is not None else None
    status, ts = py_timestamp(r["order_ts"])
    items, amount = py_items(r["items"]), py_amount(r["total_amount"])
    cust = r["customer_external_id"].strip() if r["customer_external_id"] is not None else None
    if not oid:
        return "missing_order_id"
    if typ not in TYPES:
        return "invalid_activity_type"
    if status == "invalid":
        return "invalid_order_ts"
    if status == "no_offset":
        return "order_ts_without_offset"
    if ts > NOW:
        return "order_ts_in_future"
    if typ == "purchase" and (items < 1 or amount < 0):
        return "purchase_invalid_amount_items"
    if typ != "purchase" and (items != 0 or amount != 0):
        return "non_purchase_has_amount_items"
    if not (-2 ** 31 <= items < 2 ** 31) or math.isnan(amount) or abs(amount) >= 1e10:
        return "measure_out_of_range"
    if cust is not None and cust not in customers:
        return "unknown_customer"
    return None


def _feed_rows(spark, sf001):
    rows = tables.order_records(spark, sf001).collect()
    distinct = {}
    for r in rows:
        distinct.setdefault((r["batch_id"], r["file_name"], r["pos"]), r)
    return rows, sorted(distinct.values(), key=lambda r: (r["received_at"], r["file_name"], r["pos"]))


def test_timestamps_and_measures(spark, sf001):
    ts = {(r["batch_id"], r["file_name"], r["pos"]): (r["status"], r["ts"])
          for r in loads.type_order_timestamps(spark, sf001).collect()}
    ms = {(r["batch_id"], r["file_name"], r["pos"]): r for r in loads.type_order_measures(spark, sf001).collect()}
    for r in tables.order_records(spark, sf001).collect():
        key = (r["batch_id"], r["file_name"], r["pos"])
        status, instant = py_timestamp(r["order_ts"])
        got_status, got_ts = ts[key]
        assert got_status == status, r["order_ts"]
        if instant is not None:
            assert got_ts.replace(tzinfo=dt.timezone.utc) == instant, r["order_ts"]
        m = ms[key]
        items, amount = py_items(r["items"]), py_amount(r["total_amount"])
        assert m["items"] == (items if -2 ** 63 <= items < 2 ** 63 else None), r["items"]
        assert (math.isnan(m["amount"]) and math.isnan(amount)) or m["amount"] == amount, r["total_amount"]
        out = not (-2 ** 31 <= items < 2 ** 31) or math.isnan(amount) or abs(amount) >= 1e10
        assert m["out_of_range"] == out
        want_cents = None if out else Decimal(amount).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert m["amount_cents"] == want_cents, r["total_amount"]


def test_classification_inserts_and_rejects(spark, sf001):
    customers = {r[0] for r in tables.customers(spark, sf001).select("customer_id").collect()}
    stored = {r[0] for r in tables.activity(spark, sf001).select("order_id").collect()}
    rows, feed = _feed_rows(spark, sf001)
    got = {}
    for r in loads.classify_orders(spark, sf001).collect():
        got.setdefault((r["batch_id"], r["file_name"], r["pos"]), set()).add(r["reason"])
    for r in rows:
        assert got[(r["batch_id"], r["file_name"], r["pos"])] == {py_reason(r, customers)}

    inserted, first_valid = {}, {}
    for r in feed:
        if py_reason(r, customers) is None:
            oid = r["order_id"].strip()
            first_valid.setdefault(oid, (r["received_at"], r["file_name"], r["pos"]))
            if oid not in stored and oid not in inserted:
                inserted[oid] = r
    spark_ins = {r["order_id"]: r for r in loads.load_order_feed(spark, sf001).collect()}
    assert sorted(spark_ins) == sorted(inserted)
    for oid, r in inserted.items():
        g = spark_ins[oid]
        assert g["customer_id"] == (r["customer_external_id"].strip() if r["customer_external_id"] else
                                    r["customer_external_id"])
        assert g["items"] == py_items(r["items"])
        assert g["total_amount"] == Decimal(py_amount(r["total_amount"])).quantize(Decimal("0.01"),
                                                                                   rounding=ROUND_HALF_EVEN)
        assert g["channel"] == (r["channel"].strip() if r["channel"] is not None else None)

    want_rejects = set()
    for r in feed:
        reason = py_reason(r, customers)
        if reason is None:
            continue
        oid = r["order_id"].strip() if r["order_id"] is not None else None
        if reason == "unknown_customer" and (oid in stored or (oid in first_valid and
                                                               first_valid[oid] < (r["received_at"], r["file_name"],
                                                                                   r["pos"]))):
            continue
        want_rejects.add((r["batch_id"], r["file_name"], r["pos"], reason, oid))
    got_rejects = {(r["batch_id"], r["file_name"], r["pos"], r["reason"], r["natural_key"])
                   for r in loads.order_rejects(spark, sf001).collect()}
    assert got_rejects == want_rejects

    for r in loads.load_reconciliation(spark, sf001).collect():
        assert r["extracted"] == r["inserted"] + r["duplicates"] + r["rejected"]
        assert r["duplicates"] >= 0


def test_reject_payload_holds_the_eight_stripped_texts(spark, sf001):
    import json
    rows = {(r["batch_id"], r["file_name"], r["pos"]): r for r in tables.order_records(spark, sf001).collect()}
    for r in loads.order_rejects(spark, sf001).limit(500).collect():
        src = rows[(r["batch_id"], r["file_name"], r["pos"])]
        want = {f: (src[f].strip() if src[f] is not None else None) for f in ORDER_FIELDS}
        assert json.loads(r["payload"]) == want


def test_cleaners_over_every_landed_user(spark, sf001):
    flat = loads.flatten_customers(spark, sf001)
    key = ["source", "batch_id", "page_offset", "pos"]
    joined = (flat.join(loads.clean_emails(spark, sf001).select(*key, F.col("email").alias("c_email")), key)
              .join(loads.clean_names(spark, sf001).select(*key, F.col("first_name").alias("c_first"),
                                                           F.col("last_name").alias("c_last")), key)
              .join(loads.clean_countries(spark, sf001).select(*key, F.col("country").alias("c_country")), key)
              .join(loads.type_birth_dates(spark, sf001).select(*key, "dob", "invalid"), key))
    rows = joined.collect()
    assert len(rows) == flat.count()
    for r in rows:
        assert r["c_email"] == py_email(r["email"]), r["email"]
        assert r["c_first"] == py_name(r["first_name"]) and r["c_last"] == py_name(r["last_name"])
        assert r["c_country"] == py_country(r["country"])
        b = r["birth_date"].strip() if r["birth_date"] is not None else None
        want = None
        if b is not None and re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", b, re.ASCII):
            try:
                want = dt.date(*map(int, b.split("-")))
            except ValueError:
                want = None
        assert r["dob"] == want and r["invalid"] == (r["birth_date"] is not None and want is None), r["birth_date"]


def test_customer_upsert_over_every_landed_page(spark, sf001):
    import json
    pages = tables.customer_pages(spark, sf001).collect()
    first = {}
    for p in sorted(pages, key=lambda p: p["page_id"]):
        first.setdefault((p["source"], p["batch_id"], p["page_offset"]), p)

    def users(p):
        try:
            body = json.loads(p["payload"])
        except ValueError:
            return None
        u = body.get("users") if isinstance(body, dict) else None
        return u if isinstance(u, list) else None

    ends = {}
    for (src, b, off), p in first.items():
        if not users(p):
            ends[(src, b)] = min(off, ends.get((src, b), off))
    kept = [p for (src, b, off), p in first.items() if (src, b) not in ends or off <= ends[(src, b)]]
    phones = {(r["source"], r["batch_id"], r["page_offset"], r["pos"]): r["phone_e164"]
              for r in loads.clean_phones(spark, sf001).collect()}
    records = []
    for p in sorted(kept, key=lambda p: (p["batch_id"], p["source"], p["page_offset"])):
        for pos, u in enumerate(users(p) or []):
            u = u or {}
            uid = u.get("id")
            if uid is None or (isinstance(uid, str) and not uid.strip()):
                continue
            cid = "user-" + (uid if isinstance(uid, str) else json.dumps(uid))
            addr = u.get("address") or {}
            b = u.get("birthDate")
            b = b.strip() if isinstance(b, str) else None
            dob = None
            if b and re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", b, re.ASCII):
                try:
                    dob = dt.date(*map(int, b.split("-")))
                except ValueError:
                    pass
            attrs = (py_name(u.get("firstName")), py_name(u.get("lastName")), py_email(u.get("email")),
                     phones[(p["source"], p["batch_id"], p["page_offset"], pos)], py_country(addr.get("country")),
                     addr.get("state"), addr.get("city"), addr.get("postalCode"), dob)
            records.append((cid, attrs))
    stored = {r["customer_id"]: r for r in tables.customers(spark, sf001).collect()}
    names = ("first_name", "last_name", "email", "phone_e164", "country", "state", "city", "postcode", "dob")
    table = {cid: {"attrs": tuple(r[n] for n in names), "created_at": r["created_at"], "updated_at": r["updated_at"],
                   "stored_email": r["email"], "email_pos": None} for cid, r in stored.items()}
    now = NOW.replace(tzinfo=None)
    for i, (cid, attrs) in enumerate(records):
        t = table.setdefault(cid, {"attrs": None, "created_at": now, "updated_at": None, "stored_email": None,
                                   "email_pos": None})
        if t["attrs"] != attrs:
            t["updated_at"] = now
        t["attrs"] = attrs
    for i, (cid, attrs) in enumerate(records):
        t = table[cid]
        if t["email_pos"] is None and attrs[2] is not None and attrs[2] == t["attrs"][2]:
            t["email_pos"] = i
    holders = defaultdict(list)
    for cid, t in table.items():
        if t["attrs"][2] is not None:
            holders[t["attrs"][2]].append(cid)
    for email, cids in holders.items():
        if len(cids) > 1:
            owner = min(cids, key=lambda c: (table[c]["stored_email"] != email,
                                             table[c]["email_pos"] if table[c]["email_pos"] is not None else -1, c))
            for c in cids:
                if c != owner:
                    a = list(table[c]["attrs"])
                    a[2] = None
                    table[c]["attrs"] = tuple(a)
    got = {r["customer_id"]: r for r in loads.load_customer_pages(spark, sf001).collect()}
    assert sorted(got) == sorted(table)
    for cid, t in table.items():
        g = got[cid]
        assert tuple(g[n] for n in names) == t["attrs"], cid
        assert (g["created_at"], g["updated_at"]) == (t["created_at"], t["updated_at"]), cid


def _ts_texts():
    from hypothesis import strategies as st
    return st.builds(
        lambda y, mo, d, basic, sep, hh, mi, ss, frac, off, tail: (
            f"{y}{'' if basic else '-'}{mo}{'' if basic else '-'}{d}"
            + ("" if hh is None else f"{sep}{hh}" + ("" if mi is None else f"{'' if basic else ':'}{mi}"
               + ("" if ss is None else f"{'' if basic else ':'}{ss}" + (frac or ""))))
            + (off or "") + tail),
        # Year 0001 with a positive offset is an instant in year 0, which Python cannot hold; 0002 still
        # tests the low end, and 0000 tests the year rule.
        st.sampled_from(["0000", "0002", "1999", "2024", "9998"]),
        st.sampled_from(["00", "01", "02", "12", "13"]), st.sampled_from(["00", "01", "28", "29", "30", "31", "32"]),
        st.booleans(), st.sampled_from(["T", " ", "t", "_"]),
        st.one_of(st.none(), st.sampled_from(["00", "09", "23", "24", "25"])),
        st.one_of(st.none(), st.sampled_from(["00", "30", "59", "60"])),
        st.one_of(st.none(), st.sampled_from(["00", "59", "60"])),
        st.one_of(st.none(), st.sampled_from([".5", ",25", ".123456", ".000000", "."])),
        st.one_of(st.none(), st.sampled_from(["Z", "z", "+02", "-0530", "+05:30", "+24:00", "-23:59", "+1"])),
        st.sampled_from(["", "", "", " ", "x"]))


def test_timestamp_parser_on_generated_forms(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from fanforge.functions import parsing as P

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(_ts_texts(), min_size=20, max_size=60))
    def check(texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
        ts, status = P.order_timestamp(F.col("v"))
        for r in df.select("i", ts.alias("ts"), status.alias("st")).collect():
            want_status, want_ts = py_timestamp(texts[r["i"]])
            assert r["st"] == want_status, texts[r["i"]]
            if want_ts is not None:
                assert r["ts"].replace(tzinfo=dt.timezone.utc) == want_ts, texts[r["i"]]

    check()


def test_measure_parsers_on_generated_forms(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from fanforge.functions import parsing as P

    piece = st.sampled_from(["", "+", "-", "0", "1", "9", "12", "_", "1_0", ".", ".5", "5.", "e", "E", "e-3", "e+2",
                             "e1_0", "nan", "NaN", "inf", "-Infinity", "x", " ", ",", "1,299", "0x1p3", "1d", "00"])
    text = st.lists(piece, min_size=1, max_size=4).map("".join)

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.one_of(st.none(), text), min_size=20, max_size=60))
    def check(texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
        out = df.select("i", P.items_value(F.col("v")).alias("items"), P.amount_value(F.col("v")).alias("amount"))
        for r in out.collect():
            t = texts[r["i"]]
            assert r["items"] == py_items(t), t
            want = py_amount(t)
            assert (math.isnan(r["amount"]) and math.isnan(want)) or r["amount"] == want, t

    check()
