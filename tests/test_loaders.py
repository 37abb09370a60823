"""Order validation, XML extraction, the customer upsert and replay safety of the jobs."""

import datetime as dt
import os
import tempfile
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from fanforge.operators import customers as C
from fanforge.operators import orders as O
from fanforge.sources import pages as PG
from fanforge.sources import tables
from fanforge.sources.tables import ORDER_FIELDS

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
REC_SCHEMA = ("file_name string, pos int, batch_id string, received_at timestamp, order_id string, "
              "customer_external_id string, order_ts string, activity_type string, channel string, items string, "
              "total_amount string, currency string")
T0 = dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc)


def _rec(pos, oid, cust, ts, typ, items, amount, file="f1.xml", batch="ord-1", received=T0):
    return (file, pos, batch, received, oid, cust, ts, typ, "web", items, amount, "USD")


def _customers(spark):
    return spark.createDataFrame([("user-1",), ("user-2",)], "customer_id string")


def test_rule_order(spark):
    # Made-up order records, one per rule, in rule order.
    ok_ts = "2025-06-01T10:00:00Z"
    rows = [
        _rec(0, None, "user-1", "junk", "refund", "0", "-1"),
        _rec(1, " ", "user-1", ok_ts, "purchase", "1", "1"),
        _rec(2, "a", "user-1", "junk", "Purchase", "1", "1"),
        _rec(3, "b", "user-1", "junk", "purchase", "0", "-1"),
        _rec(4, "c", "user-1", "2025-06-01T10:00:00", "purchase", "0", "1"),
        _rec(5, "d", "user-1", "2027-01-01T00:00:00Z", "purchase", "0", "1"),
        _rec(6, "e", "user-1", "2026-02-01T00:00:00Z", "purchase", "0", "1"),
        _rec(7, "f", "user-9", ok_ts, "like", "1", "0"),
        _rec(8, "g", "user-9", ok_ts, "purchase", "99999999999", "5"),
        _rec(9, "h", "user-9", ok_ts, "purchase", "1", "abc"),
        _rec(10, "i", "", ok_ts, "review", "0", None),
        _rec(11, "j", None, ok_ts, "review", None, "0.0"),
        _rec(12, "k", "user-2", ok_ts, "purchase", "2", "NaN"),
    ]
    recs = spark.createDataFrame(rows, REC_SCHEMA)
    out = {r["pos"]: r["reason"] for r in O.classify_orders(recs, _customers(spark), NOW).collect()}
    assert out == {0: "missing_order_id", 1: "missing_order_id", 2: "invalid_activity_type",
                   3: "invalid_order_ts", 4: "order_ts_without_offset", 5: "order_ts_in_future",
                   6: "purchase_invalid_amount_items", 7: "non_purchase_has_amount_items",
                   8: "measure_out_of_range", 9: "unknown_customer", 10: "unknown_customer", 11: None,
                   12: "measure_out_of_range"}
    from fanforge.config import ORDER_REASONS
    assert set(out.values()) - {None} <= set(ORDER_REASONS)


def test_first_valid_record_wins_and_shadowed_rejects(spark):
    ts = "2025-06-01T10:00:00Z"
    later = T0 + dt.timedelta(days=7)
    rows = [
        _rec(0, "x1", "user-1", ts, "purchase", "1", "10.005"),
        _rec(1, "x1", "user-1", ts, "purchase", "2", "20"),
        _rec(0, "x1", "user-2", ts, "purchase", "3", "30", file="f0.xml", received=later),
        _rec(2, "x2", "user-7", ts, "like", "0", "0"),
        _rec(3, "x2", "user-1", ts, "like", "0", "0"),
        _rec(4, "x3", "user-1", ts, "like", "0", "0"),
        _rec(5, "x3", "user-7", ts, "like", "0", "0"),
        _rec(6, "s1", "user-7", ts, "like", "0", "0"),
        _rec(6, "s1", "user-7", ts, "like", "0", "0"),
    ]
    recs = O.feed_records(spark.createDataFrame(rows, REC_SCHEMA))
    stored = spark.createDataFrame([("s1",)], "order_id string")
    cl = O.classify_orders(recs, _customers(spark), NOW)
    ins = {r["order_id"]: r for r in O.insert_new_orders(cl, stored, NOW).collect()}
    assert sorted(ins) == ["x1", "x2", "x3"]
    assert ins["x1"]["items"] == 1 and str(ins["x1"]["total_amount"]) == "10.01"
    assert ins["x2"]["customer_id"] == "user-1"
    rej = O.order_rejects(cl, stored, NOW).collect()
    # x2's unknown customer came first, so it is rejected; x3's came after the inserted record,
    # and s1 is already stored, so both vanish silently.
    assert [(r["natural_key"], r["pos"], r["reason"]) for r in rej] == [("x2", 2, "unknown_customer")]
    assert len({r["id"] for r in rej}) == len(rej)


def _py_extract(payload):
    """Brute-force extraction with ElementTree: direct <order> children, first field element."""
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return None
    out = []
    for pos, el in enumerate(o for o in root if o.tag == "order"):
        row = []
        for f in ORDER_FIELDS:
            child = el.find(f)
            text = None if child is None or not child.text else child.text
            row.append(None if text is None else text.strip())
        out.append((pos, *row))
    return out


PAGE_SCHEMA = ("page_id bigint, source string, batch_id string, page_offset bigint, page_limit int, "
               "ingested_at timestamp, payload string")


def _page(pid, offset, users, batch="cust-1"):
    import json
    body = json.dumps({"users": users, "total": 99, "skip": offset, "limit": 10}) if users is not None \
        else '{"message": "upstream error"}'
    return (pid, "api", batch, offset, 10, T0, body)


def _user(i, first="ann", email=None, country="USA", birth="1990-01-02", **extra):
    u = {"id": i, "firstName": first, "lastName": "lee", "email": email, "phone": "+1 555 412 5483",
         "birthDate": birth, "address": {"country": country, "state": "S", "city": "C", "postalCode": "1"}}
    u.update(extra)
    return u


def test_pages_until_empty_and_explode(spark):
    pages = spark.createDataFrame([
        _page(1, 0, [_user(1), _user(2)]), _page(2, 10, []), _page(3, 20, [_user(3)]),
        _page(4, 0, [_user(1)]), _page(5, 30, None),
    ], PAGE_SCHEMA)
    kept = PG.pages_until_empty(pages).collect()
    assert sorted((r["page_offset"], r["page_id"], r["user_count"]) for r in kept) == [(0, 1, 2), (10, 2, 0)]
    flat = PG.flatten_customers(PG.explode_customer_pages(PG.pages_until_empty(pages))).collect()
    assert [r["customer_id"] for r in sorted(flat, key=lambda r: r["pos"])] == ["user-1", "user-2"]


def test_upsert_last_record_wins(spark):
    # Made-up stored customers and pages.
    stored = spark.createDataFrame([
        ("user-1", "Ann", "Lee", "ann@x.io", None, "France", None, None, None, None, T0, T0),
        ("user-5", "Bo", "Ng", "bo@x.io", None, "Peru", None, None, None, None, T0, T0),
        ("user-6", "Cy", "Ox", "cy@x.io", None, "Peru", None, None, None, None, T0, T0),
    ], "customer_id string, first_name string, last_name string, email string, phone_e164 string, country string, "
       "state string, city string, postcode string, dob date, created_at timestamp, updated_at timestamp")
    pages = spark.createDataFrame([
        _page(1, 0, [_user(1, email="ANN@x.io", country="France", birth=None, phone=None),
                     _user(2, email="bo@x.io"), _user(3, email="new@x.io"), {"firstName": "noid"}]),
        _page(2, 10, [_user(3, email="NEW@x.io", first="zed"), _user(6, email="new@x.io"),
                      _user(1, first="ann", email="ann@x.io", country="France", birth=None, phone=None)]),
        _page(3, 20, []),
    ], PAGE_SCHEMA)
    flat = PG.flatten_customers(PG.explode_customer_pages(PG.pages_until_empty(pages)))
    cleaned = C.clean_customers(flat)
    records = cleaned.where(C.has_usable_id(F.col("customer_id")))
    out = {r["customer_id"]: r for r in C.upsert_customers(stored, records, NOW).collect()}
    assert sorted(out) == ["user-1", "user-2", "user-3", "user-5", "user-6"]
    # user-1's first record differs from the stored row (state, city, dob...), so it counts as a change;
    # user-5 has no record and keeps its row.
    assert out["user-1"]["updated_at"] == NOW.replace(tzinfo=None)
    assert out["user-5"]["updated_at"] == T0.replace(tzinfo=None)
    assert out["user-3"]["created_at"] == NOW.replace(tzinfo=None)
    assert out["user-1"]["state"] == "S" and out["user-1"]["created_at"] is not None
    assert out["user-5"]["email"] == "bo@x.io" and out["user-2"]["email"] is None
    assert out["user-3"]["first_name"] == "Zed" and out["user-3"]["email"] == "new@x.io"
    assert out["user-6"]["email"] is None
    rejects = {(r["natural_key"], r["reason"]) for r in C.customer_rejects(cleaned, stored, NOW).collect()}
    assert rejects == {(None, "missing_customer_id"), ("user-2", "duplicate_email"), ("user-6", "duplicate_email")}


def test_fetch_pages_stops_after_the_first_empty_page(spark):
    import json

    import pytest

    # A made-up paged user service: 23 users, 10 per page, then empty pages.
    users = [{"id": i, "firstName": f"u{i}"} for i in range(1, 24)]

    def fetch(offset, limit):
        return json.dumps({"users": users[offset:offset + limit], "total": len(users), "skip": offset,
                           "limit": limit})

    got = PG.fetch_pages(spark, fetch, "api", "cust-1", T0, limit=10, wave=2).orderBy("page_offset").collect()
    assert [r["page_offset"] for r in got] == [0, 10, 20, 30]
    assert [len(json.loads(r["payload"])["users"]) for r in got] == [10, 10, 3, 0]
    flat = PG.flatten_customers(PG.explode_customer_pages(PG.pages_until_empty(
        spark.createDataFrame([(i, *[r[c] for c in ("source", "batch_id", "page_offset", "page_limit",
                                                    "ingested_at", "payload")]) for i, r in enumerate(got)],
                              PAGE_SCHEMA))))
    assert flat.count() == 23

    def broken(offset, limit):
        raise ConnectionError("service unavailable")

    with pytest.raises(Exception):
        PG.fetch_pages(spark, broken, "api", "cust-1", T0, wave=2).count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    recs = O.feed_records(tables.order_records(spark, sf001))
    customers, stored = tables.customers(spark, sf001), tables.activity(spark, sf001)

    def run(n):
        cl = O.classify_orders(recs.repartition(n), customers.repartition(n), NOW)
        return (sorted(O.insert_new_orders(cl, stored.repartition(n), NOW).collect()),
                sorted(O.order_rejects(cl, stored, NOW).collect()))

    assert run(1) == run(13)


def test_stored_customers_that_share_an_email_are_reported(spark):
    held = [("user-1", "a@x.test"), ("user-2", " A@x.test"), ("user-3", "b@x.test"), ("user-4", None)]
    stored = spark.createDataFrame(held, "customer_id string, email string")
    stored = stored.select("customer_id", *[F.col("email") if c == "email" else F.lit(None).cast("string").alias(c)
                                            for c in C.ATTRIBUTES if c != "dob"], F.lit(None).cast("date").alias("dob"),
                           F.lit(NOW).alias("created_at"), F.lit(NOW).alias("updated_at"))
    records = stored.limit(0).withColumn("seq", F.lit(1))
    assert [tuple(r) for r in C.duplicate_emails(stored, records, NOW).collect()] == [("a@x.test", 2, "user-1", ["user-1", "user-2"])]
