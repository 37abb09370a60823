"""Late activity, repaired phones and reject rows against plain Python versions."""

import json
from collections import Counter, defaultdict

from fanforge.functions.text import STRIP_CHARS
from fanforge.plans import jobs, loads
from fanforge.sources import tables

from .test_cleaning import py_country


def test_late_activity_by_channel(spark, sf001):
    stamps = {(r["batch_id"], r["file_name"], r["pos"]): r["ts"]
              for r in loads.type_order_timestamps(spark, sf001).where("status = 'ok'").collect()}
    records = {(r["batch_id"], r["file_name"], r["pos"]): r for r in tables.order_records(spark, sf001).collect()}
    want = defaultdict(lambda: [0, 0])
    for key, ts in stamps.items():
        channel = records[key]["channel"]
        count = want[key[0], channel and channel.strip(STRIP_CHARS)]
        count[0] += 1
        count[1] += (records[key]["received_at"] - ts).total_seconds() > 30 * 86_400
    got = loads.late_activity_by_channel(spark, sf001).collect()
    assert {(r["batch_id"], r["channel"]): [r["records"], r["late"]] for r in got} == want
    assert all(r["share"] == r["late"] / r["records"] for r in got) and any(r["late"] for r in got)


def _py_repair(phone, country, plan):
    if phone is None or not phone.strip(STRIP_CHARS):
        return None, "none"
    s = phone.strip(STRIP_CHARS)
    marked = s.startswith(("+", "00"))
    s = s[1:] if s.startswith("+") else s[2:] if marked else s
    digits = "".join(c for c in s if c not in STRIP_CHARS + "-.()/")
    if not digits or set(digits) - set("0123456789"):
        return None, "invalid"

    def fits(number, row):
        return len(number) in row["lengths"] and number.startswith(tuple(row["leading"]))

    if marked:
        valid = any(digits.startswith(p["calling_code"]) and fits(digits[len(p["calling_code"]):], p) for p in plan)
        return (f"+{digits}", "international") if valid else (None, "invalid")
    codes = [p["calling_code"] for p in plan if p["country"] == py_country(country) and fits(digits, p)]
    return (f"+{min(codes)}{digits}", "completed") if codes else (None, "invalid")


def test_repair_phones(spark, sf001):
    plan = tables.read_table(spark, sf001, "phone_plan").collect()
    raw = {tuple(r[k] for k in loads.USER_KEY): r for r in loads.flatten_customers(spark, sf001).collect()}
    got = loads.repair_phones(spark, sf001).collect()
    assert len(got) == len(raw)
    for r in got:
        source = raw[tuple(r[k] for k in loads.USER_KEY)]
        assert (r["e164"], r["status"]) == _py_repair(source["phone"], source["country"], plan), source
    assert set(Counter(r["status"] for r in got)) == {"none", "invalid", "international", "completed"}


def test_customer_rejects_carry_the_record(spark, sf001):
    users = {tuple(r[k] for k in loads.USER_KEY): r["user_json"]
             for r in loads.explode_customer_pages(spark, sf001).collect()}
    got = loads.customer_rejects(spark, sf001).collect()
    assert {r["reason"] for r in got} == {"missing_customer_id", "invalid_dob", "duplicate_email"}
    assert all(r["payload"] == users[tuple(r[k] for k in loads.USER_KEY)] for r in got)
    for r in got:
        if r["reason"] != "missing_customer_id":
            assert r["natural_key"] == f"user-{json.loads(r['payload'])['id']}"
    store = jobs.seeded_store(spark, sf001, "customer-rejects")
    jobs.load_customer_pages(store, tables.customer_pages(spark, sf001))
    stored = store.table("load_rejects").collect()
    assert Counter(r["payload"] for r in stored) == Counter(r["payload"] for r in got)


def test_xml_load_rejects_are_those_of_the_job(spark, sf001):
    store = jobs.seeded_store(spark, sf001, "xml-rejects")
    jobs.load_order_xml(store, tables.order_xml(spark, sf001), customers=tables.customers(spark, sf001))
    columns = ("batch_id", "context", "natural_key", "reason", "payload", "rejected_at")
    got = loads.xml_load_rejects(spark, sf001)
    assert Counter(got.select(*columns).collect()) == Counter(store.table("load_rejects").select(*columns).collect())
    docs = {r["doc_id"]: r["payload"] for r in tables.order_xml(spark, sf001).collect()}
    malformed = got.where("pos IS NULL").collect()
    assert malformed and all(r["payload"] == docs[r["doc_id"]] for r in malformed)
