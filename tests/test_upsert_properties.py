"""The customer upsert on random small inputs, against a plain Python model of its rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fanforge.operators import customers as C

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2025, 1, 1)
# Made-up emails and cities for generated customers.
EMAILS = st.sampled_from([None, "a@x.io", "b@x.io", "c@x.io"])
CITIES = st.sampled_from([None, "Lyon", "Oslo"])
RECORD_SCHEMA = ("source string, batch_id string, page_offset bigint, pos bigint, "
                 "seq struct<batch_id:string, source:string, page_offset:bigint, pos:bigint>, customer_id string, "
                 "first_name string, last_name string, email string, phone_e164 string, country string, state string, "
                 "city string, postcode string, dob date")
STORED_SCHEMA = ("customer_id string, first_name string, last_name string, email string, phone_e164 string, "
                 "country string, state string, city string, postcode string, dob date, created_at timestamp, "
                 "updated_at timestamp")


@st.composite
def inputs(draw):
    stored_ids = draw(st.lists(st.sampled_from(["u1", "u2", "u3", "u4"]), unique=True, max_size=4))
    used, stored = set(), []
    for cid in stored_ids:
        email = draw(EMAILS)
        if email in used:
            email = None
        used.add(email)
        stored.append((cid, email, draw(CITIES)))
    records = draw(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "u5", "u6"]), EMAILS, CITIES),
                            max_size=8))
    return stored, records


def model(stored, records):
    table = {cid: {"email": e, "city": c, "created": T0, "updated": T0, "stored_email": e, "email_pos": None}
             for cid, e, c in stored}
    now = NOW.replace(tzinfo=None)
    for i, (cid, email, city) in enumerate(records):
        t = table.setdefault(cid, {"email": None, "city": None, "created": now, "updated": None,
                                   "stored_email": None, "email_pos": None, "new": True})
        if t.get("new") or (t["email"], t["city"]) != (email, city):
            t["updated"] = now
        t.pop("new", None)
        t["email"], t["city"] = email, city
    # A holder's place in line is its first record carrying the email it ends with.
    for i, (cid, email, _) in enumerate(records):
        t = table[cid]
        if t["email_pos"] is None and email is not None and email == t["email"]:
            t["email_pos"] = i
    holders = {}
    for cid, t in table.items():
        if t["email"] is not None:
            holders.setdefault(t["email"], []).append(cid)
    for email, cids in holders.items():
        owner = min(cids, key=lambda c: (table[c]["stored_email"] != email,
                                         table[c]["email_pos"] if table[c]["email_pos"] is not None else -1, c))
        for c in cids:
            if c != owner:
                table[c]["email"] = None
    return {cid: (t["email"], t["city"], t["created"], t["updated"]) for cid, t in table.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(inputs())
def test_upsert_matches_model(spark, data):
    stored, records = data
    s = spark.createDataFrame([(cid, None, None, e, None, None, None, c, None, None, T0, T0) for cid, e, c in stored],
                              STORED_SCHEMA)
    rows = [("api", "b1", 0, i, ("b1", "api", 0, i), cid, None, None, e, None, None, None, c, None, None)
            for i, (cid, e, c) in enumerate(records)]
    r = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {row["customer_id"]: (row["email"], row["city"], row["created_at"], row["updated_at"])
           for row in C.upsert_customers(s, r, NOW).collect()}
    assert got == model(stored, records)
