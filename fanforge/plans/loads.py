"""Loader stages and load reports as ready-to-run queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. They
compute what the loaders compute (which records are valid, what would be
inserted or rejected, what the merged customer table looks like) without
writing anything; :mod:`fanforge.plans.jobs` runs the same operators as
jobs that write the layered tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.config import utc
from fanforge.functions import parsing as P
from fanforge.functions import text as T
from fanforge.operators import audit
from fanforge.operators import customers as C
from fanforge.operators import orders as O
from fanforge.operators import phones
from fanforge.operators import quality as Q
from fanforge.sources import pages as PG
from fanforge.sources import tables
from fanforge.sources import xml as X

# The load time of the stored tables' feeds.
NOW = utc(2026, 2, 1)
RECORD_KEY = ("file_name", "pos", "batch_id")
USER_KEY = PG.USER_KEY


# --- order feed -------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.feed_records(tables.order_records(spark, data_dir, spread_scan=False))


def _classified_feed(spark: SparkSession, data_dir: str, now: dt.datetime) -> DataFrame:
    return O.classify_orders(_feed(spark, data_dir), tables.customers(spark, data_dir), now)


def type_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = tables.order_records(spark, data_dir)
    ts, status = P.order_timestamp(T.strip(F.col("order_ts")))
    return rec.select(*RECORD_KEY, F.col("order_ts").alias("order_ts_raw"), ts.alias("ts"), status.alias("status"))


def type_order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = tables.order_records(spark, data_dir)
    items = P.items_value(F.col("items"))
    amount = P.amount_value(F.col("total_amount"))
    typed = rec.select(*RECORD_KEY, items.alias("_i"), amount.alias("amount")).select(
        "*", P.measure_out_of_range(F.col("_i"), F.col("amount")).alias("out_of_range"))
    return typed.select(
        *RECORD_KEY, F.col("_i").try_cast("bigint").alias("items"), "amount",
        F.when(~F.col("out_of_range"), P.round_cents(F.col("amount"))).alias("amount_cents"), "out_of_range")


def classify_orders(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The first failing rule of every feed row (repeats included)."""
    rec = tables.order_records(spark, data_dir)
    cl = O.classify_orders(rec, tables.customers(spark, data_dir), now)
    return cl.select(*RECORD_KEY, "order_id", "reason")


def order_rejects(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return O.order_rejects(_classified_feed(spark, data_dir, now), tables.activity(spark, data_dir), now)


def load_order_feed(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The orders the feed load inserts (the write happens in the job)."""
    return O.insert_new_orders(_classified_feed(spark, data_dir, now), tables.activity(spark, data_dir), now)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_orders(_feed(spark, data_dir), tables.customers(spark, data_dir))


def _settled_feed(spark: SparkSession, data_dir: str, now: dt.datetime) -> DataFrame:
    return O.settle_orders(_classified_feed(spark, data_dir, now), tables.activity(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return Q.load_reconciliation(_settled_feed(spark, data_dir, now))


def reject_summary(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return Q.reject_summary(_settled_feed(spark, data_dir, now))


def late_activity_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of feed records that arrive more than 30 days late, per batch and channel."""
    return Q.late_activity_by_channel(_feed(spark, data_dir))


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.order_id_conflicts(_feed(spark, data_dir), tables.activity(spark, data_dir))


# --- XML documents -------------------------------------------------------------

def extract_xml_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_xml_orders(tables.order_xml(spark, data_dir))


def xml_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.xml_document_report(tables.order_xml(spark, data_dir))


def load_order_xml(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The orders the XML load inserts (the write happens in the job)."""
    records = X.xml_records(tables.order_xml(spark, data_dir))
    cl = O.classify_orders(records, tables.customers(spark, data_dir), now)
    return O.insert_new_orders(cl, tables.activity(spark, data_dir), now)


def xml_load_rejects(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """What the XML load sets aside: malformed documents whole, and each invalid order of the others."""
    docs = tables.order_xml(spark, data_dir)
    parsed = X.parse_documents(X.distinct_documents(docs))
    classified = O.classify_orders(X.parsed_records(parsed), tables.customers(spark, data_dir), now)
    orders = O.order_rejects(classified, tables.activity(spark, data_dir), now, coords=("batch_id", "doc_id", "pos"))
    malformed = X.malformed_documents(parsed).select(
        "doc_id", F.lit(None).cast("int").alias("pos"), "batch_id", F.lit(O.REJECT_CONTEXT_ORDERS).alias("context"),
        F.col("file_name").alias("natural_key"), F.lit("malformed_document").alias("reason"), "payload",
        F.lit(now).cast("timestamp").alias("rejected_at"))
    return malformed.unionByName(orders.select(*malformed.columns))


# --- customer pages -------------------------------------------------------------

def _kept_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.pages_until_empty(tables.customer_pages(spark, data_dir))


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.flatten_customers(PG.explode_customer_pages(_kept_pages(spark, data_dir)))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = C.clean_customers(_flat(spark, data_dir))
    return cleaned.where(C.has_usable_id(F.col("customer_id")))


def pages_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_pages(spark, data_dir).select(*PG.PAGE_KEY, "page_id", "user_count")


def explode_customer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.explode_customer_pages(_kept_pages(spark, data_dir)).select(
        *PG.PAGE_KEY, F.col("pos").cast("int").alias("pos"), "user_json")


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, data_dir).withColumn("pos", F.col("pos").cast("int"))


def _per_user(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    return _flat(spark, data_dir).select(*PG.PAGE_KEY, F.col("pos").cast("int").alias("pos"), *cols)


def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user(spark, data_dir, F.col("email").alias("email_raw"), T.clean_email(F.col("email")).alias("email"))


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user(spark, data_dir, T.clean_name(F.col("first_name")).alias("first_name"),
                     T.clean_name(F.col("last_name")).alias("last_name"))


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user(spark, data_dir, F.col("country").alias("country_raw"),
                     T.clean_country(F.col("country")).alias("country"))


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user(spark, data_dir, F.col("phone").alias("phone_raw"),
                     T.clean_phone(F.col("phone")).alias("phone_e164"))


def repair_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer phone checked against the numbering plan, national ones completed."""
    repaired = phones.repair_phones(_flat(spark, data_dir), tables.read_table(spark, data_dir, "phone_plan"))
    return repaired.select(*PG.PAGE_KEY, F.col("pos").cast("int").alias("pos"), F.col("phone").alias("phone_raw"),
                           "e164", "status")


def customer_rejects(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """What the customer load sets aside: one row per user record and reason, with the record as delivered."""
    users = PG.explode_customer_pages(_kept_pages(spark, data_dir))
    rejects = C.customer_rejects(C.clean_customers(PG.flatten_customers(users)), tables.customers(spark, data_dir), now)
    return C.with_user_records(rejects, users).select(
        *USER_KEY, "reason", "context", "natural_key", "payload", "rejected_at")


def type_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    dob, invalid = P.birth_date(F.col("birth_date"))
    return _per_user(spark, data_dir, dob.alias("dob"), invalid.alias("invalid"))


def load_customer_pages(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The customer table after the upsert (the write happens in the job)."""
    return C.upsert_customers(tables.customers(spark, data_dir), _records(spark, data_dir), now)


def duplicate_emails(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return C.duplicate_emails(tables.customers(spark, data_dir), _records(spark, data_dir), now)


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_stored_tables(tables.customers(spark, data_dir), tables.activity(spark, data_dir))


def customer_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.customer_field_drift(explode_customer_pages(spark, data_dir))


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repeated_pages(tables.customer_pages(spark, data_dir))


def customers_missing_from_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.customers_missing_from_pull(tables.customers(spark, data_dir), _flat(spark, data_dir),
                                         tables.customer_pages(spark, data_dir, spread_scan=False))


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.country_spelling_variants(_flat(spark, data_dir))


def customer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.customer_quality_report(_flat(spark, data_dir))


# --- The same results as SQL statements (DuckDB) ---------------------------------------------------

_STRIP = r"regexp_replace({0}, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')"
_FEED = "(SELECT DISTINCT ON (batch_id, file_name, pos) * FROM order_records)"

ORPHAN_ORDERS_SQL = f"""SELECT cid AS customer_external_id, CAST(count(*) AS BIGINT) AS records,
       min(batch_id) AS first_batch
FROM (SELECT {_STRIP.format('customer_external_id')} AS cid, batch_id FROM {_FEED})
WHERE cid IS NOT NULL AND cid NOT IN (SELECT customer_id FROM customer_snapshot)
GROUP BY cid"""

ORDER_ID_CONFLICTS_SQL = f"""WITH r AS (
  SELECT {_STRIP.format('order_id')} AS oid, batch_id,
         [{", ".join(_STRIP.format(f) for f in ("customer_external_id", "order_ts", "activity_type", "channel",
                                                "items", "total_amount", "currency"))}] AS v
  FROM {_FEED})
SELECT oid AS order_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT v) AS BIGINT) AS versions,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       oid IN (SELECT order_id FROM order_activity) AS stored
FROM r WHERE oid IS NOT NULL AND oid <> '' GROUP BY oid HAVING count(*) >= 2"""

AUDIT_STORED_TABLES_SQL = """WITH rules(rule, key, applies, breaks) AS (
  SELECT 'duplicate_email', customer_id, email IS NOT NULL, count(*) OVER (PARTITION BY lower(email)) > 1 FROM customer_snapshot
  UNION ALL SELECT 'missing_order_id', order_id, true, order_id = '' FROM order_activity
  UNION ALL SELECT 'invalid_activity_type', order_id, true,
                   activity_type NOT IN ('purchase', 'wishlist', 'review', 'like') FROM order_activity
  UNION ALL SELECT 'order_ts_in_future', order_id, true, order_ts > created_at FROM order_activity
  UNION ALL SELECT 'purchase_invalid_amount_items', order_id, activity_type = 'purchase', items < 1 OR total_amount < 0
            FROM order_activity
  UNION ALL SELECT 'non_purchase_has_amount_items', order_id, activity_type <> 'purchase', items <> 0 OR total_amount <> 0
            FROM order_activity
  UNION ALL SELECT 'unknown_customer', order_id, customer_id IS NOT NULL,
                   customer_id NOT IN (SELECT customer_id FROM customer_snapshot) FROM order_activity)
SELECT rule, count(*) FILTER (WHERE applies) AS checked, count(*) FILTER (WHERE applies AND breaks) AS violations,
       min(key) FILTER (WHERE applies AND breaks) AS example
FROM rules GROUP BY rule"""

REPEATED_PAGES_SQL = """SELECT source, batch_id, page_offset, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT payload) AS BIGINT) AS distinct_payloads,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM customer_pages GROUP BY source, batch_id, page_offset HAVING count(*) >= 2"""

PAGES_UNTIL_EMPTY_SQL = """WITH p AS (
  SELECT source, batch_id, page_offset, page_id,
         CAST(CASE WHEN json_valid(payload) AND json_type(payload, '$.users') = 'ARRAY'
                   THEN json_array_length(payload, '$.users') ELSE 0 END AS INTEGER) AS user_count
  FROM (SELECT *, row_number() OVER (PARTITION BY source, batch_id, page_offset ORDER BY page_id) AS k
        FROM customer_pages) WHERE k = 1),
e AS (SELECT source, batch_id, min(page_offset) FILTER (WHERE user_count = 0) AS last_offset
      FROM p GROUP BY source, batch_id)
SELECT p.* FROM p JOIN e USING (source, batch_id)
WHERE e.last_offset IS NULL OR p.page_offset <= e.last_offset"""


def approx_top_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_active_customers(_feed(spark, data_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.arrival_lag_quantiles(_feed(spark, data_dir))

# Landed users flattened in DuckDB: pages kept as in PAGES_UNTIL_EMPTY_SQL, then one
# row per element of users with its 0-based position, fields read by JSON path.
_FLAT_SQL = f"""WITH kept AS (
  SELECT k.*, c.payload FROM ({PAGES_UNTIL_EMPTY_SQL}) k JOIN customer_pages c USING (page_id)
  WHERE k.user_count > 0),
u AS (SELECT source, batch_id, page_offset, unnest(range(len(us))) AS pos, unnest(us) AS uj
      FROM (SELECT *, CAST(json_extract(payload, '$.users') AS JSON[]) AS us FROM kept)),
flat AS (
  SELECT source, batch_id, page_offset, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_extract_string(uj, '$.id') IS NOT NULL THEN 'user-' || json_extract_string(uj, '$.id') END
           AS customer_id,
         json_extract_string(uj, '$.firstName') AS first_name, json_extract_string(uj, '$.lastName') AS last_name,
         json_extract_string(uj, '$.email') AS email, json_extract_string(uj, '$.phone') AS phone,
         json_extract_string(uj, '$.birthDate') AS birth_date,
         json_extract_string(uj, '$.address.country') AS country, json_extract_string(uj, '$.address.state') AS state,
         json_extract_string(uj, '$.address.city') AS city, json_extract_string(uj, '$.address.postalCode') AS postcode
  FROM u)"""
_TRIM = "trim({0}, '" + T.STRIP_CHARS + "')"
_CLEAN_COUNTRY = (f"CASE WHEN country IS NULL OR country = '' THEN NULL "
                  f"WHEN upper({_TRIM.format('country')}) IN ('USA', 'U.S.A', 'U.S.') THEN 'United States' "
                  f"ELSE {_TRIM.format('country')} END")

FLATTEN_CUSTOMERS_SQL = f"{_FLAT_SQL} SELECT * FROM flat"

CLEAN_COUNTRIES_SQL = f"""{_FLAT_SQL}
SELECT source, batch_id, page_offset, pos, country AS country_raw, {_CLEAN_COUNTRY} AS country FROM flat"""

COUNTRY_SPELLING_VARIANTS_SQL = f"""{_FLAT_SQL}
SELECT country AS country_raw, {_CLEAN_COUNTRY} AS country, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM flat GROUP BY ALL"""

CUSTOMERS_MISSING_FROM_PULL_SQL = f"""{_FLAT_SQL},
seen AS (SELECT customer_id, max(batch_id) AS last_seen_batch FROM flat WHERE customer_id IS NOT NULL
         GROUP BY customer_id)
SELECT c.customer_id, c.country, s.last_seen_batch FROM customer_snapshot c LEFT JOIN seen s USING (customer_id)
WHERE s.last_seen_batch IS NULL OR s.last_seen_batch <> (SELECT max(batch_id) FROM customer_pages)"""

TYPE_BIRTH_DATES_SQL = f"""{_FLAT_SQL},
b AS (SELECT *, {_TRIM.format('birth_date')} AS s FROM flat),
d AS (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                         AND split_part(s, '-', 1) <> '0000' THEN
        CAST(try_strptime(split_part(s, '-', 1) || '-' || lpad(split_part(s, '-', 2), 2, '0') || '-'
                          || lpad(split_part(s, '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS dob FROM b)
SELECT source, batch_id, page_offset, pos, dob, birth_date IS NOT NULL AND dob IS NULL AS invalid FROM d"""

_NOT_WS = "[^@" + T.STRIP_CHARS + "]"
CLEAN_EMAILS_SQL = f"""{_FLAT_SQL},
e AS (SELECT *, lower({_TRIM.format('email')}) AS t FROM flat)
SELECT source, batch_id, page_offset, pos, email AS email_raw,
       CASE WHEN email IS NULL OR email = '' THEN NULL
            WHEN regexp_full_match(t, '{_NOT_WS}+@{_NOT_WS}+\\.{_NOT_WS}+') THEN t END AS email
FROM e"""
