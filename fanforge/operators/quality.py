"""Data-quality reports over the raw feeds and the load results.

Each report is one or two aggregates over data the loaders already shape:
deduplicated feed records, classified records, reject rows, landed pages and
flattened customer records. Wide payloads are never shuffled whole; where
copies must be compared, a SHA-256 digest of the text stands in for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanforge.functions import parsing as P
from fanforge.functions import text as T
from fanforge.functions.text import strip
from fanforge.operators.orders import INSERTED, REJECTED
from fanforge.sources.pages import PAGE_KEY
from fanforge.sources.tables import ORDER_FIELDS


def orphan_orders(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids used by feed records that match no stored customer.

    ``records`` are deduplicated feed rows. The id is stripped; null is never
    an orphan, '' always is; matching is exact (case matters). Records are
    counted per id before the anti join, so the join sees one row per id.
    """
    ids = records.select(strip(F.col("customer_external_id")).alias("customer_external_id"), "batch_id")
    per_id = ids.where(F.col("customer_external_id").isNotNull()).groupBy("customer_external_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("batch_id").alias("first_batch"))
    known = customers.select(F.col("customer_id").alias("customer_external_id"))
    return per_id.join(known, "customer_external_id", "left_anti")


def load_reconciliation(settled: DataFrame) -> DataFrame:
    """Per batch: extracted = inserted + duplicates + rejected.

    ``settled`` holds each record of the feed once, with its outcome in the load.
    """
    outcome = F.col("outcome")
    return settled.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("extracted"), F.count_if(outcome == INSERTED).alias("inserted"),
        F.count_if(outcome.isNull()).alias("duplicates"), F.count_if(outcome == REJECTED).alias("rejected"))


def reject_summary(settled: DataFrame) -> DataFrame:
    """Rejects per (batch_id, reason), their share of the batch's records and
    the smallest order id among them.

    ``settled`` holds each record of the feed once, with its outcome in the load.
    Records that aren't rejected are counted under no reason, so that one aggregate
    gives the size of each batch too.
    """
    rejected = F.col("outcome") == REJECTED
    counts = settled.groupBy("batch_id", F.when(rejected, F.col("reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rejects"), F.min(F.when(rejected, F.col("order_id"))).alias("sample_order_id"))
    extracted = F.sum("rejects").over(Window.partitionBy("batch_id"))
    return counts.select("batch_id", "reason", "rejects", (F.col("rejects").cast("double") / extracted).alias("share"),
                         "sample_order_id").where(F.col("reason").isNotNull())


def order_id_conflicts(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Order ids delivered by two or more records: how many versions differ
    (null equal to null) and whether the id is already stored."""
    others = [f for f in ORDER_FIELDS if f != "order_id"]
    version = F.sha2(F.to_json(F.struct(*[strip(F.col(f)).alias(f) for f in others]),
                               {"ignoreNullFields": "false"}), 256)
    rows = records.select(strip(F.col("order_id")).alias("order_id"), "batch_id", version.alias("_v"))
    rows = rows.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    agg = (rows.groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("_v").alias("versions"),
                F.count_distinct("batch_id").alias("batches"))
           .where(F.col("records") >= 2))
    ids = stored.select("order_id").withColumn("_stored", F.lit(True))
    return agg.join(ids, "order_id", "left").select(
        "order_id", "records", "versions", "batches", F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"))


def repeated_pages(pages: DataFrame) -> DataFrame:
    """Pages landed more than once for one (source, batch_id, page_offset),
    with how many distinct payloads the copies carry (compared by digest)."""
    return (pages.groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.sha2(F.col("payload"), 256)).alias("distinct_payloads"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") >= 2))


def customers_missing_from_pull(stored: DataFrame, flat: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored customers without a record in the latest batch (largest batch_id of
    ``pages``), with the latest batch they were seen in, if any. A latest batch
    that delivered no user at all misses every customer."""
    seen = (flat.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("batch_id").alias("last_seen_batch")))
    latest = pages.agg(F.max("batch_id")).scalar()
    j = stored.select("customer_id", "country").join(seen, "customer_id", "left")
    return (j.where(F.col("last_seen_batch").isNull() | (F.col("last_seen_batch") != latest))
            .select("customer_id", "country", "last_seen_batch"))


def country_spelling_variants(flat: DataFrame) -> DataFrame:
    """Each distinct raw country text with its cleaned value, record and customer counts."""
    return (flat.select(F.col("country").alias("country_raw"), T.clean_country(F.col("country")).alias("country"),
                        "customer_id")
            .groupBy("country_raw", "country")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("customer_id").alias("customers")))


def _field_facts(field: str, raw: Column, cleaned: Column, raw_text: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), raw.isNull().alias("null_in"),
                    (raw.isNotNull() & cleaned.isNull()).alias("nulled"),
                    (raw.isNotNull() & cleaned.isNotNull() & (raw_text != cleaned.cast("string"))).alias("changed"))


def customer_quality_report(flat: DataFrame) -> DataFrame:
    """Per batch and field: raw nulls, values cleaning nulls out, values it changes.

    One pass: each record yields five small structs (one per field), which
    are exploded and counted per (batch_id, field).
    """
    dob, _ = P.birth_date(F.col("birth_date"))
    facts = F.array(
        _field_facts("email", F.col("email"), T.clean_email(F.col("email")), F.col("email")),
        _field_facts("first_name", F.col("first_name"), T.clean_name(F.col("first_name")), F.col("first_name")),
        _field_facts("last_name", F.col("last_name"), T.clean_name(F.col("last_name")), F.col("last_name")),
        _field_facts("country", F.col("country"), T.clean_country(F.col("country")), F.col("country")),
        _field_facts("dob", F.col("birth_date"), F.date_format(dob, "yyyy-MM-dd"), strip(F.col("birth_date"))),
    )
    rows = flat.select("batch_id", F.explode(facts).alias("f"))
    return rows.groupBy("batch_id", F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("f.null_in")).alias("null_in"),
        F.count_if(F.col("f.nulled")).alias("nulled"),
        F.count_if(F.col("f.changed")).alias("changed"))


def top_active_customers(records: DataFrame, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``n`` customer ids with the most feed records (stripped; null and '' skipped), estimated.

    One pass with a frequent-items sketch (``approx_top_k``): every task
    keeps at most ``tracked`` counters, and the sketches merge into one, so
    memory stays bounded however many ids or records there are. Estimated
    counts are within about 3.5 / ``tracked`` of the record total.
    """
    ids = records.select(strip(F.col("customer_external_id")).alias("customer_external_id"))
    ids = ids.where(F.col("customer_external_id").isNotNull() & (F.col("customer_external_id") != ""))
    top = ids.agg(F.expr(f"approx_top_k(customer_external_id, {n}, {tracked})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("customer_external_id"), F.col("_t.count").alias("records_est"))


def arrival_lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per batch: count of records with a valid offset timestamp, and approximate
    50th, 90th and 99th percentiles of received_at minus order_ts, in seconds.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy), merged across partitions, so a huge batch costs no more
    memory than a small one.
    """
    ts, status = P.order_timestamp(F.col("order_ts"))
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(ts)) / F.lit(1_000_000.0)
    rows = records.select("batch_id", lag.alias("lag"), status.alias("_st")).where(F.col("_st") == P.TS_OK)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "batch_id", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def late_activity_by_channel(records: DataFrame, late_days: int = 30) -> DataFrame:
    """Per batch and channel: records with a valid offset timestamp, those received more than
    ``late_days`` after their activity, and their share."""
    ts, status = P.order_timestamp(F.col("order_ts"))
    late = F.unix_micros("received_at") - F.unix_micros(ts) > late_days * 86_400_000_000
    rows = records.select("batch_id", strip(F.col("channel")).alias("channel"), late.alias("_late"),
                          status.alias("_status")).where(F.col("_status") == P.TS_OK)
    return rows.groupBy("batch_id", "channel").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_late").alias("late"),
        (F.count_if("_late") / F.count(F.lit(1))).alias("share"))
