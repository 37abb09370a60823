"""Feed records are read and classified once, whatever becomes of them."""

import datetime as dt

from pyspark.sql import functions as F

from fanforge.operators import orders as O
from fanforge.plans import loads

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _made(spark):
    """Six made-up records of three orders; the plan names their range once for each time they are read."""
    customer = F.when(F.col("id") % 2 == 0, "user-1").otherwise("user-none")
    fields = {"order_id": F.concat(F.lit("o-"), F.col("id") % 3), "customer_external_id": customer,
              "order_ts": F.lit("2026-01-05T10:20:30Z"), "activity_type": F.lit("like"), "channel": F.lit("web"),
              "items": F.lit("0"), "total_amount": F.lit("0"), "currency": F.lit("USD")}
    records = spark.range(6).select(F.lit("b").alias("batch_id"), F.lit("f").alias("file_name"), F.col("id").alias("pos"),
                                    F.struct("id").alias("seq"), *[value.alias(name) for name, value in fields.items()])
    customers = spark.createDataFrame([("user-1",)], "customer_id string")
    return O.classify_orders(records, customers, NOW), spark.createDataFrame([("o-9",), ("o-9",), (None,)], "order_id string")


def _reads(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 6")


def test_rejects_read_records_once(spark):
    classified, stored = _made(spark)
    rejects = O.order_rejects(classified, stored, NOW)
    assert _reads(rejects) == 1
    # Records 3 and 5 come after a valid one of their order.
    assert [r.pos for r in rejects.collect()] == [1]


def test_every_record_settles_once(spark):
    classified, stored = _made(spark)
    settled = O.settle_orders(classified, stored)
    assert _reads(settled) == 1
    assert {r.pos: r.outcome for r in settled.collect()} == {
        0: "inserted", 1: "rejected", 2: "inserted", 3: None, 4: "inserted", 5: None}


def test_reject_summary_classifies_once(spark, tmp_path):
    classified, stored = _made(spark)
    feed = classified.select("batch_id", "file_name", "pos", F.lit(NOW).alias("received_at"), *O.ORDER_FIELDS)
    for name, table in (("order_records", feed), ("order_activity", stored),
                        ("customer_snapshot", spark.createDataFrame([("user-1",)], "customer_id string"))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    summary = loads.reject_summary(spark, str(tmp_path))
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("AS _cid") == 1
    assert [tuple(r) for r in summary.collect()] == [("b", "unknown_customer", 1, 1 / 6, "o-1")]


def _tables(spark, folder):
    """The made-up records as the tables of one data folder, the first record twice."""
    classified, stored = _made(spark)
    feed = classified.select("batch_id", "file_name", F.col("pos").cast("int").alias("pos"), F.lit(NOW).alias("received_at"),
                             *O.ORDER_FIELDS)
    for name, table in (("order_records", feed.unionByName(feed.where("pos = 0"))), ("order_activity", stored),
                        ("customer_snapshot", spark.createDataFrame([("user-1",)], "customer_id string"))):
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_load_reports_read_the_feed_once(spark, tmp_path):
    folder = _tables(spark, tmp_path)
    found = {}
    for report in (loads.reject_summary, loads.load_reconciliation):
        df = report(spark, folder)
        assert df._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("file_name#") == 1
        found[report.__name__] = [tuple(r) for r in df.collect()]
    assert found == {"reject_summary": [("b", "unknown_customer", 1, 1 / 6, "o-1")],
                     "load_reconciliation": [("b", 6, 3, 2, 1)]}


def test_valid_records_are_shuffled_without_their_texts(spark):
    classified, stored = _made(spark)
    rejects = O.order_rejects(classified, stored, NOW)
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    windowed = plan[plan.index("Window ["):].splitlines()[1]
    assert "payload#" in windowed and "currency#" not in windowed
    assert '"currency":"USD"' in rejects.first().payload
