"""Feed texts are parsed a few times per row at most, and reach Python in small batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from fanforge.functions import parsing as P
from fanforge.sources import pages as PG
from fanforge.sources import tables

TEXTS = ["2024-01-05T10:20:30Z", "2024-01-05 10:20:30.123456-0330", "2024-01-05T10:20:30+19:59", "2024-01-05T24:00:00Z",
         "2024-02-30T10:20:30Z", "0000-01-05T10:20:30Z", "2024-01-05T10:20:30", "20240105T102030Z", "2024-01-05T10:20:30z",
         "2024-01-05T10:20:60Z", "2024-01-05T10:20:30+05", "2024-01-05", "", " 2024-01-05T10:20:30Z\n", None]
OK, BARE, BAD = "ok", "no_offset", "invalid"


def test_usual_and_other_timestamps(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    ts, status = P.order_timestamp(F.col("t"))
    got = {r.i: (r.s, r.ts) for r in rows.select("i", status.alias("s"), F.unix_micros(ts).alias("ts")).collect()}
    noon = 1704450030_000_000
    assert [got[i][0] for i in range(len(TEXTS))] == [OK, OK, OK, OK, BAD, BAD, BARE, OK, OK, BAD, OK, BARE, BAD, OK, BAD]
    assert [got[i][1] for i in (0, 1, 2, 3, 7, 8, 10, 13)] == [
        noon, noon + 12_600_123_456, noon - 71_940_000_000, 1704499200_000_000, noon, noon, noon - 18_000_000_000, noon]


def test_filter_on_status_parses_a_text_few_times(spark):
    ts, status = P.order_timestamp(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select(ts.alias("ts"), status.alias("s")).where("s = 'ok'")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") <= 4


def test_large_texts_come_in_small_batches(spark, tmp_path):
    spark.range(40).select(F.repeat(F.lit("x"), 1 << 20).alias("payload")).coalesce(1).write.parquet(f"{tmp_path}/order_xml.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes])})

    docs = tables.read_table(spark, str(tmp_path), "order_xml")
    assert max(r.size for r in docs.mapInArrow(sizes, "size long").collect()) < 8 << 20


def _one_pull(spark):
    """Made-up pages of one pull, in eight partitions; the last is empty."""
    users = F.when(F.col("id") < 39, F.lit('{"users": [{"id": 1, "firstName": "Ann"}]}')).otherwise('{"users": []}')
    return spark.range(0, 40, 1, 8).select(
        F.when(F.col("id") >= 0, "s").alias("source"), F.when(F.col("id") >= 0, "b").alias("batch_id"), (F.col("id") * 10).alias("page_offset"),
        F.col("id").alias("page_id"), F.current_timestamp().alias("ingested_at"), users.alias("payload"))


def test_pages_of_one_pull_stay_spread(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables too large to broadcast
    try:
        kept = PG.pages_until_empty(_one_pull(spark), unique=True).select("page_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(kept) == 40
    assert len({r.task for r in kept}) == 8


def test_a_user_is_parsed_once(spark):
    flat = PG.flatten_customers(_one_pull(spark).select(*PG.PAGE_KEY, F.lit(0).alias("pos"), F.col("payload").alias("user_json")))
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
