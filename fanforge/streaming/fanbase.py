"""The fanbase by country, kept up to date as activity arrives.

The state is a histogram: the number of customers per country and score in cents. When a
micro-batch changes a customer, that customer is taken out at the old score and put in at the new
one. So each micro-batch scores only the customers it touches, and counts, means and medians
stay exact. Histograms have at most 10,001 scores per country, whatever the number of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanforge.config import DEFAULT_SCORE, ScoreConfig
from fanforge.operators import scoring as S
from fanforge.sources.rates import currency_rates
from fanforge.streaming.feeds import read_sink, running_state, write_micro_batch

SCORES_SCHEMA = "customer_id string, country string, cents bigint"
HISTOGRAM_SCHEMA = "country string, cents bigint, customers bigint"


def fanbase_by_country(activity: DataFrame, customers: DataFrame, root: str, as_of: dt.datetime,
                       config: ScoreConfig = DEFAULT_SCORE) -> StreamingQuery:
    """Start keeping the histogram in ``root/histogram``, whole after each micro-batch.

    Scores of touched customers go to ``root/scores``. Micro-batches write only their own
    partitions and read those before them, so one that is run again counts nothing twice.
    :func:`fanforge.streaming.feeds.compact` shortens the history of the scores.
    """
    spark = activity.sparkSession
    rows = activity.select("customer_id", "order_ts", "activity_type", "total_amount", "currency")
    rows = rows.where(F.col("customer_id").isNotNull() & (F.col("order_ts") <= F.lit(as_of)))
    rollup = S.rollup_by_customer(S.activity_in_usd(rows, currency_rates(spark)), as_of, config)
    placed = customers.where(F.col("country").isNotNull()).select("customer_id", "country")

    def move(touched: DataFrame, batch_id: int) -> None:
        scored = S.score_rollup(placed.join(touched, "customer_id"), as_of, config)
        write_micro_batch(scored.select("customer_id", "country", S.fan_cents(F.col("fan_score")).alias("cents")),
                          f"{root}/scores", batch_id)
        new = read_sink(spark, f"{root}/scores", SCORES_SCHEMA).where(F.col("micro_batch") == batch_id)
        old = (running_state(spark, f"{root}/scores", SCORES_SCHEMA, ["customer_id"], before=batch_id)
               .select("customer_id", F.col("cents").alias("old")))
        moves = new.join(old, "customer_id", "left").select("country", F.inline(F.array(
            F.struct("cents", F.lit(1).cast("long").alias("customers")),
            F.struct(F.coalesce("old", F.lit(S.inactive_cents(config))).cast("long").alias("cents"), F.lit(-1).cast("long").alias("customers")))))
        histogram = _histogram(spark, root, placed, batch_id - 1, config).unionByName(moves)
        write_micro_batch(histogram.groupBy("country", "cents").agg(F.sum("customers").alias("customers"))
                          .where("customers > 0"), f"{root}/histogram", batch_id)

    return (rollup.writeStream.outputMode("update").foreachBatch(move)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def _histogram(spark: SparkSession, root: str, customers: DataFrame, batch_id: int, config: ScoreConfig) -> DataFrame:
    """The histogram after a micro-batch; before the first one, no customer has any activity."""
    if batch_id < 0:
        return (customers.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
                .select("country", F.lit(S.inactive_cents(config)).cast("long").alias("cents"), "customers"))
    return (read_sink(spark, f"{root}/histogram", HISTOGRAM_SCHEMA).where(F.col("micro_batch") == batch_id)
            .drop("micro_batch"))


def published_fanbase(spark: SparkSession, root: str, customers: DataFrame, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Fans, mean and median score per country after the last micro-batch."""
    last = read_sink(spark, f"{root}/histogram", HISTOGRAM_SCHEMA).agg(F.max("micro_batch")).first()[0]
    return S.fanbase_of_histogram(_histogram(spark, root, customers, -1 if last is None else last, config), config)
