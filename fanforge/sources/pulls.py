"""Pulling a paged service so that an interrupted pull goes on where it stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.sources.pages import users_of
from fanforge.streaming.feeds import read_sink, write_micro_batch

PULL = ["source", "batch_id"]
PULLED_SCHEMA = "source string, batch_id string, page_offset bigint, user_count int, payload string"


def by_request(fetch: Callable[[str, str, int, int], str], limit: int = 10) -> Callable[[DataFrame], DataFrame]:
    """Answers for :func:`pull_pages` from ``fetch(source, batch_id, offset, limit)``, such as an HTTP GET in a task."""
    def answer(batches):
        for pdf in batches:
            yield pdf.assign(payload=[fetch(source, batch, int(offset), limit)
                                      for source, batch, offset in zip(pdf["source"], pdf["batch_id"], pdf["page_offset"])])

    return lambda requests: requests.mapInPandas(answer, "source string, batch_id string, page_offset long, payload string")


def pull_pages(spark: SparkSession, pulls: DataFrame, answer: Callable[[DataFrame], DataFrame], root: str,
               limit: int = 10, wave: int = 64) -> DataFrame:
    """The pages of each pull (``source, batch_id``) up to and including its first one without users.

    ``answer`` adds the ``payload`` to requests (``source, batch_id, page_offset``). Requests go out in waves for all
    pulls at once, each wave as long as all before it together, so a pull of any length takes few waves. Some requests
    pass the end of a pull; their answers are left out.

    A wave's pages land in ``root/pages`` together or, if a request fails, not at all. So
    the landed pages are the progress: calling this again with the same ``root`` asks for none of them.
    """
    path = f"{root}/pages"
    while True:
        landed = read_sink(spark, path, PULLED_SCHEMA)
        progress = landed.groupBy(*PULL).agg((F.max("page_offset") + limit).alias("next"), F.bool_or(F.col("user_count") == 0).alias("ended"))
        following = F.coalesce("next", F.lit(0)).cast("long")
        last = following + F.greatest(following, F.lit(wave * limit)) - limit
        requests = (pulls.select(*PULL).distinct().join(progress, PULL, "left").where(~F.coalesce("ended", F.lit(False)))
                    .select(*PULL, F.explode(F.sequence(following, last, F.lit(limit).cast("long"))).alias("page_offset")))
        if requests.isEmpty():
            break
        newest = landed.agg(F.max("micro_batch")).first()[0]
        pages = answer(requests.repartition(*PULL, "page_offset")).withColumn(
            "user_count", F.coalesce(F.size(users_of(F.col("payload"))), F.lit(0)))
        write_micro_batch(pages.select(*PULL, "page_offset", "user_count", "payload"), path, 0 if newest is None else newest + 1)
    ends = landed.where("user_count = 0").groupBy(*PULL).agg(F.min("page_offset").alias("end"))
    return landed.join(ends, PULL).where("page_offset <= end").select(*PULL, "page_offset", "user_count", "payload")
