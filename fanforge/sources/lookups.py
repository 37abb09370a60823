"""Tables laid out for lookups by customer id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "customer_id"
PAGE_ROWS = 2_000


def write_lookup_table(df: DataFrame, path: str, then: str | None = None, page_rows: int = PAGE_ROWS) -> None:
    """Write a table sorted by customer id, and by ``then`` within a customer.

    Each file holds a range of ids, so ``where(customer_id = ...)`` skips all other files by their
    ranges and reads only the pages of ``page_rows`` rows that may hold the id. Bloom filters let
    lookups of unknown ids read nothing. With ``then``, a customer with very many rows
    is split over files.
    """
    order = [KEY] if then is None else [KEY, then]
    (df.repartitionByRange(*order).sortWithinPartitions(*order).write
     .option(f"parquet.bloom.filter.enabled#{KEY}", "true").option("parquet.page.row.count.limit", page_rows).parquet(path))


def lookup_files(table: DataFrame, name: str) -> DataFrame:
    """The files of a written table, each with its rows and the range of ids it holds."""
    return (table.groupBy(F.lit(name).alias("table_name"), F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(KEY).alias("first_id"), F.max(KEY).alias("last_id")))
