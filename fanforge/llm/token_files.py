"""Token ids in compact files, written and read in a given order of documents.

Ids are stored in blocks by patched frame of reference: each block keeps its
least id and the differences from it, packed at a width that fits most of them.
The few that need more bits have the rest in a list of exceptions. Every record
has the byte offsets of its blocks, so one block can be read alone.

Spark writes the records as Parquet rows, in files that follow that order. So they work on any store Spark can write, and a task that is lost
is simply run again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import table, utf8
from fanforge.llm.token_ids import encoder
from fanforge.session import new_run_root

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 4_096
PERCENTILE = 90

HEADER = np.dtype([("least", "<u4"), ("count", "<u2"), ("exceptions", "<u2"), ("width", "u1")])
EXCEPTION = np.dtype([("place", "<u2"), ("high", "<u4")])


# Blocks -----------------------------------------------------------------------

def pack_block(ids: np.ndarray) -> bytes:
    least = ids.min()
    over = ids - least
    width = int(np.partition(over, k := (len(ids) - 1) * PERCENTILE // 100)[k]).bit_length()
    high = over >> width if width < 32 else np.zeros_like(over)
    far = np.flatnonzero(high)
    exceptions = np.empty(far.size, EXCEPTION)
    exceptions["place"], exceptions["high"] = far, high[far]
    bits = np.unpackbits(over.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    header = np.array((least, len(ids), far.size, width), HEADER)
    return header.tobytes() + np.packbits(bits, bitorder="little").tobytes() + exceptions.tobytes()


def unpack_block(data: bytes, at: int) -> np.ndarray:
    header = np.frombuffer(data, HEADER, 1, at)[0]
    count, width = int(header["count"]), int(header["width"])
    at += HEADER.itemsize
    size = -(-count * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little")
    full = np.zeros((count, 32), np.uint8)
    full[:, :width] = bits.reshape(count, width)
    ids = np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()
    exceptions = np.frombuffer(data, EXCEPTION, int(header["exceptions"]), at + size)
    ids[exceptions["place"]] |= exceptions["high"] << width
    return ids + header["least"]


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Packed blocks and the byte offset at which each starts."""
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()


def unpack(data: bytes, starts: list[int]) -> np.ndarray:
    return np.concatenate([unpack_block(data, at) for at in starts]) if len(starts) else np.empty(0, np.uint32)


# Files ------------------------------------------------------------------------

RECORD = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("docs", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary())])
RECORD_DDL = ("shard int, first_id long, docs array<long>, lengths array<long>, "
              "block_starts array<long>, blocks binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID, order: tuple[str, ...] = ()) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of key.

    ``order`` names columns to order by instead. A null or empty text is its end
    id alone. Rows that are equal in order are ordered by key, then text. ``first_id`` of a record counts from the start of its shard.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, first, shard = encoder(tokenizer, end_id), 0, TaskContext.get().partitionId()
        for batch in batches:
            if batch.num_rows:
                ids, lengths = encoded(utf8(batch.column(1)))
                ids = np.frombuffer(ids, "<u4")
                blocks, starts = pack(ids)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first_id": first, "docs": batch.column(0).to_pylist(),
                    "lengths": lengths.tolist(), "block_starts": starts, "blocks": blocks}], RECORD)
                first += len(ids)

    order = order or (key,)
    ordered = (docs.select(*dict.fromkeys((key, text, *order))).repartitionByRange(*order)
               .sortWithinPartitions(*dict.fromkeys((*order, key, text))).select(key, text))
    ordered.mapInArrow(encode, RECORD_DDL).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, start among all ids, n_tokens and ids_crc32, from the files alone."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                ids = unpack(record["blocks"], record["block_starts"]).astype("<u4")
                ends = np.cumsum(record["lengths"])
                starts = ends - record["lengths"]
                yield pa.record_batch({
                    key: pa.array(record["docs"], pa.int64()), "shard": pa.array([record["shard"]] * len(ends), pa.int32()),
                    "start": pa.array(record["first_id"] + starts), "n_tokens": pa.array(record["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})

    files = spark.read.schema(RECORD_DDL).parquet(path)
    sizes = files.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = sizes.selectExpr("shard", "sum(n) over (order by shard) - n as before")
    read = files.mapInArrow(decode, f"{key} long, shard int, start long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(before), "shard").select(
        key, (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and read them back."""
    path = new_run_root(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path)
