"""What the text operators share: reading tables, word rules and saved intermediate tables."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fanforge.session import new_run_root
from fanforge.sources.tables import read_table

UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes.maketrans(UPPER, UPPER.lower())
# Letters, digits and every non-ASCII byte stay; the rest separates words.
ALPHANUMERIC = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).translate(LOWER))

# What this Python worker keeps between tasks, by how it was made.
_kept: dict[tuple, Any] = {}


def kept(make: Callable, *args) -> Any:
    """What ``make(*args)`` builds, kept for the worker's next tasks.

    A worker keeps one such object. Spark reuses workers for later jobs, and
    the vocabularies and caches of several operators would add up there.
    """
    key = (make, args)
    if key not in _kept:
        _kept.clear()
        release_memory()
        _kept[key] = make(*args)
    return _kept[key]


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return read_table(spark, data_dir, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    It cuts lineage as a checkpoint does, but computes ``df`` once.
    """
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts' UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return text.translate(LOWER).split()
