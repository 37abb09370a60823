"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, and the folder of
the other tables. Its result is written as Parquet and read back, so a failed
run loses one stage at most and no stage is planned or computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm import decontamination, language, mixing, ngram_join, token_files
from fanforge.llm.texts import saved, table
from fanforge.session import new_run_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language cannot be told."""
    samples = language.language_samples(docs)
    return docs.withColumn("_found", language.language(F.col("text"), samples)).where("_found.accepted").select(*COLUMNS)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component, that with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a number, which is
    saved with them to stay the same.
    """
    docs = saved(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    ranked = docs.select(F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("_rank"), "text")
    copies = ngram_join.near_duplicates(ranked, key="_rank").where("_rank != component_id").select("_rank._row")
    return docs.join(saved(copies, "near-duplicates"), "_row", "left_anti").select(*COLUMNS)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = decontamination.passages(docs, table(spark, sf_dir, "benchmark"))
    return found.where(F.size("passages.spans") == 0).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights.

    Each copy has its output shard, and its place in the random order of that shard.
    """
    mixed = mixing.mixed(docs, mixing.word_count(F.col("text")))
    return (mixed.select(*COLUMNS, F.posexplode("mix.shards").alias("_copy", "shard"))
            .select(*COLUMNS, "shard", F.xxhash64("shard", "_copy", "doc_id", "text").alias("place")))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files shard by shard, each in its random order, and list every document's place in them."""
    path = new_run_root(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, order=("shard", "place"))
    return token_files.read_token_files(spark, path)


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_text", remove_benchmark_text),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
