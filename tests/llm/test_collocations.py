"""Collocations against their statement, on texts with odd white space, repeats and rare words."""

import random

import duckdb
import pandas as pd
import pytest

from fanforge.llm import collocations

from ..compare import assert_same


def some_texts():
    rng = random.Random(4)
    words = ["New", "york", "CITY", "the", "of", "é", "a", "b", "\x1cx", "red\xa0tape"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\v"])
                                                    for _ in range(rng.randrange(200)))) for _ in range(60)]
    return rows + [("en", None), ("de", ""), ("de", " ., "), ("en", "new york city " * 3_000), ("en", "rare pair"), ("en", "w" * 70_000)]


@pytest.mark.parametrize("shard_bytes", [collocations.SHARD_BYTES, 5_000])
def test_collocations_equal_their_statement(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    rows = some_texts()
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(rows, columns=["lang", "text"]))
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, phrase string")
    got = collocations.collocations(docs.repartition(3))
    assert got.count() > 100
    assert_same(got, con, collocations.DOCUMENT_COLLOCATIONS_SQL)


def test_a_shard_counts_phrases_within_pieces():
    shard = collocations.Shard(b"a b\na b\nb c\nc\n")
    found = {phrase: n for length, first, counts, _ in shard.phrases()
             for phrase, n in zip(shard.texts(first, length).to_pylist(), counts)}
    assert found == {"a": 2, "b": 3, "c": 2, "a b": 2, "b c": 1}


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", "a b " * 3)]])
def test_tables_without_frequent_phrases(spark, rows):
    assert collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).collect() == []
