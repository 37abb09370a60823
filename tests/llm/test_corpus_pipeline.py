"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline
from fanforge.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def some_text(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, text, None, source, len(text)) for i, text, source in rows], SCHEMA)


def test_one_row_of_each_component_stays(spark):
    a, b, c, d, e = map(some_text, range(5))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (7, d), (8, e)]
    kept = corpus_pipeline.remove_near_duplicates(spark, frame(spark, [(*r, "s") for r in rows]).repartition(3), "")
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted([(1, a), (2, b), (0, c), (7, d), (8, e)])


def test_token_files_follow_the_shuffled_shards(spark):
    docs = frame(spark, [(i, some_text(i), "ab"[i % 10 == 0]) for i in range(300)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "").localCheckpoint()
    written = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    order = [r.doc_id for r in written]
    assert order == [r.doc_id for r in mixed.orderBy("shard", "place").collect()]
    assert len(order) > len(set(order))  # source b is repeated
    assert sum(x == y for x, y in zip(order, order[1:])) < 5 and sum(x < y for x, y in zip(order, order[1:])) < 200


def test_more_words_make_more_shards(spark):
    docs = frame(spark, [(i, some_text(i), "a") for i in range(300)])
    shards = mixing.mixed(docs, mixing.word_count(docs.text), shard_words=300).selectExpr("explode(mix.shards) as s")
    assert shards.distinct().count() > 32
