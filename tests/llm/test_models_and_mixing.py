"""Language and quality models on held-out texts, and the mix of sources on small rows."""

import random

import numpy as np
import pytest

from fanforge.llm import language, mixing, quality

SCHEMA = "doc_id long, text string, lang string, source string, score double"
# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "ver", "eit"], "cc": ["é", "oux", "tion", "ai"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, 60), lang, None, 0.0) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, "aa", None, None), (101, "12 34!", "aa", None, None), (102, sentence(rng, "bb", 50_000), None, None, None),
           (103, "€", None, None, None), (104, "", None, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    samples = language.language_samples(docs.where("doc_id < 30 or doc_id >= 100"))
    got = {r.doc_id: r for r in docs.select("doc_id", "lang", language.language(docs.text, samples).alias("f")).collect()}
    assert all(got[i].f.lang_pred == got[i].lang and got[i].f.accepted for i in range(30, 60))
    assert [got[i].f.lang_pred for i in range(100, 105)] == ["und", "und", "bb", "und", "und"]
    assert not got[100].f.accepted and 0 <= got[102].f.score <= 1
    assert docs.limit(1).select(language.language(docs.text, []).alias("f")).first().f.lang_pred == "und"


def test_languages_are_learned_from_whole_texts(spark):
    rng = random.Random(5)
    header = sentence(rng, "aa", 300)
    rows = [(i, header + " " + sentence(rng, lang, 1_000), lang, None, 0.0) for i, lang in enumerate(["bb", "cc"] * 10)]
    samples = language.language_samples(spark.createDataFrame(rows, SCHEMA))
    docs = spark.createDataFrame([(i, sentence(rng, lang, 40), lang) for i, lang in enumerate(["bb", "cc"] * 10)],
                                 "doc_id long, text string, lang string")
    got = docs.select("lang", language.language(docs.text, samples).alias("f")).collect()
    assert all(r.f.lang_pred == r.lang and r.f.accepted for r in got)


def test_texts_in_no_learned_language_are_rejected(spark):
    rng = random.Random(3)
    # Made-up text of random letters.
    noise = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n))
    rows = [(i, sentence(rng, lang, 60), lang, None, 0.0) for i, lang in enumerate(list(SYLLABLES) * 10)]
    samples = language.language_samples(spark.createDataFrame(rows, SCHEMA))
    texts = [noise(n) for n in (50, 100, 500, 5_000) for _ in range(10)] + ["ka", "x", "lo ung", "12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("doc_id", language.language(docs.text, samples).accepted).orderBy("doc_id").collect()
    assert [r[1] for r in got] == [False] * 40 + [True] * 3 + [False]  # short texts with letters cannot be judged


def test_grades_of_unseen_texts(spark):
    rng = random.Random(4)
    text = lambda g: sentence(rng, "aa", 40) + (" | $$ !! " * 10 if g == 1 else " nasty" if g == 0 else "")
    marks = [rng.randrange(3) for _ in range(400)]
    model = quality.fit([text(g).encode() for g in marks], np.array(marks))
    assert (np.diff(model.thresholds) >= 0).all()
    docs = spark.createDataFrame([(g, text(g)) for g in (0, 1, 2) * 20] + [(9, None), (9, "")], "grade int, text string")
    got = docs.select("grade", quality.grades(docs.text, model).alias("f")).collect()
    assert all(abs(r.f.expected_grade - r.grade) < 0.5 for r in got if r.grade < 9)
    assert [r.f.expected_grade is None for r in got if r.grade == 9] == [True, False]
    assert quality.fit([], np.array([], np.int64)).reach(np.zeros(1)).tolist() == [[0.5]]


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(0, 40), None, rng.choice(["a", "b", "b", "b", "c", None]), 0.0) for i in range(600)]
    rows += [(700, None, None, "tiny", None), (701, "one two", None, "tiny", None), (702, "", None, "void", None)] + rows[:3]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = lambda df: sorted(tuple(r) for r in mixing.mixed(df, mixing.word_count(df.text)).select(
        "doc_id", "source", "mix.*").collect())
    got = mix(docs)
    assert got == mix(docs.repartition(7)) and len(got) == len(rows)
    sizes, targets, taken = {}, {}, {}
    for _, source, size, source_size, target, words, shards in got:
        sizes[source], targets[source] = source_size, target
        taken[source] = taken.get(source, 0) + words
        assert words == size * len(shards) <= 3 * size and set(shards) <= set(range(16))
    # Weights 1, 2, 3, 1, 2, 3 in the order a, b, c, tiny, void, null; tiny and void are full.
    share = (sum(sizes.values()) - 6) / (1 + 2 + 3 + 3)
    full = {s for s in ("a", "b", "c", None) if targets[s] == 3 * sizes[s]}
    assert targets["tiny"] == 6 and targets["void"] == 0
    assert full or all(abs(targets[s] - w * share) < 1e-6 for s, w in (("a", 1), ("b", 2), ("c", 3), (None, 3)))
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    assert max(abs(taken[s] - targets[s]) for s in targets) < 20  # half of the longest text


@pytest.mark.parametrize("sizes, targets", [
    ([100, 200], [100, 200]), ([100, 200, 300], [100, 200, 300]), ([100] * 6, [50, 100, 150] * 2), ([10, 200, 300], [30, 192, 288])])
def test_targets_of_sources_that_fill_up_together(spark, sizes, targets):
    rows = spark.createDataFrame(list(zip("abcdef", sizes)), "source string, source_size long")
    assert [r.target for r in mixing.source_targets(rows).orderBy("source").collect()] == pytest.approx(targets)


def test_empty_mix(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mixed(empty, mixing.word_count(empty.text)).collect() == []
