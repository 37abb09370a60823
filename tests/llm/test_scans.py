"""Benchmark passages, licence notices, secrets and token counts against plain searches."""

import os
import random
import re

import pytest

from fanforge.llm import decontamination, licenses, secrets, token_counts

SCHEMA = "doc_id long, text string, found string, item_id int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)


def brute_force(texts, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    found = []
    for text in texts:
        w, hit, names = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        found.append((len(w), len(hit), sorted(names - {None})))
    return found


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_passages_equal_a_plain_search(spark, pass_bytes):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["a", "of", "the", "tree", "é", "42", "river"]) for _ in range(n))
    items = [("1", some(14)), ("2", "Short item"), ("3", some(30)), ("4", None), ("5", "..."), (None, some(12)),
             ("2", "Short item"), ("10", "a"), ("6", some(11))]
    texts = [None, "", "?!", items[0][1].upper(), f"x {items[2][1]}, {items[2][1]}", "a short, ITEM short item", "b",
             some(400), items[5][1], "the " * 500, " ".join(t for _, t in items if t)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.passages(frame(spark, texts), benchmark, pass_bytes=pass_bytes).select(
        "doc_id", "passages.n_words", decontamination.hit_words(decontamination.F.col("passages")), "passages.items")
    assert [tuple(r)[1:] for r in sorted(got.collect())] == brute_force(texts, items)


def test_empty_benchmark_finds_nothing(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.passages(frame(spark, ["a b c"]), empty).first().passages.spans == []


def test_license_phrases_and_fuzzy_notices(spark):
    texts = ["All rights reserved. CC-BY cc by", "Lisensed under the Apache Licence, Version 2", None, "",
             "licensed under the apache license " * 300, "the licensed apache under license"]
    found = licenses.license_notices(licenses.F.col("text"))
    got = [r.f for r in frame(spark, texts).select("doc_id", found.alias("f")).orderBy("doc_id").collect()]
    assert [(p.label, p.word) for p in got[0].phrases] == [("cc-by", 3), ("cc-by", 5), ("reserved", 0)]
    assert [(n.label, n.start, n.end) for n in got[1].notices] == [("apache", 0, 5)]
    assert 0.9 < got[1].notices[0].similarity < 1
    assert (got[2].n_words, got[2].phrases, got[2].notices) == (0, [], []) == (got[3].n_words, [], [])
    assert len(got[4].notices) == 300 and got[5].notices == []


def test_a_notice_with_errors_stays_beside_an_exact_one():
    wanted = licenses.notice("mozilla public license", "mpl")
    line = b" mozilla publik license mozilla public license mozila public license "
    assert licenses.fuzzy_spans(line, wanted) == [(1, 23, 1), (24, 46, 0), (47, 68, 1)]


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = ['password = "hunter22" é token:abc', "AKIA" + "Z9" * 8, "id " + "0f" * 12 + " " + "f" * 23, None, "",
             "secret: token: abcdefgh", "key q7Zp0LmX9vRt2KcW8yBn4HsD end", "sha256: q7Zp0LmX9vRt2KcW8yBn4HsD",
             "5f0c3c1e-58c1-4b0a-9a53-0f4f4c1f9b11", "internationalization-of-applications"]
    found = secrets.secrets(secrets.F.col("text"))
    got = [[tuple(s) for s in r.f] for r in frame(spark, texts).select("doc_id", found.alias("f")).orderBy("doc_id").collect()]
    known = [[s for s in spans if s[0] != "random"] for spans in got]
    assert known == [[("assign", 0, 20)], [("access", 0, 20)], [("hex", 3, 27)]] + [[]] * 7
    assert got[3:] == [[], [], [], [("random", 4, 28)], [], [], []]


def test_random_letters_of_one_case_are_secrets_and_long_words_are_not(spark):
    # The random strings are made up for the test.
    keys = ["qzvkxwjpfgtbnhyrmdcl", "XQZJVKWPFHGTYBNRMDCLSKQZ", "Wqzjxkvpfhgtybnrmdclsk"]
    words = ["counterrevolutionaries", "INTERNATIONALIZATION", "Donaudampfschifffahrtsgesellschaft", "Anticonstitutionnellement",
             "DATENSCHUTZGRUNDVERORDNUNG", "TERMS_AND_CONDITIONS_OF_USE", "usr/local/share/applications"]
    found = frame(spark, keys + words).select("doc_id", secrets.secrets(secrets.F.col("text")).alias("f")).orderBy("doc_id")
    assert [[tuple(s) for s in r.f] for r in found.collect()] == [[("random", 0, len(k))] for k in keys] + [[]] * len(words)


def test_token_counts_equal_greedy_matching(spark):
    pieces = [b"a", b"ab", b"abcde", b"bcd", b" ab", b"cdx", b"dd"] + [bytes([b]) for b in range(256)]
    matcher = token_counts.LongestMatch(iter(pieces))

    def greedy(word):
        n = 0
        while word:
            word = word[max(len(p) for p in pieces if word.startswith(p)):]
            n += 1
        return n

    rng = random.Random(1)
    for _ in range(2_000):
        word = bytes(rng.choice(b"abcdx ") for _ in range(rng.randrange(12)))
        assert matcher.count(word) == greedy(word), word
    got = frame(spark, [None, " \n", "the the", "x " * 5_000]).select(
        "doc_id", token_counts.token_counts(token_counts.F.col("text")).alias("n")).orderBy("doc_id").collect()
    assert [tuple(r.n) for r in got] == [(0, 0), (0, 0), (2, 2), (5_000, 5_000)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for scan in (licenses.license_notices, secrets.secrets, token_counts.token_counts):
        assert empty.select(scan(empty.text)).collect() == []
