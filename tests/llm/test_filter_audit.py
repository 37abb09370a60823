"""The filter audit against its statement, and bit counts against plain ones."""

import duckdb
import numpy as np
import pandas as pd

from fanforge.llm import filter_audit

from ..compare import assert_same

WORDS = " ".join(f"w{i}" for i in range(200))
# (doc_id, text, source): texts that fail one filter, several or none, and copies across sources.
DOCUMENTS = [
    (1, WORDS, "a"), (2, WORDS, "a"), (3, WORDS, "b"), (4, "", "b"), (5, None, None), (6, " \t\n", ""), (7, "word " * 400, "a"),
    (8, WORDS + " #", "b"), (9, "ABC " + WORDS, "a"), (10, "É" * 49 + "A", None), (11, "É" * 50 + "A", "c"), (12, "x | y", "a"),
    (13, WORDS.upper(), "c"), (14, "\x1c" + WORDS, "c"), (15, "Word word " * 100, "c"), (16, "x" * 300_000, "a"), (17, "", "a"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (5, 1, None), (7, None, 1), (9, 1, 1), (99, 1, 1)]


def audit(spark, docs, labels):
    return filter_audit.filter_audit(spark.createDataFrame(docs, "doc_id long, text string, source string, failed string"),
                                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_audit_equals_its_statement(spark):
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(DOCUMENTS, columns=["doc_id", "text", "source"]))
    con.register("labels", pd.DataFrame(LABELS, columns=["doc_id", "quality", "toxic"]).astype("Int64"))
    got = audit(spark, [(*d, "clash") for d in DOCUMENTS], LABELS)
    assert got.count() == 4 * 120 * 5
    assert_same(got, con, filter_audit.DOCUMENT_FILTER_AUDIT_SQL)


def test_missing_and_repeated_keys(spark):
    rows = [(None, "same", "a", ""), (3, "same", "a", ""), (3, "same", "a", ""), (None, "own", "a", ""), (None, "own", "a", "")]
    first = audit(spark, rows, [(3, 1, 0), (3, 0, 0)]).where("filter_order = 'EABCD'").orderBy("step").first()
    assert (first.kept, first.removed, first.good_lost) == (4, 1, 0)


def test_empty_tables(spark):
    assert audit(spark, [], LABELS).count() == 0
    assert audit(spark, [(1, "a", "s", "")], []).count() == 600


def test_bit_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 5, 1000):
        words = rng.integers(0, 1 << 32, size, np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]
