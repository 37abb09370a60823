"""Packed sequences: every id in its place, and as few sequences as possible."""

import os
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fanforge.llm import packing
from fanforge.llm.token_ids import encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
PLAIN = Tokenizer.from_file(PATH)
TEXTS = [None, "", "\n", "A b", "it's 'x' I'LL", "two  spaces\tand\x1ctab", "<|endoftext|> x", "É é 日本 語", "word " * 5_000,
         "w" * 9_000, "same text", "same text", *(f"text {i} " * (i % 17) for i in range(120))]


def fewest(lengths, room):
    """The least number of sequences, by trying every assignment."""
    return min(len(set(a)) for a in product(range(len(lengths)), repeat=len(lengths))
               if max(np.bincount(a, lengths)) <= room) if lengths else 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_small_groups_are_packed_as_well_as_possible(lengths):
    sequence = packing.pack(np.array(lengths), 12)
    assert np.bincount(sequence, lengths).max() <= 12
    best = fewest(lengths, 12)
    assert packing.fewest(np.array(lengths), 12) <= best == len(set(sequence.tolist()))


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6])
    many = np.tile(lengths, 40)
    assert packing.best_fit(lengths, 60).max() == 3 and set(packing.pack(lengths, 60).tolist()) == {0, 1, 2}
    sequence = packing.pack(many, 60)
    assert np.bincount(sequence, many).max() == 60 and len(set(sequence.tolist())) <= packing.best_fit(many, 60).max() + 1


@settings(max_examples=50, deadline=None)
@given(st.lists(st.sampled_from([*" \n\t\0\x1c\x85́ aBΣ'sé.,1<|", "<|endoftext|>"]), max_size=30).map("".join))
def test_pieces_give_the_ids_of_the_whole_text(text):
    ids, counts = encoder(PATH, 7)([b"a ", text.encode(), b"\nb"])
    plain = [PLAIN.encode(t, add_special_tokens=False).ids + [7] for t in ("a ", text, "\nb")]
    assert np.frombuffer(ids, "<u4").tolist() == sum(plain, []) and counts.tolist() == [*map(len, plain)]


@pytest.mark.parametrize("group_pieces", [20, packing.GROUP_PIECES])
def test_sequences_hold_every_id_once(spark, group_pieces):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length int, piece string")
    got = packing.packed(docs.repartition(3), group_pieces=group_pieces).collect()
    want, total = {}, 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        for at in range(0, len(ids), 2048):
            want[i, at // 2048] = (at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
    if group_pieces > len(TEXTS):
        assert len(sequences) == -(-total // 2048)


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None), (1, "a"), (1, "a")]])
def test_empty_table_and_repeated_rows(spark, rows):
    got = packing.packed(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and len({r.sequence_id for r in got}) == min(1, len(rows))
