"""Token files against the tokenizer itself, and packing as an exact round trip."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fanforge.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
PLAIN = Tokenizer.from_file(PATH)
TEXTS = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a\nb", "a\n\nb", "a \n b", "a\n", "it's 'x' I'll", "tab\tx \t y",
         "nul\0 x\0y", "<|endoftext|> plain", "a  <|endoftext|>  b", "é à  ü x  y", "\x1c a\x1cb", "日本 語", "🙂 🙂🙂", "1 22 333", "... ,, (\"'s",
         "word " * 20_000, "same", "same"]


def plain(texts):
    return [e.ids for e in PLAIN.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@given(st.lists(st.integers(0, 2**32 - 1), max_size=300), st.integers(0, 32))
def test_packing_is_exact(values, bits):
    ids = np.array([v >> bits for v in values], np.uint32)
    assert (token_files.unpack(*token_files.pack(ids)) == ids).all()


def test_a_block_can_be_read_alone():
    ids = np.random.default_rng(3).integers(0, 50_000, 3 * token_files.BLOCK_IDS + 7).astype(np.uint32)
    data, starts = token_files.pack(ids)
    assert len(starts) == 4
    assert (token_files.unpack_block(data, starts[2]) == ids[2 * token_files.BLOCK_IDS:3 * token_files.BLOCK_IDS]).all()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t\0\x1c aB'sé.,1<|", max_size=30))
def test_pieces_give_the_ids_of_the_whole_text(text):
    ids, counts = token_files.encoder(PATH, 7)([b" a ", text.encode(), b"\n b"])
    want = [i + [7] for i in plain([" a ", text, "\n b"])]
    assert np.frombuffer(ids, "<u4").tolist() == sum(want, []) and counts.tolist() == [*map(len, want)]


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(900 - i, t, None, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, shard string").repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    got = sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "ids")).collect()))
    want, start = [], 0
    for key, text, *_ in sorted(rows):
        ids = np.array(plain([text])[0] + [token_files.END_ID], "<u4")
        want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None)]])
def test_empty_table_and_repeated_rows(spark, tmp_path, rows):
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids"))
    assert sorted(r.start for r in got.collect()) == list(range(len(rows)))
