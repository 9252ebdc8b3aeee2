"""The helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from treeline.llm.arrays import Words, rebatch_by_size
from treeline.llm.parcels import scatter, compress_columns, gather, decompress_columns

LONGS = st.lists(st.integers(-(2**63), 2**63 - 1))
TEXTS = st.lists(st.text("ab\x00é \t\n\x0b\x0c\r\x1c", max_size=40).map(str.encode))


@settings(max_examples=200)
@given(LONGS, st.lists(st.floats(allow_nan=False)))
def test_packing_loses_nothing(longs, floats):
    columns = [
        np.array(longs, np.int64),
        np.array(floats),
        np.array(sorted(longs), np.int64),
    ]
    assert [
        column.tolist() for column in decompress_columns(compress_columns(columns))
    ] == [longs, floats, sorted(longs)]


def test_replies_line_up_with_dealt_records():
    destinations = np.array([7, 0, 7, 300, 0])
    values = np.arange(5)
    replies = [[column * 10] for _, _, (column,) in scatter(destinations, 0, [values])]
    assert gather(destinations, replies)[0].tolist() == [0, 10, 20, 30, 40]


@settings(max_examples=200)
@given(TEXTS)
def test_equal_words_and_no_others_share_a_hash(texts):
    texts = [*texts, b"12345678abcdefghABCDEFGH 12345678ABCDEFGHabcdefgh"]
    words = Words.of(texts)
    split = [word for text in texts for word in text.split()]
    hashes = words.hashes().tolist()
    assert words.per_text.tolist() == [len(text.split()) for text in texts]
    assert len(set(hashes)) == len(set(split)) == len(set(zip(hashes, split)))


def test_portions_keep_all_rows_in_order():
    texts = ["", "a" * 50, "b", "cc", "", "d" * 7, "e"]
    batches = [
        pa.record_batch({"text": texts[at : at + 3]}) for at in range(0, len(texts), 3)
    ]
    found = [rows["text"].to_pylist() for rows in rebatch_by_size(batches, "text", 8)]
    assert found == [texts[:2], texts[2:6], texts[6:]]
