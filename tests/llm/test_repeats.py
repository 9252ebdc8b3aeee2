"""Tests for suffix arrays and repeated substring removal against brute-force references."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    write_texts,
)
from treeline.llm.queries import repeated_passages
from treeline.llm.repeats import remove_repeated_substrings
from treeline.llm.suffix_array import _induce, compute_permuted_lcp, suffix_array


def reference_remove_repeats(texts, min_length):
    """Yield the original size in bytes, removed spans and retained bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [text[i : i + min_length] for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for text, windows in zip(texts, windows_by_doc):
        removed_mask = np.zeros(len(text), bool)
        for start in (i for i, window in enumerate(windows) if counts[window] > 1):
            removed_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.item)
            if is_removed
        ]
        retained = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield len(text), [(run[0], run[-1] + 1) for run in runs], retained


@pytest.mark.parametrize("symbols", [1, 2, 3, 40, 5000])
@pytest.mark.parametrize(
    "size, repeats", [(0, 1), (1, 1), (9, 1), (5, 60), (700, 3), (2500, 1)]
)
def test_suffix_array_and_lcp_match_brute_force(symbols, size, repeats):
    text = [
        *np.random.default_rng(size).integers(1, symbols + 1, size).tolist() * repeats,
        0,
    ]
    suffixes = suffix_array(np.array(text, np.int32))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, plcp = compute_permuted_lcp(np.array(text, np.int32), suffixes)
    for prev_start, start in zip(suffixes, suffixes[1:]):
        assert predecessors[start] == prev_start
        assert plcp[start] == len(
            os.path.commonprefix([text[prev_start:], text[start:]])
        )


def test_duplicate_substrings_are_sorted_once():
    data = random_text(random.Random(6), 1500, 20).encode() + b"\0"
    with patch("treeline.llm.suffix_array._induce", wraps=_induce) as induce_spy:
        suffixes = suffix_array(np.frombuffer(data, np.uint8).astype(np.int32))
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    # Distinct substrings are sorted first. Only the last two induction passes scan the full text.
    scan_lengths = [len(call.args[0]) for call in induce_spy.call_args_list]
    assert scan_lengths[0] < len(data) / 10
    assert scan_lengths.count(len(data)) == 2


@pytest.mark.parametrize("largest", [2**16 - 2, 2**16 - 1, 2**16, 2**18])
def test_suffix_array_handles_long_input_with_large_symbols(largest):
    symbols = np.random.default_rng(7).choice([1, 2, largest - 1, largest], 400_000)
    text = np.append(symbols, 0).astype(np.int32)
    # Every suffix of this text has a unique 32-symbol prefix, so sorting by it is sufficient.
    expected = np.lexsort([np.roll(text, -offset) for offset in reversed(range(32))])
    assert np.array_equal(suffix_array(text), expected)


def test_finds_all_repeats_with_small_shards_and_skewed_anchors(spark):
    rng = random.Random(4)
    passage = random_text(rng, 12)
    original = random_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, 9)} {passage[: rng.randrange(20, 70)]}{random_text(rng, 9)}"
            for _ in range(150)
        ),
        *(apply_random_edits(rng, original, 6) for _ in range(3)),
        *("a" * size for size in (30, 200)),
        "b" * 30,
        "c" * 31,
        "xy" * 16,
        f"{random_text(rng, 60_000, 10**6)} {passage}",
    ]
    duplicate_text = random_text(rng, 20)
    rows = [
        *enumerate(texts),
        (None, original),
        (None, random_text(rng, 30)),
        (3, duplicate_text),
        (3, duplicate_text),
    ]
    expected = reference_remove_repeats([text for _, text in rows], 30)
    assert_rows_equal(
        [
            (doc_id, size, [tuple(span) for span in spans], retained)
            for doc_id, size, spans, retained in remove_repeated_substrings(
                make_documents_df(spark, rows), 30, 4000
            ).collect()
        ],
        [(doc_id, *row) for (doc_id, _), row in zip(rows, expected)],
    )


def test_query_removes_repeats_of_at_least_400_bytes(spark, tmp_path):
    rng = random.Random(5)
    short, long, split = (rng.randbytes(200).hex()[:size] for size in (399, 400, 400))
    texts = [
        f"<{short}>",
        f"({short})",
        f"é{long}!",
        f"{long}?{long}",
        split,
        split[:200],
        split[200:],
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in enumerate(
            reference_remove_repeats([*texts, None], 400)
        )
    ]
    assert [row[2] for row in expected] == [0, 0, 400, 800, 0, 0, 0, 0]
    assert_rows_equal(
        repeated_passages(spark, write_texts(spark, tmp_path, [*texts, None])), expected
    )
