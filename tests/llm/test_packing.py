"""Tests for tokenization and packing against the reference tokenizer and exhaustive search."""

import random
import zlib
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from treeline.llm import tokens
from treeline.llm.packing import (
    best_fit_decreasing,
    pack_pieces,
    reduce_instance,
    assemble_sequences,
)
from treeline.llm.queries import VOCABULARY_FILE, build_packing_layout

EDGE_CASE_TOKENIZER_TEXTS = [
    "a ~ b~ ~~",
    "<|endoftext|> x<|startoftext|>",
    "e \u0301 ΟΔΟΣ Σ",
    " it 's\u2003İ ",
]


def expand_batch_lengths(batches):
    patterns = (pattern for pattern, repeats in batches for _ in range(repeats))
    return [
        [length for length, count in pattern for _ in range(count)]
        for pattern in patterns
    ]


@cache
def fewest_sequences(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    candidate_bins = [*free_space, capacity]
    next_states = (
        [*free_space[:i], free - lengths[0], *free_space[i + 1 :]]
        for i, free in enumerate(candidate_bins)
    )
    return min(
        fewest_sequences(lengths[1:], capacity, (*sorted(state),))
        for state in next_states
        if min(state) >= 0
    )


def test_reduction_preserves_optimal_sequence_count():
    rng, fixed_chunk_counts = random.Random(11), set()
    for _ in range(600):
        lengths = sorted(
            (rng.randint(rng.choice([1, 6]), 24) for _ in range(8)), reverse=True
        )
        fixed, counts = reduce_instance(np.bincount(lengths, minlength=31))
        fixed, remaining = (
            expand_batch_lengths(fixed),
            np.repeat(np.arange(31), counts).tolist(),
        )
        assert sorted(sum(fixed, remaining), reverse=True) == lengths
        assert len(fixed) + fewest_sequences(
            (*remaining[::-1],), 30
        ) == fewest_sequences((*lengths,), 30)
        assert all(sum(sequence) <= 30 for sequence in fixed)
        fixed_chunk_counts |= {*map(len, fixed)}
    assert fixed_chunk_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(12)
    for _ in range(100):
        lengths, free_space = [int(50 ** rng.random()) for _ in range(150)], []
        for length in sorted(lengths, reverse=True):
            if not any(free >= length for free in free_space):
                free_space.append(50)
            free_space[
                free_space.index(min(free for free in free_space if free >= length))
            ] -= length
        packed = expand_batch_lengths(
            best_fit_decreasing(np.bincount(lengths, minlength=51))
        )
        assert sorted(50 - sum(sequence) for sequence in packed) == sorted(free_space)
        assert sorted(sum(packed, [])) == sorted(lengths)


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 700)
    tokenizer_json = Path(tokens.get_tokenizer_path(name)).read_text()
    rng = random.Random(13)
    encoder = tokens.CachingEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for texts in [
        EDGE_CASE_TOKENIZER_TEXTS,
        EDGE_CASE_TEXTS[1:],
        *([random_text(rng, 900, 10**5), ""] for _ in range(4)),
    ]:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_every_chunk_is_assigned_to_a_sequence(spark, many_tasks):
    rng = random.Random(14)
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(VOCABULARY_FILE))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TOKENIZER_TEXTS,
        *("a " * n for n in (4095, 4096, 20_000)),
        *["b " * 700] * 40,
    ]
    rows = [
        *enumerate([*texts, *(random_text(rng, rng.randrange(900)) for _ in range(60))])
    ]
    rows += [(None, "nameless"), rows[-1]]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk)) for i, chunk in chunks
        ]

    layout = (
        build_packing_layout(make_documents_df(spark, rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert_rows_equal([row[:5] for row in layout], expected)
    for _, chunks in groupby(layout, lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert layout[-1].sequence_id <= sum(row.length for row in layout) // 4096 + 1


def test_assembled_sequences_contain_chunk_token_ids(spark):
    docs_df = make_documents_df(spark, [(1, "a a a a a"), (2, "a")])
    chunks_df = tokens.tokenize_and_chunk(
        docs_df, tokens.get_tokenizer_path(VOCABULARY_FILE), 4, end_id=1
    )
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pack_pieces(chunks_df, 4)).collect()
    ]
    assert sorted((ids == 1).tolist() for ids in sequences) == [
        [False] * 4,
        [False, True] * 2,
    ]
    with pytest.raises(ValueError, match="no length from 1 to 3"):
        pack_pieces(chunks_df, 3)
