"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from math import log10
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    random_text,
    split_words,
    write_texts,
)
from treeline.llm import katz
from treeline.llm.queries import katz_scores

START = "the start"
END = "the end"
UNKNOWN = "any other word"


def tokenize_text(text):
    return [*split_words(lower_ascii(text)), END]


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.events(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        self.tallies = defaultdict(Counter)
        for context, next_word_counts in self.after.items():
            self.tallies[len(context)].update(next_word_counts.values())

    def events(self, text):
        tokens = [START] * (self.order - 1) + tokenize_text(text)
        positions = range(self.order - 1, len(tokens))
        return [(tuple(tokens[i - self.order + 1 : i]), tokens[i]) for i in positions]

    def discounted(self, count, context):
        count_freqs = self.tallies[len(context)]
        if count <= 5 and count_freqs[1] > 6 * count_freqs[6]:
            correction = 6 * count_freqs[6] / count_freqs[1]
            ratio = (
                (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
                - correction
            ) / (1 - correction)
            if 0 < ratio * count < count - katz.FALLBACK_DISCOUNT:
                return ratio * count
        return count - katz.FALLBACK_DISCOUNT

    def probability(self, context, word):
        next_word_counts = self.after.get(context, Counter())
        if word in next_word_counts:
            return (
                self.discounted(next_word_counts[word], context)
                / next_word_counts.total()
            )
        backoff_mass = 1 - sum(
            self.probability(context, seen) for seen in next_word_counts
        )
        if not context:
            return backoff_mass
        lower_order_mass = 1 - sum(
            self.probability(context[1:], seen) for seen in next_word_counts
        )
        return backoff_mass / lower_order_mass * self.probability(context[1:], word)

    def row(self, text):
        counts = self.after[()]
        tokens = tokenize_text(text)
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(
                log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
            sum(log10(self.probability(*ngram)) for ngram in self.events(text)),
        )


def make_corpus(seed, num_docs):
    rng = random.Random(seed)
    return [random_text(rng, rng.randrange(60), 400) for _ in range(num_docs)]


@pytest.mark.parametrize("order", [2, 4])
def test_chunked_and_sharded_model_matches_reference(spark, order):
    train_texts = [
        *make_corpus(1, 80),
        *EDGE_CASE_TEXTS,
        *["ri ri ri mo"] * 30,
        "mo " * 3000,
    ]
    model = katz.train(
        make_documents_df(spark, enumerate(train_texts)),
        order,
        chunk_bytes=2500,
        shard_tokens=900,
    )
    rows = [
        *enumerate([*make_corpus(2, 20), *train_texts[::7], *EDGE_CASE_TEXTS]),
        (None, "ri new"),
        *[(-3, "ri")] * 2,
    ]
    reference = ReferenceKatz(train_texts, order)
    assert model.shards > 5
    assert_rows_equal(
        katz.score(
            make_documents_df(spark, rows),
            model,
            chunk_bytes=1500,
            shard_tokens=50,
            passes=1,
        ),
        [(doc_id, *reference.row(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 1025])
@pytest.mark.parametrize(
    "bits", [[0], [64], [3, 0, 5], [26, 27], [24, 24, 24], [64, 64, 64, 64]]
)
def test_factorize_rows_returns_sorted_uniques_and_inverse_for_any_bit_width(
    size, bits
):
    rng, columns = random.Random(size), []
    for width in bits:
        min_value = -(2**width // 2)
        values = [
            min_value,
            min_value + 2**width - 1,
            *(min_value + 2**bit for bit in range(width)),
        ]
        columns.append(rng.choices(values, k=size))
    records = list(zip(*columns))
    first_indices, inverse = katz._factorize_rows(
        [np.array(column, np.int64) for column in columns]
    )
    assert first_indices.tolist() == [
        records.index(record) for record in sorted(set(records))
    ]
    assert [records[i] for i in first_indices[inverse]] == records


def test_chunk_extracts_ngrams_without_slow_indirect_sorts():
    table = pa.table({"doc_id": [1, 2], "text": [b"ri mo ri MO ri", b""]})
    with (
        patch.object(np, "unique", side_effect=AssertionError),
        patch.object(np, "argsort", side_effect=AssertionError),
        patch.object(katz, "read_partition", lambda *_: katz._TokenChunk.encode(table)),
    ):
        chunk = katz._TokenChunk("chunks", 0)
        word_ids = np.empty(len(chunk.words), np.int64)
        word_ids[chunk.tokens] = [0, 9, 4, 9, 4, 9, 7, 0, 7]
        ngrams, ngram_indices = chunk.grams(word_ids, 2)
    assert list(zip(*ngrams)) == [(0, 0), (4, 9), (7, 0), (7, 9), (9, 0), (9, 4)]
    assert ngram_indices.tolist() == [0, 4, 1, 5, 1, 5, 3, 0, 2]


def test_next_word_probabilities_sum_to_one():
    reference = ReferenceKatz(make_corpus(1, 40), 3)
    for context in [
        *(c for c in list(reference.after)[:30] if len(c) == 2),
        ("never", "ri"),
    ]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_count():
    count_freqs = [0, 1000, 300, 150, 90, 60, 45]
    assert katz.compute_discounts(count_freqs)[1:6] @ np.array(
        count_freqs[1:6]
    ) == pytest.approx(1000)


def test_query_holds_out_one_fold(spark, tmp_path):
    texts = [*make_corpus(3, 70), *EDGE_CASE_TEXTS]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    reference = ReferenceKatz(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], 3
    )
    rows = [reference.row(text) for text in texts]
    assert_rows_equal(
        katz_scores(spark, write_texts(spark, tmp_path, texts)),
        [
            (i, held_out[i], *row[:2], reference.after[()].total(), *row[2:])
            for i, row in enumerate(rows)
        ],
    )


def test_handles_empty_input_and_reloads_saved_model(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    model_dir = str(tmp_path / "a model")
    model = katz.train(empty_df, folder=model_dir)
    assert katz.load_model(spark, model_dir) == model
    assert katz.score(empty_df, model, passes=1).count() == 0
    assert_rows_equal(
        katz.score(make_documents_df(spark, [(1, "a b")]), model, passes=1),
        [(1, 3, 0, 0.0, 0.0)],
    )
