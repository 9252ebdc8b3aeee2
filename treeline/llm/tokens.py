"""Tokenize texts into chunks of token IDs using a tokenizer file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from treeline.llm.arrays import lengths_to_offsets, rebatch_by_size, concat_ranges
from treeline.llm.corpus import text_or_empty

REMEMBERED_WORDS = 1_000_000

_CHUNK_BYTES = 5_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's 42,\tsay  THE\nnaïve (reader)."
_SEPARATOR = "~"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the result into chunks of at most `max_tokens`.

    Each chunk has `doc_id`, its index `piece`, its token offset `start`, its `length`, and `ids`
    as little-endian uint32 values. A null or empty text produces only `end_id`, and invalid UTF-8
    is replaced with U+FFFD. Every row is a separate document, even if its ID is null or duplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(
                batch["text"].combine_chunks()
            )
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _cut(
                batch["doc_id"].combine_chunks(),
                ids_with_eos,
                np.diff(offsets) + 1,
                max_tokens,
            )
        pa.default_memory_pool().release_unused()

    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word, provided whitespace produces no tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *per_word_ids = self._each([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._by_word = full_text_ids == list(chain(*per_word_ids))
        # These cache containers can grow without being copied.
        self._words = pa.chunked_array([[]], pa.string())
        self._offsets = array("i", [0])
        self._ids = array("I")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the `len(texts) + 1` offsets that delimit the texts."""
        if not self._by_word:
            ids = _to_token_id_array(self._each(texts.to_pylist()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        cached_ids = pa.ListArray.from_arrays(
            np.asarray(self._offsets), np.asarray(self._ids)
        )
        ids = cached_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any misses."""
        if len(self._words) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            num_retained = REMEMBERED_WORDS // 2
            self._words = self._words[:num_retained]
            del (
                self._ids[self._offsets[num_retained] :],
                self._offsets[num_retained + 1 :],
            )
        matches = pc.index_in(self._words, words).combine_chunks()
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        uncached_words = words.take(miss_indices)
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            encoded = self._together(
                uncached_words.slice(start, _WORDS_PER_CALL).to_pylist()
            )
            self._offsets.frombytes(
                (encoded.offsets.to_numpy()[1:] + len(self._ids)).tobytes()
            )
            self._ids.frombytes(encoded.values.to_numpy().tobytes())
        self._words = pa.chunked_array([*self._words.chunks, uncached_words])
        return cache_indices

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode words in a single call for speed, or individually if the separator is ambiguous."""
        ids, separator_ids = self._each(
            [f" {_SEPARATOR} ".join([*words, ""]), _SEPARATOR]
        )
        ids = np.array(ids, np.uint32)
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else []
        )
        if len(word_ends) != len(words):
            return _to_token_id_array(self._each(words))
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))

    def _each(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]


def _to_token_id_array(id_lists: list[list[int]]) -> pa.ListArray:
    return pa.array(id_lists, pa.list_(pa.uint32()))


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // max_tokens)
    row_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.minimum(
        token_counts[row_indices] - chunk_indices * max_tokens, max_tokens
    )
    buffers = [
        (4 * lengths_to_offsets(lengths)).astype(np.int32),
        ids.astype("<u4", copy=False),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(row_indices), [None, *map(pa.py_buffer, buffers)]
            ),
        }
    )
