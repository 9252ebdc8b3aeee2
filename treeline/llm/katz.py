"""Train a Katz backoff n-gram model and score texts with it.

With c* the Good-Turing discounted count, and h' the context h without its first word:

    P(w | h) = c*(h w) / c(h)        if h w was seen
             = alpha(h) P(w | h')    otherwise
    alpha(h) = (1 - sum of P(v | h)) / (1 - sum of P(v | h')), over the words v seen after h

The probabilities for every context therefore sum to one. The probability mass discounted from
unigrams is assigned to the unknown word.

The model consists of three tables partitioned by shard: `words`, `counts` and `weights`. N-grams
are sharded by their last two words, which avoids skew from frequent words and co-locates an n-gram
with those it backs off to. Texts are split into chunks, and each distinct n-gram is counted or
looked up once per chunk. A task holds one chunk or one shard, and the model is never shuffled.

N-grams are stored as columns of word ids, last word first. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
)
from treeline.llm.corpus import utf8_bytes, store
from treeline.llm.parcels import (
    SHUFFLE_MESSAGE_SCHEMA,
    Columns,
    ShuffleMessage,
    to_record_batch,
    scatter,
    concat_columns,
    decode_messages,
    read_partition,
    shuffle_and_process,
    produce_messages,
    gather,
    write_partitions,
)
from treeline.operators.combine import union_all
from treeline.sources.filesystem import Location
from treeline.sources.scratch import create_scratch_dir, scratch_scope

ReceivedMessages = Iterable[tuple[int, Columns]]

# Largest count that Good-Turing discounting applies to; larger counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Minimum discount subtracted from every n-gram count, so that no word has zero probability.
FALLBACK_DISCOUNT = 0.01

CHUNK_BYTES = 8_000_000
SHARD_TOKENS = 1_500_000

# Hashes reserved for the start and end tokens of a text. `_START` is also the start token's id.
_START, _END = 0, 1

_SUMMARY_SCHEMA = (
    "order int, shards long, tokens long, types long, tallies array<array<long>>"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, add_one_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model whose tables are stored in `folder`.

    `tokens` is the number of training tokens and `types` is the vocabulary size.
    `tallies[n - 1][c]` is the number of n-grams seen exactly c times (the counts of counts).
    """

    folder: str
    order: int
    shards: int
    tokens: int = 0
    types: int = 0
    tallies: list[list[int]] | None = None

    def freed(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount c - c* for each n-gram count of the given order."""
        return compute_discounts(self.tallies[order - 1])[
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
        ]

    def unknown_probability(self) -> float:
        """Return the probability mass discounted from unigrams, or 1 if no tokens were seen."""
        count_of_counts = self.tallies[0][: MAX_DISCOUNTED_COUNT + 1]
        total_discount = compute_discounts(self.tallies[0]) @ [
            *count_of_counts,
            self.types - sum(count_of_counts),
        ]
        return total_discount / self.tokens if self.tokens else 1.0


def compute_discounts(count_of_counts: list[int]) -> np.ndarray:
    """Return c - c* for each count c up to `MAX_DISCOUNTED_COUNT`, then one value for larger counts.

    Uses `FALLBACK_DISCOUNT` where the data is too sparse for Katz's formula to give a c* between
    0 and c.
    """
    discounts = np.full(MAX_DISCOUNTED_COUNT + 2, FALLBACK_DISCOUNT)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if count_of_counts[count] and count_of_counts[1] > cutoff_mass:
            good_turing = (
                (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
            )
            discount = (count - good_turing) / (1 - cutoff_mass / count_of_counts[1])
            if FALLBACK_DISCOUNT < discount < count:
                discounts[count] = discount
    return discounts


def train(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> KatzModel:
    """Count all n-grams in the `text` column and write the model to a new `folder`.

    Each text is tokenized into words, with A-Z lowercased, followed by an end token. A null or
    empty text yields only the end token, and duplicate rows are counted each time. Empty input
    gives a model that treats every token as unknown. `chunk_bytes` and `shard_tokens` bound task
    memory and do not affect the model; increase them with executor memory, as larger chunks and
    shards shuffle fewer rows.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = documents.sparkSession
    folder = (
        Location(spark, folder).uri if folder else create_scratch_dir(spark, "model")
    )
    with scratch_scope():
        chunks, chunk_ids, total_tokens = _tokenize_into_chunks(documents, chunk_bytes)
        model = KatzModel(folder, order, total_tokens // shard_tokens + 1)

        word_counts = produce_messages(
            chunk_ids, partial(_emit_word_counts, model, chunks)
        )
        write_partitions(
            shuffle_and_process(word_counts, _merge_word_counts), f"{folder}/words"
        )
        word_responses = shuffle_and_process(
            word_counts, partial(_look_up_words, model)
        )
        ngram_counts = shuffle_and_process(
            word_responses, partial(_count_ngrams, model, chunks)
        )
        write_partitions(
            shuffle_and_process(ngram_counts, _merge_ngram_counts), f"{folder}/counts"
        )

    shard_ids = spark.range(model.shards, numPartitions=model.shards)
    model = _with_totals(model, shard_ids)
    context_sums = produce_messages(shard_ids, partial(_sum_by_context, model))
    write_partitions(
        shuffle_and_process(context_sums, partial(_compute_backoff_weights, model)),
        f"{folder}/weights",
    )
    spark.createDataFrame([astuple(model)[1:]], _SUMMARY_SCHEMA).write.parquet(
        f"{folder}/summary"
    )
    return model


def load_model(spark: SparkSession, folder: str) -> KatzModel:
    """Load the model that `train` wrote to `folder`."""
    summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
    return KatzModel(Location(spark, folder).uri, *summary)


def score(
    documents: DataFrame,
    model: KatzModel,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    passes: int = 2,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `add_one_score` and `score` for each row.

    `score` is the log10 probability of the whole text, and is always finite. `add_one_score` is a
    baseline from a unigram model with add-one smoothing. A null or empty text is scored as its end
    token. Rows are scored independently, so ids may be duplicated or null. The chunks are split
    across `passes` jobs to reduce peak shuffle disk usage. If the input is much larger than the
    model, several tasks serve lookups for each shard, each handling about `shard_tokens` tokens.
    """
    spark = documents.sparkSession
    output_dirs = [create_scratch_dir(spark, "scores") for _ in range(passes)]
    results = []
    with scratch_scope():
        chunks, chunk_ids, total_tokens = _tokenize_into_chunks(documents, chunk_bytes)
        tasks_per_shard = total_tokens // (passes * model.shards * shard_tokens) + 1

        def score_chunk(responses: pa.Table) -> pa.Table:
            return _score_chunk(model, chunks, responses)

        for pass_index, output_dir in enumerate(output_dirs):
            pass_chunk_ids = chunk_ids.filter(
                F.pmod(F.hash("to"), F.lit(passes)) == pass_index
            )
            requests = produce_messages(
                pass_chunk_ids, partial(_emit_word_counts, model, chunks)
            )
            word_responses = shuffle_and_process(
                requests, partial(_look_up_words, model), tasks_per_shard
            )
            requests = shuffle_and_process(
                word_responses, partial(_request_ngrams, model, chunks)
            )
            ngram_responses = shuffle_and_process(
                requests, partial(_look_up_ngrams, model), tasks_per_shard
            )
            scores = (
                word_responses.union(ngram_responses)
                .groupBy("to")
                .applyInArrow(score_chunk, _SCORE_SCHEMA)
            )
            results.append(store(scores, output_dir))
    return union_all(results)


def _tokenize_into_chunks(
    documents: DataFrame, chunk_bytes: int
) -> tuple[str, DataFrame, int]:
    """Write the texts as token chunks. Return the table path, chunk ids and total token count."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, rows in enumerate(
            rebatch_by_size(batches, "text", chunk_bytes), first_chunk_id
        ):
            yield to_record_batch([(chunk_id, 0, _TokenChunk.encode(rows))])

    spark = documents.sparkSession
    table_path = f"{create_scratch_dir(spark, 'chunks')}/chunks"
    texts = documents.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    write_partitions(texts.mapInArrow(encode, SHUFFLE_MESSAGE_SCHEMA), table_path)
    stored = spark.read.schema(SHUFFLE_MESSAGE_SCHEMA).parquet(table_path)
    return table_path, stored.select("to"), stored.agg(F.sum("records")).first()[0] or 0


class _TokenChunk:
    """A batch of texts, each wrapped in start and end tokens, as indices into the sorted `words`."""

    def __init__(self, table_path: str, number: int):
        columns = read_partition(table_path, number)
        self.tokens, self.words, self.lengths, self.doc_ids, self.null_ids = columns

    @staticmethod
    def encode(rows: pa.Table) -> Columns:
        words = Words.of([text.lower() for text in rows["text"].to_pylist()])
        lengths = words.per_text + 2
        offsets = lengths_to_offsets(lengths)
        hashes = np.full(offsets[-1], _END)
        hashes[offsets[:-1]] = _START
        hashes[concat_ranges(offsets[:-1] + 1, words.per_text)] = words.hashes().view(
            np.int64
        )
        first_rows, tokens = _factorize_rows([hashes])
        vocabulary = hashes[first_rows]
        doc_ids = rows["doc_id"]
        return [
            tokens,
            vocabulary,
            lengths,
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(),
        ]

    def word_facts(self, model: KatzModel, responses: ReceivedMessages) -> Columns:
        """Gather the shards' lookup results into columns aligned with `words`."""
        return gather(self.words % model.shards, (columns for _, columns in responses))

    def grams(self, word_ids: np.ndarray, order: int) -> tuple[Columns, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the one ending at each position.

        N-grams at the beginning of a text are left-padded with the start token.
        """
        # Chunk-local ranks preserve the sort order of the ids and need fewer bits.
        first_rows, ranks = _factorize_rows([word_ids])
        sorted_ids = word_ids[first_rows]
        columns = [ranks.astype(np.int32)[self.tokens]]
        starts = lengths_to_offsets(self.lengths)[:-1]
        for _ in range(order - 1):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][starts] = columns[0][starts]
        first_positions, ngram_indices = _factorize_rows(columns)
        return [
            sorted_ids.take(column.take(first_positions)) for column in columns
        ], ngram_indices


class _NgramShard:
    """A trie of one shard's n-grams, in which each n-gram is the child of its suffix.

    Each list is indexed by order - 1. `firsts` holds each node's first row index in `grams`.
    """

    def __init__(self, model: KatzModel, number: int):
        empty_columns = [np.zeros(0, np.int64)] * (model.order + 2)
        columns = read_partition(f"{model.folder}/counts", number) or empty_columns
        *self.grams, counts, word_counts = columns
        self.firsts = []
        self.parents = []
        self.counts = []
        is_run_start = np.zeros(len(counts), bool)
        node = np.zeros(len(counts), np.int64)
        for column in self.grams:
            is_run_start |= run_start_mask(column)
            self.firsts.append(np.flatnonzero(is_run_start))
            self.parents.append(node[self.firsts[-1]])
            self.counts.append(np.add.reduceat(counts, self.firsts[-1]))
            node = np.cumsum(is_run_start) - 1
        self.counts[0] = word_counts[self.firsts[0]]

    def find(self, ngrams: Columns) -> Columns:
        """Return the node index of each n-gram's suffix at every order, or -1 if not found."""
        nodes, node = [], 0
        for query_ids, column, first_rows, parents in zip(
            ngrams, self.grams, self.firsts, self.parents
        ):
            radix = max(column.max(initial=0), query_ids.max(initial=0)) + 1
            node_keys = parents * radix + column[first_rows]
            query_keys = node * radix + query_ids
            node = np.searchsorted(node_keys, query_keys)
            node[np.append(node_keys, -radix - 1)[node] != query_keys] = -1
            nodes.append(node)
        return nodes


def _factorize_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct record in sorted order, and the inverse indices.

    Sorting integers is several times faster than an argsort. Each row is therefore packed into one
    integer: its rank so far, as many more bits of its record as fit, and its row index.
    """
    rows = np.arange(len(columns[0]))
    if len(rows) < 2:
        return rows, rows.copy()
    row_bits = (len(rows) - 1).bit_length()
    keys, free_bits, reordered = np.zeros(len(rows), np.int64), 63 - row_bits, False

    def sort_and_rank() -> np.ndarray:
        np.left_shift(keys, row_bits, out=keys)
        np.bitwise_or(keys, rows, out=keys).sort()
        np.bitwise_and(keys, (1 << row_bits) - 1, out=rows)
        is_run_start = run_start_mask(np.right_shift(keys, row_bits, out=keys))
        keys[0], keys[1:] = 0, is_run_start[1:]
        np.cumsum(keys, out=keys)
        return is_run_start

    for column in columns:
        min_value = int(column.min())
        remaining_bits = (int(column.max()) - min_value).bit_length()
        while remaining_bits:
            if not free_bits:
                sort_and_rank()
                free_bits = 63 - row_bits - int(keys[-1]).bit_length()
                reordered = True
            bits = min(remaining_bits, free_bits)
            remaining_bits = remaining_bits - bits
            free_bits = free_bits - bits
            digits = np.subtract(
                column.take(rows) if reordered else column, min_value, dtype=np.int64
            )
            digits >>= remaining_bits
            digits &= (1 << bits) - 1
            keys <<= bits
            keys |= digits
    is_run_start = sort_and_rank()
    inverse = np.empty(len(rows), np.int64)
    inverse[rows] = keys
    return rows[is_run_start], inverse


def _home(model: KatzModel, ngrams: Columns) -> np.ndarray:
    if len(ngrams) == 1:
        return ngrams[0] % model.shards
    bigram_hashes = mix64(
        ngrams[0].view(np.uint64) * GOLDEN_GAMMA + ngrams[1].view(np.uint64)
    )
    return ((bigram_hashes >> 32) * np.uint64(model.shards) >> 32).view(np.int64)


def _emit_word_counts(
    model: KatzModel, chunks: str, number: int
) -> Iterator[ShuffleMessage]:
    chunk = _TokenChunk(chunks, number)
    return scatter(
        chunk.words % model.shards, number, [chunk.words, np.bincount(chunk.tokens)]
    )


def _merge_word_counts(
    shard: int, messages: ReceivedMessages
) -> Iterator[ShuffleMessage]:
    """Sum and rank a shard's word counts, so that frequent words get small ids, which pack well."""
    hashes, counts = concat_columns(columns for _, columns in messages)
    words, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)
    ranking = np.lexsort((-totals, words != _START))
    yield shard, 0, [words, np.argsort(ranking), totals[ranking]]


def _load_vocabulary(model: KatzModel, shard: int) -> Columns:
    """Load a shard's sorted word hashes, their ranks, and the count for each rank."""
    return read_partition(f"{model.folder}/words", shard) or [np.zeros(0, np.int64)] * 3


def _load_backoff_weights(model: KatzModel, shard: int) -> Columns:
    """Load log10 alpha for a shard's contexts of each order, appending 0 for unseen contexts."""
    stored = read_partition(f"{model.folder}/weights", shard) or [[]] * (
        model.order - 1
    )
    return [np.append(weights, 0.0) for weights in stored]


def _look_up_words(
    model: KatzModel, shard: int, requests: ReceivedMessages
) -> Iterator[ShuffleMessage]:
    """Look up each word's id and count, plus its backoff weight if the model is fully trained."""
    words, ranks, counts = _load_vocabulary(model, shard)
    stats = [
        np.append(counts, 0),
        *(_load_backoff_weights(model, shard)[:1] if model.tallies else []),
    ]
    padded_words = np.append(words, 0)
    padded_ranks = np.append(ranks, len(words))
    for chunk_id, (hashes, _) in requests:
        indices = np.searchsorted(words, hashes)
        rank = np.where(
            padded_words[indices] == hashes, padded_ranks[indices], len(words)
        )
        yield chunk_id, shard, [
            rank * model.shards + shard,
            *(stat[rank] for stat in stats),
        ]


def _count_ngrams(
    model: KatzModel, chunks: str, number: int, responses: ReceivedMessages
) -> Iterator[ShuffleMessage]:
    chunk = _TokenChunk(chunks, number)
    word_ids, word_counts = chunk.word_facts(model, responses)
    ngrams, ngram_indices = chunk.grams(word_ids, model.order)
    last_word_counts = np.empty(len(ngrams[0]), np.int64)
    last_word_counts[ngram_indices] = word_counts[chunk.tokens]
    return scatter(
        _home(model, ngrams),
        number,
        [*ngrams, np.bincount(ngram_indices), last_word_counts],
    )


def _merge_ngram_counts(
    shard: int, messages: ReceivedMessages
) -> Iterator[ShuffleMessage]:
    *ngrams, counts, word_counts = concat_columns(columns for _, columns in messages)
    first_rows, inverse = _factorize_rows(ngrams)
    totals = np.bincount(inverse, counts).astype(np.int64)
    yield shard, 0, [
        *(column[first_rows] for column in ngrams),
        totals,
        word_counts[first_rows],
    ]


def _with_totals(model: KatzModel, shard_ids: DataFrame) -> KatzModel:
    """Return the model with `tokens`, `types` and `tallies` aggregated across all shards."""
    n_bins = MAX_DISCOUNTED_COUNT + 2

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (n for batch in batches for n in batch.column(0).to_pylist()):
            shard = _NgramShard(model, shard_id)
            word_counts = _load_vocabulary(model, shard_id)[2]
            counts_by_order = [word_counts[1:] if shard_id == _START else word_counts]
            for counts, first_rows in zip(shard.counts[1:], shard.firsts[1:]):
                counts_by_order.append(counts[shard.grams[0][first_rows] != _START])
            count_of_counts = [
                np.bincount(counts[counts < n_bins], minlength=n_bins)
                for counts in counts_by_order
            ]
            values = np.concatenate(
                [[counts_by_order[0].sum(), len(counts_by_order[0])], *count_of_counts]
            )
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    per_shard = shard_ids.mapInArrow(summarize_shards, "place long, value long")
    sums = dict(per_shard.groupBy("place").sum("value").collect())
    tokens, types, *flat_counts = (sums[index] for index in range(len(sums)))
    count_of_counts = np.reshape(flat_counts, (-1, n_bins)).tolist()
    return replace(model, tokens=tokens, types=types, tallies=count_of_counts)


def _sum_by_context(model: KatzModel, number: int) -> Iterator[ShuffleMessage]:
    """Emit this shard's per-context sums of discounts and of discounted lower-order counts."""
    shard = _NgramShard(model, number)
    for length in range(1, model.order):
        not_start = shard.grams[0][shard.firsts[length]] != _START
        contexts = [
            words[shard.firsts[length][not_start]]
            for words in shard.grams[1 : length + 1]
        ]
        suffix_counts = shard.counts[length - 1][shard.parents[length][not_start]]
        first_rows, inverse = _factorize_rows(contexts)
        discount_sums = np.bincount(
            inverse, model.freed(length + 1, shard.counts[length][not_start])
        )
        suffix_sums = np.bincount(
            inverse, suffix_counts - model.freed(length, suffix_counts)
        )
        contexts = [words[first_rows] for words in contexts]
        yield from scatter(
            _home(model, contexts), length, [*contexts, discount_sums, suffix_sums]
        )
    # A shard whose n-grams all end a text receives no other messages, but still needs its weights.
    yield number, 0, [np.zeros(0)]


def _compute_backoff_weights(
    model: KatzModel, number: int, messages: ReceivedMessages
) -> Iterator[ShuffleMessage]:
    shard = _NgramShard(model, number)
    counts = [_load_vocabulary(model, number)[2], *shard.counts[1:-1]]
    weights = [np.zeros(len(order_counts)) for order_counts in counts]
    for length, group in groupby(filter(itemgetter(0), messages), itemgetter(0)):
        *contexts, discount_sums, suffix_sums = concat_columns(
            columns for _, columns in group
        )
        nodes = contexts[0] // model.shards if length == 1 else shard.find(contexts)[-1]
        discount_sums = np.bincount(nodes, discount_sums)
        suffix_sums = np.bincount(nodes, suffix_sums)
        seen = np.flatnonzero(discount_sums)
        suffix_total = model.tokens
        if length > 1:
            suffix_total = shard.counts[length - 2][shard.parents[length - 1][seen]]
        alpha = (discount_sums[seen] / counts[length - 1][seen]) / (
            (suffix_total - suffix_sums[seen]) / suffix_total
        )
        weights[length - 1][seen] = np.log10(alpha)
    yield number, 0, weights


def _request_ngrams(
    model: KatzModel, chunks: str, number: int, responses: ReceivedMessages
) -> Iterator[ShuffleMessage]:
    chunk = _TokenChunk(chunks, number)
    ngrams = chunk.grams(chunk.word_facts(model, responses)[0], model.order)[0]
    return scatter(_home(model, ngrams), number, ngrams)


def _look_up_ngrams(
    model: KatzModel, number: int, requests: ReceivedMessages
) -> Iterator[ShuffleMessage]:
    """Emit the counts, then the backoff weights, of each n-gram's suffixes of two or more words."""
    shard = _NgramShard(model, number)
    chunk_ids, queries = zip(*requests)
    nodes = shard.find(concat_columns(queries))[1:]
    stats = [
        np.append(counts, 0)[node] for counts, node in zip(shard.counts[1:], nodes)
    ]
    stats += [
        weights[node]
        for weights, node in zip(_load_backoff_weights(model, number)[1:], nodes)
    ]
    offsets = lengths_to_offsets([len(ngrams[0]) for ngrams in queries])
    for chunk_id, start, stop in zip(chunk_ids, offsets, offsets[1:]):
        yield chunk_id, model.shards + number, [stat[start:stop] for stat in stats]


def _score_chunk(model: KatzModel, chunks: str, responses: pa.Table) -> pa.Table:
    chunk = _TokenChunk(chunks, responses["to"][0].as_py())
    is_word_response = responses["tag"].to_numpy() < model.shards
    word_ids, word_counts, word_weights = chunk.word_facts(
        model, decode_messages(responses.filter(is_word_response))
    )
    ngrams, ngram_indices = chunk.grams(word_ids, model.order)
    shard_ids = _home(model, ngrams)
    stats = gather(
        shard_ids,
        (
            columns
            for _, columns in decode_messages(responses.filter(~is_word_response))
        ),
    )
    counts = [word_counts, *stats[: model.order - 1]]
    weights = [word_weights, *stats[model.order - 1 :]]

    def get_values(
        values_by_order: Columns, order: int, positions: np.ndarray
    ) -> np.ndarray:
        return values_by_order[order - 1][
            (chunk.tokens if order == 1 else ngram_indices)[positions]
        ]

    def log_probability(order: int, positions: np.ndarray) -> np.ndarray:
        count = get_values(counts, order, positions)
        seen, result = count > 0, np.empty(len(positions))
        if order == 1:
            total, result[~seen] = model.tokens, np.log10(model.unknown_probability())
        else:
            total = get_values(counts, order - 1, positions[seen] - 1)
            unseen = positions[~seen]
            backoff = get_values(weights, order - 1, unseen - 1)
            result[~seen] = backoff + log_probability(order - 1, unseen)
        result[seen] = np.log10((count[seen] - model.freed(order, count[seen])) / total)
        return result

    n_tokens = chunk.lengths - 1
    positions = concat_ranges(lengths_to_offsets(chunk.lengths)[:-1] + 1, n_tokens)
    tokens = chunk.tokens[positions]
    doc_offsets = lengths_to_offsets(n_tokens)[:-1]
    add_one_log_probs = np.log10((word_counts + 1) / (model.tokens + model.types + 1))
    return pa.table(
        {
            "doc_id": pa.array(chunk.doc_ids, mask=chunk.null_ids > 0),
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(np.sign(word_counts)[tokens], doc_offsets),
            "add_one_score": np.add.reduceat(add_one_log_probs[tokens], doc_offsets),
            "score": np.add.reduceat(
                log_probability(model.order, positions), doc_offsets
            ),
        }
    )
