"""A text classifier based on supervised subword embeddings.

Words, word bigrams and each word's character n-grams are hashed to learned embeddings. A text is
represented by the mean of its embeddings, and a softmax layer gives the class probabilities, as in
Joulin et al., "Bag of tricks for efficient text classification".

In each epoch, every task runs stochastic gradient descent (SGD) on its shard of the examples,
starting from the broadcast weights, and the results are averaged. The model size is fixed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
)
from treeline.llm.corpus import utf8_bytes, store, join_metadata
from treeline.sources.scratch import scratch_scope

MAX_TRAINING_TEXTS = 12_000
GRAM_LENGTHS = (3, 4, 5)

_BATCH_BYTES = 2_000_000
# Per-task weights are split into this many parts and averaged on the executors.
_NUM_PARTS = 64
_END_OF_TEXT = b" </s>"
# Damping limits the step size for texts with very many features. The output matrix uses a lower
# learning rate because every step updates it.
_DAMPING = 1e-3
_OUTPUT_LEARNING_RATE = 0.1


class SubwordFeatures:
    """Hashed features for a batch of texts. Word features are computed once per distinct word."""

    def __init__(self, texts: Sequence[bytes], num_buckets: int):
        words = Words.of([text + _END_OF_TEXT for text in texts])
        hashes = words.hashes()
        self._text_offsets = lengths_to_offsets(words.per_text)
        # A text's first word always follows an end-of-text token, regardless of the previous text.
        self._pairs = _hash_to_bucket(mix64(np.roll(hashes, 1)) + hashes, num_buckets)

        unique_hashes, self._word_at = np.unique(hashes, return_inverse=True)
        occurrence_idx = np.empty(len(unique_hashes), np.int64)
        occurrence_idx[self._word_at] = np.arange(len(hashes))
        vocab_bytes = words.data[
            concat_ranges(
                words.starts[occurrence_idx], words.lengths[occurrence_idx] + 1
            )
        ]
        vocab_bytes[lengths_to_offsets(words.lengths[occurrence_idx] + 1)[1:] - 1] = (
            ord(" ")
        )
        self._features, counts = _word_features(
            vocab_bytes.tobytes(), unique_hashes, num_buckets
        )
        self._word_offsets = lengths_to_offsets(counts)

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean of `vectors` over each text's features."""
        word_sums = np.add.reduceat(
            vectors.take(self._features, axis=0), self._word_offsets[:-1]
        )
        token_sums = word_sums.take(self._word_at, axis=0) + vectors.take(
            self._pairs, axis=0
        )
        starts = self._text_offsets[:-1]
        counts = np.add.reduceat(np.diff(self._word_offsets)[self._word_at] + 1, starts)
        return np.add.reduceat(token_sums, starts) / counts[:, None]

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct features and their relative frequencies."""
        features_per_word = np.diff(self._word_offsets)
        for start, stop in zip(self._text_offsets, self._text_offsets[1:]):
            word_ids = self._word_at[start:stop]
            word_features = self._features[
                concat_ranges(self._word_offsets[word_ids], features_per_word[word_ids])
            ]
            features, counts = np.unique(
                np.append(word_features, self._pairs[start:stop]), return_counts=True
            )
            yield features, (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class Classifier:
    """One embedding per hash bucket, and an output matrix mapping mean embeddings to logits."""

    embeddings: np.ndarray
    output: np.ndarray

    def probability(self, spark: SparkSession, label: int = 1) -> Column:
        """Return a column with the probability of `label`, based only on the full `text`.

        A null or empty text is scored as just the end-of-text token. Identical texts get identical
        scores.
        """
        broadcast_logits = spark.sparkContext.broadcast(
            self.embeddings.astype(float) @ self.output
        )

        @F.arrow_udf("double")
        def predict(texts: pa.Array) -> pa.Array:
            logits = broadcast_logits.value
            mean_logits = [
                SubwordFeatures(batch["text"].to_pylist(), len(logits)).means(logits)
                for batch in rebatch_by_size(
                    [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
                )
            ]
            return pa.array(
                _softmax(np.concatenate([logits[:0], *mean_logits]))[:, label]
            )

        return predict(utf8_bytes())

    def descend(self, examples: pa.Table, learning_rates: np.ndarray) -> "Classifier":
        """Return a new classifier after one SGD step per (`text`, `label`) example, in order."""
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        learning_rates = iter(learning_rates.tolist())
        for batch in rebatch_by_size(examples.to_batches(), "text", _BATCH_BYTES):
            batch_features = SubwordFeatures(batch["text"].to_pylist(), len(embeddings))
            for (features, freqs), label, lr in zip(
                batch_features, batch["label"].to_pylist(), learning_rates
            ):
                vectors = embeddings.take(features, axis=0)
                mean = freqs @ vectors
                error = _softmax(mean @ output)
                error[label] -= 1
                # Normalize so that the mean embedding moves equally far for long and short texts.
                step_sizes = lr * freqs / (freqs @ freqs + _DAMPING)
                embeddings[features] = vectors - np.outer(step_sizes, output @ error)
                output -= (
                    lr
                    * _OUTPUT_LEARNING_RATE
                    * np.outer(mean, error)
                    / (1 + mean @ mean)
                )
        return Classifier(embeddings, output)


@scratch_scope()
def train(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    classes: int = 2,
    max_texts: int = MAX_TRAINING_TEXTS,
    buckets: int = 1 << 18,
    dimensions: int = 8,
    epochs: int = 4,
    learning_rate: float = 0.5,
    tasks: int = 6,
) -> Classifier:
    """Train on the documents whose `label` in `labels_df` is between 0 and `classes` - 1.

    At most `max_texts` documents are sampled by a hash of `doc_id`. Null ids and invalid labels
    are ignored. Duplicate ids are deduplicated by taking the minimum label and text. With no
    training examples, the model predicts a uniform distribution for every text.
    """
    valid_labels_df = (
        labels_df.filter(F.col("label").between(0, classes - 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = store(
        matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )
    labeled_df = join_metadata(
        documents_df.select("doc_id", "text"), sampled_labels_df, "doc_id", "inner"
    )
    examples_df = store(
        labeled_df.groupBy("doc_id", "label").agg(F.min(utf8_bytes()).alias("text"))
    )

    output = np.random.default_rng(0).normal(size=(dimensions, classes))
    output -= output.mean(axis=1, keepdims=True)
    output /= np.linalg.norm(output, axis=0)
    model = Classifier(
        np.zeros((buckets, dimensions), np.float32), output.astype(np.float32)
    )
    for epoch, lr_range in enumerate(
        pairwise(np.linspace(learning_rate, 0, epochs + 1))
    ):
        epoch_df = examples_df.withColumn("turn", F.xxhash64("doc_id", F.lit(epoch)))
        model = _train_epoch(model, epoch_df, tasks, *lr_range)
    return model


def _train_epoch(
    model: Classifier,
    examples_df: DataFrame,
    tasks: int,
    start_lr: float,
    end_lr: float,
) -> Classifier:
    broadcast_weights = examples_df.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.output)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        learning_rates = np.linspace(start_lr, end_lr, len(shard), endpoint=False)
        local_model = Classifier(*broadcast_weights.value).descend(
            shard.sort_by("turn"), learning_rates
        )
        parts = np.array_split(
            np.append(local_model.embeddings, local_model.output), _NUM_PARTS
        )
        return pa.table(
            {"part": range(_NUM_PARTS), "values": [part.tobytes() for part in parts]}
        )

    def average_weights(group: pa.Table) -> pa.Table:
        values = [
            np.frombuffer(raw, np.float32)
            for raw in sorted(group["values"].to_pylist())
        ]
        return pa.table(
            {"part": group["part"][:1], "values": [np.mean(values, 0).tobytes()]}
        )

    shards = examples_df.withColumn("task", F.pmod("turn", F.lit(tasks))).groupBy(
        "task"
    )
    local_weights_df = shards.applyInArrow(train_shard, "part long, values binary")
    averaged = (
        local_weights_df.groupBy("part")
        .applyInArrow(average_weights, local_weights_df.schema)
        .toArrow()
    )
    broadcast_weights.destroy()
    if not len(averaged):
        return model
    values = np.frombuffer(
        b"".join(averaged.sort_by("part")["values"].to_pylist()), np.float32
    )
    embeddings, output = np.split(values, [model.embeddings.size])
    return Classifier(
        embeddings.reshape(-1, len(model.output)), output.reshape(model.output.shape)
    )


def _word_features(
    vocab_bytes: bytes, word_hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened features of the words in `vocab_bytes` and the feature count per word.

    Each word must be followed by a space. Its features are its hash from `word_hashes` and the
    character n-grams of the word padded with a space on each side.
    """
    text = " " + vocab_bytes.decode(errors="replace") + " " * max(GRAM_LENGTHS)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    size = len(text) - max(GRAM_LENGTHS) - 1
    starts = np.flatnonzero(~in_word[:size])

    features = np.full((size, 1 + len(GRAM_LENGTHS)), -1, np.int32)
    features[starts, 0] = _hash_to_bucket(word_hashes, num_buckets)
    hashes = code_points[:size] * GOLDEN_GAMMA
    valid_mask = np.ones(size, bool)
    counts = np.ones(len(starts), np.int64)
    for length in range(2, max(GRAM_LENGTHS) + 1):
        hashes = (hashes + code_points[length - 1 :][:size]) * GOLDEN_GAMMA
        if length in GRAM_LENGTHS:
            column = 1 + GRAM_LENGTHS.index(length)
            features[:, column] = np.where(
                valid_mask, _hash_to_bucket(hashes, num_buckets), -1
            )
            counts += np.add.reduceat(valid_mask, starts, dtype=np.int64)
        valid_mask &= in_word[length - 1 :][:size]
    return features[features >= 0], counts


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
