"""Tests for hash-threshold source mixing against a reference that sorts by hash."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, write_table
from treeline.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    with_repeat_counts,
)
from treeline.llm.queries import source_mix


def test_excess_budget_is_redistributed_until_targets_are_within_caps(spark, tmp_path):
    # The weights are 3, 1, 2, 3, 1. Of the 1,500-word budget, "B" is capped at 20 and "é" at 0.
    # Redistribution pushes "b" over its cap of 580, so "a" and null split the remaining 900 evenly.
    word_counts = {"B": 10, "a": 400, "b": 290, "é": 0, None: 300}
    targets = {"B": 20, "a": 450, "b": 580, "é": 0, None: 450}
    rows = [
        (None, "é"),
        ("\t", "a"),
        *(("w\nw ", s) for s, n in word_counts.items() for _ in range(n // 2)),
    ]
    document_rows = [
        (i, text, None, source, None) for i, (text, source) in enumerate(rows)
    ]
    sampled_words = Counter()
    for row in source_mix(
        spark, write_table(spark, tmp_path, "documents", document_rows)
    ).collect():
        source = rows[row.doc_id][1]
        assert (row.source_size, row.target) == (
            word_counts[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
    assert sampled_words == targets


def test_hash_thresholds_yield_nested_samples_closest_to_target(spark, many_tasks):
    rng = random.Random(10)
    rows = [
        (i, rng.choice(["hot", "hot", "cold", None]), rng.randrange(1, 900))
        for i in range(30_000)
    ]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    budgets = [0.01, 0.4, 1.5, 3.0]
    planned_df = with_repeat_counts(
        sizes_df,
        plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [3, 1, 2]), budgets),
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("row.doc_id", "seed"), 1).alias("order")
    mixes_pdf = planned_df.select(
        "row.*", "budget", "target", "repeats", sort_key
    ).toPandas()

    for _, mix in mixes_pdf.sort_values("order").groupby(
        ["source", "budget"], dropna=False
    ):
        target, cumulative_sizes = mix["target"].iloc[0], accumulate(
            [*mix["size"]] * 2, initial=0
        )
        assert mix["repeats"].is_monotonic_decreasing
        assert abs(mix["size"] @ mix["repeats"] - target) == min(
            abs(size - target) for size in cumulative_sizes
        )
    repeats = mixes_pdf.pivot(index="doc_id", columns="budget", values="repeats")
    assert (repeats.diff(axis=1).fillna(0) >= 0).all(axis=None) and (
        repeats[3.0] == 2
    ).all()


def test_upsampled_rows_are_unchanged(spark):
    rows = [(None, "a b", "x"), (1, "c", "x"), (1, "c", "x"), (2, "d " * 200_000, "x")]
    docs_df = make_documents_df(
        spark, [*rows, (3, "e", "unweighted")], ", source string"
    )
    weights_df = spark.createDataFrame([("x", 1)], "source string, weight int")
    mixed_df = apply_mix(
        docs_df, plan_mix(compute_document_sizes(docs_df), weights_df, [5.0]), 5.0
    )
    assert_rows_equal(mixed_df, [(*row, *CONFLICTING_COLUMNS) for row in rows * 2])
