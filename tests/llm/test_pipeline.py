"""End-to-end test of the five-stage pipeline, and empty-input tests for the queries."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    write_table,
)
from treeline.llm import queries
from treeline.llm.corpus import TABLE_SCHEMAS


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(17)
    clean_texts = [random_text(rng, 150, 10**4) for _ in range(40)]
    dirty_texts = [
        clean_texts[0].replace(" ", "\t"),
        apply_random_edits(rng, clean_texts[1], 1),
        clean_texts[2].upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, None, "ab"[i % 2], None)
        for i, text in enumerate([*clean_texts, *dirty_texts])
    ]
    packed = corpus_pipeline.run(
        spark, write_table(spark, tmp_path, "documents", rows)
    ).collect()
    # With weights 3 and 1, source "a" hits the 2x cap, leaving enough budget to sample "b" at 1x.
    assert Counter(row.doc_id for row in packed) == {i: 2 - i % 2 for i in range(40)}
    assert len({(row.sequence_id, row.offset) for row in packed}) == 60


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for table_name in TABLE_SCHEMAS:
        write_table(spark, data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.repeated_passages,
        queries.url_verdicts,
        queries.rule_verdicts,
        queries.quality_scores,
        queries.exact_copies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
