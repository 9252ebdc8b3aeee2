"""Tests for exact deduplication against hand-computed results."""

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df
from treeline.llm.exact_dedup import (
    drop_exact_duplicates,
    label_duplicates,
    find_candidate_ids,
)
from treeline.llm.queries import exact_copies
from treeline.llm.sql import EXACT_DUPLICATES_SQL

LONG = "long " * 100_000

# Input doc_id and text, then the expected canonical ID, duplicate group size and keep flag.
CASES = [
    (4, "a  b", 2, 3, False),
    (2, "a\t\r\n b", 2, 3, True),
    (None, "a\x0bb", 2, 3, False),
    (5, "a b ", 5, 1, True),
    (6, "a\u00a0b", 6, 1, True),
    (7, "A b", 7, 1, True),
    (8, None, 8, 2, True),
    (9, "", 8, 2, False),
    (9, "another text under the same id", 9, 1, True),
    (10, LONG + "x", 10, 2, True),
    (10, LONG + "x", 10, 2, False),
    (11, LONG + "y", 11, 1, True),
    (None, "nameless", None, 1, True),
]


def test_labels_duplicates(spark, many_tasks):
    labelled_df = label_duplicates(
        make_documents_df(spark, [case[:2] for case in CASES])
    )
    assert_rows_equal(labelled_df, [(case[0], *case[2:]) for case in CASES])


def test_deduplication_preserves_retained_rows(spark):
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, [case[:2] for case in CASES])
    )
    assert_rows_equal(
        deduped_df, [(*case[:2], *CONFLICTING_COLUMNS) for case in CASES if case[-1]]
    )


def test_candidates_require_matching_length_and_prefix(spark):
    rows = [(1, "abc x"), (2, "abc y"), (3, "xyz y"), (4, "abc yy")]
    assert_rows_equal(
        find_candidate_ids(make_documents_df(spark, rows), prefix_chars=3), [(1,), (2,)]
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        exact_copies(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )
