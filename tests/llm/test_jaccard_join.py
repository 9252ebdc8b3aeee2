"""Tests for the parity-sketch Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    random_text,
    split_words,
)
from treeline.llm.jaccard_join import (
    deduplicate_similar,
    find_similar_pairs,
    cluster_similar_documents,
)
from treeline.llm.parity_sketch import (
    SimilarityConfig,
    block_keys,
    compute_parity_sketch,
)
from treeline.llm.queries import near_copy_groups
from treeline.llm.sql import NEAR_DUPLICATE_GROUPS_SQL


def get_shingles(text, shingle_size):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            yield left_id, right_id, len(a & b) / len(a | b)


def make_near_duplicate_texts():
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, "a b", "A  b", "a b c"]
    for num_words, num_variants, max_edits in [
        (30, 12, 1),
        (120, 70, 4),
        (400, 12, 9),
        (5000, 3, 70),
    ]:
        original = random_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(num_variants)
        ]
    base_words = random_text(rng, 400, 10**6).split()
    footer = random_text(rng, 60)
    texts += [" ".join(base_words[:num_words]) for num_words in range(1, 70, 2)]
    texts += [" ".join(base_words[start : start + 100]) for start in range(100, 300, 7)]
    texts += [f"{random_text(rng, rng.randrange(2, 25))} {footer}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, tile_sets", [(SimilarityConfig(4, 85), 6), (SimilarityConfig(), 256)]
)
def test_clusters_match_brute_force(spark, similarity, tile_sets):
    texts = make_near_duplicate_texts()
    shingle_sets = [get_shingles(text, similarity.words) for text in texts]
    cluster_ids = list(range(len(texts)))
    for left_id, right_id, _ in brute_force_similar_pairs(
        shingle_sets, similarity.percent
    ):
        min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    assert_rows_equal(
        cluster_similar_documents(
            make_documents_df(spark, enumerate(texts)), similarity, tile_sets
        ),
        [
            (i, len(shingle_sets[i]), cluster_id)
            for i, cluster_id in enumerate(cluster_ids)
        ],
    )


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = [get_shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    membership_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), tile_sets=16
    )
    assert_rows_equal(membership_df, enumerate(canonical_ids))
    assert_rows_equal(
        pairs_df,
        [
            pair
            for pair in brute_force_similar_pairs(shingle_sets, 80)
            if {*pair[:2]} <= {*canonical_ids}
        ],
    )


def test_sketches_lower_bound_symmetric_difference_and_similar_sets_share_a_block():
    similarity = SimilarityConfig()
    shingle_sets = [
        s
        for s in similarity.shingle_sets(
            [(t or "").encode() for t in make_near_duplicate_texts()]
        )
        if len(s)
    ]
    for a, b in combinations(sorted(shingle_sets[:90], key=len), 2):
        band = next(similarity.bands(len(b)))
        diff_size = len(np.setxor1d(a, b))
        num_blocks = similarity.blocks(band)
        assert (
            np.bitwise_count(
                compute_parity_sketch(a, num_blocks)
                ^ compute_parity_sketch(b, num_blocks)
            ).sum()
            <= diff_size
        )
        if diff_size <= similarity.max_difference(len(a), len(b)):
            unmatched_keys = np.setdiff1d(
                block_keys(a, num_blocks, band), block_keys(b, num_blocks, band)
            )
            assert band in similarity.bands(len(a))
            assert len(unmatched_keys) < similarity.blocks_needed(len(a), band)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(7)
    a, b, c, d = (random_text(rng, 200) for _ in range(4))
    retained_rows = [(1, a), (2, b), (2, c), (None, d), (5, None), (6, None)]
    duplicate_rows = [
        (9, apply_random_edits(rng, a, 1)),
        (None, apply_random_edits(rng, a, 1)),
        (2, b),
        (3, c.replace("ta", "TA")),
    ]
    deduped_df = deduplicate_similar(
        make_documents_df(spark, [*duplicate_rows, *retained_rows])
    )
    assert_rows_equal(
        deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in retained_rows]
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        near_copy_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )
