"""Tests for the subword quality classifier, including evaluation on held-out documents."""

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from treeline.llm.corpus import load
from treeline.llm.quality_classifier import SubwordFeatures, train
from treeline.llm.queries import in_fold, quality_scores


def test_features_include_unigrams_bigrams_and_character_ngrams():
    empty_features, word_features = SubwordFeatures([b"", "éab".encode()], 1 << 30)
    # The end token contributes a unigram, a bigram and nine character n-grams.
    # " éab " adds a unigram, a bigram and six character n-grams.
    assert (len(empty_features[0]), len(word_features[0])) == (11, 19)


def test_scoring_and_training_features_match_regardless_of_batching():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS] + [
        b"\xff\xc3 not utf-8"
    ]
    embeddings = np.random.default_rng(0).normal(size=(1000, 2))
    unbatched = [
        weights @ embeddings[features]
        for t in texts
        for features, weights in SubwordFeatures([t], 1000)
    ]
    assert SubwordFeatures(texts, 1000).means(embeddings) == pytest.approx(
        np.array(unbatched), abs=1e-6
    )


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = load(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(in_fold(1, 3).cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scored_pdf = (
        quality_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    positive_scores, negative_scores = (
        scored_pdf.score[scored_pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9
    assert (scored_pdf.predicted == scored_pdf.quality).mean() >= 0.93


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "x" * 300_000]), (None, "one"), (3, "one")]
    labels = [(0, 0), (3, 1), (3, 1), (4, None), (5, 7), (None, 1), (99, 0)]
    docs_df = make_documents_df(spark, rows)
    model = train(
        docs_df, spark.createDataFrame(labels, "doc_id long, label int"), tasks=1
    )
    scores = [score for (score,) in docs_df.select(model.probability(spark)).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert (
        scores[0]
        == scores[1]
        == scores[2]
        < 0.5
        < scores[3]
        == scores[-1]
        == scores[-2]
    )
