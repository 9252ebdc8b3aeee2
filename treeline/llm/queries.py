"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm import katz, quality_classifier, quality_rules
from treeline.llm.corpus import load
from treeline.llm.exact_dedup import label_duplicates, text_digest
from treeline.llm.jaccard_join import cluster_similar_documents
from treeline.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    with_repeat_counts,
)
from treeline.llm.packing import pack_pieces
from treeline.llm.parity_sketch import SimilarityConfig
from treeline.llm.repeats import remove_repeated_substrings
from treeline.llm.tokens import tokenize_and_chunk, get_tokenizer_path
from treeline.llm.url_filter import ALLOW, BLOCK, classify_urls
from treeline.llm.warc import extract_page_id, read_archives, write_archives
from treeline.sources.scratch import create_scratch_dir

SEQUENCE_TOKENS = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`, by the CRC-32 of its id. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    documents_df = load(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = katz.train(documents_df.filter(~is_held_out), order=3)
    return katz.score(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC files, read them back, and return each record's metadata."""
    archive_dir = create_scratch_dir(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    headers = F.col("headers")
    revisit_size = F.when(
        F.col("record_type") == "revisit", F.col("http_headers")["content-length"]
    )
    return read_archives(spark, archive_dir).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        F.coalesce(revisit_size.cast("long"), F.octet_length("payload")).alias(
            "payload_bytes"
        ),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        F.coalesce("record_type", F.raise_error(F.col("error"))).alias("record_type"),
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents transitively at 85% Jaccard similarity of 4-word shingles."""
    documents_df = load(spark, data_dir, "documents")
    return cluster_similar_documents(
        documents_df, SimilarityConfig(words=4, percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal statistics per document."""
    return remove_repeated_substrings(
        load(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece when packed into 4,096-token sequences."""
    return build_packing_layout(load(spark, data_dir, "documents"))


def build_packing_layout(documents_df: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each piece's token ids with a checksum."""
    pieces_df = tokenize_and_chunk(
        documents_df, get_tokenizer_path(VOCABULARY_FILE), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    sizes_df = compute_document_sizes(load(spark, data_dir, "documents"))
    sampled_words = (F.col("row.size") * F.col("repeats")).alias("taken")
    mix_df = with_repeat_counts(sizes_df, plan_default_mix(sizes_df))
    return mix_df.select(
        "row.doc_id", "row.size", "source_size", "target", sampled_words
    )


def plan_default_mix(sizes_df: DataFrame) -> DataFrame:
    """Plan a mix with `MIX_BUDGET` and `SOURCE_WEIGHTS`, using each document at most twice."""
    return plan_mix(
        sizes_df,
        assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        max_repeats=2,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to trees trained on their decisions."""
    classified_df = classify_urls(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "row.page_id", "host", "path", "rule", "verdict", "block_score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes all quality rules."""
    documents_df = load(spark, data_dir, "documents")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict = quality_rules.verdict(
        quality_rules.plan_cascade(documents_df), report=metric_names
    )
    evaluated_df = documents_df.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias(
        "base_failed"
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed, F.isnull("rejected_by").alias("kept")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 2 of 3 folds."""
    documents_df = load(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    labels_df = load(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")
    score = quality_classifier.train(
        documents_df, labels_df.filter(~is_held_out)
    ).probability(spark)
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the canonical document among its exact duplicates."""
    return label_duplicates(
        load(spark, data_dir, "documents"), text_digest().alias("text_sha256")
    )
