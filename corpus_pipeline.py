"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last returns rows of `docs` unchanged, including any extra columns.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from treeline.llm.corpus import load, store
from treeline.llm.exact_dedup import drop_exact_duplicates
from treeline.llm.jaccard_join import deduplicate_similar
from treeline.llm.mixing import apply_mix, compute_document_sizes
from treeline.llm.parity_sketch import SimilarityConfig
from treeline.llm.quality_rules import drop_rejected
from treeline.llm.queries import MIX_BUDGET, build_packing_layout, plan_default_mix
from treeline.sources.scratch import create_scratch_dir, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Rows with no words are always kept.
    """
    return deduplicate_similar(docs, SimilarityConfig(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so every source, including null, meets its target size."""
    return apply_mix(docs, plan_default_mix(compute_document_sizes(docs)), MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's token chunks into sequences. Upsampled rows are packed once per copy."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = create_scratch_dir(spark, name)
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), output_dir)
    return docs
