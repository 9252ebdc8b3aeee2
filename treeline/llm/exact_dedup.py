"""Exact deduplication by progressive candidate filtering.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. The first scan keeps only each text's length and prefix hash. Rows with a unique length, or
a unique prefix for that length, cannot be duplicates. Only the remaining candidates are read
again, hashed in full with SHA-256 and grouped.

Every step uses map-side partial aggregation, so a text with millions of duplicates contributes
only one row per task to the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.llm.corpus import store, text_or_empty, join_metadata
from treeline.operators.combine import null_safe_join

PREFIX_CHARS = 64

# Matches whitespace runs that are not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalise_whitespace(column: str = "text") -> Column:
    """Collapse each whitespace run to a single space, treating null as an empty string."""
    return F.regexp_replace(text_or_empty(column), _IRREGULAR_WHITESPACE_PATTERN, " ")


def text_digest(column: str = "text") -> Column:
    """Return the SHA-256 digest of the normalised text as lowercase hex."""
    return F.sha2(normalise_whitespace(column), 256)


def label_duplicates(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `extra_cols` for each input row.

    Exactly one row per duplicate group is marked `kept`, even if that row is repeated: the one
    with the smallest `doc_id`, nulls last. Null text is treated as an empty string.
    `extra_cols` are evaluated on the input row, and other columns are ignored. Empty input
    produces empty output.
    """
    rows = documents.select(
        "doc_id", "text", F.struct(F.lit(0), *extra_cols).alias("carried")
    )
    unique, candidates = _split_by_ids(rows, find_candidate_ids(documents))
    singleton_labels = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }

    hashed = candidates.select("doc_id", "carried", text_digest().alias("digest"))
    hashed = store(
        hashed.withColumn("rank", _dedup_sort_key(F.monotonically_increasing_id()))
    )
    groups = hashed.groupBy("digest").agg(
        F.min("rank").alias("first"), F.count("*").alias("group_size")
    )
    labelled = null_safe_join(hashed, groups, ["digest"]).withColumns(
        {"keep_id": F.col("first.doc_id"), "kept": F.col("rank") == F.col("first")}
    )
    extra_fields = [
        F.col("carried")[name].alias(name)
        for name in documents.select(*extra_cols).columns
    ]
    columns = ["doc_id", *singleton_labels, *extra_fields]
    return (
        unique.withColumns(singleton_labels)
        .select(*columns)
        .union(labelled.select(*columns))
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `label_duplicates` marks as kept, with all columns unchanged."""
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    unique, candidates = _split_by_ids(rows, find_candidate_ids(documents))
    deduplicated = candidates.groupBy(text_digest("row.text")).agg(
        F.min_by("row", _dedup_sort_key(F.xxhash64("row.text"))).alias("row")
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def find_candidate_ids(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Materialise the `doc_id`s of rows whose text length and prefix hash match another row's."""
    texts = documents.select("doc_id", normalise_whitespace().alias("text"))
    prefix_hash = F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix")
    candidates = store(
        texts.select("doc_id", F.octet_length("text").alias("length"), prefix_hash)
    )
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = (
            candidates.groupBy(*keys).count().filter("count > 1").select(*keys)
        )
        candidates = null_safe_join(candidates, duplicate_keys, keys, "left_semi")
    return store(candidates.select("doc_id").distinct())


def _split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    return tuple(
        join_metadata(df, ids, "doc_id", how) for how in ("left_anti", "left_semi")
    )


def _dedup_sort_key(tie_breaker: Column) -> Column:
    return F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", tie_breaker.alias("tie_break")
    )
