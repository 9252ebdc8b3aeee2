"""Mix sources to target weights using deterministic hash sampling on document ids.

Each source is repeated in full as many times as fits in its target. The remainder is sampled from
the documents whose hash is below the source's threshold. To find the threshold, word counts are
aggregated by source and hash prefix, and only the bucket where the running total crosses the target
is refined. Documents are never sorted, and histogram size is bounded regardless of source size.

Thresholds for multiple budgets are computed together. The samples are nested: a smaller mix is a
subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.corpus import store, text_or_empty
from treeline.operators.combine import null_safe_join, union_all
from treeline.operators.ordered import slice_evenly, with_running_totals

HASH_BITS = 60
BUCKET_BITS = 12

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIX_KEY = ["source", "budget"]


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` in words. A null text has size 0."""
    size = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    return store(documents.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    order_by = ["is_null", "source"]
    sources = sizes.select(
        "source", F.isnull("source").alias("is_null"), F.lit(1).alias("one")
    )
    sliced = slice_evenly(sources.distinct(), [], order_by)
    weight = F.get(
        F.lit([float(w) for w in cycle]), (F.col("place") % len(cycle)).cast("int")
    )
    indexed = with_running_totals(sliced, [], order_by, sums={"place": "one"})
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return `source_size`, `target`, `passes`, `threshold` and `seed` per `source` and `budget`.

    A budget is a multiple of the total corpus size, allocated in proportion to `weights`. Each
    target is capped at `max_repeats` times its source's size, and the excess is redistributed to
    the other sources. Null is treated as a regular source. A source with no positive weight or no
    words has target 0. Documents are never split, so a source misses its target by at most half the
    size of the document at its threshold. Rows of a source with the same `doc_id`, including null,
    are sampled together. Empty input gives an empty result.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    targets = _allocate_targets(store(sources), budgets, max_repeats)
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = targets.withColumns({"passes": passes, "seed": F.lit(seed)})

    remainder = F.col("target") - F.col("passes") * F.col("source_size")
    remainders = targets.select(*_MIX_KEY, remainder.alias("need")).filter("need > 0")
    hashed = sizes.select(
        "source", "size", _sampling_hash(F.col("doc_id"), F.lit(seed)).alias("hash")
    )
    plan = null_safe_join(
        targets, _compute_hash_thresholds(hashed, remainders), _MIX_KEY, "left"
    )
    return store(plan.fillna({"threshold": 0}))


def with_repeat_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row, as the struct `row`, to its source's plan and add `repeats` for each budget."""
    planned = null_safe_join(
        documents.select("source", F.struct("*").alias("row")), plan, ["source"]
    )
    is_sampled = _sampling_hash(F.col("row.doc_id"), F.col("seed")) < F.col("threshold")
    return planned.withColumn("repeats", F.col("passes") + is_sampled.cast("long"))


def apply_mix(documents: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Emit each row as many times as `plan` specifies for `budget`, with all columns unchanged."""
    planned = with_repeat_counts(documents, plan.filter(F.col("budget") == budget))
    return planned.select(F.inline(F.array_repeat("row", F.col("repeats").cast("int"))))


def _sampling_hash(doc_id: Column, seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, seed), 64 - HASH_BITS)


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget by weight, up to each source's cap (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate level,
    in words per unit of weight, by assuming that all earlier sources are capped and the others
    share the remaining budget. The actual level is the maximum of these candidates.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = sources.withColumns(
        {"cap": F.col("source_size") * max_repeats, "weight": weight}
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    order_by = ["room", "source"]
    weighted = sources.filter("weight > 0").withColumn(
        "room", F.col("cap") / F.col("weight")
    )
    sums = {"caps_before": "cap", "weight_before": "weight"}
    running_totals = with_running_totals(
        slice_evenly(weighted, [], order_by), [], order_by, sums=sums
    )
    remaining_weight = F.greatest(
        (total_weight or 0.0) - F.col("weight_before"), "weight"
    )
    remaining_words = [
        float(budget) * (total_words or 0) - F.col("caps_before") for budget in budgets
    ]
    levels = running_totals.agg(
        *(F.max(words / remaining_weight) for words in remaining_words)
    ).first()

    allocations = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.least(
                F.col("cap").cast("double"), F.col("weight") * (level or 0.0)
            ).alias("target"),
        )
        for budget, level in dict(zip(budgets, levels)).items()
    ]
    return sources.select("source", "source_size", F.inline(F.array(*allocations)))


def _compute_hash_thresholds(hashed: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find, per source and budget, the hash threshold whose sampled size is closest to `need`."""
    preceding_buckets = (
        Window.partitionBy(*_MIX_KEY)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resolved = []
    boundaries = remainders.withColumn("bucket", F.lit(0).cast("long"))
    for shift in range(HASH_BITS, 0, -BUCKET_BITS):
        candidates = hashed.withColumn("bucket", F.shiftright("hash", shift))
        histogram = (
            null_safe_join(candidates, boundaries, ["source", "bucket"])
            .groupBy(
                *_MIX_KEY,
                "need",
                F.shiftright("hash", shift - BUCKET_BITS).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("hash").alias("low"),
                F.max("hash").alias("high"),
            )
        )
        cutoff_buckets = store(
            histogram.withColumn(
                "need",
                F.col("need") - F.zeroifnull(F.sum("size").over(preceding_buckets)),
            ).filter("need >= 0 AND need < size")
        )
        threshold = F.col("low") + (2 * F.col("need") >= F.col("size")).cast("long")
        resolved.append(
            cutoff_buckets.filter("low = high").select(
                *_MIX_KEY, threshold.alias("threshold")
            )
        )
        boundaries = cutoff_buckets.filter("low < high").select(
            *_MIX_KEY, "need", "bucket"
        )
        if boundaries.isEmpty():
            break
    return union_all(resolved)
