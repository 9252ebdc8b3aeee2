"""Quality rules, applied as a short-circuit cascade.

Each rule is profiled on a sample to measure its cost and which documents it rejects. Rules are then
ordered greedily by rejections per second, counting only documents that earlier rules did not
reject. Evaluation stops at the first rule that rejects a document, so metrics needed only by later
rules are never computed. Rule order affects run time, but not whether a document passes.
"""

import string
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from time import perf_counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.llm.corpus import utf8_bytes

SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 2_000

_WHITESPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics(dict):
    """Metrics for one text, each computed from `METRICS` on first access and then cached."""

    def __missing__(self, name: str):
        self[name] = METRICS[name](self)
        return self[name]


Rule = Callable[[TextMetrics], bool]


def _count_matching_bytes(text: bytes, target_bytes: bytes) -> int:
    return len(text) - len(text.translate(None, target_bytes))


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [
        start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
    ]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )


METRICS: Mapping[str, Callable[[TextMetrics], object]] = {
    "words": lambda m: m["text"].split(),
    "lines": lambda m: [line for line in m["text"].split(b"\n") if line.strip()],
    "n_words": lambda m: len(m["words"]),
    "word_chars": lambda m: len(
        m["text"].translate(None, _WHITESPACE + _CONTINUATION_BYTES)
    ),
    "n_symbols": lambda m: _count_matching_bytes(m["text"], SYMBOLS),
    "n_capitals": lambda m: _count_matching_bytes(
        m["text"], string.ascii_uppercase.encode()
    ),
    "n_digits": lambda m: _count_matching_bytes(m["text"], string.digits.encode()),
    "n_dup_lines": lambda m: len(m["lines"]) - len(set(m["lines"])),
    "n_top_word": lambda m: max(Counter(m["words"]).values(), default=0),
    "n_repeat_words": lambda m: _count_words_in_repeated_trigrams(m["words"]),
}

# Each rule returns True if the text should be rejected.
RULES: Mapping[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 2 * m["n_repeat_words"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > len(m["lines"]),
    "one_word_dominates": lambda m: 10 * m["n_top_word"] > 3 * m["n_words"],
    "odd_word_length": lambda m: not 3 * m["n_words"]
    <= m["word_chars"]
    <= 10 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "mostly_capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "mostly_digits": lambda m: 2 * m["n_digits"] > m["word_chars"],
}


def plan_cascade(
    documents_df: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, Rule]:
    """Return all `rules` in evaluation order, profiled on about `sample_rows` random texts.

    If the input is empty, the original order is preserved.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [
                _profile_rules(rules, text) for text in batch.column(0).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(profiles)

    fraction = min(1.0, sample_rows / max(documents_df.count(), 1))
    sample_df = documents_df.select(utf8_bytes()).sample(fraction, seed=0)
    profiles = sample_df.mapInArrow(
        profile_batches, "seconds array<double>, rejects array<boolean>"
    ).collect()
    costs, rejected_rows = {}, {}
    for rule_idx, name in enumerate(rules):
        costs[name] = sum(profile.seconds[rule_idx] for profile in profiles)
        rejected_rows[name] = {
            row_idx
            for row_idx, profile in enumerate(profiles)
            if profile.rejects[rule_idx]
        }
    return {name: rules[name] for name in order_rules(costs, rejected_rows)}


def order_rules(
    costs: Mapping[str, float], rejected_rows: Mapping[str, set[int]]
) -> list[str]:
    """Order rule names greedily by new rejections per unit cost, breaking ties by lower cost."""
    remaining, order, already_rejected = sorted(costs, key=costs.get), [], set()
    while remaining:
        best = max(
            remaining,
            key=lambda name: len(rejected_rows[name] - already_rejected)
            / max(costs[name], 1e-9),
        )
        remaining.remove(best)
        order.append(best)
        already_rejected |= rejected_rows[best]
    return order


def verdict(cascade: Mapping[str, Rule], report: Sequence[str] = ()) -> Column:
    """Return a struct of `rejected_by` (first rule to reject `text`) and the metrics in `report`.

    `rejected_by` is null if the text passes. Null text is treated as empty. Each text is evaluated
    in full and independently, so duplicate rows get the same result.
    """
    result_type = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in report)]
    )

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text=text)
        rejected_by = next(
            (name for name, rule in cascade.items() if rule(metrics)), None
        )
        return rejected_by, *(metrics[name] for name in report)

    @F.arrow_udf(
        ", ".join(["rejected_by string", *(f"{name} long" for name in report)])
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array([evaluate_text(text.as_py()) for text in texts], result_type)

    return evaluate_batch(utf8_bytes())


def drop_rejected(
    documents_df: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return the rows that pass all `rules`, with columns unchanged. Empty input returns no rows."""
    return documents_df.filter(
        verdict(plan_cascade(documents_df, rules))["rejected_by"].isNull()
    )


def _profile_rules(rules: Mapping[str, Rule], text: bytes) -> dict[str, list]:
    profile = {"seconds": [], "rejects": []}
    for rule in rules.values():
        start_time = perf_counter()
        profile["rejects"].append(bool(rule(TextMetrics(text=text))))
        profile["seconds"].append(perf_counter() - start_time)
    return profile
