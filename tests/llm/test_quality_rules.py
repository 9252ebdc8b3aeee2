"""Tests for the quality rules and their evaluation order in the cascade."""

import random
import time
from collections import Counter

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
    write_texts,
)
from treeline.llm.quality_rules import (
    RULES,
    TextMetrics,
    drop_rejected,
    order_rules,
    plan_cascade,
    verdict,
)
from treeline.llm.queries import rule_verdicts

CLEAN_TEXT = random_text(random.Random(8), 120, 10**4)

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(CLEAN_TEXT.split()[:49]),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nhome" * 4,
    "one_word_dominates": CLEAN_TEXT.replace(" ", " spam "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "xxxxxxxxx "),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1100))),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text():
    for name, should_reject in RULES.items():
        assert should_reject(TextMetrics(text=LOW_QUALITY_TEXTS[name].encode())), name
        assert not should_reject(TextMetrics(text=CLEAN_TEXT.encode())), name


def test_query_computes_metrics_on_full_text(spark, tmp_path):
    clean_texts = [
        CLEAN_TEXT,
        " ".join(CLEAN_TEXT.split()[:50]),
        random_text(random.Random(9), 50_000, 10**4),
    ]
    texts = [
        *clean_texts,
        *LOW_QUALITY_TEXTS.values(),
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \n \nx\r\nx\nx",
        "a b c d a b c",
    ]
    assert_rows_equal(
        rule_verdicts(spark, write_texts(spark, tmp_path, texts)),
        [
            (i, *reference_metrics(text), text in clean_texts)
            for i, text in enumerate(texts)
        ],
    )


def test_filter_preserves_valid_rows(spark):
    valid_rows = [(None, CLEAN_TEXT), (1, CLEAN_TEXT), (1, CLEAN_TEXT)]
    filtered_df = drop_rejected(
        make_documents_df(spark, [*valid_rows, *enumerate(EDGE_CASE_TEXTS)])
    )
    assert_rows_equal(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in valid_rows])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"idle": 0.5, "dear": 10, "broad": 1, "shadowed": 1, "narrow": 2}
    rejected_by_rule = {
        "idle": set(),
        "dear": {1, 2, 9},
        "broad": {1, 2, 3},
        "shadowed": {1, 2},
        "narrow": {4},
    }
    assert order_rules(costs, rejected_by_rule) == [
        "broad",
        "narrow",
        "dear",
        "idle",
        "shadowed",
    ]


def test_cascade_uses_measured_costs_and_short_circuits_on_rejection(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    cascade = plan_cascade(
        docs_df, {"slow": lambda m: not time.sleep(0.1), "quick": lambda m: True}
    )
    assert list(cascade) == ["quick", "slow"]
    assert_rows_equal(
        docs_df.select(verdict({**cascade, "fails": lambda m: 1 / 0})["rejected_by"]),
        [("quick",)] * 2,
    )
