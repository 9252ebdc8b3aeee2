"""Tests for URL rule matching and the tree model on held-out URLs. All URLs are synthetic."""

import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, write_table
from treeline.llm.queries import url_verdicts
from treeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    classify_urls,
    lexical_features,
    parse_urls,
)

# (url, host, path, matching rule, verdict). The verdict is None when no rule matches.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("://com/de/a\nb", "com", "/de/a\nb", "com/de/", BLOCK),
    ("x://É.com/fr/?u=http://a.com/de/", "É.com", "/fr/", "com/fr/", ALLOW),
    ("http://example.org?q=/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("http://a.net/" + "9." * 50_000, "a.net", "/" + "9." * 50_000, None, None),
    *((url, "", "", None, None) for url in ["example.org/es/", "", None]),
]


def test_longest_matching_rule_wins_with_model_fallback(spark, tmp_path):
    pages = [(n, case[0], None) for n, case in enumerate(CASES)]
    classified_rows = url_verdicts(
        spark, write_table(spark, tmp_path, "pages", pages)
    ).collect()
    assert {row.verdict for row in classified_rows} == {ALLOW, BLOCK}
    assert_rows_equal(
        [(*row[:4], row.rule and row.verdict) for row in classified_rows],
        [(n, *case[1:]) for n, case in enumerate(CASES)],
    )


def test_computes_lexical_features(spark):
    parsed_df = parse_urls(
        spark.createDataFrame([("x://a-1.a-1./b/2?c&d=3",)], "url string")
    )
    row = parsed_df.withColumns(lexical_features()).first()
    assert (row.url_length, row.host_depth, row.path_depth, row.parameters) == (
        22,
        2,
        2,
        2,
    )
    assert (row.host_digits, row.host_entropy) == (0.25, pytest.approx(2))


def test_model_classifies_held_out_urls(spark):
    rng, rows = random.Random(15), []
    for n in range(900):
        name = rng.choice(["news", "library", "garden"])
        token = rng.randbytes(8).hex()
        url, verdict = rng.choice(
            [
                (f"https://{name}{chr(97 + n % 26)}.example/{name}/{n}?page=2", ALLOW),
                (f"https://{name}.example/{n}.html", ALLOW),
                (f"https://{token}.example/{name}", BLOCK),
                (f"https://{name}.example/go?a=1&b=2&c={n}&d", BLOCK),
                (f"https://{name}.invalid/{n}.html", BLOCK),
            ]
        )
        rows.append((url, verdict))
    train_df, test_df = (
        spark.createDataFrame(split, "url string, truth string")
        for split in (rows[:600], rows[600:])
    )
    model = UrlModel.fit(
        parse_urls(train_df).selectExpr("*", "row.truth AS verdict"), 400, trees=5
    )
    assert (
        classify_urls(test_df, {}, model).filter("verdict = row.truth").count() >= 295
    )


@pytest.mark.parametrize("rules, verdict", [({}, ALLOW), ({"a/": BLOCK}, BLOCK)])
def test_verdict_is_constant_with_fewer_than_two_classes(spark, rules, verdict):
    rows = [(None, "x://a/"), (1, "x://b/"), (1, "x://b/")]
    classified_df = classify_urls(
        make_documents_df(spark, rows).withColumnRenamed("text", "url"), rules
    )
    assert_rows_equal(
        classified_df.select("row.*", "verdict"),
        [(*row, *CONFLICTING_COLUMNS, verdict) for row in rows],
    )
