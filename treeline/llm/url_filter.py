"""Classify URLs as allowed or blocked using rules, falling back to gradient-boosted trees.

The model uses only features derived from the URL: length, depth, digit ratio, entropy, query
parameters, and the block rate of labelled URLs with the same suffixes (target encoding).
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.reuse import evaluate_once
from treeline.llm.corpus import store, text_or_empty
from treeline.operators.combine import null_safe_join

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 100_000

# Pseudo-count used to smooth each suffix's block rate towards the global block rate.
_PRIOR_URLS = 20
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def parse_urls(df: DataFrame) -> DataFrame:
    """Parse `url` into `host`, `path` and `query`, keeping the input row as the struct `row`.

    The host follows the first `://` and is ASCII-lowercased. All three components are empty if
    the URL is null or does not contain `://`.
    """
    host, path, query = (
        F.regexp_extract(text_or_empty("url"), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return df.select(
        F.struct("*").alias("row"),
        text_or_empty("url").alias("url"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )


def apply_rules(parsed_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest matching `rule` and its `verdict`; both are null if no rule matches.

    `rules` maps a host and path prefix, such as `example.org/news/`, to a verdict. A rule matches
    its host and all subdomains. Among rules of equal length, the first takes precedence.
    """
    rule_matches = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        in_domain = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        is_match = in_domain & F.col("path").startswith(slash + path)
        rule_matches.append(F.when(is_match, F.lit([rule, rules[rule]])))
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def lexical_features() -> dict[str, Column]:
    """Return expressions for the features that depend only on the parsed URL."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "url_digits": _digit_ratio(url),
        "host_digits": _digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count("query", F.lit(r"[^&;]+")),
        "query_length": F.length("query"),
    }


def _categorical_features() -> dict[str, Column]:
    """Return expressions for the TLD, TLD plus first directory, last two host labels and extension."""
    tld = F.substring_index("host", ".", -1)
    return {
        "top_level": tld,
        "section": F.concat(tld, F.regexp_extract("path", r"^/[^/]*/", 0)),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.regexp_extract("path", r"\.([^./]*+)\z", 1),
    }


@dataclass(frozen=True)
class UrlModel:
    """URL classifier holding the GBT model, global block rate and materialized per-suffix counts."""

    trees: GBTClassificationModel | None
    prior: float
    suffix_counts: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_urls: int = MAX_TRAINING_URLS,
        trees: int = 20,
        max_depth: int = 4,
    ) -> "UrlModel":
        """Fit a model on the parsed URLs that have a `verdict`.

        Suffix counts use all labelled URLs. The trees are trained on at most `max_urls` distinct
        URLs, sampled by hash. If only one class is present, the model always predicts it. If there
        are no labelled URLs, it allows everything.
        """
        labelled_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
            "url",
            "host",
            "path",
            "query",
            (F.col("verdict") == BLOCK).cast("int").alias("label"),
        )
        suffixes_df = labelled_df.select(
            "label", F.posexplode(F.array(*_categorical_features().values()))
        )
        counts = suffixes_df.groupBy(
            F.col("pos").alias("kind"), F.col("col").alias("suffix")
        )
        counts = store(
            counts.agg(F.count("*").alias("urls"), F.sum("label").alias("blocked"))
        )
        prior = (
            counts.filter("kind = 0").agg(F.sum("blocked") / F.sum("urls")).first()[0]
            or 0.0
        )
        model = cls(None, prior, counts)
        if prior in (0, 1):
            return model

        sort_keys = [F.xxhash64("url"), "url", "label"]
        sample_df = labelled_df.distinct().orderBy(*sort_keys).limit(max_urls)
        training_df = store(model._with_features(sample_df, own_label=F.col("label")))
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
        )
        return cls(
            classifier.fit(training_df.coalesce(1).sortWithinPartitions(*sort_keys)),
            prior,
            counts,
        )

    def with_scores(self, parsed_df: DataFrame) -> DataFrame:
        """Add a `block_score` between 0 and 1 for each parsed URL."""
        if self.trees is None:
            return parsed_df.withColumn("block_score", F.lit(float(self.prior)))
        scored_df = self.trees.transform(self._with_features(parsed_df))
        return scored_df.select(
            *parsed_df.columns, vector_to_array("probability")[1].alias("block_score")
        )

    def _with_features(
        self, parsed_df: DataFrame, own_label: Column | None = None
    ) -> DataFrame:
        """Add the `features` vector, using leave-one-out target encoding if `own_label` is given."""
        excluded_urls, excluded_blocks = (0, 0) if own_label is None else (1, own_label)
        features = lexical_features()
        df = parsed_df.withColumns(_categorical_features())
        for feature_index, name in enumerate(_categorical_features()):
            counts_df = self.suffix_counts.filter(F.col("kind") == feature_index).drop(
                "kind"
            )
            df = null_safe_join(
                df,
                counts_df.toDF(name, f"{name}_urls", f"{name}_blocks"),
                [name],
                "left",
            )
            url_count = F.zeroifnull(f"{name}_urls") - excluded_urls
            block_count = F.zeroifnull(f"{name}_blocks") - excluded_blocks
            # Round to two decimals so the held-out label does not leak through the low-order digits.
            block_rate = F.round(
                (block_count + _PRIOR_URLS * self.prior) / (url_count + _PRIOR_URLS), 2
            )
            features |= {
                f"{name}_share": block_rate,
                f"{name}_weight": F.log1p(url_count),
            }
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return assembler.transform(df.withColumns(features)).select(
            *parsed_df.columns, "features"
        )


def classify_urls(
    df: DataFrame, rules: Mapping[str, str], model: UrlModel | None = None
) -> DataFrame:
    """Return each row as the struct `row`, with `host`, `path`, `rule`, `verdict` and `block_score`.

    If no `model` is given, one is trained on the URLs that match a rule. Every row gets a verdict,
    even if its URL is null, empty or very long, and identical URLs get the same verdict. A score of
    exactly 0.5 is classified as allowed. Empty input produces empty output.
    """
    rule_results_df = apply_rules(parse_urls(df), rules)
    scored_df = (model or UrlModel.fit(rule_results_df)).with_scores(rule_results_df)
    predicted_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("verdict", predicted_verdict).alias("verdict")
    return scored_df.select("row", "host", "path", "rule", verdict, "block_score")


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of `text`, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - evaluate_once(probability, lambda p: p * F.log2(p))

    return F.aggregate(
        F.array_remove(F.array_distinct(F.split(text, "")), ""),
        F.lit(0.0),
        add_entropy_term,
    )
