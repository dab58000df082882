"""Allow or block URLs by rule, falling back to logistic regression on hashed character n-grams.

Parsing, feature extraction, scoring and small rule sets run as Spark expressions in a single projection. A rules
table, such as a blocklist, is instead joined on host suffixes.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    from_json,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    sqrt,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from daymark.operators.skew import max_per_key, join_lookup
from daymark.session import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_URL_PART_COLUMNS = ["host", "path"]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _hash_ngrams(column: str, size: int, buckets: int) -> Column:
    # A lookahead finds overlapping n-grams in one pass, whereas substring calls would rescan a long URL per n-gram.
    ngrams = regexp_extract_all(
        concat(lit("^"), lower(column), lit("$")), lit(f"(?s)(?=(.{{{size}}})).")
    )
    return transform(
        ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(buckets))
    )


def _extract_features(buckets: int) -> Column:
    """Return the distinct hash buckets of the n-grams in the ``host`` and ``path`` columns."""
    hashed_ngrams = [
        _hash_ngrams(column, size, buckets)
        for column in ("host", "path")
        for size in NGRAM_SIZES
    ]
    return array_distinct(concat(*hashed_ngrams))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket.

    Features are L2-normalized so that long URLs do not get more extreme scores.
    """

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self) -> Column:
        """Return the probability that the URL in the ``host`` and ``path`` columns should be blocked."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")

        def compute_logit(features: Column) -> Column:
            weight_sum = aggregate(
                features, lit(0.0), lambda acc, bucket: acc + get(weights, bucket)
            )
            return self.intercept + weight_sum / sqrt(
                greatest(F.size(features), lit(1))
            )

        return 1 / (
            1
            + exp(
                -transform(array(_extract_features(len(self.weights))), compute_logit)[
                    0
                ]
            )
        )


def train_url_model(
    labelled_df: DataFrame,
    buckets: int = 1 << 15,
    max_examples: int = 50_000,
    penalty: float = 1e-5,
    steps: int = 300,
) -> UrlModel:
    """Train a model on the ``url`` and ``blocked`` columns, using up to ``max_examples`` rows with the lowest hashes.

    Spark computes the features, then the driver fits the bounded sample by accelerated gradient descent with an L2
    ``penalty``. Rows with nulls are dropped and the rest are deduplicated. With no training rows, every score is 0.5.
    """
    train_df = (
        labelled_df.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    train_df = train_df.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    sample = (
        train_df.withColumns(parse_host_and_path(col("url")))
        .select(_extract_features(buckets), "blocked")
        .collect()
    )
    if not sample:
        return UrlModel((0.0,) * buckets, 0.0)
    # Model the intercept as an extra feature present in every example.
    feature_counts = np.array([len(features) + 1 for features, _ in sample])
    row_idx = np.repeat(np.arange(len(sample)), feature_counts)
    col_idx = np.concatenate([[*features, buckets] for features, _ in sample])
    values = np.where(
        col_idx == buckets, 1, np.maximum(feature_counts - 1, 1)[row_idx] ** -0.5
    )
    labels = np.array([blocked for _, blocked in sample])
    weights = lookahead = np.zeros(buckets + 1)
    for step in range(steps):
        errors = (
            1 / (1 + np.exp(-np.bincount(row_idx, lookahead[col_idx] * values)))
            - labels
        )
        gradient = (
            np.bincount(col_idx, errors[row_idx] * values) / len(sample)
            + penalty * lookahead
        )
        weights, prev_weights = lookahead - gradient / (0.5 + penalty), weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return UrlModel(tuple(weights[:-1].round(5).tolist()), float(weights[-1]))


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching the ``host`` and ``path`` columns, breaking ties by the longer host."""
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path_prefix = rule.partition("/")
        in_domain = (col("host") == _ascii_lower(lit(host))) | col("host").endswith(
            _ascii_lower(lit(f".{host}"))
        )
        matches.append(
            when(in_domain & col("path").startswith(slash + path_prefix), rule)
        )
    return coalesce(*matches, lit(None).cast("string"))


def _validate_verdicts(verdicts: Iterable[str | None]) -> None:
    if unknown := set(verdicts) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {sorted(map(str, unknown))}"
        )


def _with_inline_rules(parsed_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    _validate_verdicts(rules.values())
    is_blocked = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    verdict = when(is_blocked, BLOCK).when(col("rule").isNotNull(), ALLOW)
    return parsed_df.withColumn("rule", _longest_matching_rule(rules)).withColumn(
        "verdict", verdict
    )


def _with_joined_rules(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by joining on each host suffix, then on the path truncated to each of that domain's prefix lengths.

    Both are equi-joins, so the cost per URL depends on a domain's distinct rule lengths, not on its number of rules.
    """
    rules = rules.select("rule", "verdict").dropna(subset="rule")
    domain = _ascii_lower(substring_index("rule", "/", 1))
    verdicts, max_labels = rules.agg(
        collect_set(struct("verdict")), F.max(F.size(split(domain, r"\.")))
    ).first()
    _validate_verdicts(row.verdict for row in verdicts)
    rules = rules.withColumns(
        {"domain": domain, "start": substr("rule", length(domain) + 1)}
    )

    host_labels = split("host", r"\.")
    label_counts = sequence(lit(1), least(F.size(host_labels), lit(max_labels or 1)))
    suffixes = transform(
        label_counts, lambda count: array_join(F.slice(host_labels, -count, count), ".")
    )
    keys_df = (
        parsed_df.select(*_URL_PART_COLUMNS)
        .distinct()
        .withColumn("domain", explode(suffixes))
    )
    lengths_df = rules.select("domain", length("start").alias("length")).distinct()
    keys_df = join_lookup(keys_df, lengths_df, ["domain"], _URL_PART_COLUMNS).filter(
        length("path") >= col("length")
    )
    matches_df = join_lookup(
        keys_df.withColumn("start", left("path", "length")),
        rules,
        ["domain", "start"],
        _URL_PART_COLUMNS,
    )
    sort_keys = {"rule_length": length("rule"), "domain_length": length("domain")}
    best_match_df = max_per_key(
        matches_df.withColumns(sort_keys),
        _URL_PART_COLUMNS,
        [*sort_keys, "verdict", "rule"],
    ).drop(*sort_keys)
    # AQE can split a partition skewed by a frequent URL only if neither side of the join ends in an aggregate.
    return parsed_df.drop("rule", "verdict").join(
        materialize(best_match_df), _URL_PART_COLUMNS, "left"
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | DataFrame | None = None,
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_score`` and the ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.org/shop/``, to ``allow`` or ``block``. A rule also
    matches all subdomains. If no rule matches, a URL is blocked when its score is strictly above ``threshold``.
    For more than a few dozen rules, pass a DataFrame of any size with ``rule`` and ``verdict`` columns. Null rules
    in it are ignored, and ``block`` takes precedence if a rule is listed with both verdicts.

    A URL that is null, empty or missing ``://`` gets an empty host and path and is scored by the intercept alone.
    Long URLs are not truncated, duplicate rows get the same result, and empty input gives empty output. Other
    columns pass through unchanged, including nulls; existing columns named like an output column are overwritten.
    """
    parsed_df = pages.withColumns(parse_host_and_path(col(url_column).cast("string")))
    if isinstance(rules, DataFrame):
        with_rules_df = _with_joined_rules(parsed_df, rules)
    else:
        with_rules_df = _with_inline_rules(parsed_df, rules or {})
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = with_rules_df.withColumn("block_score", model.block_probability())
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))
