"""Match series against label selectors such as ``name{job=~"cards_.*", env!="dev"}``.

Selectors are stored as data and can be as numerous as jobs, so an inverted index is used to avoid a cross join.
Each selector is indexed by its most selective literal label values or prefixes, and series are equi-joined to that
index on their labels. Only the resulting candidates are evaluated against the full selector.

For a selector with no such literal, like ``{job=~".*_eu"}``, one matcher is evaluated once per distinct value of its
label, and the selector is indexed by the matching values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    forall,
    left,
    lit,
    make_valid_utf8,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    try_reflect,
    when,
    xxhash64,
)

from daymark.frames import single_row_df, with_computed
from daymark.functions.labels import NAME, label_or_empty
from daymark.operators.skew import join_lookup
from daymark.session import materialize

MALFORMED = "malformed selector"
UNTESTABLE = "an expression of the selector is too deep for a label's value"

_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_MATCHER = rf"[A-Za-z_][A-Za-z0-9_]*+(?:=~|!~|!=|=){_QUOTED}"
_METRIC_NAME = r"[A-Za-z_:][A-Za-z0-9_:]*+"
_SELECTOR = rf"(?s)\A(?=.)(?:{_METRIC_NAME})?(?:\{{{_MATCHER}(?:,{_MATCHER})*+\}})?\z"
_MATCHER_PARTS = r'(?s)\A(\w+)([=!~]+)"(.*)"\z'
# Captures a regex's literal prefix, excluding characters that a quantifier or alternation could make optional.
_LITERAL_START = r"(?s)\A(?!.*\|)(\w*)(?![*?{\\])"
# Matches a simple alternation, optionally in one group, with no syntax that could change the meaning of "|".
_PLAIN_ALTERNATIVES = r"\A(?:([^()\[\\]*+)|\((?:\?:|(?!\?))([^()\[\\]*+)\))\z"
_WHOLE_VALUE = 2**31 - 1
# Maximum rows in the index summary (two numbers each, 4 MB in total), regardless of the number of selectors.
_SUMMARY_BUCKETS = 2**18
# The summary is joined once per shape (label name and prefix length), which only pays off for a few shapes.
_SUMMARY_SHAPES = 8


def _parse_matcher(text: Column) -> Column:
    label, operator, escaped_value = (
        regexp_extract(text, _MATCHER_PARTS, group) for group in (1, 2, 3)
    )
    value = regexp_replace(escaped_value, r'\\(["\\])', "$1")
    return struct(
        label.alias("label"), operator.alias("operator"), value.alias("value")
    )


def _anchor_regex(pattern: Column) -> Column:
    return concat(lit(r"(?d)\A(?:"), pattern, lit(r")\z"))


def _is_valid_regex(matcher: Column) -> Column:
    """Validate a matcher's pattern with the Java regex engine, since ``rlike`` fails the query on an invalid one."""

    def compiles(pattern: Column) -> Column:
        return try_reflect(
            lit("java.util.regex.Pattern"), lit("compile"), pattern
        ).isNotNull()

    value = matcher["value"]
    return ~matcher["operator"].endswith("~") | (
        compiles(value) & compiles(_anchor_regex(value))
    )


def _try_regex_match(text: Column, pattern: Column) -> Column:
    """Return whether ``text`` fully matches ``pattern``, or null on stack overflow.

    A repeated group can overflow the stack on long input, which would crash the JVM in ``rlike``.
    """
    replace_first = lit("org.apache.commons.lang3.RegExUtils"), lit("replaceFirst")
    return try_reflect(
        *replace_first, text, _anchor_regex(pattern), lit("$0!")
    ) != make_valid_utf8(text)


def _holds(matcher: Column, actual: Column) -> Column:
    """Return whether a label value satisfies a matcher, or null if it could not be evaluated."""
    operator = matcher["operator"]
    is_match = when(
        operator.endswith("~"), _try_regex_match(actual, matcher["value"])
    ).otherwise(actual == matcher["value"])
    return is_match != operator.startswith("!")


def _picks(labels: Column) -> Column:
    """Return whether a label set satisfies all ``matchers``, or null if that depends on one that failed to evaluate."""
    return forall(
        "matchers",
        lambda matcher: _holds(matcher, label_or_empty(labels, matcher["label"])),
    )


def _label_rank(matcher: Column) -> Column:
    return (
        when(matcher["label"] == "job", 3)
        .when(matcher["label"] == NAME, 2)
        .otherwise(1)
    )


def _index_entry(matcher: Column) -> Column:
    """Build a matcher's index entry, where the first ``length`` characters of ``starts`` are the allowed prefixes.

    More selective entries sort higher.
    """
    operator = matcher["operator"]
    value = matcher["value"]
    alternatives = split(regexp_replace(value, _PLAIN_ALTERNATIVES, "$1$2"), r"\|")
    branches = when(value.rlike(_PLAIN_ALTERNATIVES), alternatives).otherwise(
        array(value)
    )
    min_length = array_min(
        transform(
            branches, lambda branch: F.length(regexp_extract(branch, _LITERAL_START, 1))
        )
    )
    length = (
        when(operator == "=", _WHOLE_VALUE)
        .when(operator == "=~", min_length)
        .otherwise(0)
    )
    return struct(
        when((length == 0) | (value == ""), 0)
        .otherwise(_label_rank(matcher))
        .alias("rank"),
        length.alias("length"),
        when(length > 0, matcher["label"]).otherwise("").alias("label"),
        when(operator == "=~", branches).otherwise(array(value)).alias("starts"),
    )


def parse_selectors(df: DataFrame) -> DataFrame:
    """Parse ``selection_value`` into ``matchers``, which is null if the selector or any of its regexes is malformed."""
    text, matchers = col("_text"), col("matchers")
    double_quoted = translate("selection_value", "'", '"')
    name = regexp_extract(text, rf"\A{_METRIC_NAME}", 0)
    raw_matchers = regexp_extract_all(text, lit(f"(?s){_MATCHER}"), 0)
    with_name = array_append(raw_matchers, concat(lit(f'{NAME}="'), name, lit('"')))
    parsed = with_computed(
        df.withColumn(
            "_text", regexp_replace(double_quoted, rf"(?s)({_QUOTED})|\s++", "$1")
        ),
        matchers=when(
            text.rlike(_SELECTOR),
            transform(
                when(name == "", raw_matchers).otherwise(with_name), _parse_matcher
            ),
        ),
    )
    return materialize(
        parsed.withColumn(
            "matchers", when(forall(matchers, _is_valid_regex), matchers)
        ).drop("_text")
    )


def build_selector_index(selectors: DataFrame) -> DataFrame:
    """Return one row per parsed selector and allowed prefix ``_start``, with the label and length in ``_shape``."""
    entry = col("_entry")
    prefixes = array_distinct(
        transform(entry["starts"], lambda prefix: left(prefix, entry["length"]))
    )
    return (
        selectors.filter(col("matchers").isNotNull())
        .transform(with_computed, _entry=array_max(transform("matchers", _index_entry)))
        .withColumn("_shape", struct("_entry.label", "_entry.length"))
        .withColumn("_start", explode(prefixes))
        .drop("_entry")
    )


def within_reach(
    samples: DataFrame,
    selectors: DataFrame,
    watermark: Column,
    get_label: Callable[[str], Column],
) -> DataFrame:
    """Prefilter samples, without a shuffle, to those that may match a parsed selector with ``ts`` after its watermark.

    ``get_label`` returns a sample's label value by name. The index is summarized as the minimum ``watermark`` per hash
    bucket. Hash collisions can only cause false positives, so the remaining samples still need a full match.
    """

    def hash_bucket(label: Column, length: Column, prefix: Column) -> Column:
        return pmod(xxhash64(label, length, prefix), lit(_SUMMARY_BUCKETS)).alias(
            "_bucket"
        )

    index = build_selector_index(selectors)
    shape = col("_shape")
    shapes = index.select("_shape.*").distinct().take(_SUMMARY_SHAPES + 1)
    if len(shapes) > _SUMMARY_SHAPES:
        return samples
    buckets = index.groupBy(hash_bucket(shape["label"], shape["length"], col("_start")))
    summary = materialize(buckets.agg(F.min(watermark).alias("_after")))
    probed = samples.withColumn("_reached", lit(False))
    for label, length in shapes:
        prefix = left(coalesce(get_label(label), lit("")), lit(length))
        probed = (
            probed.select("*", hash_bucket(lit(label), lit(length), prefix))
            .join(broadcast(summary), "_bucket", "left")
            .withColumn("_reached", col("_reached") | (col("ts") > col("_after")))
            .drop("_bucket", "_after")
        )
    return probed.filter("_reached").drop("_reached")


def _candidate_label_values(series: DataFrame, lead_matchers: DataFrame) -> DataFrame:
    """Pair each distinct ``_lead`` matcher with the label values (``_start``) that match or could not be evaluated."""
    label_name = col("_label")
    label_values = (
        series.withColumn(
            "_labels", lead_matchers.agg(collect_set("_lead.label")).scalar()
        )
        .withColumn("_label", explode_outer("_labels"))
        .select(label_name, label_or_empty(col("labels"), label_name).alias("_start"))
        .distinct()
    )
    matchers = lead_matchers.select(
        "_lead", col("_lead.label").alias("_label")
    ).distinct()
    evaluated = with_computed(
        join_lookup(label_values, matchers, ["_label"], ["_start"]),
        _known=_holds(col("_lead"), col("_start")),
    )
    return evaluated.filter(coalesce("_known", lit(True))).drop("_label")


def _index_by_label_value(
    series: DataFrame, unindexed_selectors: DataFrame
) -> DataFrame:
    """Index selectors that have no literal prefix by the full label values that pass one lead matcher.

    The lead matcher is not evaluated again. Positive regex matchers are preferred because they are the most selective,
    then matchers on the job or metric name because those labels have the lowest cardinality.
    """

    def rank_matcher(matcher: Column) -> Column:
        return struct(
            (matcher["operator"] == "=~").alias("narrows"),
            _label_rank(matcher),
            matcher.alias("matcher"),
        )

    with_lead = unindexed_selectors.drop("_start").withColumn(
        "_lead", array_max(transform("matchers", rank_matcher))["matcher"]
    )
    shape = struct(col("_lead.label"), lit(_WHOLE_VALUE).alias("length"))
    entries = _candidate_label_values(series, with_lead).join(with_lead, "_lead")
    return entries.withColumns(
        {"_shape": shape, "matchers": array_remove("matchers", col("_lead"))}
    ).drop("_lead")


def match_selectors(
    series: DataFrame, selectors: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Join each row of ``series`` to the parsed selectors that match its ``labels`` map.

    Pairs whose regex could not be evaluated are also returned, with ``decided`` set to false.
    """
    labels = col("labels")
    shape = col("_shape")
    entries = materialize(build_selector_index(selectors))
    index = entries.filter(shape["length"] > 0).withColumn("_known", lit(True))
    if not (unindexed_selectors := entries.filter(shape["length"] == 0)).isEmpty():
        series = materialize(series)
        index = materialize(
            index.unionByName(_index_by_label_value(series, unindexed_selectors))
        )
    # There is one shape per label name and prefix length in use, so the fan-out is small regardless of selector count.
    probes = (
        series.withColumn("_shapes", index.agg(collect_set("_shape")).scalar())
        .withColumn("_shape", explode_outer("_shapes"))
        .withColumn(
            "_start", left(label_or_empty(labels, shape["label"]), shape["length"])
        )
    )
    return (
        join_lookup(probes, index, ["_shape", "_start"], spread_by)
        .transform(with_computed, decided=col("_known") & _picks(labels))
        .filter(coalesce("decided", lit(True)))
        .fillna(False, ["decided"])
        .drop("_shapes", "_shape", "_start", "_known", "matchers")
    )


def drop_undecided_selectors(pairs: DataFrame, id_column: str) -> DataFrame:
    """Drop all pairs of any selector with a pair that is not ``decided``. Expects ``pairs`` to be materialized."""
    undecided = pairs.filter(~col("decided")).select(id_column)
    return (
        pairs
        if undecided.isEmpty()
        else pairs.join(undecided.distinct(), id_column, "left_anti")
    )


def parse_selector(spark: SparkSession, selector: str) -> DataFrame:
    """Parse one selector into a single row with its ``matchers``. Raise ``ValueError`` if it is malformed."""
    parsed = parse_selectors(single_row_df(spark, selection_value=selector)).select(
        "matchers"
    )
    if parsed.first()["matchers"] is None:
        raise ValueError(f"{MALFORMED}: {selector}")
    return parsed


def select_series(series: DataFrame, selector: str) -> DataFrame:
    """Filter ``series`` to the rows that match a single selector.

    A malformed selector raises ``ValueError``, and one that cannot be evaluated for some series fails the query.
    """
    parsed = parse_selector(series.sparkSession, selector)
    is_match = coalesce(_picks(col("labels")), raise_error(UNTESTABLE))
    return (
        series.withColumn("matchers", parsed.scalar()).filter(is_match).drop("matchers")
    )
