"""Column expressions for label sets, represented as maps for processing and as canonical JSON in series keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    from_json,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    replace,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from daymark.functions.numbers import format_sample_value

NAME = "__name__"


def labels_from_pairs(pairs: Column) -> Column:
    """Build a map from an array of (name, value) structs, keeping the last value for duplicate names."""
    pairs = pairs.cast("array<struct<name: string, value: string>>")
    names = pairs["name"]
    deduped_pairs = F.filter(
        pairs,
        lambda pair, i: ~array_contains(
            F.slice(names, i + 2, size(names)), pair["name"]
        ),
    )
    has_unique_names = size(array_distinct(names)) == size(names)
    return map_from_entries(when(has_unique_names, pairs).otherwise(deduped_pairs))


def without_labels(labels: Column, *names: str) -> Column:
    """Remove the given names from the label set."""
    return map_filter(labels, lambda name, _: ~name.isin(*names))


def with_labels(labels: Column, values: Mapping[str, Column]) -> Column:
    """Merge ``values`` into the label set, overwriting labels with the same name."""
    return map_concat(without_labels(labels, *values), label_map(values))


def label_map(values: Mapping[str, Column]) -> Column:
    """Build a label map from ``values``."""
    return create_map(
        *[part for name, value in values.items() for part in (lit(name), value)]
    )


def label_or_empty(labels: Column, name: str | Column) -> Column:
    """Return a label's value, or an empty string if it is missing."""
    return coalesce(labels[name], lit(""))


def contains_labels(labels: Column, pairs: Mapping[str, str]) -> Column:
    """Check whether the label set has an exact match for every entry in ``pairs``."""
    return reduce(
        and_,
        (labels[name].eqNullSafe(value) for name, value in pairs.items()),
        lit(True),
    )


def label_json(labels: Column, without: tuple[str, ...] = ()) -> Column:
    """Serialize a label set to canonical JSON: a compact object with sorted keys."""
    filtered_labels = without_labels(labels, *without) if without else labels
    return to_json(map_from_entries(sort_array(map_entries(filtered_labels))))


def parse_label_json(text: Column) -> Column:
    """Parse canonical label JSON into a map."""
    return from_json(text, "map<string, string>")


def _escape_quotes(value: Column) -> Column:
    return replace(replace(value, lit("\\"), lit("\\\\")), lit('"'), lit('\\"'))


def _escape_line(value: Column) -> Column:
    return replace(_escape_quotes(value), lit("\n"), lit("\\n"))


def _format_series(
    name: Column, labels: Column, escape: Callable[[Column], Column]
) -> Column:
    pairs = transform(
        sort_array(map_entries(labels)),
        lambda pair: concat(pair["key"], lit('="'), escape(pair["value"]), lit('"')),
    )
    return concat(name, lit("{"), array_join(pairs, ","), lit("}"))


def selector_text(name: Column, labels: Column) -> Column:
    """Format a series selector as ``name{label="value",...}``, keeping the braces even if there are no labels."""
    return _format_series(name, labels, _escape_quotes)


def series_text(name: Column, labels: Column) -> Column:
    """Format a series identifier for a metric text line, escaping newlines and omitting empty braces."""
    return when(size(labels) > 0, _format_series(name, labels, _escape_line)).otherwise(
        name
    )


def metric_line(series: Column, value: Column, timestamp: Column) -> Column:
    """Format a sample as a metric text line. ``series`` is the output of ``series_text``."""
    return concat_ws(" ", series, format_sample_value(value), timestamp.cast("string"))
