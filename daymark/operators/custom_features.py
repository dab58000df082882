"""Compute built-in and user-defined features together, keyed by feature name."""

from __future__ import annotations

import pkgutil
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from daymark.functions.numbers import finite_or_null
from daymark.models.signals import RESULTS_SCHEMA, evaluate
from daymark.operators.catalog import SERIES_ID
from daymark.operators.features import (
    FEATURES,
    MIN_SHAPE_VALUES,
    SERIES_FEATURES,
    compute_profile,
)
from daymark.session import materialize

BUILT_IN_FEATURES = (*FEATURES, *SERIES_FEATURES)
NOT_FINITE_ERROR = "the result is not a finite number"


@dataclass(frozen=True)
class Feature:
    """A named custom feature, computed as ``function(signal, **parameters)``.

    The signal is a NumPy array of a series' values in date order. The function may also be given as a
    "module:function" string. It is serialized with the tasks, but its imports must be available on the executors.
    """

    name: str
    function: Callable[..., float] | str
    parameters: Mapping[str, object] = field(default_factory=dict)

    def pickled(self) -> bytes:
        """Serialize the function with its parameters bound. Raise ``ValueError`` if it cannot be resolved."""
        try:
            function = (
                pkgutil.resolve_name(self.function)
                if isinstance(self.function, str)
                else self.function
            )
        except (AttributeError, ImportError) as error:
            raise ValueError(f"cannot load feature {self.name}: {error}") from error
        return cloudpickle.dumps(partial(function, **self.parameters))


def _validate_feature_names(built_in: Sequence[str], custom: Sequence[Feature]) -> None:
    name_counts = Counter([*built_in, *(feature.name for feature in custom)])
    if not name_counts:
        raise ValueError("name at least one feature")
    if unknown := [name for name in built_in if name not in BUILT_IN_FEATURES]:
        raise ValueError(
            f"unknown feature {', '.join(unknown)}; expected any of {', '.join(BUILT_IN_FEATURES)}"
        )
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"repeated feature {', '.join(duplicates)}")


def _compute_built_in_features(histories: DataFrame, names: Sequence[str]) -> DataFrame:
    def to_feature_struct(name: str) -> Column:
        return struct(
            lit(name).alias("feature"), col(name).cast("double").alias("value")
        )

    values = compute_profile(histories, names).select(
        *SERIES_ID, inline(array(*map(to_feature_struct, names)))
    )
    return values.withColumn("error", lit(None).cast("string"))


def _compute_custom_features(
    histories: DataFrame, functions: Mapping[str, bytes]
) -> DataFrame:
    """Evaluate all functions in one Arrow UDF, so series are batched and each is transferred to Python only once."""
    pickled = list(functions.values())

    @arrow_udf(RESULTS_SCHEMA)
    def evaluate_features(signals: pa.Array) -> pa.Array:
        return evaluate(pickled, signals)

    results = histories.select(
        *SERIES_ID, posexplode(evaluate_features("filled")).alias("position", "answer")
    )
    return results.select(
        *SERIES_ID, get(lit(list(functions)), "position").alias("feature"), "answer.*"
    )


def named_features(
    histories: DataFrame, features: Sequence[str | Feature]
) -> DataFrame:
    """Return one row per series and ``feature`` with its ``value``. Accepts built-in names and ``Feature`` objects.

    Features are computed on the filled values of each non-constant series that has at least ten. If a feature raises
    or does not return a finite number, its row is marked ``failed``, with a null value and an ``error``; other rows
    are unaffected. Unknown or duplicate names raise ``ValueError`` before any data is read.
    """
    built_in, custom = (
        [feature for feature in features if isinstance(feature, cls)]
        for cls in (str, Feature)
    )
    _validate_feature_names(built_in, custom)
    functions = {feature.name: feature.pickled() for feature in custom}
    eligible = histories.filter(
        (size("filled") >= MIN_SHAPE_VALUES)
        & (array_min("values") < array_max("values"))
    )
    if built_in and custom:
        eligible = materialize(eligible)
    feature_groups = (_compute_built_in_features, built_in), (
        _compute_custom_features,
        functions,
    )
    values = reduce(
        DataFrame.unionByName,
        [compute(eligible, group) for compute, group in feature_groups if group],
    )
    value = finite_or_null(col("value"))
    error = when(value.isNull(), coalesce("error", lit(NOT_FINITE_ERROR)))
    result_columns = {"value": value, "failed": value.isNull(), "error": error}
    return values.withColumns(result_columns).select(
        *SERIES_ID, "feature", *result_columns
    )


def summarize_feature_failures(values: DataFrame) -> DataFrame:
    """Return the number of ``failures`` and a sample error message for each feature."""
    return values.groupBy("feature").agg(
        count_if("failed").alias("failures"), F.min("error").alias("error")
    )
