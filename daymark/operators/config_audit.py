"""Audit forecast configurations before they run, reporting why one would forecast fewer series than expected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, isnull, when

from daymark.operators.catalog import SERIES_ID
from daymark.operators.selectors import drop_undecided_selectors

AUDIT_STATUSES = ("malformed", "undecided", "no_series", "overridden", "ok")
_COUNT_COLUMNS = ("series", "undecided_series", "overridden_series")


def _selection_counts(pairs: DataFrame) -> DataFrame:
    """Count matched, undecided and overridden series per configuration. The highest runnable id takes precedence."""
    runnable = drop_undecided_selectors(pairs, "config_id").filter("enabled")
    effective_configs = runnable.groupBy(*SERIES_ID).agg(
        F.max("config_id").alias("winner")
    )
    is_decided = col("decided")
    conditions = (
        is_decided,
        ~is_decided,
        is_decided & (col("winner") > col("config_id")),
    )
    counts = [
        count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    ]
    return (
        pairs.join(effective_configs, SERIES_ID, "left")
        .groupBy("config_id")
        .agg(*counts)
    )


def build_config_audit(configs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return match counts and one of the ``AUDIT_STATUSES`` for each parsed configuration.

    ``pairs`` is the materialized output of ``match_config_series``. ``series`` counts definite matches.
    ``undecided_series`` have a label on which an expression could not be evaluated; one is enough to fail the
    configuration's runs. ``overridden_series`` also match a configuration whose forecasts overwrite this one's on
    overlapping days. ``verdict`` is the first status that applies, and is "overridden" only if all series are.
    """
    status = (
        when(isnull("matchers"), "malformed")
        .when(col("undecided_series") > 0, "undecided")
        .when(col("series") == 0, "no_series")
        .when(col("overridden_series") == col("series"), "overridden")
        .otherwise("ok")
    )
    ignored_settings = array_join("ignored_settings", ",").alias("ignored_settings")
    counts = configs.join(_selection_counts(pairs), "config_id", "left").fillna(
        0, _COUNT_COLUMNS
    )
    return counts.select(
        "config_id",
        "job_id",
        "enabled",
        *_COUNT_COLUMNS,
        ignored_settings,
        status.alias("verdict"),
    )
