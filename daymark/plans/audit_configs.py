"""Audit the forecast configurations against the catalog, without reading data points or writing any tables."""

from __future__ import annotations

from pyspark.sql.functions import col, count_if

from daymark.operators.catalog import (
    SERIES_ID,
    SERIES_NAME,
    join_series,
    with_canonical_names,
)
from daymark.operators.config_audit import AUDIT_STATUSES, build_config_audit
from daymark.operators.forecast_configs import match_config_series, with_model
from daymark.operators.selectors import parse_selectors
from daymark.plans.context import JobContext, JobResult, total
from daymark.session import materialize


def audit_configs(context: JobContext, list_undecided: bool = False) -> JobResult:
    """Find forecast configurations that are malformed, cannot be evaluated, match no series or are overridden.

    Returns one row per configuration, including disabled ones. With ``list_undecided``, returns instead the series
    for which a configuration's selector could not be evaluated.
    """
    configs = parse_selectors(with_model(context.table("forecast_configs")))
    catalog = context.table("metric_catalog")
    matches = materialize(match_config_series(configs, catalog, "enabled"))
    audited = build_config_audit(configs, matches)
    status_counts = [
        count_if(col("verdict") == status).alias(status) for status in AUDIT_STATUSES
    ]
    report = audited.agg(
        *status_counts, total("undecided_series").alias("undecided_pairs")
    )
    if not list_undecided:
        return JobResult(audited, report)
    undecided = join_series(
        with_canonical_names(catalog),
        matches.filter(~col("decided")),
        spread_by=SERIES_ID,
    )
    return JobResult(undecided.select("config_id", *SERIES_ID, *SERIES_NAME), report)
