"""Evaluate the configured forecasts for a past business date against the actuals observed since."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daymark.operators import forecast_configs
from daymark.operators.catalog import SERIES_ID, join_series, with_canonical_names
from daymark.operators.forecast_checks import (
    CHECK_STATUSES,
    compare_with_actuals,
    accuracy_by_config,
)
from daymark.operators.skew import join_lookup
from daymark.plans import forecast
from daymark.plans.context import JobContext, JobResult, total
from daymark.session import materialize
from daymark.storage.warehouse import Table

FLAGGED_DAYS = Table(
    "flagged_days",
    """config_id bigint, job_idx bigint, metric_id bigint, job string, metric_name string, labels string, day date,
    verdict string, actual double, yhat double, yhat_lower double, yhat_upper double""",
)
FORECAST_ACCURACY = Table(
    "forecast_accuracy",
    """config_id bigint, inside bigint, above bigint, below bigint, missing bigint, share_inside double,
    forecast_mae double, baseline_mae double""",
)


def of_date(table: Table, business_date: date) -> Table:
    """Return a copy of the table definition with the business date appended to its name."""
    return replace(table, name=f"{table.name}_{business_date}")


def _get_or_create_forecasts(
    context: JobContext, configs: DataFrame, business_date: date
) -> DataFrame:
    """Return each config's latest forecasts for the date, backfilling missing ones as of that date.

    Backfilled forecasts are stored for later checks but not published, since they would overwrite newer ones.
    """

    def read_issued() -> DataFrame:
        return context.warehouse.read(forecast.ISSUED_FORECASTS).filter(
            col("business_date") == lit(business_date)
        )

    missing_configs = configs.join(
        read_issued().select("config_id").distinct(), "config_id", "left_anti"
    )
    if not (
        missing_configs := materialize(missing_configs.withColumn("run_id", lit(0)))
    ).isEmpty():
        forecast.issue_daily(
            context,
            missing_configs,
            forecast.select_config_series(context, missing_configs),
        )
    latest_runs = (
        read_issued().groupBy("config_id").agg(F.max("run_id").alias("run_id"))
    )
    selected_runs = latest_runs.join(configs, "config_id", "left_semi")
    return join_lookup(
        read_issued(), selected_runs, selected_runs.columns, SERIES_ID, "left_semi"
    )


def check_forecasts(
    context: JobContext, business_date: date, job_id: str | None = None
) -> JobResult:
    """Compare a business date's configured forecasts with actuals up to today, optionally for one scheduled job.

    The result rows are the forecast days with their check status. Days outside the prediction interval or without
    data are written with their series names to ``flagged_days_<date>``. Error and coverage metrics per config are
    written to ``forecast_accuracy_<date>``. A rerun overwrites only its own configs' rows in both tables.
    """
    warehouse = context.warehouse
    raw_configs = context.table("forecast_configs")
    configs = forecast_configs.resolve_enabled_configs(
        raw_configs, context.now, job_id, as_of=business_date
    )
    forecasts = _get_or_create_forecasts(context, configs, business_date)
    today = context.now.astimezone(UTC).date()
    checked = materialize(
        compare_with_actuals(forecasts, context.table("metric_points"), today)
    )
    catalog = with_canonical_names(context.table("metric_catalog"))
    flagged = join_series(
        checked.filter(col("verdict") != "inside"),
        catalog,
        spread_by=["config_id", "day"],
    )
    accuracy = (
        configs.select("config_id")
        .join(accuracy_by_config(checked), "config_id", "left")
        .fillna(0, CHECK_STATUSES)
    )
    with warehouse.transaction():
        for table, new_rows in ((FLAGGED_DAYS, flagged), (FORECAST_ACCURACY, accuracy)):
            retained = warehouse.read(table := of_date(table, business_date)).join(
                configs, "config_id", "left_anti"
            )
            warehouse.replace(table, retained.union(new_rows.select(*retained.columns)))
    return JobResult(
        checked, accuracy.agg(*[total(name).alias(name) for name in CHECK_STATUSES])
    )
