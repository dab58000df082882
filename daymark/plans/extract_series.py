"""Series extraction job: incrementally extract each selector's new points and upsert them into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    when,
)

from daymark.clock import DAY, HOUR
from daymark.frames import single_row_df
from daymark.operators.catalog import POINT_KEY, SERIES_NAME
from daymark.operators.executions import run_status
from daymark.operators.extraction import (
    SELECTOR,
    get_resume_points,
    extract_selector_series,
)
from daymark.operators.selectors import (
    MALFORMED,
    UNTESTABLE,
    parse_selectors,
    drop_undecided_selectors,
)
from daymark.operators.skew import max_per_key, with_row_number
from daymark.plans.context import (
    DeferredResult,
    JobContext,
    JobResult,
    row_count_column,
)
from daymark.session import materialize


def _outcomes(context: JobContext, runs: DataFrame, series: DataFrame) -> DataFrame:
    """Add counts and status to each run. ``last_timestamp`` advances to now for empty runs and is null on failure."""
    run_stats = series.groupBy("run_id").agg(
        count("*").alias("series_count"),
        F.sum(size("points")).alias("metrics_saved_count"),
        F.max(array_max("points.metric_timestamp")).alias("newest"),
        bool_and("decided").alias("decided"),
    )
    error = when(col("matchers").isNull(), MALFORMED).when(~col("decided"), UNTESTABLE)
    count_columns = "series_count", "metrics_saved_count"
    return runs.join(run_stats, "run_id", "left").withColumns(
        {
            **{
                name: coalesce(when(error.isNull(), col(name)), lit(0))
                for name in count_columns
            },
            "last_timestamp": when(
                error.isNull(), coalesce("newest", lit(context.now))
            ),
            "status": when(error.isNull(), "completed").otherwise("failed"),
            "error_message": error,
        }
    )


def extract_series(
    context: JobContext,
    job_id: str = "series_extract",
    selectors: list[str] | None = None,
    lookback_days: int = 30,
    step_hours: int = 1,
) -> JobResult:
    """Sample each selector's series every ``step_hours`` since its last run. The result rows are the written points.

    If ``selectors`` are given, they run under ``job_id``, and new ones start ``lookback_days`` ago. Otherwise, every
    selector in the run log resumes under its own job.
    """
    facts = context.facts()
    log = context.run_log()
    now = context.now
    resume_points = get_resume_points(log.runs(), now, lookback_days * DAY).select(
        *SELECTOR, "resume_from"
    )
    if selectors is not None:
        selector_column = explode(lit(sorted(set(selectors))).cast("array<string>"))
        requested = single_row_df(context.spark, job_id=job_id).withColumn(
            "selection_value", selector_column
        )
        resume_from = coalesce("resume_from", lit(now - lookback_days * DAY))
        resume_points = requested.join(resume_points, SELECTOR, "left").withColumn(
            "resume_from", resume_from
        )
    new_runs = with_row_number(resume_points, [], SELECTOR, "rank").withColumn(
        "run_id", col("rank") + log.last_run_id()
    )

    previous_points = facts.points()
    with log.running(parse_selectors(new_runs), "extract") as runs:
        series = materialize(
            extract_selector_series(
                context.table("store_samples"), runs, now, step_hours * HOUR
            )
        )
        with context.warehouse.transaction():
            points = facts.with_ids(
                drop_undecided_selectors(series, "run_id"), ["run_id"]
            ).select("*", inline("points"))
            deduplicated = max_per_key(points, POINT_KEY, ["ts", "value", "run_id"])
            written = facts.upsert(
                deduplicated.withColumnRenamed("value", "metric_value")
            )
            finished_runs = log.close(_outcomes(context, runs, series))

    def build_rows() -> DataFrame:
        # A run writes one point per step regardless of a series' sample volume, so no salting is needed.
        enriched = facts.with_replaced(written, previous_points, salts=1)
        return enriched.select(
            *SERIES_NAME, "metric_timestamp", "metric_value", "replaced"
        )

    report = (
        finished_runs.agg(
            count_if(col("status") == "completed").alias("selectors_completed"),
            count_if(col("status") == "failed").alias("failed_series"),
        )
        .withColumn("metrics_saved_count", row_count_column(written))
        .withColumn(
            "status", run_status(col("selectors_completed"), col("failed_series"))
        )
    )
    return DeferredResult(build_rows, report)
