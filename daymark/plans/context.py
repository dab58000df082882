"""Execution context and result types shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, trunc

from daymark.clock import CUTOFF_HOUR, DAY, business_date_at
from daymark.operators.catalog import SERIES_ID, join_series, with_selector_labels
from daymark.operators.daily import filter_points_since
from daymark.operators.forecasting import is_forecast_job, exclude_forecasts
from daymark.operators.selectors import select_series
from daymark.sources.tables import SCHEMAS, read_table, table_path
from daymark.storage.facts import FactStore
from daymark.storage.run_log import RunLog
from daymark.storage.samples import SampleStore
from daymark.storage.warehouse import Table, Warehouse

WATERMARKS = Table("watermarks", SCHEMAS["store_samples"])
EXTRACTION_LOG = Table(
    "extraction_log",
    SCHEMAS["extraction_log"],
    key=("job_id", "biz_date", "execution_timestamp"),
    partition=lambda: trunc("biz_date", "month"),
)


@dataclass(frozen=True)
class JobContext:
    """A job's input and output locations and run timestamp. The input folder is never modified.

    When ``chained`` is set, a job uses the output of earlier jobs: it reads the sample store, catalog, points and
    extraction log from the output folder, excluding published forecasts.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    now: datetime
    cutoff_hour: int = CUTOFF_HOUR
    chained: bool = False

    def __post_init__(self) -> None:
        if self.now.utcoffset() is None:
            raise ValueError("now must carry a time zone")
        if not 0 <= self.cutoff_hour <= 23:
            raise ValueError("cutoff_hour must be from 0 to 23")

    @property
    def business_date(self) -> date:
        """The business day that ``now`` belongs to."""
        return business_date_at(self.now, self.cutoff_hour)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse rooted at the output folder."""
        return Warehouse(self.spark, self.output_folder)

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        readers = {
            "store_samples": self.cleaned_store,
            "extraction_log": self.extraction_log,
            "metric_catalog": lambda: self.facts().catalog().filter(~is_forecast_job()),
            "metric_points": lambda: exclude_forecasts(
                self.facts().points(), self.facts().catalog()
            ),
        }
        return (
            readers[name]()
            if self.chained and name in readers
            else read_table(self.spark, self.input_folder, name)
        )

    def cleaned_store(self, job: str | None = None) -> DataFrame:
        """Read the sample store with the output folder's deletions applied. ``job`` is only a pruning hint."""
        store = SampleStore(self.warehouse)
        return (
            store.read(job)
            if store.exists()
            else read_table(self.spark, self.input_folder, "store_samples")
        )

    def recent_points(self, days: int | None, selector: str | None = None) -> DataFrame:
        """Return points since ``days`` before the business date (all if None), optionally filtered by ``selector``."""
        points = (
            self.table("metric_points")
            if selector is None
            else self._selected_points(selector)
        )
        return (
            points
            if days is None
            else filter_points_since(points, self.business_date - days * DAY)
        )

    def _selected_points(self, selector: str) -> DataFrame:
        series_ids = select_series(
            with_selector_labels(self.table("metric_catalog")), selector
        ).select(*SERIES_ID)
        if self.chained:
            return self.facts().points_of(series_ids)
        return join_series(self.table("metric_points"), series_ids, "left_semi")

    def extraction_log(self) -> DataFrame:
        """Read the output folder's daily extraction log, initialized from the input folder."""
        self.warehouse.adopt(
            EXTRACTION_LOG, table_path(self.input_folder, "extraction_log")
        )
        return self.warehouse.read(EXTRACTION_LOG)

    def watermarks(self) -> DataFrame:
        """Return the union of the store's samples and the watermarks that earlier runs wrote to the output folder."""
        return self.table("store_samples").unionByName(self.warehouse.read(WATERMARKS))

    def facts(self) -> FactStore:
        """Return the output folder's catalog and fact table, initialized from the input folder."""
        return FactStore(self.warehouse, self.input_folder)

    def run_log(self) -> RunLog:
        """Return the output folder's run log, initialized from the input folder."""
        return RunLog(self.warehouse, self.now, self.input_folder)


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``rows`` and a single-row ``report`` with its counters and status."""

    rows: DataFrame
    report: DataFrame

    def counters(self) -> dict:
        """Return the report as a dictionary."""
        return self.report.first().asDict(recursive=True)


class DeferredResult(JobResult):
    """A result whose rows are built lazily after the write, so callers that only need counters avoid that cost."""

    def __init__(self, make_rows: Callable[[], DataFrame], report: DataFrame) -> None:
        vars(self).update(_make_rows=make_rows, report=report)

    @cached_property
    def rows(self) -> DataFrame:
        """The job's main output rows, built on first access."""
        return self._make_rows()


def row_count_column(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in a report."""
    return df.agg(count("*")).scalar()


def total(column: str | Column) -> Column:
    """Sum a column for a report, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))
