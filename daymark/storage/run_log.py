"""The run log: one record per selector and run, created as "running" and finalized with the outcome."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from daymark.sources.tables import SCHEMAS, table_path
from daymark.storage.warehouse import Table, Warehouse

# The extra columns hold the configuration used by a forecast run, if any.
CLOSED_RUNS = Table(
    "selector_runs",
    f"""{SCHEMAS["selector_runs"]}, config_id bigint, business_date date, model_params string, fit_params string,
    history_days int, history_step_hours int, forecast_horizon_days int, min_history_points int,
    ignored_settings array<string>""",
)


class RunLog:
    """Logs runs that start at ``now``, continuing the history in ``seed_folder``.

    The log is append-only. Start and failure events are written directly to the ``run_events`` folder, so they are
    visible immediately and survive a job failure. Success records are committed together with the run's data.
    """

    def __init__(
        self, warehouse: Warehouse, now: datetime, seed_folder: str | None = None
    ) -> None:
        self.warehouse = warehouse
        self.now = now
        self._started = time.monotonic()
        self._events = f"{warehouse.root}/run_events"
        self._seeds = [table_path(seed_folder, "selector_runs")] if seed_folder else []

    def _records(self) -> DataFrame:
        log_paths = filter(self.warehouse.files.exists, [*self._seeds, self._events])
        return self.warehouse.read(
            CLOSED_RUNS, [*log_paths, *self.warehouse.folders(CLOSED_RUNS)]
        )

    def runs(self) -> DataFrame:
        """Return the latest record for each run."""
        latest_record = max_by(struct("*"), col("completed_at").isNotNull()).alias(
            "last"
        )
        return self._records().groupBy("run_id").agg(latest_record).select("last.*")

    def last_run_id(self) -> int:
        """Return the highest run id, or 0 if there are no runs."""
        return self._records().agg(F.max("run_id")).first()[0] or 0

    def _announce(self, records: DataFrame) -> None:
        records.to(StructType.fromDDL(CLOSED_RUNS.schema)).write.parquet(
            self._events, mode="append"
        )

    @contextmanager
    def running(self, runs: DataFrame, kind: str) -> Iterator[DataFrame]:
        """Log ``runs`` as running and yield their records for ``close``. On error, log them as failed and re-raise."""
        self._started = time.monotonic()
        started_runs = runs.withColumns(
            {"run_kind": lit(kind), "run_timestamp": lit(self.now)}
        )
        self._announce(started_runs.withColumn("status", lit("running")))
        try:
            yield started_runs
        except Exception as error:
            failed_runs = started_runs.withColumns(
                {"status": lit("failed"), "error_message": lit(str(error))}
            )
            self._announce(self._timed(failed_runs))
            raise

    def _timed(self, outcomes: DataFrame) -> DataFrame:
        duration_seconds = time.monotonic() - self._started
        completed_at = lit(self.now + timedelta(seconds=duration_seconds))
        return outcomes.withColumns(
            {"completed_at": completed_at, "duration_seconds": lit(duration_seconds)}
        )

    def close(self, outcomes: DataFrame) -> DataFrame:
        """Append and return the runs' final records, with counts and status, to be committed with their data."""
        return self.warehouse.append(CLOSED_RUNS, self._timed(outcomes))
