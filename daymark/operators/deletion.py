"""Identify which of a job's series to delete. Series are always deleted in full."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    repeat,
    rtrim,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)

from daymark.functions.calendar import parse_biz_date, utc_day
from daymark.operators.skew import join_lookup
from daymark.operators.store import (
    LOOKBACK,
    STORE_SERIES_KEYS,
    label,
    series_key_columns,
)

COMPARISONS = {
    "gt": operator.gt,
    "lt": operator.lt,
    "ge": operator.ge,
    "le": operator.le,
    "eq": operator.eq,
}


@dataclass(frozen=True)
class DeletionScope:
    """Restricts a deletion to the series of one job and, optionally, one metric."""

    job: str
    metric: str | None = None

    def covers(self) -> Column:
        """Return a predicate that is true for store samples in scope and is never null."""
        matches_job = label("job").eqNullSafe(self.job)
        return (
            matches_job & col("metric_name").eqNullSafe(self.metric)
            if self.metric
            else matches_job
        )


def count_series_samples(
    samples: DataFrame, scope: DeletionScope, output_column: str
) -> DataFrame:
    """Count the samples of each series in scope into ``output_column``."""
    in_scope_df = samples.filter(scope.covers()).withColumns(series_key_columns())
    return in_scope_df.groupBy(*STORE_SERIES_KEYS).agg(
        F.count("*").alias(output_column)
    )


def outcomes_by_biz_date(
    samples: DataFrame,
    scope: DeletionScope,
    comparison: str,
    threshold: date,
    now: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Classify each series active in the lookback window as "deleted", "kept", "no_biz_date" or "unparseable"."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"comparison must be one of {', '.join(COMPARISONS)}, not {comparison!r}"
        )
    biz_date = parse_biz_date(col("biz_date_raw"))
    outcome = (
        when(col("biz_date_raw").isNull(), "no_biz_date")
        .when(biz_date.isNull(), "unparseable")
        .when(COMPARISONS[comparison](biz_date, lit(threshold)), "deleted")
        .otherwise("kept")
    )
    return (
        samples.filter(scope.covers())
        .withColumns({**series_key_columns(), "biz_date_raw": label("biz_date")})
        .groupBy(*STORE_SERIES_KEYS, "biz_date_raw")
        .agg(
            F.count("*").alias("samples_before"),
            bool_or(col("ts").between(lit(now - lookback), lit(now))).alias("active"),
        )
        .filter("active")
        .select(*STORE_SERIES_KEYS, outcome.alias("outcome"), "samples_before")
    )


def find_series_at_second(
    samples: DataFrame, scope: DeletionScope, epoch_second: int
) -> DataFrame:
    """Find named series with a sample in ``epoch_second``, with the matching timestamps and total sample count.

    Samples are pre-aggregated per millisecond, so at most 1,001 rows per series reach ``collect_list``.
    """
    ms, count = col("ms"), col("count")
    ts_ms = unix_millis("ts")
    matches = sort_array(collect_list(when(ms.isNotNull(), struct(ms, count))))
    repeated_ms = transform(
        matches, lambda x: repeat(concat(x["ms"].cast("string"), lit(",")), x["count"])
    )
    return (
        samples.filter(scope.covers() & (col("metric_name") != ""))
        .withColumns(
            {
                **series_key_columns(),
                "ms": when(
                    ts_ms.between(epoch_second * 1000, epoch_second * 1000 + 999), ts_ms
                ),
            }
        )
        .groupBy(*STORE_SERIES_KEYS, ms)
        .count()
        .groupBy(*STORE_SERIES_KEYS)
        .agg(
            rtrim(array_join(repeated_ms, ""), lit(",")).alias("matched_ms"),
            F.sum(count).alias("samples_deleted"),
        )
        .filter(col("matched_ms") != "")
    )


def _join_to_series(
    samples: DataFrame, scope: DeletionScope, series: DataFrame, how: str
) -> DataFrame:
    key_columns = series_key_columns()
    keyed_df = samples.filter(scope.covers()).withColumns(
        {"_name": key_columns["metric_name"], "_labels": key_columns["labels"]}
    )
    lookup_df = series.select(
        col("metric_name").alias("_name"), col("labels").alias("_labels")
    )
    return join_lookup(
        keyed_df, lookup_df, lookup_df.columns, ["ts", "value"], how, salts=4
    ).select(*samples.columns)


def get_series_days(
    samples: DataFrame, scope: DeletionScope, series: DataFrame
) -> set[date]:
    """Return the UTC days on which any of the given series has a sample."""
    return set(
        _join_to_series(samples, scope, series, "left_semi")
        .agg(collect_set(utc_day(col("ts"))))
        .first()[0]
    )


def exclude_series(
    samples: DataFrame, scope: DeletionScope, series: DataFrame
) -> DataFrame:
    """Remove the samples of the given series. Out-of-scope samples bypass the anti join."""
    return samples.filter(~scope.covers()).unionByName(
        _join_to_series(samples, scope, series, "left_anti")
    )
