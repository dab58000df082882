"""Count expected series that jobs did not deliver, per business date, per job and in total.

Counting samples would let a resubmission mask a missing series and would omit days with no samples. Distinct
series are therefore counted against a calendar of expected delivery dates.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    lit,
    row_number,
    when,
)

from daymark.clock import DAY
from daymark.frames import single_row_df
from daymark.functions.calendar import parse_biz_date, weekdays_between
from daymark.functions.labels import label_json
from daymark.functions.numbers import is_finite
from daymark.operators.completeness import (
    REPORT_DAYS,
    get_expected_counts,
    first_report_day,
    filter_to_report_period,
)
from daymark.operators.store import filter_business_samples, label

_JOB_DATE_KEYS = ["job", "biz_date"]


def _delivered_series(samples: DataFrame) -> DataFrame:
    """Count samples per series and business date. ``first`` flags one row per series, for distinct series counts."""
    series_keys = {
        "job": label("job"),
        "metric_name": coalesce("metric_name", lit("")),
        "labels": label_json(col("labels"), without=("biz_date",)),
    }
    return (
        filter_business_samples(samples)
        .withColumns({**series_keys, "biz_date": parse_biz_date(label("biz_date"))})
        .groupBy(*series_keys, "biz_date")
        .agg(count("*").alias("samples"))
        .withColumn(
            "first",
            row_number().over(Window.partitionBy(*series_keys).orderBy("biz_date"))
            == 1,
        )
        .select(*_JOB_DATE_KEYS, "samples", "first")
    )


def _due_dates(
    samples: DataFrame, business_date: date, now: datetime, days: int
) -> DataFrame:
    """Return the period's weekdays before the business date for each job with a finite, positive expected count."""
    weekdays = weekdays_between(
        lit(first_report_day(business_date, days)), lit(business_date - DAY)
    )
    expected_counts = get_expected_counts(samples, now).filter(
        is_finite(col("value")) & (col("value") > 0)
    )
    due_dates = expected_counts.dropna(subset="job").withColumn(
        "biz_date", explode(weekdays)
    )
    return due_dates.select(*_JOB_DATE_KEYS, col("value").alias("expected"))


def delivery_shortfall(
    samples: DataFrame, business_date: date, now: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Roll up counts of samples, series, due days, incomplete days and missing series for a report period.

    ``level`` is "date", "job" or "total". It distinguishes subtotals from rows with a null job (missing label)
    or a null date (unparseable label). The total row is returned even for empty input.
    """

    def sum_or_zero(measure: Column | str) -> Column:
        return coalesce(F.sum(measure), lit(0))

    delivered = _delivered_series(filter_to_report_period(samples, business_date, days))
    daily_counts = (
        delivered.unionByName(
            _due_dates(samples, business_date, now, days), allowMissingColumns=True
        )
        .groupBy(*_JOB_DATE_KEYS)
        .agg(
            F.sum("samples").alias("samples"),
            count("samples").alias("of_date"),
            count_if("first").alias("of_period"),
            F.max("expected").alias("expected"),
        )
        .unionByName(
            single_row_df(samples.sparkSession, samples=0), allowMissingColumns=True
        )
    )
    missing = greatest(col("expected") - col("of_date"), lit(0.0))
    is_date_level = grouping("biz_date") == 0
    measures = {
        "samples": sum_or_zero("samples"),
        "series": when(is_date_level, sum_or_zero("of_date")).otherwise(
            sum_or_zero("of_period")
        ),
        "due_days": count("expected"),
        "short_days": count_if(missing > 0),
        "shortfall": sum_or_zero(missing),
    }
    level = (
        when(is_date_level, "date").when(grouping("job") == 0, "job").otherwise("total")
    )
    return (
        daily_counts.rollup(*_JOB_DATE_KEYS)
        .agg(
            level.alias("level"),
            count("of_date").alias("dates"),
            *[m.alias(name) for name, m in measures.items()],
        )
        .filter((col("dates") > 0) | (col("level") == "total"))
        .select("level", *_JOB_DATE_KEYS, *measures)
    )
