"""Changepoint detection: find regions of unusually high local variance and locate the largest step in each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    date_from_unix_date,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    zip_with,
)

from daymark.models.breaks import find_breaks, moving_variance
from daymark.models.udf import apply_per_series
from daymark.operators.catalog import SERIES_ID


def _date_at_position(position: Column) -> Column:
    return date_from_unix_date(col("days")[0] + position)


def rolling_variances(histories: DataFrame) -> DataFrame:
    """Return the centred rolling ``variance`` and window ``width`` for each day of the gap-filled series.

    The variance is null where the window extends past either end of the series.
    """
    width = col("moving.width")
    position = col("position")
    rolling_stats = apply_per_series(
        moving_variance, "width int, variances array<double>", values=col("filled")
    )
    variance = get("moving.variances", position - shiftright(width, 1))
    return (
        histories.withColumn("moving", rolling_stats)
        .filter(width.isNotNull())
        .withColumn("position", explode(sequence(lit(0), size("filled") - 1)))
        .select(
            *SERIES_ID,
            _date_at_position(position).alias("day"),
            width,
            variance.alias("variance"),
        )
    )


def find_changepoint_positions(values: Column) -> Column:
    """Return a struct of index arrays into ``values``: high-variance region ``starts`` and their largest ``steps``."""
    return apply_per_series(
        find_breaks, "starts array<int>, steps array<int>", values=values
    )


def changepoint_positions_to_dates(positions: Column) -> Column:
    """Convert the ``find_changepoint_positions`` result for a gap-filled history to an array of date structs.

    Each struct has ``region_start``, ``changepoint`` and ``previous_day``. ``previous_day`` is the last observed day
    before the changepoint, or null if the changepoint falls on a gap-filled day.
    """

    def to_dates(start: Column, step: Column) -> Column:
        observed_position = array_position("days", col("days")[0] + step).cast("int")
        return struct(
            _date_at_position(start).alias("region_start"),
            _date_at_position(step).alias("changepoint"),
            date_from_unix_date(get("days", observed_position - 2)).alias(
                "previous_day"
            ),
        )

    return zip_with(positions["starts"], positions["steps"], to_dates)


def changepoints(histories: DataFrame) -> DataFrame:
    """Detect changepoints, returning one row per series and high-variance region."""
    with_positions = histories.withColumn(
        "breaks", find_changepoint_positions(col("filled"))
    )
    return with_positions.select(
        *SERIES_ID, inline(changepoint_positions_to_dates(col("breaks")))
    )
