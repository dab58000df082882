"""DataFrame helpers shared by all layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each only once per row.

    Catalyst inlines projections into downstream filters and lambdas, which can repeat an expensive parse or
    make a linear array scan quadratic. Wrapping the columns in a generator acts as an optimization barrier.
    """
    return rows.select(
        "*", inline(array(struct(*[c.alias(name) for name, c in columns.items()])))
    )


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literal values."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Rebalance the input by size if it has too few partitions to use half the cores; otherwise return it as is."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.hint("rebalance") if 2 * rows.rdd.getNumPartitions() < cores else rows
