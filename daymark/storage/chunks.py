"""Storage layout for compacted points: partitioned by month and job bucket, sorted by series and descending timestamp.

With more than one series bucket, each partition also uses Spark bucketing on the series id. Joins on the series id then
avoid shuffling the points and run with one task per series bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, trunc, unix_micros

from daymark.frames import empty_df
from daymark.functions.calendar import utc_day
from daymark.operators.catalog import SERIES_ID
from daymark.sources.tables import SCHEMAS
from daymark.storage.files import HadoopFiles

JOB_BUCKETS = 8
# ``response_id`` identifies the store response that a point was loaded from, if any.
POINT_SCHEMA = f"{SCHEMAS['metric_points']}, response_id bigint"
PARTITION_COLUMNS = ["month", "bucket"]
_CHUNK_SCHEMA = f"{POINT_SCHEMA}, month date, bucket int"


def point_month() -> Column:
    """Return the first day of a point's UTC month."""
    return trunc(utc_day(col("metric_timestamp")), "month")


def job_bucket() -> Column:
    """Return the hash bucket of a row's ``job_idx``, which is stable across months and runs."""
    return pmod(F.hash("job_idx"), lit(JOB_BUCKETS))


def month_of(folder: str) -> date:
    """Parse the month from a chunk's partition path."""
    return date.fromisoformat(folder.rpartition("=")[2])


def _table_name(location: str) -> str:
    return f"daymark_points_{hashlib.sha256(location.encode()).hexdigest()[:24]}"


def write_chunks(points: DataFrame, folder: str, series_buckets: int) -> list[str]:
    """Write points to a new folder and return its month partition paths. Rebalancing splits large months into files."""
    files = HadoopFiles(points.sparkSession)
    series_bucket = pmod(F.hash(*SERIES_ID), lit(series_buckets))
    partitioned = points.withColumns(
        {"month": point_month(), "bucket": job_bucket(), "series_bucket": series_bucket}
    )
    partitioned = partitioned.hint(
        "rebalance", *PARTITION_COLUMNS, "series_bucket"
    ).drop("series_bucket")
    if series_buckets > 1:
        # ``sortBy`` only sorts ascending, so store the negated timestamp as an extra sort key.
        with_age = partitioned.withColumn("age", -unix_micros("metric_timestamp"))
        location = files.absolute(folder)
        writer = with_age.write.bucketBy(series_buckets, *SERIES_ID).sortBy(
            *SERIES_ID, "age"
        )
        writer.saveAsTable(
            _table_name(location),
            "parquet",
            partitionBy=PARTITION_COLUMNS,
            path=location,
        )
    else:
        sorted_df = partitioned.sortWithinPartitions(
            *PARTITION_COLUMNS, *SERIES_ID, desc("metric_timestamp")
        )
        sorted_df.write.parquet(folder, partitionBy=PARTITION_COLUMNS)
    return [
        f"{folder}/{name}" for name in files.names(folder) if name.startswith("month=")
    ]


def _read_bucketed_table(
    spark: SparkSession, folder: str, series_buckets: int
) -> DataFrame:
    """Read a folder as a table, registering it if needed, as Spark gets bucketing metadata only from its catalog."""
    location = HadoopFiles(spark).absolute(folder)
    if not spark.catalog.tableExists(name := _table_name(location)):
        spark.sql(
            f"""CREATE TABLE {name} ({_CHUNK_SCHEMA}) USING parquet PARTITIONED BY ({", ".join(PARTITION_COLUMNS)})
            CLUSTERED BY ({", ".join(SERIES_ID)}) INTO {series_buckets} BUCKETS LOCATION {{location}}""",
            location=location,
        )
    spark.catalog.recoverPartitions(name)
    return spark.table(name).drop("age")


def read_chunks(
    spark: SparkSession, folders: Sequence[str], series_buckets: int
) -> DataFrame:
    """Read the given month partitions, keeping ``month`` and ``bucket`` as columns for partition pruning."""

    def read_partitions(folder: str, paths: list[str]) -> DataFrame:
        if series_buckets > 1:
            return _read_bucketed_table(spark, folder, series_buckets).filter(
                col("month").isin(list(map(month_of, paths)))
            )
        return (
            spark.read.schema(_CHUNK_SCHEMA).option("basePath", folder).parquet(*paths)
        )

    paths_by_parent = groupby(sorted(folders), lambda path: path.rpartition("/")[0])
    dfs = [read_partitions(folder, list(paths)) for folder, paths in paths_by_parent]
    return reduce(DataFrame.unionByName, dfs) if dfs else empty_df(spark, _CHUNK_SCHEMA)
