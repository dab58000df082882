"""Backfill by replaying a stored table through a streaming job in micro-batches."""

from __future__ import annotations

import math
import time

from pyspark.sql import SparkSession

from daymark.session import new_temp_path
from daymark.sources.tables import SCHEMAS, table_path
from daymark.storage.files import HadoopFiles
from daymark.streaming.runner import StreamContext


def create_replay_context(
    spark: SparkSession,
    folder: str,
    table: str,
    num_batches: int = 3,
    order_by: str | None = None,
) -> StreamContext:
    """Stage an input table as files for about ``num_batches`` micro-batches, in ascending ``order_by`` order if given.

    The landing, output and checkpoint folders are new paths under the session's shared folder. Each batch has one
    file per partition of the table, so batches of a large table are also read in parallel.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
    root = new_temp_path(spark, "replay")
    fs = HadoopFiles(spark)
    landing_folder = f"{root}/landing"
    num_files = num_batches * max(df.rdd.getNumPartitions(), 1)
    if order_by:
        df.repartitionByRange(num_files, order_by).write.parquet(landing_folder)
    else:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            landing_folder
        )

    part_files = [name for name in fs.names(landing_folder) if name.startswith("part-")]
    if order_by:
        base_mtime_ms = int(time.time() * 1000) - len(part_files) * 10
        for index, name in enumerate(
            sorted(part_files, key=lambda name: int(name.split("-")[1]))
        ):
            fs.set_modified(f"{landing_folder}/{name}", base_mtime_ms + index * 10)
    files_per_batch = math.ceil(max(len(part_files), 1) / num_batches)
    return StreamContext(
        spark, landing_folder, f"{root}/tables", f"{root}/checkpoint", files_per_batch
    )
