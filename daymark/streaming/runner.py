"""Run streaming jobs with exactly-once writes to the warehouse.

Spark replays the last micro-batch after a crash. To keep writes idempotent, the batch id is committed together with
the batch's output, and batches that are already committed are skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daymark.session import shuffle_partitions
from daymark.sources.tables import SCHEMAS
from daymark.storage.warehouse import Warehouse

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamContext:
    """Configuration for one streaming job, including its landing, output and checkpoint folders.

    Without a trigger ``interval``, such as "1 minute", the job processes the available files and stops. Small files
    are compacted every ``compact_every`` batches.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    checkpoint_folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    compact_every: int = 100

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse backed by the output folder."""
        return Warehouse(self.spark, self.output_folder)

    def read(self, table: str) -> DataFrame:
        """Stream incoming Parquet files, oldest first, using the schema of the given input table."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.input_folder)

    def mark_name(self, prefix: str = "stream") -> str:
        """Return a marker key scoped to the query id, since batch ids and watermarks reset with a new checkpoint."""
        metadata = json.loads(
            self.warehouse.files.read_text(f"{self.checkpoint_folder}/metadata")
        )
        return f"{prefix}_{metadata['id']}"

    def start(
        self,
        stream_df: DataFrame,
        store: Callable[[DataFrame], object],
        compact: Callable[[], object] | None = None,
        after_commit: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Start an append-mode query that calls ``store`` once per micro-batch, inside a transaction."""
        warehouse = self.warehouse

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            commit_key = self.mark_name()
            last_committed_id = warehouse.mark(commit_key)
            if last_committed_id is None or batch_id > last_committed_id:
                with warehouse.transaction():
                    store(batch_df)
                    warehouse.set_mark(commit_key, batch_id)
            else:
                # Spark commits state while evaluating a batch, so even a skipped batch must be evaluated.
                batch_df.write.format("noop").mode("append").save()
            if after_commit:
                after_commit()
            if compact and (batch_id + 1) % self.compact_every == 0:
                compact()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("append").option(
            "checkpointLocation", self.checkpoint_folder
        )
        # A query copies the session config at startup, and each batch commits one file per state partition.
        conf = self.spark.conf
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        conf.set(_SHUFFLE_PARTITIONS_CONF, shuffle_partitions(self.spark))
        try:
            return writer.foreachBatch(process_batch).trigger(**trigger).start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)
