"""Sample storage partitioned so that per-job queries and deletes touch little unrelated data.

Parquet cannot push down predicates on map entries, so commonly queried labels are also stored as columns. Files are
sorted by those columns, and each row group has Bloom filters on them.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from daymark.functions.calendar import utc_day
from daymark.operators.store import PROMOTED_LABELS, with_promoted_labels
from daymark.sources.tables import SCHEMAS
from daymark.storage.chunks import JOB_BUCKETS
from daymark.storage.day_folders import build_indexed_writer
from daymark.storage.warehouse import Table, Warehouse

STORED_SAMPLES = Table(
    "store_samples",
    f"{SCHEMAS['store_samples']}, job string, biz_date date, auid string",
)
_BUCKETS = "sample_job_buckets"


class SampleStore:
    """The warehouse's copy of the store samples, partitioned by job bucket and UTC day."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def exists(self) -> bool:
        """Return whether the samples table has been created."""
        return self.warehouse.has(STORED_SAMPLES)

    def folders(
        self, job: str | None = None, days: Collection[date] | None = None
    ) -> list[str]:
        """Return the partition paths, optionally pruned by ``job`` and ``days``."""
        folders = self.warehouse.folders(STORED_SAMPLES)
        if job is not None:
            bucket = f"bucket={crc32(job.encode()) % self.warehouse.mark(_BUCKETS)}"
            folders = [path for path in folders if path.split("/")[-2] == bucket]
        return [
            path
            for path in folders
            if days is None or date.fromisoformat(path.rpartition("=")[2]) in days
        ]

    def read(
        self, job: str | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read all samples in the matching partitions, including those of other jobs in the same bucket."""
        return self.warehouse.read(STORED_SAMPLES, self.folders(job, days)).drop(
            *PROMOTED_LABELS
        )

    def replace(self, outdated: Collection[str], samples: DataFrame) -> None:
        """Write samples to new partition folders that replace the ``outdated`` ones."""
        root = self.warehouse.new_folder(STORED_SAMPLES)
        list_dir = self.warehouse.files.names
        bucket = F.crc32(coalesce("job", lit(""))) % self.warehouse.mark(_BUCKETS)
        partitions = {"bucket": bucket, "day": utc_day(col("ts"))}
        build_indexed_writer(
            with_promoted_labels(samples), partitions, PROMOTED_LABELS
        ).parquet(root)
        buckets = [
            f"{root}/{name}" for name in list_dir(root) if name.startswith("bucket=")
        ]
        self.warehouse.swap(
            STORED_SAMPLES,
            outdated,
            [f"{path}/{day}" for path in buckets for day in list_dir(path)],
        )

    def create(self, samples: DataFrame, job_buckets: int = JOB_BUCKETS) -> None:
        """Create or overwrite the samples table. More buckets mean smaller files and less data rewritten per delete."""
        with self.warehouse.transaction():
            self.warehouse.set_mark(_BUCKETS, job_buckets)
            self.replace(self.folders(), samples)
