"""Data partitioned by day, ``year=2026/month=03/day=04``, so that retention can operate on whole partitions."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lpad

from daymark.frames import empty_df
from daymark.storage.files import HadoopFiles

EXPIRED_MARKER = "_EXPIRED"
# Data skipping works per row group, so row groups are kept far smaller than Parquet's default 128 MB.
ROW_GROUP_ROWS = 100_000


def build_indexed_writer(
    df: DataFrame, partitions: Mapping[str, Column], index_cols: Sequence[str]
) -> DataFrameWriter:
    """Build a writer partitioned by ``partitions``, with sorting and Bloom filters on ``index_cols``.

    Sorting lets readers skip row groups by min/max statistics, and Bloom filters skip those whose range covers a value
    they do not contain. Rebalancing splits large partitions into multiple files and coalesces small ones.
    """
    bloom_options = {
        f"parquet.bloom.filter.enabled#{name}": True for name in index_cols
    }
    parquet_options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.bloom.filter.max.bytes": 1 << 17,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    sorted_df = (
        df.withColumns(partitions)
        .hint("rebalance", *partitions)
        .sortWithinPartitions(*partitions, *index_cols)
    )
    return sorted_df.write.options(**bloom_options, **parquet_options).partitionBy(
        *partitions
    )


class DayPartitions:
    """Manages the day partitions under ``root``, ignoring any other entries."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    def folder(self, day: date) -> str:
        """Return the partition path for a day, whether or not it exists."""
        return (
            f"{self.root}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
        )

    def days(self, dropped: bool = False) -> list[date]:
        """Return the sorted dates of the active partitions, or of the expired ones if ``dropped`` is set."""
        matching_days = []
        for year in self.files.names(self.root):
            for month in self.files.names(f"{self.root}/{year}"):
                for name in self.files.names(f"{self.root}/{year}/{month}"):
                    try:
                        day = datetime.strptime(
                            f"{year}/{month}/{name}", "year=%Y/month=%m/day=%d"
                        ).date()
                    except ValueError:
                        continue
                    folder = f"{self.root}/{year}/{month}/{name}"
                    if (
                        folder == self.folder(day)
                        and self.files.exists(f"{folder}/{EXPIRED_MARKER}") == dropped
                    ):
                        matching_days.append(day)
        return matching_days

    def append(
        self, df: DataFrame, day: Column, index_cols: Sequence[str] = ()
    ) -> None:
        """Append rows to their day partitions, optimized for lookups on ``index_cols``."""
        partitions = {
            "year": format_string("%04d", F.year(day)),
            "month": lpad(F.month(day), 2, "0"),
            "day": lpad(F.day(day), 2, "0"),
        }
        build_indexed_writer(df, partitions, index_cols).parquet(
            self.root, mode="append"
        )

    def read(self, schema: str) -> DataFrame:
        """Read all active partitions."""
        folders = [self.folder(day) for day in self.days()]
        if not folders:
            return empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def move_day(self, day: date, archive: DayPartitions) -> None:
        """Archive a partition in a single rename. If the day is already archived, the late data becomes a subfolder."""
        target = archive.folder(day)
        self.files.move(
            self.folder(day),
            (
                f"{target}/late-{uuid.uuid4().hex}"
                if self.files.exists(target)
                else target
            ),
        )

    def drop_day(self, day: date) -> None:
        """Mark a day as expired for storage lifecycle rules. ``read`` skips it; other readers still see its files."""
        self.files.publish_text(f"{self.folder(day)}/{EXPIRED_MARKER}", "")

    def publish_version(
        self,
        versions_root: str,
        schema: str,
        day: Column,
        index_cols: Sequence[str] = (),
    ) -> str:
        """Snapshot the active partitions to a new numbered folder under ``versions_root`` and return its path.

        The snapshot gives any Parquet reader the same rows as ``read``. If no files were added or removed since the
        latest version, that version's path is returned instead.
        """
        df = self.read(schema)
        fingerprint = hashlib.sha256(
            "\n".join(sorted(df.inputFiles())).encode()
        ).hexdigest()[:12]
        published = [
            name for name in self.files.names(versions_root) if not name.startswith("_")
        ]
        if published and published[-1].endswith(fingerprint):
            return f"{versions_root}/{published[-1]}"
        version_path = f"{versions_root}/{int(published[-1][:6]) + 1 if published else 1:06d}-{fingerprint}"
        DayPartitions(
            self.spark, staging_path := self.files.draft_beside(version_path)
        ).append(df, day, index_cols)
        self.files.move(staging_path, version_path)
        return version_path
