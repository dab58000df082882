"""Write intermediate tables to the session's shared folder to truncate lineage and survive executor loss."""

from __future__ import annotations

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from daymark.session import new_temp_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Its shuffle files are never reused, so they are deleted immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back. The folder is not cleaned up."""
    return _write(df, new_temp_path(df.sparkSession, prefix))


class ScratchSpace:
    """Context manager that provides a temporary folder for intermediate tables and deletes it on exit.

    Unlike a checkpoint, a written table gives the planner accurate size statistics and supports column pruning.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_temp_path(spark, prefix)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(folder, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse until the ``with`` block exits."""
        return _write(df, f"{self._folder}/{next(self._numbers)}")
