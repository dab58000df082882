"""Import plain text files of exported JSON lines or metric exposition lines into an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from daymark.operators.skew import with_row_number
from daymark.sources.tables import read_table, table_path
from daymark.storage.files import HadoopFiles

LINE_TABLES = ("export_lines", "exposition_lines")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the text files at ``path``, with a 1-based ``line_id`` ordered by file name and offset."""
    lines = spark.read.text(path).select(
        col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
    )
    return with_row_number(
        lines, [], ["file_path", "file_block_start", "in_block"], "line_id"
    ).select("line_id", "line")


def import_lines(spark: SparkSession, path: str, folder: str, table: str) -> int:
    """Append text files to an input folder's export_lines or exposition_lines table, and return the line count.

    Line ids continue from the table's maximum, because jobs use them to detect new lines.
    """
    if table not in LINE_TABLES:
        raise ValueError(f"table must be one of {', '.join(LINE_TABLES)}")
    target_path = table_path(folder, table)
    last_id = 0
    if HadoopFiles(spark).exists(target_path):
        last_id = read_table(spark, folder, table).agg(F.max("line_id")).first()[0] or 0
    lines = read_lines(spark, path)
    lines.withColumn("line_id", col("line_id") + last_id).write.mode("append").parquet(
        target_path
    )
    return lines.count()
