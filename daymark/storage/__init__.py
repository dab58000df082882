"""Storage for job outputs: Parquet and text folders on any Hadoop-compatible file system."""
