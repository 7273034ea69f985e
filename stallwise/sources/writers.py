"""Writers for job outputs: CSV reports, tables and idempotent appends.

Paths are always arguments.  Appends are keyed: rows whose key is already in
the target are skipped, so re-running a job (or a stream micro-batch after a
restart) never writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with a header row; quotes and newlines inside values are escaped.

    ``single_file`` suits small reports (a demand table) whose row
    order matters; large outputs should pass False and keep their partitions.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Nested report documents as JSON lines, one document per row."""
    df.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table (a new snapshot folder for registry changes)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table under ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_keys(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The distinct keys already stored under ``path``, or None when nothing is there yet."""
    existing = read_existing(spark, path)
    return None if existing is None else existing.select(key).distinct()


def append_new(df: DataFrame, path: str, key: str, partition_by: list[str] | None = None) -> None:
    """Append the rows whose ``key`` is not yet stored under ``path``."""
    existing = read_keys(df.sparkSession, path, key)
    fresh = df if existing is None else df.join(existing, key, "left_anti")
    w = fresh.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
