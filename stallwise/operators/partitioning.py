"""Partitioning for CPU-bound row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` into the configured number of shuffle partitions.

    Plans and vendor lists are small in bytes but take long per row, so partitions sized by bytes (file splits, adaptive
    coalescing) would pack many rows into one task. A fixed count keeps the work spread, and a following
    de-duplication on the same key reuses this partitioning instead of shuffling again.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
