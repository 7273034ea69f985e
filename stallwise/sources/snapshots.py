"""Tables that are replaced as a whole: every version in a folder of its own, and a list of the finished ones.

A version counts only once it is listed, which happens after all of it is written. A run that fails half-way therefore
leaves the version before it in place, and readers never see two versions mixed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F


def publish_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version under ``path`` and return the version's name."""
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/data/{version}")
    listed = df.sparkSession.createDataFrame([(version,)], "version string").coalesce(1)
    listed.write.mode("append").parquet(f"{path}/versions")
    return version


def current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest published version under ``path``."""
    newest = spark.read.schema("version string").parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/data/{newest}")
