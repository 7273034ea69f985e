"""What several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.session import fresh_subdir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back: later steps survive lost executors."""
    path = fresh_subdir(df.sparkSession, purpose)
    # Once the table is written, the shuffles behind it only fill the disks.
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(cleanup, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """128 bits that tell texts apart in a corpus of any size; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Slices of about ``size`` bytes of text each, so that what a task makes of them stays small."""
    block = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    yield from (slice(start, end) for start, end in zip(edges, edges[1:]) if end > start)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from; a null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def sampled(key: Column, expected: int, total: int) -> Column:
    """Keeps about ``expected`` of ``total`` rows, the same ones in every run."""
    share = min(1.0, expected / max(total, 1))
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)


def tokenizer_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
