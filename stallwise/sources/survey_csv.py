"""Readers for the survey form exports (CSV), with fixed all-text schemas.

Student exports are read by column position (their headers are the long
question texts); vendor exports by header name.  Both are Latin-1, may hold
quoted multi-line answers, and may have rows with too many fields: those rows
are dropped, while short rows are padded with nulls.  The form timestamp is the first column of the student
export.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from stallwise.sources.tables import SURVEY_ANSWERS

STUDENT_POSITIONAL = ["submitted_at", "email"] + SURVEY_ANSWERS
VENDOR_HEADERS = {
    "Response ID": "response_id", "Submitted At": "submitted_at", "Vendor Label": "vendor_label",
    "Store Type": "store_type", "Years on Campus": "years_on_campus", "Days Open": "days_open",
    "Daily Customers": "daily_customers", "Weekday Revenue": "weekday_revenue",
    "Weekend vs Weekday": "weekend_vs_weekday", "Top Sellers": "top_sellers",
    "Top Seller Units": "top_seller_units", "Restock Decision": "restock_decision",
    "Restock Frequency": "restock_frequency", "Stock Source": "stock_source",
    "Overstock Occurs": "overstock_occurs", "Slow Movers": "slow_movers", "Expiry Loss": "expiry_loss",
    "Monthly Waste Loss": "monthly_waste_loss", "Unmet Demand Freq": "unmet_demand_freq",
    "Unmet Demand Items": "unmet_demand_items", "Considered Product": "considered_product",
    "Biggest Challenge": "biggest_challenge", "Would Use App": "would_use_app",
    "Primary Device": "primary_device", "Other Comments": "other_comments",
}
_RAW = "_raw_line"


def _numbered(df: DataFrame) -> DataFrame:
    """Add ``response_id``: the file and the place of the line in it, so that it is the same in every read.

    A file with quoted line breaks is read by one task from its start, so that its lines can be counted as they pass.
    """
    schema = T.StructType([*df.schema.fields[:-1], T.StructField("response_id", T.StringType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: Counter[str] = Counter()
        for batch in batches:
            *answers, files = batch.columns
            ids = []
            for file in files.to_pylist():
                at[file] += 1
                ids.append(f"{file}#{at[file]:012d}")
            yield pa.RecordBatch.from_arrays([*answers, pa.array(ids, pa.string())], schema.names)

    return df.mapInArrow(number, schema)


def _csv(spark: SparkSession, path: str, names: list[str], encoding: str) -> DataFrame:
    """All lines under ``path`` but those with more fields than ``names``; fields missing at the end are null."""
    schema = ", ".join(f"`{n}` string" for n in [*names, _RAW])
    rows = (spark.read.schema(schema)
            .option("header", True).option("encoding", encoding).option("multiLine", True)
            .option("escape", '"').option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _RAW)
            .option("recursiveFileLookup", True).csv(path))
    # Spark keeps the text of a line whose number of fields is wrong; separators inside quotes do not count.
    fields = F.size(F.split(F.regexp_replace(_RAW, '"[^"]*"', ""), ",", -1))
    return (_numbered(rows.select("*", "_metadata.file_path"))
            .filter(F.col(_RAW).isNull() | (fields <= len(names))).drop(_RAW))


def read_student_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Student answers by position: timestamp, email, then the 17 answers, and an id from file and line.

    The form does not ask for the campus, so it is null.
    """
    return _csv(spark, path, STUDENT_POSITIONAL, encoding).withColumn("campus", F.lit(None).cast("string"))


def read_vendor_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Vendor answers of one export by (trimmed) header, in any order; unknown headers are kept under their own names.

    Answers that the file lacks are null. Without a column of response ids, file and line are the id.
    """
    header = spark.read.option("header", True).option("encoding", encoding).option("recursiveFileLookup", True).csv(path)
    names = [VENDOR_HEADERS.get(h.strip(), h.strip()) for h in header.columns]
    own_id = "response_id" in names
    df = _csv(spark, path, ["_own_id" if n == "response_id" else n for n in names], encoding)
    if own_id:
        df = df.withColumn("response_id", F.col("_own_id").try_cast("bigint")).drop("_own_id")
    missing = [c for c in ["campus", *VENDOR_HEADERS.values()] if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})
