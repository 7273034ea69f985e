"""Budget plans allocated continuously as requests arrive, each plan exactly once.

Every micro-batch is validated against the static registry and reference
tables, then appended to the plans table (partitioned by date) and the rejects
table.  Both appends skip plan_ids already stored, so replayed requests --
however late -- and a re-run of a micro-batch after a restart change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators import budget
from stallwise.plans.budget_outputs import PLAN_SUMMARY_COLUMNS, save_plans
from stallwise.plans.inputs import Inputs
from stallwise.session import fresh_subdir
from stallwise.streaming.common import run_to_end, table_stream


def start_plan_stream(spark: SparkSession, data_dir: str, requests_dir: str, out_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream; requests come from ``requests_dir``, static tables from ``data_dir``."""
    inputs = Inputs(spark, data_dir)
    catalog, profiles = inputs.catalog_entries, inputs.profile_entries
    vendors = inputs.vendors.select("vendor_id", "store_type")

    def process(batch: DataFrame, batch_id: int) -> None:
        validated = budget.validate_plans(budget.parse_plan_requests(batch), vendors)
        save_plans(validated, catalog, profiles, f"{out_dir}/plans", f"{out_dir}/rejects")

    writer = (table_stream(spark, requests_dir, "plan_requests", files_per_batch)
              .writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_plan_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/plans").select(*PLAN_SUMMARY_COLUMNS)


def plan_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plan stream over the whole request table and return the stored plan totals."""
    out_dir = fresh_subdir(spark, "plan-requests-stream")
    run_to_end(start_plan_stream(spark, data_dir, data_dir, out_dir))
    return stored_plan_summaries(spark, out_dir)
