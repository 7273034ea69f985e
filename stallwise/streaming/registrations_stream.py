"""Vendors registered continuously as sign-ups arrive; the first email wins.

The set of taken emails is state: the starting registry plus every sign-up
accepted so far, kept in the outcomes table under the shared folder.  A
micro-batch is decided against that state and its own smaller seqs, and its
outcomes are appended keyed by seq, so a restart neither re-accepts nor
loses a sign-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stallwise.operators import registry
from stallwise.plans.inputs import Inputs
from stallwise.session import fresh_subdir
from stallwise.sources.writers import append_new, read_existing, read_keys
from stallwise.streaming.common import run_to_end, table_stream

OUTCOME_COLUMNS = ["seq", "outcome", "vendor_id", "name", "email", "store_name", "store_type", "products",
                   "restock_time", "location", "created_at"]


def start_registration_stream(spark: SparkSession, data_dir: str, signups_dir: str, out_dir: str,
                              files_per_batch: int | None = None):
    registry_df = Inputs(spark, data_dir).vendors
    id_base = registry.new_vendor_id_base(registry_df)
    outcomes_path = f"{out_dir}/outcomes"

    def process(batch: DataFrame, batch_id: int) -> None:
        done = read_keys(spark, outcomes_path, "seq")
        fresh = batch if done is None else batch.join(done, "seq", "left_anti")
        taken = registry_df.select("email")
        stored = read_existing(spark, outcomes_path)
        if stored is not None:
            taken = taken.unionByName(stored.filter(F.col("outcome") == "accepted").select("email"))
        decided = registry.registration_batch(fresh, registry_df, taken_emails=taken, id_base=id_base)
        append_new(decided.select(*OUTCOME_COLUMNS), outcomes_path, "seq")

    return (table_stream(spark, signups_dir, "registrations", files_per_batch)
            .writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def registrations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sign-up stream over the whole table and return one outcome per seq."""
    out_dir = fresh_subdir(spark, "registrations-stream")
    run_to_end(start_registration_stream(spark, data_dir, data_dir, out_dir))
    return spark.read.parquet(f"{out_dir}/outcomes").select("seq", "outcome", "vendor_id", "email")
