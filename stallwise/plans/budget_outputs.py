"""Persisting budget plans: the plans table and the rejects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stallwise.functions.timeutil import utc_date
from stallwise.operators import budget
from stallwise.sources.writers import append_new

PLAN_SUMMARY_COLUMNS = ["plan_id", "vendor_id", "budget", "spent", "remaining", "utilisation", "deferred_cost",
                        "amount_to_save", "items_bought", "items_partial", "items_deferred", "total_items"]


def stored_plans(validated: DataFrame, catalog, profiles) -> DataFrame:
    """Valid plans as complete documents: request, totals, item decisions, suggestions, advice and a date partition."""
    allocated = budget.allocate_plans(validated, catalog, profiles)
    return (budget.plan_documents(budget.plan_summaries(allocated))
            .withColumn("plan_date", utc_date(F.col("received_at")))
            .select(*PLAN_SUMMARY_COLUMNS, "received_at", "profile_type", "body", "alloc", "suggestions",
                    "advice_case", "advice", "plan_date"))


def rejected_plans(validated: DataFrame) -> DataFrame:
    return (validated.filter(F.col("error").isNotNull())
            .select("plan_id", "vendor_id", "received_at", "error", "bad_item_pos", "item_count", "body"))


def save_plans(validated: DataFrame, catalog, profiles, plans_path: str, rejects_path: str) -> None:
    """Append new plans (partitioned by date) and new rejects; known plan_ids are skipped."""
    validated = validated.persist()
    try:
        append_new(stored_plans(validated, catalog, profiles), plans_path, "plan_id", ["plan_date"])
        append_new(rejected_plans(validated), rejects_path, "plan_id")
    finally:
        validated.unpersist()
