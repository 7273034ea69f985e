"""Budget planning jobs: validation, priorities, allocation and plan reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stallwise.functions.rounding import py_round
from stallwise.operators import budget
from stallwise.plans.inputs import Inputs

HISTORY_LENGTH = 10


def validated_plans(i: Inputs) -> DataFrame:
    parsed = budget.parse_plan_requests(i.table("plan_requests"))
    return budget.validate_plans(parsed, i.vendors)


def allocated_plans(i: Inputs, validated: DataFrame | None = None) -> DataFrame:
    v = validated if validated is not None else validated_plans(i)
    return budget.allocate_plans(v, i.catalog_entries, i.profile_entries)


def summaries_of(i: Inputs, validated: DataFrame | None = None) -> DataFrame:
    return budget.plan_summaries(allocated_plans(i, validated))


def plan_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First validation failure of every posted plan, or none."""
    v = validated_plans(Inputs(spark, data_dir))
    return v.select("plan_id", "vendor_id", "received_at", "error", "bad_item_pos", "item_count")


def plan_item_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every valid plan with demand, must-stock flag and priority."""
    rows = budget.allocation_rows(allocated_plans(Inputs(spark, data_dir)))
    return rows.select("plan_id", "pos", "name", "unit_price", "quantity",
                       F.col("total_cost").try_cast("decimal(18,2)").alias("total_cost"),
                       "demand_score", "purchase_rate_pct", "is_must_stock", "priority")


def budget_plan_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy allocation of every valid plan: one row per item with its decision."""
    rows = budget.allocation_rows(allocated_plans(Inputs(spark, data_dir)))
    return rows.select("plan_id", "alloc_order", "pos", "name", "decision", "buy_qty", "subtotal", "shortfall")


def plan_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per allocated plan."""
    return summaries_of(Inputs(spark, data_dir)).drop("received_at", "profile_type", "alloc", "body")


def stored_plan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid plan as one document: request, purchases, suggestions for deferred items, totals and advice."""
    return budget.plan_documents(summaries_of(Inputs(spark, data_dir))).select(
        "plan_id", "vendor_id", F.col("received_at").alias("created_at"), "budget", "items", "buy_now", "suggestions",
        "spent", "remaining", "utilisation", "deferred_cost", "amount_to_save", "advice_case", "advice")


def deferred_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgency and cost of every deferred item."""
    return budget.deferred_suggestions(allocated_plans(Inputs(spark, data_dir)))


def plan_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome class of each plan and the high-demand items that did not fit."""
    return budget.plan_advice(allocated_plans(Inputs(spark, data_dir)))


def plan_history(spark: SparkSession, data_dir: str, k: int = HISTORY_LENGTH) -> DataFrame:
    """Each vendor's ``k`` most recent valid plans with their totals."""
    s = summaries_of(Inputs(spark, data_dir))
    w = Window.partitionBy("vendor_id").orderBy(F.col("received_at").desc(), F.col("plan_id").desc())
    top = s.withColumn("recency", F.row_number().over(w).cast("int")).filter(F.col("recency") <= k)
    per_vendor = Window.partitionBy("vendor_id")
    return top.select("vendor_id", "recency", "plan_id", "received_at", "budget", "spent",
                      F.count(F.lit(1)).over(per_vendor).cast("int").alias("returned"))


def plan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat export of all stored (valid) plans, newest first."""
    i = Inputs(spark, data_dir)
    validated = validated_plans(i)
    s = summaries_of(i, validated)
    requested = F.transform(F.array_sort(F.transform(F.col("alloc"), lambda x: F.struct(
        x["pos"].alias("p"), x["name_raw"].alias("n")))), lambda x: x["n"])
    return (s.select("plan_id", "vendor_id", "budget", "spent",
                     F.array_join(requested, " | ").alias("items_requested"),
                     "items_bought", "items_deferred", F.col("received_at").alias("created_at"))
            .orderBy(F.col("created_at").desc(), F.col("plan_id").desc()))


def plan_utilisation_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget use across all valid plans per vendor profile type."""
    s = summaries_of(Inputs(spark, data_dir))
    agg = s.groupBy("profile_type").agg(
        F.count(F.lit(1)).alias("plans"),
        F.sum("budget").cast("decimal(28,2)").alias("total_budget"),
        F.sum("spent").cast("decimal(28,2)").alias("total_spent"),
        F.count_if(F.col("items_deferred") > 0).alias("plans_with_deferrals"))
    util = py_round(F.col("total_spent").cast("double") / F.col("total_budget").cast("double") * 100.0, 1)
    return agg.select("profile_type", "plans", "total_budget", "total_spent", util.alias("utilisation"),
                      "plans_with_deferrals")


def deferred_demand_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deferred items summed per matched catalog product."""
    i = Inputs(spark, data_dir)
    rows = budget.allocation_rows(allocated_plans(i)).filter(F.col("decision") == "defer")
    return rows.groupBy("matched_key").agg(
        F.count(F.lit(1)).alias("deferred_items"),
        F.sum("total_cost").cast("decimal(28,2)").alias("deferred_cost"),
        F.count_distinct("plan_id").alias("plans"),
        F.count_distinct("vendor_id").alias("vendors"))


def approx_budget_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile budget of valid plans per profile type."""
    i = Inputs(spark, data_dir)
    valid = allocated_plans(i).select("profile_type", F.col("budget").cast("double").alias("b"))
    return valid.groupBy("profile_type").agg(
        F.count(F.lit(1)).alias("plans"),
        F.percentile_approx("b", 0.5, accuracy).alias("approx_median"),
        F.percentile_approx("b", 0.9, accuracy).alias("approx_p90"))



def plan_affordability_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched catalog product (null: unmatched names), how much of what vendors asked for they could buy.

    Sums requested and bought units over every item of every valid plan, with
    the money spent on it; ``bought_share`` shows which products budgets most
    often leave short.
    """
    rows = budget.allocation_rows(allocated_plans(Inputs(spark, data_dir)))
    agg = rows.groupBy("matched_key").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("plan_id").alias("plans"),
        F.sum("quantity").alias("requested_units"),
        F.sum("buy_qty").alias("bought_units"),
        F.sum("subtotal").cast("decimal(28,2)").alias("spent"))
    share = py_round(F.col("bought_units").cast("double") / F.col("requested_units").cast("double"), 4)
    return agg.select("matched_key", "items", "plans", "requested_units", "bought_units",
                      share.alias("bought_share"), "spent")
