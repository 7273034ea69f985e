"""Vendor dashboard and stock jobs: product plans, alerts, recommendations, stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stallwise.functions.matching import attach_reference, catalog_match
from stallwise.functions.text import norm_key
from stallwise.operators import catalog, sales, stock
from stallwise.plans.budget_jobs import summaries_of, validated_plans
from stallwise.plans.inputs import Inputs


def _plan(i: Inputs) -> DataFrame:
    return catalog.vendor_product_plan(i.vendors, i.catalog_entries, i.profile_entries)


def catalog_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct vendor product name matched to the demand catalog."""
    i = Inputs(spark, data_dir)
    return catalog.catalog_match_names(i.vendors, i.catalog_entries)


def vendor_product_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units, restock point, score, status and rank of every vendor product."""
    return _plan(Inputs(spark, data_dir)).drop("product_key")


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per vendor: profile, demand score, product count, revenue range, insight."""
    i = Inputs(spark, data_dir)
    return catalog.vendor_scorecard(i.vendors, i.catalog_entries, i.profile_entries)


def vendor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, reduce and maintain recommendations per vendor, first eight."""
    i = Inputs(spark, data_dir)
    return catalog.vendor_recommendations(i.vendors, i.catalog_entries, i.profile_entries)


def unmatched_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names the catalog does not know, by vendors listing them."""
    i = Inputs(spark, data_dir)
    return catalog.unmatched_product_names(i.vendors, i.catalog_entries)


def catalog_coverage_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of entries matched exactly, partly or not at all, per store type."""
    i = Inputs(spark, data_dir)
    return catalog.catalog_coverage_by_store_type(i.vendors, i.catalog_entries)


def approx_distinct_vendor_products(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact entry count and approximate distinct normalised product names (HyperLogLog++)."""
    vendors = Inputs(spark, data_dir).vendors
    keys = (vendors.select(F.explode("products").alias("p"))
            .select(norm_key(F.col("p")).alias("k")).filter(F.col("k").isNotNull() & (F.col("k") != "")))
    return keys.agg(F.count(F.lit(1)).alias("entries"),
                    F.approx_count_distinct("k", rsd).cast("double").alias("approx_names"))


def latest_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock per vendor and product from the count log."""
    return stock.latest_stock_levels(Inputs(spark, data_dir).table("stock_counts"))


def stock_count_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows that cannot be used, with the first failing check."""
    i = Inputs(spark, data_dir)
    return stock.quarantine(i.table("stock_counts"), i.vendors)


def stock_count_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrival volume, repeats and lateness of stock counts."""
    return stock.arrival_lag(Inputs(spark, data_dir).table("stock_counts"))


def vendor_restock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five restock alerts per vendor."""
    i = Inputs(spark, data_dir)
    latest = stock.latest_stock_levels(i.table("stock_counts"))
    return stock.restock_alerts(_plan(i), latest)


def restock_points_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restock points from the sales that the stock counts show, beside the planned ones."""
    i = Inputs(spark, data_dir)
    return sales.restock_points_from_sales(i.table("stock_counts"), i.vendors, i.catalog_entries, i.profile_entries)


def stock_alert_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing stock and urgency per planned vendor product."""
    i = Inputs(spark, data_dir)
    return stock.alert_history_daily(i.table("stock_counts"), _plan(i))


def approx_latest_stock_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median current stock per matched catalog product."""
    i = Inputs(spark, data_dir)
    latest, entries, _ = attach_reference(stock.latest_stock_levels(i.table("stock_counts")), i.catalog_entries,
                                          names=F.array("product_key"))
    matched = latest.select(catalog_match(F.col("product_key"), entries)["matched_key"].alias("matched_key"),
                            "current_stock")
    return matched.groupBy("matched_key").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("current_stock", 0.5, accuracy).cast("bigint").alias("approx_median"))


def vendor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: plans posted and spent, stock counting activity and critical alerts."""
    i = Inputs(spark, data_dir)
    requests = i.table("plan_requests")
    posted = requests.groupBy("vendor_id").agg(F.count_distinct("plan_id").alias("plans_posted"))
    validated = validated_plans(i)
    sums = summaries_of(i, validated).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("valid_plans"), F.sum("spent").cast("decimal(28,2)").alias("total_spent"))
    counts = i.table("stock_counts")
    activity = counts.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.max(F.when(stock.is_valid_count(), F.col("counted_at"))).alias("last_counted_at"))
    alerts = (stock.restock_alerts(_plan(i), stock.latest_stock_levels(counts))
              .filter(F.col("urgency") == "critical").groupBy("vendor_id")
              .agg(F.count(F.lit(1)).alias("critical_alerts")))
    v = i.vendors.select("vendor_id")
    out = (v.join(posted, "vendor_id", "left").join(sums, "vendor_id", "left")
           .join(activity, "vendor_id", "left").join(alerts, "vendor_id", "left"))
    return out.select(
        "vendor_id", F.coalesce("plans_posted", F.lit(0)).cast("bigint").alias("plans_posted"),
        F.coalesce("valid_plans", F.lit(0)).cast("bigint").alias("valid_plans"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(28,2)")).alias("total_spent"),
        F.coalesce("stock_rows", F.lit(0)).cast("bigint").alias("stock_rows"), "last_counted_at",
        F.coalesce("critical_alerts", F.lit(0)).cast("bigint").alias("critical_alerts"))


# DuckDB cross-checks of the stock jobs, over views named after the tables.

QUARANTINE_SQL = """
SELECT * FROM (
  SELECT s.vendor_id, s.product, s.current_stock, s.counted_at, s.received_at, s.source,
    CASE
      WHEN v.vendor_id IS NULL THEN 'unknown_vendor'
      WHEN regexp_replace(s.product, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank_product'
      WHEN s.current_stock IS NULL THEN 'null_count'
      WHEN s.current_stock < 0 THEN 'negative_count'
    END AS reason
  FROM stock_counts s
  LEFT JOIN (SELECT DISTINCT vendor_id FROM vendor_accounts) v ON v.vendor_id = s.vendor_id)
WHERE reason IS NOT NULL
"""

ARRIVAL_LAG_SQL = """
WITH c AS (
  SELECT vendor_id, product, current_stock, counted_at, received_at, source, count(*) AS copies
  FROM stock_counts GROUP BY ALL)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
       sum(copies) AS rows,
       count(*) AS distinct_rows,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(counted_at) > 86400000000 THEN copies ELSE 0 END) AS late_rows,
       max(CAST(floor((epoch_us(received_at) - epoch_us(counted_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM c
GROUP BY 1
"""

LATEST_STOCK_SQL = """
WITH d AS (
  SELECT DISTINCT vendor_id, product, current_stock, counted_at, received_at, source
  FROM stock_counts WHERE current_stock IS NOT NULL AND current_stock >= 0),
k AS (
  SELECT *, regexp_replace(lower(product), '^\\s+|\\s+$', '', 'g') AS product_key,
         row_number() OVER (PARTITION BY vendor_id, regexp_replace(lower(product), '^\\s+|\\s+$', '', 'g')
                            ORDER BY counted_at DESC, received_at DESC, current_stock DESC) AS rn,
         count(*) OVER (PARTITION BY vendor_id, regexp_replace(lower(product), '^\\s+|\\s+$', '', 'g')) AS valid_counts
  FROM d)
SELECT vendor_id, product_key, current_stock, counted_at, valid_counts FROM k WHERE rn = 1
"""


def vendor_stockout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of planned vendor products that closed the week below their restock point.

    For every (vendor, product) counted in a week, the closing urgency of its
    last counted day in that week decides; ``share_below`` is the part of those
    pairs at warning or critical.
    """
    i = Inputs(spark, data_dir)
    daily = stock.alert_history_daily(i.table("stock_counts"), _plan(i))
    weekly = (daily.withColumn("week_start", F.date_trunc("week", F.col("day")).cast("date"))
              .groupBy("week_start", "vendor_id", "product_key")
              .agg(F.max_by("urgency", "day").alias("urgency")))
    agg = weekly.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("urgency").isin("warning", "critical")).alias("below_point"),
        F.count_if(F.col("urgency") == "critical").alias("critical"))
    return agg.withColumn("share_below", F.col("below_point").cast("double") / F.col("pairs").cast("double"))


def registry_supply_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed supply per supply category: how many registered vendors list its catalog product.

    Each non-blank product entry is matched to the catalog; a vendor supplies a
    category when one of its entries matches the category's product.  Set
    against the calibrated ``vendor_count``, this shows where the calibration
    has drifted from the registry.
    """
    i = Inputs(spark, data_dir)
    entries, entries_catalog, _ = attach_reference(catalog.entry_rows(i.vendors), i.catalog_entries,
                                                   names=F.array("entry"))
    matched = (entries.select("vendor_id", catalog_match(F.col("entry"), entries_catalog)["matched_key"].alias("product"))
               .filter(F.col("product").isNotNull()).distinct())
    listing = (i.dims.supply.select("category", "ord", "product").join(matched, "product")
               .groupBy("category").agg(F.count_distinct("vendor_id").alias("vendors_listing")))
    total = i.vendors.agg(F.count(F.lit(1))).scalar()
    return (i.dims.supply.select("category", "ord", "vendor_count", "vendors_surveyed")
            .join(listing, "category", "left")
            .select("category", "ord", F.coalesce("vendors_listing", F.lit(0)).cast("bigint").alias("vendors_listing"),
                    total.alias("vendors_total"),
                    F.try_divide(F.coalesce("vendors_listing", F.lit(0)).cast("double"), total.cast("double"))
                    .alias("listing_share"),
                    F.try_divide(F.col("vendor_count").cast("double"), F.col("vendors_surveyed").cast("double"))
                    .alias("calibrated_share")))
