"""Sales that the stock-count log shows, and the restock points that follow from them.

Between two counts of a product, stock that fell was sold and stock that rose was restocked. Counts are compared in
order within a day, and then each day's first count with the last one before it. A day of one product is never much,
so a vendor that counts all the time is spread over as many groups as the log has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stallwise.functions.text import norm_key
from stallwise.functions.timeutil import utc_date
from stallwise.operators.catalog import planned_products, restock_point
from stallwise.operators.stock import is_valid_count

DAY_MICROS = 86_400_000_000


def _rises(change: Column) -> Column:
    return F.greatest(change, F.lit(0))  # the first count has no change, and none counts as 0


def observed_sales(stock: DataFrame) -> DataFrame:
    """(vendor_id, product_key, counts, units_sold, units_restocked, first_count, last_count) from the valid counts.

    Of counts taken at the same moment the one that arrived last stands, then the larger one; repeated uploads and late
    arrivals change nothing. ``first_count`` and ``last_count`` are structs of counted_at and stock.
    """
    pair = ["vendor_id", "product_key"]
    counts = (stock.filter(is_valid_count())
              .select("vendor_id", norm_key(F.col("product")).alias("product_key"),
                      utc_date(F.col("counted_at")).alias("day"), "counted_at", "received_at", "current_stock")
              .repartition(*pair, "day")  # serves both the grouping and the window
              .groupBy(*pair, "day", "counted_at")
              .agg(F.max(F.struct("received_at", "current_stock")).alias("w"))
              .select(*pair, "day", F.struct("counted_at", F.col("w.current_stock").alias("stock")).alias("count")))
    in_day = F.col("count.stock") - F.lag("count.stock").over(Window.partitionBy(*pair, "day").orderBy("count"))
    days = (counts.withColumn("change", in_day).groupBy(*pair, "day")
            .agg(F.count(F.lit(1)).alias("counts"), F.sum(_rises(-F.col("change"))).alias("sold"),
                 F.sum(_rises(F.col("change"))).alias("restocked"),
                 F.min("count").alias("first"), F.max("count").alias("last")))
    overnight = F.col("first.stock") - F.lag("last.stock").over(Window.partitionBy(*pair).orderBy("day"))
    return (days.withColumn("change", overnight).groupBy(*pair)
            .agg(F.sum("counts").alias("counts"),
                 F.sum(F.col("sold") + _rises(-F.col("change"))).alias("units_sold"),
                 F.sum(F.col("restocked") + _rises(F.col("change"))).alias("units_restocked"),
                 F.min("first").alias("first_count"), F.max("last").alias("last_count")))


def restock_points_from_sales(stock: DataFrame, vendors: DataFrame, catalog: Column, profiles: Column) -> DataFrame:
    """Restock points from observed sales beside the planned ones, for every counted product of a registered vendor.

    Counts that span less than a day say nothing about a week: weekly units and restock point are null.
    """
    planned = planned_products(vendors, catalog, profiles).select(
        "vendor_id", F.col("profile.restock_lead").alias("lead"), "plan")
    days = (F.unix_micros("last_count.counted_at") - F.unix_micros("first_count.counted_at")) / F.lit(float(DAY_MICROS))
    same = F.filter("plan", lambda e: e["product_key"] == F.col("product_key"))
    return (observed_sales(stock).join(planned, "vendor_id")
            .withColumn("weekly_units", F.when(days >= 1, F.col("units_sold").cast("double") / days * 7.0))
            .select("vendor_id", "product_key", "counts", "units_sold", "units_restocked", "weekly_units",
                    F.when(F.col("weekly_units").isNotNull(), restock_point(F.col("weekly_units"), F.col("lead")))
                    .alias("restock_point"),
                    F.array_max(F.transform(same, lambda e: e["restock_point"])).alias("planned_restock_point")))


# DuckDB cross-check of the observed sales, over a view of the stock counts: one ordered pass over each product.
OBSERVED_SALES_SQL = """
WITH k AS (
  SELECT vendor_id, regexp_replace(lower(product), '^\\s+|\\s+$', '', 'g') AS product_key, counted_at,
         arg_max(current_stock, (received_at, current_stock)) AS stock
  FROM stock_counts WHERE current_stock >= 0 GROUP BY ALL),
c AS (
  SELECT *, stock - lag(stock) OVER (PARTITION BY vendor_id, product_key ORDER BY counted_at) AS change FROM k)
SELECT vendor_id, product_key, count(*) AS counts, sum(greatest(-change, 0)) AS units_sold,
       sum(greatest(change, 0)) AS units_restocked, arg_min(stock, counted_at) AS first_stock,
       arg_max(stock, counted_at) AS last_stock
FROM c GROUP BY ALL
"""
