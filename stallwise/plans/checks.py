"""Checks of the reference tables before scoring jobs rely on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stallwise.functions.text import norm_key
from stallwise.sources.tables import read_table


class ReferenceTablesInvalid(RuntimeError):
    """A reference table broke a rule; dependent jobs must not run."""


def reference_rule_counts(catalog: DataFrame, profiles: DataFrame, supply: DataFrame,
                          guides: DataFrame) -> DataFrame:
    """(table_name, rule, violations) for every rule, zero counts included."""
    dup = (catalog.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
           .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar())

    def count_if(df: DataFrame, cond: Column) -> Column:
        return df.agg(F.count_if(F.coalesce(cond, F.lit(True)))).scalar()

    c = F.col
    rules = [
        ("demand_catalog", "product_not_normalised", count_if(catalog, c("product") != norm_key(c("product")))),
        ("demand_catalog", "duplicate_product", dup),
        ("demand_catalog", "score_out_of_range",
         count_if(catalog, ~c("demand_score").between(0.0, 10.0))),
        ("store_profiles", "mixed_missing",
         F.when(profiles.agg(F.count_if(c("store_type") == "mixed")).scalar() > 0, 0).otherwise(1)),
        ("store_profiles", "share_out_of_range",
         count_if(profiles, (c("market_share") <= 0) | (c("market_share") > 1))),
        ("store_profiles", "lead_out_of_range", count_if(profiles, c("restock_lead") < 1)),
        ("supply_categories", "adequacy_out_of_range", count_if(supply, ~c("adequacy").between(0.0, 1.0))),
        ("supply_categories", "count_above_surveyed",
         supply.agg(F.count_if(F.coalesce(c("vendor_count") > c("vendors_surveyed"), F.lit(False)))).scalar()),
        ("stocking_guides", "empty_products",
         guides.agg(F.count_if(c("products").isNull() | (F.size(c("products")) == 0))).scalar()),
    ]
    spark = catalog.sparkSession
    rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
                              v.cast("bigint").alias("violations")) for t, r, v in rules])
    return spark.range(1).select(F.inline(rows))


def reference_tables_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violation counts of the four reference tables."""
    return reference_rule_counts(*(read_table(spark, data_dir, t) for t in
                                   ("demand_catalog", "store_profiles", "supply_categories", "stocking_guides")))


def require_valid_reference_tables(spark: SparkSession, data_dir: str) -> None:
    """Stop before scoring when any reference rule is violated."""
    bad = reference_tables_check(spark, data_dir).filter(F.col("violations") > 0).collect()
    if bad:
        raise ReferenceTablesInvalid("; ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad))
