"""The small reference tables: demand catalog, store profiles, supply
categories and stocking guides.

They are curated lists, mostly of a few dozen rows.  Jobs inline them into the
plan as one array value (a scalar subquery Spark evaluates once per query), so
matching a product name is a per-row expression with no join and no shuffle.
Each table is size-checked before it is inlined.  A longer demand catalog is
joined instead; profiles and supply categories, of which there is one per kind
of store or product, stop the job with a clear message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stallwise.functions.text import leading_words
from stallwise.sources.tables import read_table

# Upper bound on rows for a reference table that is inlined into every task.
MAX_INLINE_ROWS = 5000


class ReferenceTableTooLarge(ValueError):
    """A reference table is larger than the bound for inlining."""


def is_bounded(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` is short enough to be inlined (reads at most one row more than that)."""
    max_rows = MAX_INLINE_ROWS if max_rows is None else max_rows
    return df.limit(max_rows + 1).count() <= max_rows


def check_bounded(df: DataFrame, name: str, max_rows: int = MAX_INLINE_ROWS) -> DataFrame:
    """Raise unless ``df`` holds at most ``max_rows`` rows."""
    if not is_bounded(df, max_rows):
        raise ReferenceTableTooLarge(
            f"{name} has more than {max_rows} rows; it is meant to be a small reference list")
    return df


@dataclass
class Dimensions:
    """The reference tables of one data folder, each checked for size."""

    catalog: DataFrame
    profiles: DataFrame
    supply: DataFrame
    guides: DataFrame

    def catalog_entries(self) -> Column | DataFrame:
        """The catalog as one array of structs ordered by ``ord``; one struct ``e`` a row if it is too long for that."""
        entries = self.catalog.select(F.struct(
            F.col("ord"), F.col("product"),
            leading_words(F.col("product"), " / ", 2, lower=False).alias("keywords"),
            F.col("demand_score"), F.col("purchase_rate_pct"),
            F.col("weekly_units_base")).alias("e"))
        if not is_bounded(self.catalog):
            return entries
        return entries.agg(F.sort_array(F.collect_list("e"))).scalar()

    def profile_entries(self) -> Column:
        """The store profiles as one array of structs."""
        entries = self.profiles.select(F.struct(
            "store_type", "must_stock", "add_these", "slow_movers", "insight",
            "restock_lead", "market_share", "revenue_low", "revenue_high").alias("p"))
        return entries.agg(F.sort_array(F.collect_list("p"))).scalar()


def load_dimensions(spark: SparkSession, data_dir: str, check: bool = True) -> Dimensions:
    """Read the four reference tables from ``data_dir``."""
    dims = Dimensions(
        catalog=read_table(spark, data_dir, "demand_catalog"),
        profiles=read_table(spark, data_dir, "store_profiles"),
        supply=read_table(spark, data_dir, "supply_categories"),
        guides=read_table(spark, data_dir, "stocking_guides"),
    )
    if check:
        check_bounded(dims.profiles, "store_profiles")
        check_bounded(dims.supply, "supply_categories")
    return dims
