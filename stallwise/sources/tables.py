"""Fixed schemas for the project's tables and one reader for all of them.

Every table is read with its declared schema (no inference), so a drifted file
fails loudly and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEY_ANSWERS = [
    "level", "college", "buy_frequency", "daily_spend", "products_bought",
    "stockout_freq", "stockout_action", "items_not_found", "wish_vendors_sold",
    "water_bags_per_week", "bread_frequency", "cooked_food_frequency",
    "stationery_frequency", "toiletries_frequency", "vendor_choice_reason",
    "stopped_buying", "other_comments",
]

VENDOR_SURVEY_ANSWERS = [
    "store_type", "years_on_campus", "days_open", "daily_customers", "weekday_revenue",
    "weekend_vs_weekday", "top_sellers", "top_seller_units", "restock_decision",
    "restock_frequency", "stock_source", "overstock_occurs", "slow_movers", "expiry_loss",
    "monthly_waste_loss", "unmet_demand_freq", "unmet_demand_items", "considered_product",
    "biggest_challenge", "would_use_app", "primary_device", "other_comments",
]


def _strings(cols):
    return ", ".join(f"{c} string" for c in cols)


TABLE_SCHEMAS = {
    "respondents": ("response_id bigint, campus string, submitted_at string, email string, "
                    + _strings(SURVEY_ANSWERS)),
    "vendor_survey": ("response_id bigint, campus string, submitted_at string, vendor_label string, "
                      + _strings(VENDOR_SURVEY_ANSWERS)),
    "vendor_accounts": ("vendor_id bigint, name string, email string, store_name string, "
                        "store_type string, products array<string>, restock_time string, "
                        "location string, created_at timestamp"),
    "vendor_survey_links": "response_id bigint, vendor_id bigint",
    "registrations": ("seq bigint, submitted_at timestamp, name string, email string, "
                      "password_length int, store_name string, store_type string, "
                      "products array<string>, restock_time string, location string"),
    "product_updates": "seq bigint, vendor_id bigint, products array<string>, updated_at timestamp",
    "vendor_removals": "vendor_id bigint, requested_at timestamp",
    "plan_requests": "plan_id bigint, vendor_id bigint, received_at timestamp, body string",
    "stock_counts": ("vendor_id bigint, product string, current_stock bigint, counted_at timestamp, "
                     "received_at timestamp, source string"),
    "demand_catalog": ("ord int, product string, demand_score double, purchase_rate_pct double, "
                       "weekly_units_base int, category string, survey_options array<string>"),
    "store_profiles": ("store_type string, must_stock array<string>, add_these array<string>, "
                       "slow_movers array<string>, insight string, restock_lead int, "
                       "market_share double, revenue_low bigint, revenue_high bigint"),
    "supply_categories": ("ord int, category string, product string, vendor_count int, "
                          "vendors_surveyed int, adequacy double, aliases array<string>"),
    "stocking_guides": ("store_type string, products array<struct<product:string, weekly_units:int, "
                        "restock_every:string, demand_score:double>>, add_these array<string>, "
                        "reduce array<string>, restock_alert string, insight string"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table from ``data_dir`` with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read exported registry or plan documents (JSON lines) with the table's fixed schema.

    Timestamps are ISO-8601 text with an offset; fields missing from a document are null.
    """
    return (spark.read.schema(TABLE_SCHEMAS[name])
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
            .json(path))
