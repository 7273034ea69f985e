"""Student and vendor survey cleaning and answer recoding.

Every operator is a projection or a filter over whole tables; recodes are
ordered CASE expressions compiled from the rule presets, so the survey never
leaves the JVM and scales with the number of responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stallwise.functions.rules import (
    BREAD_WEIGHTS, EXPIRY_SCORES, FOOD_WEIGHTS, OVERSTOCK_SCORES, STATIONERY_WEIGHTS,
    STOCKOUT_RISK, TOILETRIES_WEIGHTS, UNMET_DEMAND_SCORES, WATER_WEIGHTS,
    exact_map, first_contained,
)
from stallwise.functions.text import clean_answer, strip_punct, trim_ws
from stallwise.sources.tables import SURVEY_ANSWERS

KEPT_COLUMNS = ["response_id", "campus", "submitted_at"] + SURVEY_ANSWERS


def scrub_strings(df: DataFrame) -> DataFrame:
    """Null the no-answer tokens and scrub every string column in one projection."""
    cols = [clean_answer(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def _is_complete() -> Column:
    return F.col("level").isNotNull() & F.col("college").isNotNull() & (F.col("level") != "")


def clean_respondents(raw: DataFrame) -> DataFrame:
    """Kept student responses: scrubbed, one per response_id, level and college present.

    Repeated rows share a response_id and are whole copies, so keeping any one
    of them is exact.  The email column is dropped here, before anything is
    written.
    """
    return (scrub_strings(raw.drop("email"))
            .dropDuplicates(["response_id"])
            .filter(_is_complete())
            .select(*KEPT_COLUMNS))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows read, distinct responses, kept and removed, in one aggregation pass."""
    per_id = (raw.select("response_id", "level", "college")
              .select("response_id", clean_answer(F.col("level")).alias("level"),
                      clean_answer(F.col("college")).alias("college"))
              .groupBy("response_id")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.max(_is_complete().cast("int")).alias("kept")))
    out = per_id.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("rows_distinct"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("rows_kept"))
    return out.select("rows_read", "rows_distinct", "rows_kept",
                      (F.col("rows_distinct") - F.col("rows_kept")).alias("rows_removed"))


def _text(c: str) -> Column:
    """An answer as the analyst's code saw it: null reads as the text 'nan'."""
    return F.coalesce(F.col(c), F.lit("nan"))


def frequency_code(c: Column) -> Column:
    """Buying frequency: Daily, 4-5x/week, 2-3x/week, Weekly, Rarely (digits tested as given)."""
    low = F.lower(c)
    return (F.when(low.contains("every"), "Daily")
            .when(c.contains("4") | c.contains("5"), "4-5x/week")
            .when(c.contains("2") | c.contains("3"), "2-3x/week")
            .when(low.contains("once"), "Weekly")
            .otherwise("Rarely"))


def frequency_label(c: Column) -> Column:
    """Display label of a buying-frequency answer; null stays null."""
    cleaned = trim_ws(strip_punct(c, keep="/"))
    low = F.lower(cleaned)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(low.contains("every day") | low.contains("everyday"), "Every day")
            .when(cleaned.contains("4"), "4-5 times a week")
            .when(cleaned.contains("2"), "2-3 times a week")
            .when(low.contains("once"), "Once a week")
            .when(low.contains("rarely"), "Rarely")
            .otherwise(cleaned))


def spend_band(c: Column) -> Column:
    """Daily spend band 1 to 5 from the punctuation-free answer; null when unknown."""
    v = trim_ws(strip_punct(c))
    low = F.lower(v)
    return (F.when(low.contains("less"), 1)
            .when(v.contains("500") & v.contains("1"), 2)
            .when(v.contains("1001") | (v.contains("1") & v.contains("2000")), 3)
            .when(v.contains("2001") | (v.contains("2") & v.contains("3000")), 4)
            .when(low.contains("more") | v.contains("3000"), 5)
            .otherwise(F.lit(None).cast("int")))


def stockout_code(c: Column) -> Column:
    low = F.lower(c)
    return (F.when(low.contains("almost"), "Very Often")
            .when(low.contains("frequently"), "Frequently")
            .when(low.contains("sometimes"), "Sometimes")
            .when(low.contains("rarely"), "Rarely")
            .otherwise("Never"))


def abandonment_code(c: Column) -> Column:
    low = F.lower(c)
    return (F.when(low.contains("more than once"), "Yes - multiple times")
            .when(low.contains("yes, once"), "Yes - once")
            .when(low.contains("thought about it"), "Considered it")
            .otherwise("No"))


def _weight(c: str, rules) -> Column:
    return first_contained(F.lower(trim_ws(_text(c))), rules, 1).cast("int")


def recode_respondents(kept: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The derived answer columns for every kept response (plus ``carry`` columns)."""
    bought = F.lower(_text("products_bought"))
    carry = carry or []
    return kept.select(
        "response_id", *carry,
        frequency_code(trim_ws(_text("buy_frequency"))).alias("frequency"),
        spend_band(_text("daily_spend")).cast("int").alias("spend_band"),
        stockout_code(_text("stockout_freq")).alias("stockout"),
        abandonment_code(_text("stopped_buying")).alias("abandonment"),
        bought.contains("water").cast("int").alias("buys_water"),
        (bought.contains("pen") | bought.contains("book") | bought.contains("stationery"))
        .cast("int").alias("buys_stationery"),
        _weight("water_bags_per_week", WATER_WEIGHTS).alias("w_water"),
        _weight("bread_frequency", BREAD_WEIGHTS).alias("w_bread"),
        _weight("cooked_food_frequency", FOOD_WEIGHTS).alias("w_food"),
        _weight("stationery_frequency", STATIONERY_WEIGHTS).alias("w_stationery"),
        _weight("toiletries_frequency", TOILETRIES_WEIGHTS).alias("w_toiletries"),
    )


def revenue_score(c: Column) -> Column:
    """Weekday revenue band 1 to 5, matching each band by its upper bound text."""
    v = F.lower(strip_punct(c))
    return (F.when(v.contains("more") | v.contains("30000"), 5)
            .when(v.contains("15001") | v.contains("15000"), 4)
            .when(v.contains("7001") | v.contains("7000"), 3)
            .when(v.contains("3000") & ~v.contains("7"), 2)
            .otherwise(1))


def vendor_survey_profiles(raw: DataFrame) -> DataFrame:
    """Scrubbed vendor answers with stockout risk, overstock, expiry, unmet demand and revenue scores."""
    vs = scrub_strings(raw)
    return vs.select(
        "response_id", "campus", "store_type", "weekday_revenue", "top_sellers",
        "restock_decision", "unmet_demand_freq", "would_use_app",
        first_contained(F.lower(_text("restock_decision")), STOCKOUT_RISK, 3)
        .cast("int").alias("stockout_risk"),
        exact_map(F.col("overstock_occurs"), OVERSTOCK_SCORES, 1).cast("int").alias("overstock_score"),
        exact_map(F.col("expiry_loss"), EXPIRY_SCORES, 1).cast("int").alias("expiry_score"),
        exact_map(F.col("unmet_demand_freq"), UNMET_DEMAND_SCORES, 1)
        .cast("int").alias("unmet_demand_score"),
        revenue_score(_text("weekday_revenue")).cast("int").alias("revenue_score"),
    )
