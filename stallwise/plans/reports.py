"""Report documents: the survey summary, store-type advice, chart series and vendor dashboards.

Reports are the last, thin step: each section is a small aggregate computed
by the jobs above, folded into nested columns.  Sections shared by every row
(top products, the gap table) are one-row aggregates inlined as scalar
subqueries; per-vendor sections are built in-row or grouped by vendor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stallwise.functions.rounding import py_round
from stallwise.functions.rules import CHALLENGE_LABELS, relabel
from stallwise.operators import catalog, demand, stock, supply
from stallwise.operators.catalog import capped_recommendations, mean_plan_score, recommendation_lists
from stallwise.plans import survey_jobs as sj
from stallwise.plans.inputs import Inputs

TOP_PRODUCTS, TOP_UNMET = 5, 10
ADD_NAMES, REDUCE_NAMES = 5, 3
TEST_DIGITS = 4


def _collect(df: DataFrame, sort_key: str, *cols: str) -> Column:
    """All rows of a small aggregate as one sorted array (a scalar subquery)."""
    return df.agg(F.sort_array(F.collect_list(F.struct(sort_key, *cols))).alias("a")).scalar()


def _one(df: DataFrame, *cols: str) -> Column:
    """The single row of a one-row aggregate as a struct (a scalar subquery)."""
    return df.select(F.struct(*cols).alias("s")).scalar()


def _gap_rows(i: Inputs) -> DataFrame:
    scores = demand.demand_scores(i.kept, i.dims.catalog).select("product", "demand_score")
    return supply.supply_gaps(i.dims.supply, scores)


def _top_products(i: Inputs) -> DataFrame:
    return (demand.demand_scores(i.kept, i.dims.catalog).filter(F.col("rank") <= TOP_PRODUCTS)
            .select("rank", "product", "demand_score", "purchase_rate_pct"))


def survey_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary document of both surveys."""
    i = Inputs(spark, data_dir).checkpoint_kept()
    audit = sj.cleaning_audit(spark, data_dir)
    levels = sj.level_college_distribution(spark, data_dir, i)
    tests = sj.survey_significance_tests(spark, data_dir, i).select(
        "test", "n", py_round(F.col("statistic"), TEST_DIGITS).alias("statistic"), "df",
        py_round(F.col("p_value"), TEST_DIGITS).alias("p_value"), "significant", "direction", "strength")
    vendors = supply.vendor_performance(i.vendor_profiles)
    penalty = supply.stockout_penalty(i.vendor_profiles)
    return spark.range(1).select(
        _one(audit, "rows_read", "rows_kept", "rows_removed").alias("students"),
        i.vendor_profiles.agg(F.count(F.lit(1))).scalar().alias("vendors_surveyed"),
        _collect(levels.filter(F.col("dimension") == "level"), "ord", "value", "count", "pct").alias("levels"),
        _collect(levels.filter(F.col("dimension") == "college"), "ord", "value", "count", "pct").alias("colleges"),
        _collect(_top_products(i), "rank", "product", "demand_score", "purchase_rate_pct").alias("top_products"),
        _collect(sj.consumption_intensity(spark, data_dir, i), "rank", "category", "mean_weight")
        .alias("category_intensity"),
        _one(sj.mean_daily_spend(spark, data_dir, i), "mean_spend").alias("mean_daily_spend"),
        _one(sj.stockout_findings(spark, data_dir, i), "stockout_often", "abandoned", "pct_abandoned")
        .alias("stockout_findings"),
        _collect(tests, "test", "n", "statistic", "df", "p_value", "significant", "direction", "strength")
        .alias("tests"),
        _collect(_gap_rows(i), "ord", "category", "demand_score", "supply_score", "gap", "recommendation",
                 "is_largest").alias("supply_gaps"),
        _one(vendors, "vendors", "mean_stockout_risk", "mean_unmet_demand", "top_revenue_band",
             "all_would_use_app").alias("vendor_findings"),
        _one(penalty, "mean_stockout_risk", "penalty").alias("stockout_penalty"),
    )


def store_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocking advice per store type with restock points, plus campus-wide top lists."""
    i = Inputs(spark, data_dir)
    points = supply.restock_points_by_cadence(i.dims.guides)
    per_type = points.groupBy("store_type").agg(F.sort_array(F.collect_list(F.struct(
        "pos", "product", "weekly_units", "daily_sales", "lead_days", "restock_point"))).alias("products"))
    unmet = supply.unmet_demand_top(i.vendor_survey_scrubbed, TOP_UNMET)
    guides = i.dims.guides.select("store_type", "add_these", "reduce", "restock_alert", "insight")
    return (guides.join(per_type, "store_type", "left")
            .withColumn("top_products", _collect(_top_products(i), "rank", "product", "demand_score",
                                                 "purchase_rate_pct"))
            .withColumn("top_unmet", _collect(unmet, "rank", "item", "mentions")))


def _series(df: DataFrame, figure: str, series: str, label: Column, value: Column, order: Column) -> DataFrame:
    return df.select(F.lit(figure).alias("figure"), F.lit(series).alias("series"),
                     label.cast("string").alias("label"), value.cast("double").alias("value"),
                     order.cast("int").alias("ord"))


def rank_by(*cols) -> Column:
    """Position in a small series (the series are aggregates of at most a few hundred rows)."""
    return F.row_number().over(Window.orderBy(*cols))


def survey_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(figure, series, label, value, ord): the data behind the nine survey figures.

    The two pies, buying frequency and vendor challenges, share out those who answered; the other percentages are of all
    kept students. Long challenges that are not among the set answers are cut, and keep a row each.
    """
    i = Inputs(spark, data_dir).checkpoint_kept()
    scores = demand.demand_scores(i.kept, i.dims.catalog)
    n = i.kept.agg(F.count(F.lit(1))).scalar()
    freq = sj.frequency_distribution(spark, data_dir, i)
    spend = sj.spend_distribution(spark, data_dir, i)
    not_found = demand.option_mentions(i.kept, "items_not_found")
    gaps = _gap_rows(i)
    vs = i.vendor_profiles.join(i.vendor_survey_scrubbed.select("response_id", "biggest_challenge"), "response_id")
    challenges = (vs.filter(F.col("biggest_challenge").isNotNull()).groupBy("biggest_challenge")
                  .agg(F.count(F.lit(1)).alias("c")))
    answered = challenges.agg(F.sum("c")).scalar()
    abandon = i.recodes().filter(F.col("abandonment").isNotNull()).groupBy("abandonment").agg(F.count(F.lit(1)).alias("c"))
    levels = sj.level_college_distribution(spark, data_dir, i).filter(F.col("dimension") == "level")
    parts = [
        _series(scores, "purchase_rate", "purchase_rate_pct", F.col("product"), F.col("purchase_rate_pct"),
                F.col("rank")),
        _series(freq, "buying_frequency", "pct_of_answered", F.col("label"), F.col("pct_of_answered"),
                rank_by(F.col("count").desc(), "label")),
        _series(spend, "daily_spend", "pct_of_n", F.col("spend_band"), F.col("pct"), F.col("spend_band")),
        _series(not_found, "not_found_rate", "pct_of_n", F.col("option"),
                py_round(F.col("mentions") / n * 100.0, 1), rank_by(F.col("mentions").desc(), "first_seen")),
        _series(gaps, "supply_gap", "gap", F.col("category"), F.col("gap"), rank_by(F.col("gap").desc(), "ord")),
        _series(gaps, "demand_vs_supply", "demand", F.col("category"), F.col("demand_score"), F.col("ord")),
        _series(gaps, "demand_vs_supply", "supply", F.col("category"), F.col("supply_score"), F.col("ord")),
        _series(challenges, "vendor_challenges", "pct_of_answered", relabel(F.col("biggest_challenge"), CHALLENGE_LABELS),
                py_round(F.col("c") / answered * 100.0, 1), rank_by(F.col("c").desc(), "biggest_challenge")),
        _series(abandon, "abandonment", "pct_of_n", F.col("abandonment"), py_round(F.col("c") / n * 100.0, 1),
                rank_by(F.col("c").desc(), "abandonment")),
        _series(levels, "level", "count", F.col("value"), F.col("count"), F.col("ord")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vendor_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard document per vendor."""
    i = Inputs(spark, data_dir)
    lists = recommendation_lists(i.vendors, i.catalog_entries, i.profile_entries)
    plan_rows = catalog.vendor_product_plan(i.vendors, i.catalog_entries, i.profile_entries)
    alerts = (stock.restock_alerts(plan_rows, stock.latest_stock_levels(i.table("stock_counts")))
              .groupBy("vendor_id")
              .agg(F.sort_array(F.collect_list(F.struct("alert_rank", "product", "current_stock", "restock_point",
                                                        "urgency", "restock_every"))).alias("alerts")))
    score = mean_plan_score(F.col("plan"))
    products = F.transform("plan", lambda e: e.dropFields("sort_key", "product_key"))
    recs = capped_recommendations()
    return (lists.join(alerts, "vendor_id", "left").select(
        "vendor_id", "store_type", F.col("profile.store_type").alias("profile_type"), score.alias("demand_score"),
        F.coalesce(F.col("own_profile.revenue_low"), F.lit(25000).cast("bigint")).alias("revenue_low"),
        F.coalesce(F.col("own_profile.revenue_high"), F.lit(50000).cast("bigint")).alias("revenue_high"),
        F.col("profile.insight").alias("insight"), products.alias("products"),
        F.coalesce("alerts", F.array().cast("array<struct<alert_rank:int,product:string,current_stock:bigint,"
                                            "restock_point:bigint,urgency:string,restock_every:string>>"))
        .alias("alerts"),
        recs.alias("recommendations"),
        F.slice(F.transform("adds", lambda r: r["product"]), 1, ADD_NAMES).alias("add_these"),
        F.slice(F.transform("reduces", lambda r: r["product"]), 1, REDUCE_NAMES).alias("reduce"),
        _collect(_gap_rows(i), "ord", "category", "demand_score", "supply_score", "gap", "recommendation")
        .alias("gap_analysis")))
