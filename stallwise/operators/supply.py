"""Supply side: vendor survey aggregates, supply scores, gaps and stocking guides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stallwise.functions.matching import attach_reference, catalog_match
from stallwise.functions.rounding import py_round, round_int
from stallwise.functions.rules import WISH_STOP_ANSWERS
from stallwise.functions.text import split_words, title_case, trim_ws
from stallwise.operators.catalog import entry_rows
from stallwise.operators.contains import patterns_in_texts

GAP_THRESHOLD = 0.5
ADD, REDUCE, MAINTAIN = "ADD / INCREASE STOCK", "REDUCE STOCK", "MAINTAIN"


def supply_mentions(profiles: DataFrame, supply: DataFrame) -> DataFrame:
    """Top-seller mentions per supply category, counted by exact alias match (zeros kept)."""
    pieces = (profiles.select(F.explode(F.split(F.col("top_sellers"), r"\|")).alias("piece"))
              .select(F.lower(trim_ws(F.col("piece"))).alias("alias"))
              .filter(F.col("alias") != "")
              .groupBy("alias").agg(F.count(F.lit(1)).alias("n")))
    aliases = supply.select("category", "ord",
                            F.explode(F.array_distinct("aliases")).alias("alias"))
    hits = (aliases.join(pieces, "alias").groupBy("category")
            .agg(F.sum("n").alias("mentions")))
    return (supply.select("category", "ord").join(hits, "category", "left")
            .select("category", "ord", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")))


def stockout_penalty(profiles: DataFrame) -> DataFrame:
    """Mean stockout risk (1-5) turned into a supply penalty between 0 and 0.6."""
    m = profiles.agg(F.avg(F.col("stockout_risk").cast("double")).alias("mean_stockout_risk"))
    return m.select("mean_stockout_risk",
                    ((F.col("mean_stockout_risk") - 1.0) / 4.0 * 0.6).alias("penalty"))


def supply_gaps(supply: DataFrame, scores: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Demand against calibrated supply per category (per ``by`` group), with a recommendation.

    ``scores`` holds (by..., product, demand_score); a category whose product
    is not scored gets demand 0.
    """
    by = by or []
    if by:
        # Every category for every group: the (size-checked, few-row) supply list is inlined and exploded.
        cols = supply.columns
        rows = supply.agg(F.collect_list(F.struct(*cols)).alias("s")).scalar()
        supply = (scores.select(*by).distinct().withColumn("_s", rows)
                  .select(*by, F.explode("_s").alias("s")).select(*by, *[F.col(f"s.{c}").alias(c) for c in cols]))
    demand = scores.select(*by, F.col("product"), F.col("demand_score").alias("d"))
    supply_score = py_round(F.try_divide(F.col("vendor_count").cast("double"),
                                         F.col("vendors_surveyed").cast("double"))
                            * F.col("adequacy") * 10.0, 2)
    gaps = (supply.join(demand, by + ["product"], "left")
            .select(*by, "category", "ord",
                    F.coalesce("d", F.lit(0.0)).alias("demand_score"),
                    supply_score.alias("supply_score")))
    gaps = gaps.withColumn("gap", py_round(F.col("demand_score") - F.col("supply_score"), 2))
    rec = (F.when(F.col("gap") > GAP_THRESHOLD, ADD)
           .when(F.col("gap") < -GAP_THRESHOLD, REDUCE).otherwise(MAINTAIN))
    w = Window.partitionBy(*by).orderBy(F.col("gap").desc(), F.col("ord"))
    return (gaps.withColumn("recommendation", rec)
            .withColumn("is_largest", F.row_number().over(w) == 1)
            .select(*by, "category", "ord", "demand_score", "supply_score", "gap",
                    "recommendation", "is_largest"))


def restock_points_by_cadence(guides: DataFrame) -> DataFrame:
    """Restock point of each stocking-guide product from weekly units and cadence (no floor)."""
    items = guides.select("store_type", F.posexplode("products").alias("p0", "p"))
    daily = py_round(F.col("p.weekly_units").cast("double") / 6.0, 1)
    lead = F.when(F.coalesce(F.lower(F.col("p.restock_every")).contains("daily"), F.lit(False)), 2).otherwise(3)
    return (items.select("store_type", (F.col("p0") + 1).cast("int").alias("pos"),
                         F.col("p.product").alias("product"),
                         F.col("p.weekly_units").alias("weekly_units"),
                         daily.alias("daily_sales"), lead.cast("int").alias("lead_days"))
            .withColumn("restock_point",
                        round_int(F.col("daily_sales") * F.col("lead_days") * 1.5)))


def store_types_seen(profiles: DataFrame) -> DataFrame:
    """Distinct store types in order of first appearance."""
    agg = (profiles.filter(F.col("store_type").isNotNull())
           .groupBy("store_type")
           .agg(F.min("response_id").alias("first_response_id"),
                F.count(F.lit(1)).alias("responses")))
    w = Window.orderBy("first_response_id", "store_type")
    return agg.select("store_type", F.row_number().over(w).cast("int").alias("ord"),
                      "first_response_id", "responses")


def unmet_demand_items(raw_scrubbed: DataFrame) -> DataFrame:
    """(item, mentions, first_seen): items vendors are asked for but do not stock."""
    pieces = (raw_scrubbed.filter(F.col("unmet_demand_items").isNotNull())
              .select("response_id", F.posexplode(F.split("unmet_demand_items", r"\|")).alias("pos", "piece"))
              .select("response_id", "pos", F.lower(trim_ws(F.col("piece"))).alias("k"))
              .filter(~F.col("k").isin("", "nan", "none")))
    return (pieces.groupBy("k").agg(F.count(F.lit(1)).alias("mentions"),
                                    F.min(F.struct("response_id", "pos")).alias("first_seen"))
            .select(title_case(F.col("k")).alias("item"), "mentions", "first_seen"))


def top_ranked(counts: DataFrame, value: str, count: str, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by count descending, then first appearance.

    ``orderBy().limit(k)`` keeps the top k of each partition before merging
    (no global sort of all distinct values); only the k survivors are numbered.
    """
    order = [F.col(count).desc(), F.col("first_seen")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), value, count)


def unmet_demand_top(raw_scrubbed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` unmet-demand items, ties by first appearance.

    Title-casing can fold two lower-case keys into one item text only if they
    differ in case, which lower-casing already removed, so items stay distinct.
    """
    return top_ranked(unmet_demand_items(raw_scrubbed), "item", "mentions", k)


def wish_words(kept: DataFrame) -> DataFrame:
    """(word, count, first_seen) over meaningful wish answers."""
    ans = F.lower(trim_ws(F.col("wish_vendors_sold")))
    kept_answers = (kept.filter(F.col("wish_vendors_sold").isNotNull())
                    .select("response_id", ans.alias("a"))
                    .filter((F.length("a") > 3) & ~F.col("a").isin(WISH_STOP_ANSWERS)))
    words = (kept_answers.select("response_id", F.posexplode(split_words(F.col("a"))).alias("pos", "word"))
             .filter(F.length("word") > 4))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                     F.min(F.struct("response_id", "pos")).alias("first_seen"))


def wish_keywords_top(kept: DataFrame, k: int = 15) -> DataFrame:
    return top_ranked(wish_words(kept), "word", "count", k)


def vendor_performance(profiles: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Risk, unmet demand, top revenue band count and app willingness, per group."""
    by = by or []
    yes = F.coalesce(F.col("would_use_app").contains("Yes"), F.lit(False))
    return profiles.groupBy(*by).agg(
        F.count(F.lit(1)).alias("vendors"),
        py_round(F.avg(F.col("stockout_risk").cast("double")), 2).alias("mean_stockout_risk"),
        py_round(F.avg(F.col("unmet_demand_score").cast("double")), 2).alias("mean_unmet_demand"),
        F.count_if(F.col("revenue_score") == 5).alias("top_revenue_band"),
        F.coalesce(F.bool_and(yes), F.lit(True)).alias("all_would_use_app"))


def confirmed_unmet_demand(raw_scrubbed: DataFrame, kept: DataFrame, catalog) -> DataFrame:
    """(item, vendor_mentions, students, match_kind): what vendors are asked for and students miss.

    A student counts once for an item, however often and in whichever answer it occurs.
    """
    items = unmet_demand_items(raw_scrubbed).select(
        "item", F.lower("item").alias("pattern"), F.col("mentions").alias("vendor_mentions"))
    answers = kept.select(F.col("response_id").alias("id"), F.array(
        F.lower("wish_vendors_sold"), F.lower("items_not_found")).alias("texts"))
    named = (patterns_in_texts(answers, items.select("pattern")).groupBy("pattern")
             .agg(F.count(F.lit(1)).alias("students")))
    found, entries, _ = attach_reference(items.join(named, "pattern", "left"), catalog, names=F.array("item"))
    return found.select("item", "vendor_mentions", F.coalesce("students", F.lit(0)).alias("students"),
                        catalog_match(F.col("item"), entries)["match_kind"].alias("match_kind"))


def calibrate_supply(supply: DataFrame, vendors: DataFrame, links: DataFrame, profiles: DataFrame, catalog) -> DataFrame:
    """``supply`` with vendor counts and adequacy from the vendors that answered the survey.

    A vendor stocks a category if an entry of its list matches the category's product. Adequacy falls with the mean
    stockout risk over all answers of these vendors, so who answered twice weighs twice; without vendors it is 0.
    """
    answers = (links.join(vendors.select("vendor_id"), "vendor_id", "left_semi")
               .join(profiles.select("response_id", "stockout_risk"), "response_id")
               .groupBy("vendor_id").agg(F.count(F.lit(1)).alias("answers"), F.sum("stockout_risk").alias("risk")))
    entries, catalog, _ = attach_reference(
        entry_rows(vendors.join(answers, "vendor_id", "left_semi")), catalog, names=F.array("entry"))
    stocked = (entries.select("vendor_id", catalog_match(F.col("entry"), catalog)["matched_key"].alias("product"))
               .filter(F.col("product").isNotNull()).distinct())
    measured = (stocked.join(answers, "vendor_id").groupBy("product")
                .agg(F.count(F.lit(1)).alias("stocking"), F.sum("risk").alias("risk"), F.sum("answers").alias("answers")))
    mean_risk = F.col("risk").cast("double") / F.col("answers").cast("double")
    return (supply.drop("vendor_count", "vendors_surveyed", "adequacy").join(measured, "product", "left")
            .select("ord", "category", "product", F.coalesce("stocking", F.lit(0)).cast("int").alias("vendor_count"),
                    answers.agg(F.count(F.lit(1))).scalar().cast("int").alias("vendors_surveyed"),
                    F.coalesce(1.0 - (mean_risk - 1.0) / 4.0 * 0.6, F.lit(0.0)).alias("adequacy"), "aliases"))
