"""Survey analysis jobs: cleaning, recodes, distributions, demand, supply and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stallwise.functions.rounding import py_round
from stallwise.functions.rules import (
    BREAD_WEIGHTS, FOOD_WEIGHTS, FREQUENCY_CODES, SPEND_MIDPOINTS, STATIONERY_WEIGHTS, TOILETRIES_WEIGHTS,
    WATER_WEIGHTS, exact_map,
)
from stallwise.functions.text import NULL_TOKENS, trim_ws
from stallwise.operators import demand, stats, supply
from stallwise.operators.survey import cleaning_audit as audit_counts, clean_respondents, frequency_label
from stallwise.plans.inputs import Inputs
from stallwise.sources.snapshots import current_snapshot
from stallwise.sources.survey_csv import read_student_csv

LEVELS = ["100", "200", "300", "400"]
COLLEGES = ["COSC", "COMS", "COHA", "COEN"]
STOCKOUT_OFTEN = ["Sometimes", "Frequently", "Very Often"]
ABANDONED = ["Yes - once", "Yes - multiple times"]
WEIGHT_CATEGORIES = [("water", "w_water"), ("bread", "w_bread"), ("cooked_food", "w_food"),
                     ("stationery", "w_stationery"), ("toiletries", "w_toiletries")]
CHI_TESTS = [("frequency_vs_stockout", "frequency", "stockout"),
             ("college_vs_stationery", "college", "buys_stationery"),
             ("stockout_vs_abandonment", "stockout", "abandonment")]
UNKNOWN_SPEND_MIDPOINT = 1500


def _pct(count, total, digits=1):
    return py_round(F.try_divide(count.cast("double"), total.cast("double")) * 100.0, digits)


def respondents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept student responses: tokens nulled, text scrubbed, repeats and incomplete rows dropped, no email."""
    return Inputs(spark, data_dir).kept


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, distinct responses, rows kept and rows removed by cleaning."""
    return audit_counts(Inputs(spark, data_dir).table("respondents"))


def respondent_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoded answer columns for every kept response."""
    return Inputs(spark, data_dir).recodes()


def vendor_survey_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrubbed vendor answers with risk, overstock, expiry, unmet-demand and revenue scores."""
    return Inputs(spark, data_dir).vendor_profiles


def frequency_distribution(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Kept students per display label of buying frequency."""
    kept = (inputs or Inputs(spark, data_dir)).kept
    labelled = kept.select(frequency_label(F.col("buy_frequency")).alias("label"))
    totals = labelled.agg(F.count(F.lit(1)).alias("n"), F.count("label").alias("a"))
    counts = labelled.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    n = totals.select("n").scalar()
    a = totals.select("a").scalar()
    return counts.select("label", "count", _pct(F.col("count"), n).alias("pct_of_n"),
                         _pct(F.col("count"), a).alias("pct_of_answered"))


def _spend(inputs: Inputs) -> DataFrame:
    return inputs.recodes().select("spend_band")


def spend_distribution(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Kept students per daily-spend band, in band order; unknown answers stay in N only."""
    spend = _spend((inputs or Inputs(spark, data_dir)))
    n = spend.agg(F.count(F.lit(1))).scalar()
    counts = spend.filter(F.col("spend_band").isNotNull()).groupBy("spend_band").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select("spend_band", exact_map(F.col("spend_band"), SPEND_MIDPOINTS, None)
                         .cast("int").alias("midpoint"), "count",
                         _pct(F.col("count"), n).alias("pct")).orderBy("spend_band")


def _mean_spend(col="spend_band"):
    mid = F.coalesce(exact_map(F.col(col), SPEND_MIDPOINTS, None), F.lit(0)).cast("double")
    return F.try_divide(F.sum(mid), F.count(F.lit(1)).cast("double"))


def mean_daily_spend(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Mean daily spend of kept students from band midpoints (unknown adds 0, stays in N)."""
    spend = _spend((inputs or Inputs(spark, data_dir)))
    return spend.agg(F.count(F.lit(1)).alias("n"), _mean_spend().alias("mean_spend"))


def level_college_distribution(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Kept students per listed level and college, exact matches only, in listed order."""
    kept = (inputs or Inputs(spark, data_dir)).kept
    n = kept.agg(F.count(F.lit(1))).scalar()
    domain = (kept.sparkSession.createDataFrame(
        [("level", v, i + 1) for i, v in enumerate(LEVELS)] + [("college", v, i + 1) for i, v in enumerate(COLLEGES)],
        "dimension string, value string, ord int"))
    answers = kept.select(F.explode(F.array(
        F.struct(F.lit("level").alias("dimension"), F.col("level").alias("value")),
        F.struct(F.lit("college").alias("dimension"), F.col("college").alias("value")))).alias("a")).select("a.*")
    counts = answers.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    return (counts.join(F.broadcast(domain), ["dimension", "value"])
            .select("dimension", "value", "ord", "count", _pct(F.col("count"), n).alias("pct"))
            .orderBy(F.col("dimension").desc(), "ord"))


def multiselect_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each option in the two multi-choice answers."""
    return demand.multiselect_mentions(Inputs(spark, data_dir).kept)


def complaint_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog product's first matching not-found label and its mentions."""
    scores = demand.demand_scores(Inputs(spark, data_dir).kept, Inputs(spark, data_dir).dims.catalog)
    return scores.select("product", "ord", "matched_label", "complaints")


def product_demand_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand score of every catalog product from purchases and not-found complaints."""
    i = Inputs(spark, data_dir)
    return demand.demand_scores(i.kept, i.dims.catalog).select(
        "product", "ord", "purchases", "complaints", "purchase_rate_pct", "demand_score", "rank")


def campus_demand_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand scores computed within each campus, in one job."""
    i = Inputs(spark, data_dir)
    return demand.demand_scores(i.kept, i.dims.catalog, by=["campus"]).select(
        "campus", "product", "ord", "n", "purchases", "complaints", "purchase_rate_pct", "demand_score", "rank")


def consumption_intensity(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Mean consumption weight per category, ranked."""
    rec = (inputs or Inputs(spark, data_dir)).recodes()
    means = rec.agg(*[F.avg(F.col(c).cast("double")).alias(name) for name, c in WEIGHT_CATEGORIES])
    rows = means.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("category"), F.lit(i).alias("ord"), py_round(F.col(name), 3).alias("mean_weight"))
        for i, (name, _) in enumerate(WEIGHT_CATEGORIES)])).alias("r")).select("r.*")
    w = Window.orderBy(F.col("mean_weight").desc(), F.col("ord"))
    return rows.select("category", "mean_weight", F.row_number().over(w).cast("int").alias("rank"))


def _tests_input(i: Inputs) -> DataFrame:
    return i.recodes(carry=["college"]).withColumn("buys_stationery", F.col("buys_stationery").cast("string"))


def _test_pairs(rec: DataFrame) -> DataFrame:
    """(test, x, y) per kept response for every chi-square test, stacked so one pass serves all."""
    pairs = F.array(*[F.struct(F.lit(name).alias("test"), F.col(x).cast("string").alias("x"),
                               F.col(y).cast("string").alias("y")) for name, x, y in CHI_TESTS])
    return rec.select(F.inline(pairs))


def _test_cells(rec: DataFrame) -> DataFrame:
    """(test, cells): each chi-square test's observed cells gathered into one bounded array."""
    return stats.cell_arrays(_test_pairs(rec), "x", "y", by=["test"])


def contingency_tables(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Cell counts of the three chi-square tests, zero cells included."""
    rec = _tests_input((inputs or Inputs(spark, data_dir)))
    return _test_cells(rec).select("test", F.inline(stats.full_grid(F.col("cells"))))


def survey_significance_tests(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Three chi-square tests and the frequency-spend Spearman correlation."""
    rec = _tests_input((inputs or Inputs(spark, data_dir)))
    chis = (_test_cells(rec)
            .select("test", stats.chi_square_of_grid(stats.full_grid(F.col("cells"))).alias("c"))
            .select("test", "c.*"))
    chis = chis.select("test", "n", "statistic", "df", "p_value",
                       stats.significance(F.col("p_value")).alias("significant"),
                       F.lit(None).cast("string").alias("direction"), F.lit(None).cast("string").alias("strength"))
    coded = rec.select(F.lit("frequency_vs_spend").alias("test"),
                       exact_map(F.col("frequency"), FREQUENCY_CODES, 3).alias("fx"),
                       F.coalesce(exact_map(F.col("spend_band"), SPEND_MIDPOINTS, None),
                                  F.lit(UNKNOWN_SPEND_MIDPOINT)).alias("sy"))
    sp = (stats.cell_arrays(coded, "fx", "sy", by=["test"])
          .select("test", stats.spearman_of_cells(F.col("cells")).alias("s")).select("test", "s.*"))
    direction, strength = stats.correlation_labels(F.col("rho"), F.col("p_value"))
    sp = sp.select("test", "n", F.col("rho").alias("statistic"),
                   F.lit(None).cast("int").alias("df"), "p_value",
                   stats.significance(F.col("p_value")).alias("significant"),
                   direction.alias("direction"), strength.alias("strength"))
    return chis.unionByName(sp)


def stockout_findings(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Students meeting stockouts often and the share who stopped buying from a vendor."""
    rec = (inputs or Inputs(spark, data_dir)).recodes()
    agg = rec.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("stockout").isin(STOCKOUT_OFTEN)).alias("stockout_often"),
                  F.count_if(F.col("abandonment").isin(ABANDONED)).alias("abandoned"))
    return agg.select("n", "stockout_often", "abandoned", _pct(F.col("abandoned"), F.col("n")).alias("pct_abandoned"))


def campus_survey_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campus: size, mean spend, mean consumption weights and stockout experience."""
    rec = Inputs(spark, data_dir).recodes(carry=["campus"])
    agg = rec.groupBy("campus").agg(
        F.count(F.lit(1)).alias("n"), _mean_spend().alias("mean_spend"),
        *[py_round(F.avg(F.col(c).cast("double")), 3).alias(f"mean_{c}") for _, c in WEIGHT_CATEGORIES],
        F.count_if(F.col("stockout").isin(STOCKOUT_OFTEN)).alias("often"),
        F.count_if(F.col("abandonment").isin(ABANDONED)).alias("abandoned"))
    return agg.select("campus", "n", "mean_spend", "mean_w_water", "mean_w_bread", "mean_w_food",
                      "mean_w_stationery", "mean_w_toiletries",
                      _pct(F.col("often"), F.col("n")).alias("pct_stockout_often"),
                      _pct(F.col("abandoned"), F.col("n")).alias("pct_abandoned"))


def supply_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-seller mentions per supply category by exact alias."""
    i = Inputs(spark, data_dir)
    return supply.supply_mentions(i.vendor_profiles, i.dims.supply)


def stockout_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors' mean stockout risk as a 0-0.6 supply penalty (reported, not applied)."""
    return supply.stockout_penalty(Inputs(spark, data_dir).vendor_profiles)


def supply_gap_report(spark: SparkSession, data_dir: str, supply_path: str | None = None) -> DataFrame:
    """Demand against calibrated supply per category, with recommendation and the largest gap.

    ``supply_path`` names a published supply table to use in place of the one in ``data_dir``.
    """
    i = Inputs(spark, data_dir)
    scores = demand.demand_scores(i.kept, i.dims.catalog).select("product", "demand_score")
    return supply.supply_gaps(current_snapshot(spark, supply_path) if supply_path else i.dims.supply, scores)


def calibrated_supply_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supply categories with figures from the surveyed vendors' own lists and answers in place of typed-in ones."""
    i = Inputs(spark, data_dir)
    return supply.calibrate_supply(i.dims.supply, i.vendors, i.table("vendor_survey_links"), i.vendor_profiles,
                                   i.catalog_entries)


def supply_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply of each category: surveyed vendors that stock it, and how rarely they run out."""
    return calibrated_supply_table(spark, data_dir).select(
        "category", "ord", "vendor_count", "vendors_surveyed", "adequacy")


def unmet_demand_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that vendors are asked for, with the students who name them and whether the catalog knows them."""
    i = Inputs(spark, data_dir)
    return supply.confirmed_unmet_demand(i.vendor_survey_scrubbed, i.kept, i.catalog_entries)


def demand_scores_from_csv(spark: SparkSession, student_csv: str, data_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """Demand scores of the catalog in ``data_dir`` from student answers delivered as CSV files."""
    kept = clean_respondents(read_student_csv(spark, student_csv, encoding))
    return demand.demand_scores(kept, Inputs(spark, data_dir).dims.catalog).select(
        "product", "ord", "n", "purchases", "complaints", "purchase_rate_pct", "demand_score", "rank")


def campus_supply_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supply gap table per campus: each campus's own demand scores against the calibrated supply.

    Shows where one campus needs more of a category even when the campus-wide
    table says to keep stock as it is.
    """
    i = Inputs(spark, data_dir)
    scores = demand.demand_scores(i.kept, i.dims.catalog, by=["campus"]).select("campus", "product", "demand_score")
    return supply.supply_gaps(i.dims.supply, scores, by=["campus"])


def restock_points_by_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restock point of every stocking-guide product."""
    return supply.restock_points_by_cadence(Inputs(spark, data_dir).dims.guides)


def store_types_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendor-survey store types in order of first appearance."""
    return supply.store_types_seen(Inputs(spark, data_dir).vendor_profiles)


def unmet_demand_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten items vendors are asked for but do not stock."""
    return supply.unmet_demand_top(Inputs(spark, data_dir).vendor_survey_scrubbed)


def wish_keywords_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifteen words in what students wish vendors sold."""
    return supply.wish_keywords_top(Inputs(spark, data_dir).kept)


def vendor_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor survey risk, unmet demand, top revenue band and app willingness."""
    return supply.vendor_performance(Inputs(spark, data_dir).vendor_profiles)


def vendor_performance_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor performance figures per reported store type."""
    return supply.vendor_performance(Inputs(spark, data_dir).vendor_profiles, by=["store_type"])


def approx_top_items_not_found(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy hitters among not-found items: options with at least ``share`` of all mentions.

    Option counts are computed exactly: partial aggregation collapses each
    partition's pieces to one row per option before the shuffle, so exact
    counting costs no more than a sketch here and carries no error.
    """
    kept = Inputs(spark, data_dir).kept
    counts = demand.option_mentions(kept, "items_not_found")
    total = counts.agg(F.coalesce(F.sum("mentions"), F.lit(0))).scalar()
    return (counts.filter(F.col("mentions").cast("double") >= total.cast("double") * share)
            .select("option", F.col("mentions").cast("bigint").alias("est_mentions")))


def approx_distinct_respondents(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct normalised emails per campus (HyperLogLog++)."""
    raw = Inputs(spark, data_dir).table("respondents")
    trimmed = trim_ws(F.col("email"))
    key = F.when(F.col("email").isNull() | trimmed.isin(NULL_TOKENS), F.lit(None)).otherwise(F.lower(trimmed))
    return (raw.select("campus", key.alias("k"))
            .groupBy("campus")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(F.when(F.col("k") != "", F.col("k")), rsd).cast("double")
                 .alias("approx_emails")))


# DuckDB cross-checks of the survey jobs, over views named after the tables.  A no-answer token
# becomes null; other text loses its non-ASCII characters and surrounding whitespace.

_CLEAN = ("CASE WHEN {c} IS NULL OR {c} IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') "
          "THEN NULL ELSE regexp_replace(regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g'), '^\\s+|\\s+$', '', 'g') END")

_KEPT_COLUMNS = ["level", "college", "daily_spend", "stockout_freq", "stopped_buying", "buy_frequency",
                 "water_bags_per_week", "bread_frequency", "cooked_food_frequency", "stationery_frequency",
                 "toiletries_frequency"]
_KEPT = ("SELECT DISTINCT response_id, campus, "
         + ", ".join(f"{_CLEAN.format(c=c)} AS {c}" for c in _KEPT_COLUMNS) + " FROM respondents")

_KEPT_FILTERED = f"SELECT * FROM ({_KEPT}) WHERE level IS NOT NULL AND college IS NOT NULL AND level <> ''"

AUDIT_COUNTS_SQL = f"""
WITH c AS ({_KEPT})
SELECT (SELECT count(*) FROM respondents) AS rows_read,
       count(DISTINCT response_id) AS rows_distinct,
       count(DISTINCT CASE WHEN level IS NOT NULL AND college IS NOT NULL AND level <> '' THEN response_id END)
         AS rows_kept,
       count(DISTINCT response_id)
         - count(DISTINCT CASE WHEN level IS NOT NULL AND college IS NOT NULL AND level <> '' THEN response_id END)
         AS rows_removed
FROM c
"""

_BANDS = f"""
  SELECT response_id, CASE
      WHEN lower(v) LIKE '%less%' OR starts_with(v, 'Less') THEN 1
      WHEN contains(v, '500') AND contains(v, '1') THEN 2
      WHEN contains(v, '1001') OR (contains(v, '1') AND contains(v, '2000')) THEN 3
      WHEN contains(v, '2001') OR (contains(v, '2') AND contains(v, '3000')) THEN 4
      WHEN lower(v) LIKE '%more%' OR contains(v, '3000') THEN 5
    END AS spend_band
  FROM (SELECT response_id,
               regexp_replace(regexp_replace(coalesce(daily_spend, 'nan'), '[^\\w\\s]', '', 'g'),
                              '^\\s+|\\s+$', '', 'g') AS v
        FROM ({_KEPT_FILTERED}))"""

SPEND_BANDS_SQL = f"""
WITH b AS ({_BANDS}), n AS (SELECT count(*) AS n FROM b)
SELECT spend_band,
       CAST(CASE spend_band WHEN 1 THEN 250 WHEN 2 THEN 750 WHEN 3 THEN 1500 WHEN 4 THEN 2500 ELSE 3500 END AS INT)
         AS midpoint,
       count(*) AS count,
       round_even(count(*) / any_value(n.n) * 100.0, 1) AS pct
FROM b, n WHERE spend_band IS NOT NULL
GROUP BY spend_band
"""

MEAN_SPEND_SQL = f"""
WITH b AS ({_BANDS})
SELECT count(*) AS n,
       sum(CASE spend_band WHEN 1 THEN 250 WHEN 2 THEN 750 WHEN 3 THEN 1500 WHEN 4 THEN 2500 WHEN 5 THEN 3500
           ELSE 0 END) / count(*) AS mean_spend
FROM b
"""

LEVEL_COLLEGE_SQL = f"""
WITH k AS ({_KEPT_FILTERED}), n AS (SELECT count(*) AS n FROM k),
dom AS (SELECT * FROM (VALUES ('level', '100', 1), ('level', '200', 2), ('level', '300', 3), ('level', '400', 4),
                              ('college', 'COSC', 1), ('college', 'COMS', 2), ('college', 'COHA', 3),
                              ('college', 'COEN', 4)) t(dimension, value, ord)),
ans AS (SELECT 'level' AS dimension, level AS value FROM k UNION ALL SELECT 'college', college FROM k)
SELECT d.dimension, d.value, CAST(d.ord AS INT) AS ord, count(*) AS count,
       round_even(count(*) / any_value(n.n) * 100.0, 1) AS pct
FROM ans a JOIN dom d ON a.dimension = d.dimension AND a.value = d.value, n
GROUP BY d.dimension, d.value, d.ord
"""

STOCKOUT_FINDINGS_SQL = f"""
WITH k AS ({_KEPT_FILTERED}),
r AS (SELECT lower(coalesce(stockout_freq, 'nan')) AS s, lower(coalesce(stopped_buying, 'nan')) AS a FROM k)
SELECT count(*) AS n,
       count(*) FILTER (WHERE contains(s, 'almost') OR contains(s, 'frequently') OR contains(s, 'sometimes'))
         AS stockout_often,
       count(*) FILTER (WHERE contains(a, 'more than once') OR contains(a, 'yes, once')) AS abandoned,
       round_even(count(*) FILTER (WHERE contains(a, 'more than once') OR contains(a, 'yes, once'))
                  / count(*) * 100.0, 1) AS pct_abandoned
FROM r
"""

SUPPLY_MENTIONS_SQL = f"""
WITH vs AS (SELECT {_CLEAN.format(c='top_sellers')} AS ts FROM vendor_survey),
p AS (SELECT regexp_replace(lower(piece), '^\\s+|\\s+$', '', 'g') AS alias
      FROM vs, unnest(string_split(ts, '|')) t(piece) WHERE ts IS NOT NULL),
a AS (SELECT DISTINCT category, unnest(aliases) AS alias FROM supply_categories),
m AS (SELECT a.category, count(*) AS mentions FROM a JOIN p ON a.alias = p.alias WHERE p.alias <> ''
      GROUP BY a.category)
SELECT s.category, s.ord, coalesce(m.mentions, 0) AS mentions
FROM supply_categories s LEFT JOIN m ON m.category = s.category
"""

STORE_TYPES_SEEN_SQL = f"""
WITH s AS (SELECT response_id, {_CLEAN.format(c='store_type')} AS store_type FROM vendor_survey),
g AS (SELECT store_type, min(response_id) AS first_response_id, count(*) AS responses
      FROM s WHERE store_type IS NOT NULL GROUP BY store_type)
SELECT store_type, CAST(row_number() OVER (ORDER BY first_response_id, store_type) AS INT) AS ord,
       first_response_id, responses
FROM g
"""

RESTOCK_CADENCE_SQL = """
WITH items AS (
  SELECT store_type, generate_subscripts(products, 1) AS pos, unnest(products) AS p FROM stocking_guides),
d AS (
  SELECT store_type, CAST(pos AS INT) AS pos, p.product AS product, p.weekly_units AS weekly_units,
         round_even(p.weekly_units / 6.0, 1) AS daily_sales,
         CAST(CASE WHEN coalesce(contains(lower(p.restock_every), 'daily'), false) THEN 2 ELSE 3 END AS INT)
           AS lead_days
  FROM items)
SELECT *, CAST(round_even(daily_sales * lead_days * 1.5, 0) AS BIGINT) AS restock_point FROM d
"""

FREQUENCY_LABELS_SQL = f"""
WITH k AS ({_KEPT_FILTERED}),
c AS (SELECT regexp_replace(regexp_replace(buy_frequency, '[^\\w\\s/]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS t
      FROM k WHERE buy_frequency IS NOT NULL),
l AS (SELECT CASE
        WHEN contains(lower(t), 'every day') OR contains(lower(t), 'everyday') THEN 'Every day'
        WHEN contains(t, '4') THEN '4-5 times a week'
        WHEN contains(t, '2') THEN '2-3 times a week'
        WHEN contains(lower(t), 'once') THEN 'Once a week'
        WHEN contains(lower(t), 'rarely') THEN 'Rarely'
        ELSE t END AS label FROM c)
SELECT label, count(*) AS count,
       round_even(count(*) / (SELECT count(*) FROM k) * 100.0, 1) AS pct_of_n,
       round_even(count(*) / (SELECT count(*) FROM c) * 100.0, 1) AS pct_of_answered
FROM l GROUP BY label
"""


def _weight_case(col: str, rules) -> str:
    v = f"lower(regexp_replace(coalesce({col}, 'nan'), '^\\s+|\\s+$', '', 'g'))"
    whens = " ".join(f"WHEN contains({v}, '{phrase.replace(chr(39), chr(39) * 2)}') THEN {w}" for phrase, w in rules)
    return f"CASE {whens} ELSE 1 END"


CONSUMPTION_INTENSITY_SQL = f"""
WITH k AS ({_KEPT_FILTERED}),
m AS (SELECT avg({_weight_case('water_bags_per_week', WATER_WEIGHTS)}) AS water,
             avg({_weight_case('bread_frequency', BREAD_WEIGHTS)}) AS bread,
             avg({_weight_case('cooked_food_frequency', FOOD_WEIGHTS)}) AS cooked_food,
             avg({_weight_case('stationery_frequency', STATIONERY_WEIGHTS)}) AS stationery,
             avg({_weight_case('toiletries_frequency', TOILETRIES_WEIGHTS)}) AS toiletries FROM k),
u AS (SELECT 'water' AS category, 0 AS o, round_even(water, 3) AS mean_weight FROM m
      UNION ALL SELECT 'bread', 1, round_even(bread, 3) FROM m
      UNION ALL SELECT 'cooked_food', 2, round_even(cooked_food, 3) FROM m
      UNION ALL SELECT 'stationery', 3, round_even(stationery, 3) FROM m
      UNION ALL SELECT 'toiletries', 4, round_even(toiletries, 3) FROM m)
SELECT category, mean_weight, CAST(row_number() OVER (ORDER BY mean_weight DESC, o) AS INT) AS rank FROM u
"""
