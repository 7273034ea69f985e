"""Catalogs beyond the size that is inlined give the same results, by joins."""

import pytest
from pyspark.sql import functions as F

from stallwise.functions.matching import attach_reference, catalog_match
from stallwise.operators.contains import word_sets_in_texts
from stallwise.plans import budget_jobs, survey_jobs, vendor_jobs
from stallwise.sources import dimensions

JOBS = [vendor_jobs.catalog_match_job, vendor_jobs.vendor_recommendations, budget_jobs.plan_item_priority,
        survey_jobs.complaint_match, survey_jobs.campus_demand_scores]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_joined_catalog_gives_the_same_rows(spark, odd, job, monkeypatch):
    inlined = sorted(map(repr, job(spark, odd).collect()))
    monkeypatch.setattr(dimensions, "MAX_INLINE_ROWS", 3)
    assert sorted(map(repr, job(spark, odd).collect())) == inlined and inlined


def test_hundred_thousand_entries(spark):
    """Names made up for the test meet their first entry among 100,000."""
    catalog = spark.range(100_000).select(
        F.col("id").cast("int").alias("ord"),
        F.when(F.col("id") == 70_000, "tea / coffee").when(F.col("id") == 80_000, "steak pie")
        .when(F.col("id") == 90_000, "pie steak / any").otherwise(F.concat(F.lit("item no"), "id")).alias("product"),
        F.lit(5.0).alias("demand_score"), F.lit(20.0).alias("purchase_rate_pct"), F.lit(7).alias("weekly_units_base"))
    entries = dimensions.Dimensions(catalog, None, None, None).catalog_entries()
    names = spark.createDataFrame(
        [("Steak Pie ",), ("big steak",), ("a pie with beef",), ("ITEM no99999",), ("my item no12",), ("",), (None,)], "name string")
    rows, found, _ = attach_reference(names, entries, names=F.array("name"))
    match = catalog_match(F.col("name"), found)
    got = {r[0]: (r[1], r[2]) for r in rows.select("name", match["matched_key"], match["match_kind"]).collect()}
    assert got == {
        "Steak Pie ": ("steak pie", "exact"), "big steak": ("tea / coffee", "partial"), "a pie with beef": (None, "none"),
        "ITEM no99999": ("item no99999", "exact"), "my item no12": ("item no1", "partial"), "": (None, "none"),
        None: (None, "none")}


def test_word_sets(spark):
    texts = ["steak pie", "pie", "a", "über café", ""]
    sets = [["pie"], ["pie", "tea"], ["a"], ["é", "ber"], ["pies"]]
    got = word_sets_in_texts(spark.createDataFrame([(t,) for t in texts], "text string"),
                             spark.createDataFrame([(s,) for s in sets], "words array<string>")).collect()
    assert sorted((r.text, r.words) for r in got) == sorted(
        (t, s) for t in texts for s in sets if all(w in t for w in s))
