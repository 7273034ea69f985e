"""Sales from stock counts, substring search, unmet demand and supply calibration, on made-up rows and the tables."""

import datetime as dt
import glob
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from stallwise.operators.contains import patterns_in_texts
from stallwise.operators.sales import OBSERVED_SALES_SQL, observed_sales
from stallwise.plans import outputs, survey_jobs, vendor_jobs
from stallwise.plans.inputs import Inputs
from stallwise.sources.snapshots import current_snapshot, publish_snapshot

STOCK = "vendor_id long, product string, current_stock long, counted_at timestamp, received_at timestamp, source string"
START = dt.datetime(2026, 3, 1, 20)


def test_observed_sales_match_sql(spark, any_dir):
    got = {tuple(r) for r in observed_sales(spark.read.parquet(f"{any_dir}/stock_counts.parquet")).select(
        "vendor_id", "product_key", "counts", "units_sold", "units_restocked", "first_count.stock", "last_count.stock"
    ).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stock_counts AS SELECT * FROM read_parquet('{any_dir}/stock_counts.parquet')")
    assert got == {tuple(map(lambda v: v if isinstance(v, str) else int(v), r)) for r in con.execute(OBSERVED_SALES_SQL).fetchall()}


def test_sales_laws(spark, any_dir):
    """Stock balances, and late or repeated uploads change nothing."""
    counts = spark.read.parquet(f"{any_dir}/stock_counts.parquet")
    sales = observed_sales(counts)
    assert sales.filter(F.col("first_count.stock") + F.col("units_restocked") - F.col("units_sold")
                        != F.col("last_count.stock")).count() == 0
    shuffled = counts.unionByName(counts.sample(0.3, seed=1)).orderBy(F.rand(2))
    assert sales.exceptAll(observed_sales(shuffled)).count() == 0


def test_sales_of_one_product(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    rows = [(1, " Bread", 10, at(0), at(0), "app"), (1, "bread", 4, at(2), at(2), "app"), (1, "BREAD ", 9, at(5), at(99), "app"),
            (1, "bread", 7, at(48), at(48), "app"), (1, "bread", 8, at(48), at(50), "app"), (1, "bread", 8, at(48), at(50), "app"),
            (1, "bread", -5, at(60), at(60), "app"), (1, "bread", None, at(61), at(61), "app"), (2, "water", 3, at(1), at(1), "app")]
    got = {r.vendor_id: r for r in observed_sales(spark.createDataFrame(rows, STOCK)).collect()}
    # 10 -> 4 -> 9 -> 8: seven sold, five restocked; the night lies between the second and the third count.
    assert (got[1].counts, got[1].units_sold, got[1].units_restocked) == (4, 7, 5)
    assert (got[2].counts, got[2].units_sold, got[2].units_restocked) == (1, 0, 0)


def test_restock_points_stand_beside_the_planned_ones(spark, any_dir):
    leads = {r.store_type: r.restock_lead for r in spark.read.parquet(f"{any_dir}/store_profiles.parquet").collect()}
    plan, lead = {}, {}
    for r in vendor_jobs.vendor_product_plan(spark, any_dir).collect():
        plan[r.vendor_id, r["product"].strip().lower()] = r.restock_point
        lead[r.vendor_id] = leads[r.profile_type]
    rows = vendor_jobs.restock_points_from_sales(spark, any_dir).collect()
    assert rows and len({(r.vendor_id, r.product_key) for r in rows}) == len(rows)
    for r in rows:
        assert r.planned_restock_point == plan.get((r.vendor_id, r.product_key))
        if r.weekly_units is None:
            assert r.restock_point is None
        elif r.vendor_id in lead:
            assert r.restock_point == max(5, round(r.weekly_units / 6 * lead[r.vendor_id] * 1.5))


def test_patterns_are_found_like_in_python(spark):
    dice = random.Random(4)
    word = lambda n: "".join(dice.choices("abcé \n(", k=n))
    texts = [(i, [word(dice.randint(0, 25)), dice.choice([None, word(9)])]) for i in range(150)] + [(900, None), (901, [])]
    patterns = {word(dice.randint(1, 6)) for _ in range(60)} | {"never there"}
    got = patterns_in_texts(spark.createDataFrame(texts, "id long, texts array<string>"),
                            spark.createDataFrame([(p,) for p in patterns], "pattern string")).collect()
    assert sorted((r.id, r.pattern) for r in got) == sorted(
        (i, p) for i, held in texts for p in patterns if any(t and p in t for t in held or []))


def test_unmet_demand_counts_each_student_once(spark, any_dir):
    kept = survey_jobs.respondents_ingest(spark, any_dir).collect()
    mentions = {}
    for r in Inputs(spark, any_dir).vendor_survey_scrubbed.collect():
        for piece in (r.unmet_demand_items or "").split("|"):
            if piece.strip().lower() not in ("", "nan", "none"):
                mentions[piece.strip().lower()] = mentions.get(piece.strip().lower(), 0) + 1
    got = {r.item.lower(): r for r in survey_jobs.unmet_demand_confirmed(spark, any_dir).collect()}
    assert {k: r.vendor_mentions for k, r in got.items()} == mentions
    for item, row in got.items():
        assert row.students == sum(any(item in (a or "").lower() for a in (r.wish_vendors_sold, r.items_not_found)) for r in kept)
        assert row.match_kind in ("exact", "partial", "none")


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def surveyed(spark, sf01, tmp_path):
    """Four vendors, three of them surveyed, one twice, with two links that lead nowhere."""
    for table in ("demand_catalog", "store_profiles", "supply_categories", "stocking_guides", "respondents"):
        os.symlink(f"{sf01}/{table}.parquet", tmp_path / f"{table}.parquet")
    schema = lambda t: spark.read.parquet(f"{sf01}/{t}.parquet").schema
    account = lambda i, products: {"vendor_id": i, "name": "n", "email": f"{i}@x.org", "store_name": "s", "products": products}
    survey = lambda i, decision: {"response_id": i, "campus": "city", "submitted_at": "", "vendor_label": "v", "restock_decision": decision}
    answers = [r.restock_decision for r in spark.read.parquet(f"{sf01}/vendor_survey.parquet").select("restock_decision").distinct().collect()]
    full = lambda rows, t: [tuple(r.get(f.name) for f in schema(t).fields) for r in rows]
    write(spark, tmp_path, "vendor_accounts", full([account(1, ["Bread", "bread ", "pens"]), account(2, ["bread"]), account(3, None),
                                                    account(4, ["bread"])], "vendor_accounts"), schema("vendor_accounts"))
    write(spark, tmp_path, "vendor_survey", full([survey(i, answers[i % len(answers)]) for i in range(6)], "vendor_survey"),
          schema("vendor_survey"))
    write(spark, tmp_path, "vendor_survey_links", [(0, 1), (1, 1), (2, 2), (3, 3), (4, None), (5, 77)],
          "response_id long, vendor_id long")
    return str(tmp_path)


def test_supply_is_calibrated_from_answers(spark, surveyed):
    risk = {r.response_id: r.stockout_risk for r in survey_jobs.vendor_survey_profiles(spark, surveyed).collect()}
    product = {r.ord: r["product"] for r in spark.read.parquet(f"{surveyed}/supply_categories.parquet").collect()}
    rows = survey_jobs.supply_calibration(spark, surveyed).collect()
    assert len(rows) == len(product) and {r.vendors_surveyed for r in rows} == {3}
    for r in rows:
        if product[r.ord] == "bread":
            mean = (risk[0] + risk[1] + risk[2]) / 3
            assert r.vendor_count == 2 and r.adequacy == pytest.approx(1 - (mean - 1) / 4 * 0.6)
        else:
            assert (r.vendor_count, r.adequacy) == (0, 0.0) or product[r.ord].startswith("pens")


def test_gap_report_reads_the_published_calibration(spark, surveyed, out_dir):
    outputs.write_supply_calibration(spark, surveyed, out_dir)
    path = f"{out_dir}/supply_categories"
    gaps = {r.category: r for r in survey_jobs.supply_gap_report(spark, surveyed, path).collect()}
    for r in survey_jobs.supply_calibration(spark, surveyed).collect():
        assert gaps[r.category].supply_score == pytest.approx(r.vendor_count / 3 * r.adequacy * 10, abs=0.0051)


def test_failed_run_leaves_the_old_version(spark, out_dir):
    publish_snapshot(spark.createDataFrame([(1,)], "n int"), out_dir)
    with pytest.raises(Exception):
        publish_snapshot(spark.range(3).select(F.raise_error(F.lit("stopped half-way"))), out_dir)
    assert [r.n for r in current_snapshot(spark, out_dir).collect()] == [1]
    publish_snapshot(spark.createDataFrame([(2,)], "n int"), out_dir)
    assert [r.n for r in current_snapshot(spark, out_dir).collect()] == [2]
    assert len(glob.glob(f"{out_dir}/data/*")) == 3
