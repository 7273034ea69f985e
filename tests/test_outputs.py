"""Writers: files land where asked, re-runs are idempotent, CSV readers handle odd rows."""

import csv
import glob
import os

from pyspark.sql import functions as F

from stallwise.plans import outputs
from stallwise.plans import budget_jobs
from stallwise.sources.survey_csv import read_student_csv, read_vendor_csv


def _csv_rows(folder):
    files = sorted(glob.glob(f"{folder}/part-*.csv"))
    rows = []
    for f in files:
        with open(f, newline="", encoding="utf-8") as fh:
            rows.extend(list(csv.reader(fh)))
    return rows


def test_reports_and_exports(spark, sf01, out_dir):
    outputs.write_survey_reports(spark, sf01, out_dir)
    outputs.write_exports(spark, sf01, out_dir)
    demand = _csv_rows(f"{out_dir}/demand_scores_csv")
    assert demand[0] == ["product", "ord", "purchases", "complaints", "purchase_rate_pct", "demand_score", "rank"]
    assert len(demand) == 21
    vendors = _csv_rows(f"{out_dir}/vendor_export_csv")
    assert vendors[0] == ["id", "name", "email", "store_name", "store_type", "products", "restock_time",
                          "location", "created_at"]
    assert "password" not in ",".join(vendors[0])
    assert len(vendors) == 1 + spark.read.parquet(f"{sf01}/vendor_accounts.parquet").count()


def test_budget_writer_is_idempotent(spark, sf01, out_dir):
    outputs.write_budget_plans(spark, sf01, out_dir)
    outputs.write_budget_plans(spark, sf01, out_dir)
    plans = spark.read.parquet(f"{out_dir}/plans")
    valid = budget_jobs.plan_summaries(spark, sf01).count()
    assert plans.count() == valid == plans.select("plan_id").distinct().count()
    assert "plan_date" in plans.columns
    rejects = spark.read.parquet(f"{out_dir}/plan_rejects")
    assert rejects.filter(F.col("error").isNull()).count() == 0


def test_snapshots_and_stock(spark, sf01, out_dir):
    outputs.write_registry_snapshots(spark, sf01, out_dir)
    outputs.write_stock_tables(spark, sf01, out_dir)
    after = spark.read.parquet(f"{out_dir}/registry_after_signups")
    emails = after.select("email").collect()
    assert len(emails) == len({e.email for e in emails})
    assert "password_length" not in after.columns
    removed = spark.read.parquet(f"{out_dir}/registry_after_removals")
    gone = spark.read.parquet(f"{sf01}/vendor_removals.parquet").select("vendor_id")
    assert removed.join(gone, "vendor_id").count() == 0
    q = spark.read.parquet(f"{out_dir}/stock_quarantine").count()
    clean = spark.read.parquet(f"{out_dir}/stock_counts_clean").count()
    assert q + clean == spark.read.parquet(f"{sf01}/stock_counts.parquet").count()


def test_student_csv_reader(spark, out_dir):
    path = os.path.join(out_dir, "students.csv")
    header = ["Timestamp", "Email", "Level"] + [f"Q{k}" for k in range(16)]
    # Made-up form rows for the test: one normal, one multi-line answer, one too long, one short.
    rows = [
        ["2026/03/01 11:18:27 AM GMT+1", "a@x.org", "200"] + ["ans"] * 16,
        ["2026/03/01 11:19:00 AM GMT+1", "b@x.org", "300"] + ["line one\nline two"] + ["ans"] * 15,
        ["2026/03/01 11:20:00 AM GMT+1", "c@x.org", "100"] + ["ans"] * 16 + ["surplus"],
        ["2026/03/01 11:21:00 AM GMT+1", "d@x.org", "400"],
    ]
    with open(path, "w", newline="", encoding="latin-1") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)
    df = read_student_csv(spark, path)
    got = {r.email: r for r in df.collect()}
    assert set(got) == {"a@x.org", "b@x.org", "d@x.org"}
    assert got["b@x.org"].college == "line one\nline two"
    assert got["d@x.org"].college is None
    assert df.columns[:4] == ["submitted_at", "email", "level", "college"]


def test_vendor_csv_reader(spark, out_dir):
    path = os.path.join(out_dir, "vendors.csv")
    with open(path, "w", newline="", encoding="latin-1") as fh:
        w = csv.writer(fh)
        w.writerow(["Response ID", " Store Type ", "Top Sellers", "Extra Question"])
        w.writerow(["7", "Kiosk", "water | bread", "x"])
    r = read_vendor_csv(spark, path).first()
    assert (r.response_id, r.store_type, r.top_sellers, r["Extra Question"]) == (7, "Kiosk", "water | bread", "x")


def test_json_documents_round_trip(spark, sf01, out_dir):
    import json
    from stallwise.sources.tables import read_documents
    from stallwise.sources.writers import write_json
    vendors = spark.read.parquet(f"{sf01}/vendor_accounts.parquet")
    write_json(vendors, f"{out_dir}/vendors_json")
    back = read_documents(spark, f"{out_dir}/vendors_json", "vendor_accounts")
    assert back.exceptAll(vendors).count() == 0 and vendors.exceptAll(back).count() == 0
    outputs.write_report_documents(spark, sf01, out_dir)
    lines = [ln for f in glob.glob(f"{out_dir}/survey_summary_json/part-*.json") for ln in open(f) if ln.strip()]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert {"students", "tests", "supply_gaps"} <= set(doc)


def test_lookup_and_public_view(spark, sf01):
    from stallwise.operators import registry
    vendors = spark.read.parquet(f"{sf01}/vendor_accounts.parquet")
    one = vendors.select("vendor_id", "email").first()
    ids = spark.createDataFrame([(one.vendor_id,)], "vendor_id bigint")
    emails = spark.createDataFrame([(" " + one.email.upper() + " ",)], "email string")
    assert registry.lookup_vendors(vendors, ids=ids).count() == 1
    assert registry.lookup_vendors(vendors, emails=emails).count() >= 1
    view = registry.public_vendor_view(vendors)
    assert view.columns == ["id", "name", "email", "store_name", "store_type", "products", "restock_time",
                            "location", "created_at"]
    assert view.filter(F.col("products").isNull()).count() == 0
