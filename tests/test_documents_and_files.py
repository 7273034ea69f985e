"""Account documents, survey files, replayed changes and deep pages. All accounts and answers are made up."""

import csv
import datetime as dt
import json
import os

import pytest

from stallwise.operators.registry import page_of
from stallwise.plans import outputs, survey_jobs
from stallwise.sources.snapshots import current_snapshot
from stallwise.sources.survey_csv import STUDENT_POSITIONAL, read_student_csv, read_vendor_csv


def write_lines(path, documents):
    with open(path, "w", encoding="utf-8") as f:
        f.writelines(json.dumps(d, ensure_ascii=False) + "\n" for d in documents)
    return str(path)


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([header, *rows])


def answers(n, **given):
    row = {"submitted_at": "t", "email": f"{n}@x.org", "level": "200", "college": "COSC"} | given
    return [row.get(c, "") for c in STUDENT_POSITIONAL]


def test_student_lines_are_judged_one_by_one(spark, out_dir):
    rows = [answers(0, other_comments='say "no",\nnever'), answers(1) + [""], answers(2) + ["x", "x"], answers(3)[:6],
            answers(4, products_bought="a,b,c\n,,,,,,,,,,,,,,,,,,,,")[:7]]
    write_csv(f"{out_dir}/csv/b.csv", STUDENT_POSITIONAL, rows)
    write_csv(f"{out_dir}/csv/more/a.csv", STUDENT_POSITIONAL, [answers(5)])
    read = read_student_csv(spark, f"{out_dir}/csv", "UTF-8")
    got = {r.email: r for r in read.collect()}
    assert set(got) == {f"{n}@x.org" for n in (0, 3, 4, 5)}  # a surplus field counts even if it is empty
    assert got["0@x.org"].other_comments == 'say "no",\nnever' and got["3@x.org"].products_bought is None
    assert got["3@x.org"].response_id.endswith("b.csv#000000000004")
    assert {r.response_id for r in read.repartition(5).collect()} == {r.response_id for r in got.values()}


def test_scores_do_not_depend_on_the_files(spark, sf01, out_dir):
    table = survey_jobs.respondents_ingest(spark, sf01).orderBy("response_id").collect()
    rows = [answers(r.response_id, **{c: r[c] or "" for c in STUDENT_POSITIONAL if c != "email"}) for r in table]
    for files in (1, 7):
        size = -(-len(rows) // files)
        for k in range(files):
            write_csv(f"{out_dir}/{files}/{k}.csv", STUDENT_POSITIONAL, rows[k * size:(k + 1) * size])
    want = {tuple(r) for r in survey_jobs.product_demand_scores(spark, sf01).collect()}
    for files in (1, 7):
        got = survey_jobs.demand_scores_from_csv(spark, f"{out_dir}/{files}", sf01)
        assert {tuple(r) for r in got.drop("n").collect()} == want


def test_vendor_file_by_header_in_any_order(spark, out_dir):
    write_csv(f"{out_dir}/v/v.csv", ["Overstock Occurs", " Store Type", "Extra"], [["Yes", "Kiosk", "1"], ["No", "food", "2", "3"]])
    (row,) = read_vendor_csv(spark, f"{out_dir}/v", "UTF-8").collect()
    assert (row.store_type, row.overstock_occurs, row.Extra, row.top_sellers) == ("Kiosk", "Yes", "1", None)
    write_csv(f"{out_dir}/s/s.csv", STUDENT_POSITIONAL, [answers(1), answers(2, level="")])
    outputs.write_survey_files(spark, f"{out_dir}/s", f"{out_dir}/v", f"{out_dir}/out", "UTF-8")
    kept = spark.read.parquet(f"{out_dir}/out/respondents_clean")
    assert kept.count() == 1 and "email" not in kept.columns
    assert spark.read.option("header", True).csv(f"{out_dir}/out/vendor_profiles_csv").first().store_type == "Kiosk"


def test_replayed_registry_is_written_with_what_was_refused(spark, any_dir, out_dir):
    outputs.write_registry_replay(spark, any_dir, out_dir)
    table = lambda name: spark.read.parquet(f"{any_dir}/{name}.parquet")
    signups = current_snapshot(spark, f"{out_dir}/registry").filter("origin = 'signup'").count()
    rejected = spark.read.parquet(f"{out_dir}/rejected_signups")
    assert signups + rejected.count() == table("registrations").count()
    assert rejected.filter("outcome is null or outcome = 'accepted'").count() == 0
    known = {r.vendor_id for r in table("vendor_accounts").select("vendor_id").collect()}
    want = {}
    for change, name in (("update", "product_updates"), ("removal", "vendor_removals")):
        for r in table(name).collect():
            if r.vendor_id not in known:
                want[change, r.vendor_id] = want.get((change, r.vendor_id), 0) + 1
    got = spark.read.parquet(f"{out_dir}/unknown_vendor_changes").collect()
    assert {(r.change, r.vendor_id): r.requests for r in got} == want


def test_every_page_follows_the_order(spark):
    """Days with one vendor and with many, equal times, and vendors without a time at the end."""
    day = dt.datetime(2026, 3, 1)
    times = [day + dt.timedelta(days=d, minutes=m, seconds=s) for d in (0, 0, 1, 5, 5, 5, 9) for m in (0, 0, 7) for s in (0, 0, 3)]
    rows = [(i * 37 % 101, f"n{i}", "s", t) for i, t in enumerate([*times, None, None, None])]
    vendors = spark.createDataFrame(rows, "vendor_id long, name string, store_name string, created_at timestamp").repartition(4)
    order = sorted(rows, key=lambda r: (r[3] is None, -(r[3] or day).timestamp(), r[0]))
    for limit in (7, 40):
        pages = -(-len(rows) // limit)
        for page in range(1, pages + 2):
            got = page_of(vendors, page, limit).orderBy("page_pos").collect()
            assert [r.vendor_id for r in got] == [r[0] for r in order[(page - 1) * limit:page * limit]]
            assert all((r.total, r.pages) == (len(rows), pages) for r in got)
            assert [r.page_pos for r in got] == list(range(1, len(got) + 1))
