"""Replaying registry changes, and plan documents, on small inputs and laws."""

import datetime as dt

from pyspark.sql import functions as F

from stallwise.operators import registry
from stallwise.plans import budget_jobs
from stallwise.sources.tables import TABLE_SCHEMAS


def _day(n):
    return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)


def test_replay_frees_emails_of_vendors_that_left(spark):
    # Made-up vendors and requests for the test.
    def vendor(i, email):
        return i, f"V{i}", email, "Shop", "food", ["rice"], "", "", _day(1)

    def signup(seq, day, email, password=8):
        return seq, _day(day), "New", email, password, "Stall", "drinks", None, None, None

    vendors = spark.createDataFrame([vendor(1, "a@x.org"), vendor(2, "b@x.org"), vendor(3, "c@x.org")],
                                    TABLE_SCHEMAS["vendor_accounts"])
    regs = spark.createDataFrame([
        signup(1, 4, "a@x.org"),            # vendor 1 is still there
        signup(2, 5, " A@x.org "),          # vendor 1 leaves at this instant
        signup(3, 6, "a@x.org"),            # taken by the sign-up before
        signup(4, 9, "b@x.org"),            # vendor 2 never leaves
        signup(5, 9, "new@x.org", 3),       # password too short
        signup(6, 9, "new@x.org")], TABLE_SCHEMAS["registrations"])
    updates = spark.createDataFrame([(1, 2, ["bread"], _day(3)), (2, 2, None, _day(2)), (3, 99, ["x"], _day(2))],
                                    TABLE_SCHEMAS["product_updates"])
    removals = spark.createDataFrame([(1, _day(7)), (1, _day(5)), (77, _day(2))], TABLE_SCHEMAS["vendor_removals"])
    rows = registry.replay_changes(vendors, regs, updates, removals).collect()
    assert {(r.origin, r.source_id, r.email, tuple(r.products)) for r in rows} == {
        ("stored", 2, "b@x.org", ()), ("stored", 3, "c@x.org", ("rice",)),
        ("signup", 2, "a@x.org", ()), ("signup", 6, "new@x.org", ())}
    assert len(rows) == len({r.vendor_id for r in rows}) == 4


def test_plan_documents_are_complete(spark, any_dir):
    docs = budget_jobs.stored_plan_documents(spark, any_dir).cache()
    assert docs.count() == budget_jobs.plan_summaries(spark, any_dir).count() > 0
    spent = F.aggregate("buy_now", F.lit(0).cast("decimal(38,2)"), lambda s, x: (s + x.subtotal).cast("decimal(38,2)"))
    wrong = docs.where((F.size("buy_now") + F.size("suggestions") != F.size("items")) | (spent != F.col("spent"))
                       | F.col("advice").isNull())
    assert wrong.count() == 0
    expected = budget_jobs.deferred_suggestions(spark, any_dir).select("plan_id", "name", "urgency", "cost")
    got = docs.select("plan_id", F.explode("suggestions").alias("s")).select("plan_id", "s.*")
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
