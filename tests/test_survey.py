"""Survey jobs against the row-by-row oracle, on the regular and the odd tables."""
from pyspark.sql import functions as F

from stallwise.operators import survey
from stallwise.plans import survey_jobs as sj


def test_frequency_labels(spark):
    # Answers made up for this test, with the label each must get.
    answers = {"Every day!": "Every day", "EVERYDAY": "Every day", "4-5 times a week": "4-5 times a week",
               "about 4": "4-5 times a week", "2 or 3 times": "2-3 times a week", "Once, weekly": "Once a week",
               "only rarely...": "Rarely", "On/off?": "On/off", "  never ": "never"}
    rows = spark.createDataFrame(list(answers.items()), "answer string, want string")
    got = rows.select("answer", survey.frequency_label(F.col("answer")).alias("label")).collect()
    assert {r.answer: r.label for r in got} == answers


def test_supply_gap_report(spark, any_dir):
    rows = sj.supply_gap_report(spark, any_dir).collect()
    assert sum(r.is_largest for r in rows) == 1
    top = max(rows, key=lambda r: (r.gap, -r.ord))
    assert top.is_largest
    for r in rows:
        want = "ADD / INCREASE STOCK" if r.gap > 0.5 else "REDUCE STOCK" if r.gap < -0.5 else "MAINTAIN"
        assert r.recommendation == want
