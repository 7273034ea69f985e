"""The series behind the survey figures, recounted from the cleaned answers."""

from collections import Counter

import pytest

from stallwise.plans import reports, survey_jobs
from stallwise.plans.inputs import Inputs


def test_chart_series(spark, any_dir):
    found = {}
    for r in reports.survey_chart_series(spark, any_dir).collect():
        found.setdefault((r.figure, r.series), []).append((r.label, r.value))
    i = Inputs(spark, any_dir)
    n = i.kept.count()

    def check(figure, series, counts, total):
        want = sorted((k, round(100 * c / total, 1)) for k, c in counts)
        got = sorted(found[figure, series])
        assert [k for k, _ in got] == [k for k, _ in want]
        assert [v for _, v in got] == pytest.approx([v for _, v in want], abs=0.11)

    freq = [(r.label, r["count"]) for r in survey_jobs.frequency_distribution(spark, any_dir).collect()]
    check("buying_frequency", "pct_of_answered", freq, sum(c for _, c in freq))
    recodes = i.recodes().select("spend_band", "abandonment").collect()
    for figure, column in (("daily_spend", "spend_band"), ("abandonment", "abandonment")):
        counts = Counter(str(r[column]) for r in recodes if r[column] is not None)
        check(figure, "pct_of_n", counts.items(), n)

    answers = Counter(r[0] for r in i.vendor_profiles.select("response_id").join(
        i.vendor_survey_scrubbed.select("response_id", "biggest_challenge"), "response_id")
        .select("biggest_challenge").collect() if r[0] is not None)
    short = {"Running out of fast-selling products too quickly": "Stockouts (fast sellers)",
             "Not knowing which new products to add": "Don't know what to add",
             "Not knowing how much to buy when restocking": "Don't know restock qty"}
    check("vendor_challenges", "pct_of_answered", [(short.get(k, k[:35]), c) for k, c in answers.items()],
          sum(answers.values()))
