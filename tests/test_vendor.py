"""Vendor plans, recommendations and stock against the oracle."""
from stallwise.plans import vendor_jobs as vj
from stallwise.sources.dimensions import Dimensions


def test_stockout_trend_counts_pairs_per_week(spark, sf01):
    import datetime as dt
    daily = vj.stock_alert_history_daily(spark, sf01).collect()
    last = {}
    for r in daily:
        week = r.day - dt.timedelta(days=r.day.weekday())
        key = (week, r.vendor_id, r.product_key)
        if key not in last or r.day > last[key][0]:
            last[key] = (r.day, r.urgency)
    want = {}
    for (week, _, _), (_, u) in last.items():
        w = want.setdefault(week, [0, 0])
        w[0] += 1
        w[1] += u in ("warning", "critical")
    got = {r.week_start: (r.pairs, r.below_point) for r in vj.vendor_stockout_trend(spark, sf01).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
