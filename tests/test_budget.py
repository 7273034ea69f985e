"""Budget planner against the oracle, the worked example plan, and its laws."""

from decimal import Decimal
import pytest
from stallwise.plans import budget_jobs as bj


def test_summary_laws(spark, any_dir):
    for s in bj.plan_summaries(spark, any_dir).collect():
        assert s.spent + s.remaining == s.budget
        assert s.remaining >= 0
        assert s.items_bought + s.items_partial + s.items_deferred == s.total_items
        assert s.amount_to_save == max(Decimal("0"), s.deferred_cost - s.remaining)
    for r in bj.budget_plan_batch(spark, any_dir).collect():
        assert (r.shortfall is None) == (r.decision != "partial")


# A list made up for this test. Water (8.3) and bread (6.1) come first, then notebooks and candles (2.0 each).
EXAMPLE_ITEMS = ('[{"name": "Notebook pack", "unitPrice": 1200, "quantity": 3},'
                 ' {"name": "Pure water, bagged", "unitPrice": 300, "quantity": 8},'
                 ' {"name": "Sliced bread", "unitPrice": 900, "quantity": 4},'
                 ' {"name": "Candles", "unitPrice": 250, "quantity": 6}]')


GOOD_ITEM = '{"name": "Soap", "unitPrice": 5, "quantity": 2}'
