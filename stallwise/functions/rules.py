"""Ordered answer-recoding rules compiled into one CASE expression.

A rule list is tried in order and the first match wins, as a survey analyst
reads a coding sheet.  Rule presets are plain data so a new survey wave can
ship its own.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Consumption weight presets: (phrase the lower-cased answer contains, weight).
WATER_WEIGHTS = [("more than 20", 5), ("11", 4), ("6", 3), ("1", 2), ("don't", 1)]
BREAD_WEIGHTS = [("daily", 5), ("3", 4), ("once", 3), ("rarely", 1)]
FOOD_WEIGHTS = [("twice or more", 5), ("once a day", 4), ("few", 3), ("rarely", 1)]
STATIONERY_WEIGHTS = [("weekly", 5), ("every 2", 3), ("monthly", 2), ("start of", 2), ("rarely", 1)]
TOILETRIES_WEIGHTS = [("weekly", 5), ("every 2 weeks", 4), ("monthly", 3), ("rarely", 1)]

# Restock habit phrases and the stockout risk they signal (1 low to 5 high).
STOCKOUT_RISK = [
    ("when it finishes or is almost finished", 4),
    ("when a customer asks and i don't have it", 5),
    ("based on how much money i've made", 3),
    ("fixed schedule", 2),
    ("i track quantities at a set level", 1),
]

# Exact, case-sensitive ordinal maps for vendor survey answers.
OVERSTOCK_SCORES = {"Never": 0, "Rarely": 1, "Yes, occasionally": 2, "Yes, regularly": 3}
EXPIRY_SCORES = {"Never": 0, "Rarely": 1, "Yes, it has happened before": 2, "Yes, frequently": 3}
UNMET_DEMAND_SCORES = {"Never": 0, "Rarely": 1, "Yes, sometimes": 2, "Yes, very often": 3}

# Buying-frequency codes for the rank correlation.
FREQUENCY_CODES = {"Daily": 5, "4-5x/week": 4, "2-3x/week": 3, "Weekly": 2, "Rarely": 1}

# Daily-spend bands: band number, midpoint in naira.
SPEND_MIDPOINTS = {1: 250, 2: 750, 3: 1500, 4: 2500, 5: 3500}

# Wish answers that say "nothing" and are skipped.
WISH_STOP_ANSWERS = ["no", "n/a", "none", "nope", "nothing", "no comment", "not really", "nil", "-", "no."]


def first_contained(text: Column, rules: list[tuple[str, object]], default) -> Column:
    """Value of the first rule whose phrase the text contains, else ``default``."""
    expr = None
    for phrase, value in rules:
        cond = F.coalesce(text.contains(phrase), F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def exact_map(text: Column, mapping: dict, default) -> Column:
    """Exact lookup in a small literal map, ``default`` when absent or null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), text), F.lit(default))


def relabel(text: Column, mapping: dict, width: int = 35) -> Column:
    """A short display label: the mapped label when known, else the first ``width`` characters."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    short = F.try_element_at(F.create_map(*pairs), text) if pairs else F.lit(None).cast("string")
    return F.coalesce(short, F.substring(text, 1, width))


# Short labels of the vendors' three set answers on their biggest challenge.
CHALLENGE_LABELS = {
    "Running out of fast-selling products too quickly": "Stockouts (fast sellers)",
    "Not knowing which new products to add": "Don't know what to add",
    "Not knowing how much to buy when restocking": "Don't know restock qty",
}
