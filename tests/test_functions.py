"""Column helpers against plain Python."""

import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stallwise.functions.rounding import py_round
from stallwise.functions.text import clean_answer, split_outside_parens, split_words, title_case, trim_ws
from tests_helpers import python_title


def test_py_round_matches_python_on_ties(spark):
    values = [6.35, 2.675, 0.125, 0.375, 22.5, 1.005, -2.5, -6.35, 4.98, 5.1, 0.0, 123.456789, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", *[py_round(F.col("x"), d).alias(f"r{d}") for d in (0, 1, 2, 3)]).collect()
    for row in got:
        for d in (0, 1, 2, 3):
            assert row[f"r{d}"] == round(row.x, d), (row.x, d)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_py_round_property(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for row in df.select("x", py_round(F.col("x"), 2).alias("r")).collect():
        assert row.r == round(row.x, 2) or (math.isclose(row.r, round(row.x, 2)) and row.r == 0)


def test_text_helpers(spark):
    # Made-up answers for the test, with dashes, naira signs, padding and a no-answer token.
    rows = [(" 4–5 times a week ",), ("₦500 – ₦1,000",), ("N/A",), ("",), ("  ",),
            ("snacks(confections) x-ray o'neil",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(clean_answer(F.col("s")).alias("c"), title_case(F.col("s")).alias("t"),
                    trim_ws(F.col("s")).alias("w")).collect()
    assert got[0].c == "45 times a week"
    assert got[1].c == "500  1,000"
    assert got[2].c is None and got[3].c is None and got[4].c == ""
    for (s,), r in zip(rows, got):
        assert r.t == python_title(s)
        assert r.w == s.strip()


def test_split_outside_parens(spark):
    df = spark.createDataFrame([("Groceries (sugar, milk, cereal), Bread / buns,, Tea",)], "s string")
    got = df.select(split_outside_parens(F.col("s")).alias("p"), split_words(F.lit("  a  b\tc ")).alias("w")).first()
    assert [p.strip() for p in got.p] == ["Groceries (sugar, milk, cereal)", "Bread / buns", "", "Tea"]
    assert got.w == ["a", "b", "c"]
