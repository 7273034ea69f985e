"""Chi-square and Spearman against worked values and scipy-style rules."""

import pytest
from pyspark.sql import functions as F

from stallwise.operators import stats
from stallwise.plans import survey_jobs as sj


def _table(spark, cells):
    rows = [(f"r{i}", f"c{j}", n) for i, row in enumerate(cells) for j, n in enumerate(row)]
    return spark.createDataFrame(rows, "x string, y string, n bigint")


@pytest.mark.parametrize("cells,chi2,df,p", [
    ([[10, 20], [30, 40]], 0.4464, 1, 0.504),      # Yates' correction at one degree of freedom
    ([[10, 5, 0], [5, 5, 5]], 6.6667, 2, 0.0357),  # zero cell kept
])
def test_chi_square_worked_values(spark, cells, chi2, df, p):
    r = stats.chi_square(_table(spark, cells)).first()
    assert r.df == df
    assert r.statistic == pytest.approx(chi2, abs=1e-4)
    assert r.p_value == pytest.approx(p, abs=1e-3)


def test_chi_square_single_level_is_zero(spark):
    r = stats.chi_square(_table(spark, [[3, 4, 5]])).first()
    assert (r.statistic, r.df, r.p_value) == (0.0, 0, 1.0)


def test_yates_caps_the_correction(spark):
    # |O - E| = 0.25 < 0.5: the correction removes the whole difference, as scipy does.
    r = stats.chi_square(_table(spark, [[1, 1], [1, 2]])).first()
    assert r.statistic == pytest.approx(0.0, abs=1e-12)


def test_spearman_ties_and_constant(spark):
    xs, ys = [1, 1, 2, 3, 3, 5], [1, 2, 2, 2, 5, 4]
    df = spark.createDataFrame(list(zip(xs, ys)), "x int, y int")
    r = stats.spearman(df, "x", "y").first()
    assert r.rho == pytest.approx(0.7504, abs=1e-4)
    const = spark.createDataFrame([(1, v) for v in ys], "x int, y int")
    r = stats.spearman(const, "x", "y").first()
    assert r.rho is None and r.p_value is None


def test_significance_job_shape(spark, sf01):
    rows = {r.test: r for r in sj.survey_significance_tests(spark, sf01).collect()}
    assert set(rows) == {"frequency_vs_stockout", "college_vs_stationery", "stockout_vs_abandonment",
                         "frequency_vs_spend"}
    assert rows["frequency_vs_spend"].df is None
    cells = sj.contingency_tables(spark, sf01)
    n = rows["frequency_vs_stockout"].n
    for t in ("frequency_vs_stockout", "college_vs_stationery", "stockout_vs_abandonment"):
        assert cells.filter(F.col("test") == t).agg(F.sum("n")).first()[0] == n


@pytest.mark.parametrize("cells", [[[10, 20], [30, 40]], [[10, 5, 0], [5, 5, 5]], [[3, 4, 5]], [[1, 1], [1, 2]],
                                   [[7, 0, 2], [0, 3, 9], [4, 4, 0]]])
def test_in_row_chi_square_matches_joins(spark, cells):
    t = _table(spark, cells)
    want = stats.chi_square(t).first()
    arr = t.filter("n > 0").groupBy().agg(F.collect_list(F.struct("x", "y", "n")).alias("cells"))
    got = arr.select(stats.chi_square_of_grid(stats.full_grid(F.col("cells"))).alias("c")).first().c
    assert (got.n, got.df) == (want.n, want.df)
    assert got.statistic == pytest.approx(want.statistic, abs=1e-12)
    assert got.p_value == pytest.approx(want.p_value, abs=1e-12)


def test_in_row_spearman_matches_joins(spark):
    xs, ys = [1, 1, 2, 3, 3, 5, 2, 2], [1, 2, 2, 2, 5, 4, 1, 3]
    df = spark.createDataFrame(list(zip(xs, ys)), "x int, y int")
    want = stats.spearman(df, "x", "y").first()
    got = stats.cell_arrays(df, "x", "y", by=[]).select(stats.spearman_of_cells(F.col("cells")).alias("s")).first().s
    assert got.rho == pytest.approx(want.rho, abs=1e-12)
    assert got.p_value == pytest.approx(want.p_value, abs=1e-12)
