"""Contingency tables, Pearson chi-square and Spearman rank correlation.

Everything is computed from aggregated counts: a contingency table has one row
per observed (x, y) level pair, and ranks are assigned to distinct values, not
rows (mid-rank = rows below + (ties + 1) / 2).  The work on the raw responses is
a single hash aggregation; p-values come from Commons Math, which ships with
Spark, through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stallwise.functions.lambdas import let

ALPHA = 0.05
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def attach_totals(df: DataFrame, totals: DataFrame, by: list[str]) -> DataFrame:
    """Join per-group totals; with no grouping, ``totals`` is one row and is broadcast."""
    return df.join(totals, by) if by else df.crossJoin(F.broadcast(totals))


def contingency(df: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    """(by..., x, y, n) over all observed x levels times all observed y levels, zeros included."""
    by = by or []
    counts = df.groupBy(*by, F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count(F.lit(1)).alias("n"))
    levels = counts.groupBy(*by).agg(F.collect_set("x").alias("xs"), F.collect_set("y").alias("ys"))
    grid = (levels.select(*by, F.explode("xs").alias("x"), "ys")
            .select(*by, "x", F.explode("ys").alias("y")))
    return (grid.join(counts, by + ["x", "y"], "left")
            .select(*by, "x", "y", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def chi_square(table: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., n, statistic, df, p_value) from a long-form contingency table.

    Pearson's statistic with Yates' continuity correction at one degree of
    freedom (each |O - E| reduced by at most 0.5); statistic 0 and p 1 when a
    margin has a single level.
    """
    by = by or []
    rows = table.groupBy(*by, "x").agg(F.sum("n").alias("row_n"))
    cols = table.groupBy(*by, "y").agg(F.sum("n").alias("col_n"))
    shape = table.groupBy(*by).agg(F.sum("n").alias("total"),
                                   F.count_distinct("x").alias("r"),
                                   F.count_distinct("y").alias("c"))
    cells = (attach_totals(table.join(rows, by + ["x"]).join(cols, by + ["y"]), shape, by)
             .withColumn("dof", (F.col("r") - 1) * (F.col("c") - 1))
             .withColumn("expected", F.col("row_n").cast("double") * F.col("col_n")
                         / F.col("total").cast("double")))
    diff = F.abs(F.col("n") - F.col("expected"))
    corrected = F.when(F.col("dof") == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    stats = (cells.withColumn("term", corrected * corrected / F.col("expected"))
             .groupBy(*by).agg(F.first("total").alias("n"), F.first("dof").alias("dof"),
                               F.sum("term").alias("chi2")))
    statistic = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("chi2"))
    p = F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(
        F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"),
                  F.col("dof").cast("double") / 2.0, F.col("chi2") / 2.0).cast("double"))
    return stats.select(*by, F.col("n").cast("bigint").alias("n"), statistic.alias("statistic"),
                        F.col("dof").cast("int").alias("df"), p.alias("p_value"))


def _mid_ranks(pairs: DataFrame, col: str, by: list[str]) -> DataFrame:
    """(by..., value, rank): average rank of each distinct value among all rows."""
    counts = pairs.groupBy(*by, F.col(col).alias("value")).agg(F.sum("n").alias("cnt"))
    # Distinct values per group are few (coded answers); rank them in one array.
    ranked = (counts.groupBy(*by)
              .agg(F.sort_array(F.collect_list(F.struct("value", "cnt"))).alias("vals"))
              .select(*by, F.inline(F.transform(
                  "vals", lambda v, i: F.struct(
                      v["value"].alias("value"),
                      (F.aggregate(F.slice("vals", 1, i), F.lit(0).cast("bigint"),
                                   lambda acc, u: acc + u["cnt"]).cast("double")
                       + (v["cnt"].cast("double") + 1.0) / 2.0).alias("rank"))))))
    return ranked.withColumnRenamed("value", col).withColumnRenamed("rank", f"{col}_rank")


def spearman(df: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    """(by..., n, rho, p_value): tie-averaged rank correlation, two-sided p from t with n-2 df.

    rho and p are null when either side is constant.
    """
    by = by or []
    pairs = df.groupBy(*by, x, y).agg(F.count(F.lit(1)).alias("n"))
    ranked = (pairs.join(_mid_ranks(pairs, x, by), by + [x])
              .join(_mid_ranks(pairs, y, by), by + [y]))
    totals = pairs.groupBy(*by).agg(F.sum("n").alias("total"))
    ranked = attach_totals(ranked, totals, by)
    mean = (F.col("total").cast("double") + 1.0) / 2.0
    dx = F.col(f"{x}_rank") - mean
    dy = F.col(f"{y}_rank") - mean
    w = F.col("n").cast("double")
    m = ranked.groupBy(*by).agg(F.first("total").alias("n"),
                                F.sum(w * dx * dy).alias("sxy"),
                                F.sum(w * dx * dx).alias("sxx"),
                                F.sum(w * dy * dy).alias("syy"))
    rho = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    rho = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), rho)))
    out = m.select(*by, F.col("n").cast("bigint").alias("n"), rho.alias("rho"))
    dof = F.col("n").cast("double") - 2.0
    p = (F.when(F.col("rho").isNull() | (dof <= 0), F.lit(None).cast("double"))
         .when(F.abs(F.col("rho")) >= 1.0, F.lit(0.0))
         .otherwise(F.reflect(F.lit(_BETA), F.lit("regularizedBeta"),
                              F.lit(1.0) - F.col("rho") * F.col("rho"), dof / 2.0, F.lit(0.5))
                    .cast("double")))
    return out.withColumn("p_value", p)


def significance(p: Column) -> Column:
    return F.when(p.isNull(), F.lit(None).cast("boolean")).otherwise(p < ALPHA)


def correlation_labels(rho: Column, p: Column) -> tuple[Column, Column]:
    """(direction, strength) when significant, else nulls."""
    sig = F.coalesce(p < ALPHA, F.lit(False))
    direction = F.when(sig, F.when(rho > 0, "positive").otherwise("negative"))
    a = F.abs(rho)
    strength = F.when(sig, F.when(a > 0.6, "strong").when(a > 0.3, "moderate").otherwise("weak"))
    return direction, strength


# In-row versions: each test's aggregated cells (bounded by the number of levels
# squared, never by the number of responses) are gathered into one array and the
# statistics are computed there, so a test costs two small aggregations.

def _sum_n(cells: Column) -> Column:
    return F.aggregate(cells, F.lit(0).cast("bigint"), lambda a, c: a + c["n"])


def cell_arrays(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """(by..., cells): the observed (x, y, n) cells of each group as one array."""
    counts = df.groupBy(*by, F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*by).agg(F.collect_list(F.struct("x", "y", "n")).alias("cells"))


def full_grid(cells: Column) -> Column:
    """Every observed x level with every observed y level, missing pairs as n = 0."""
    xs = F.array_sort(F.array_distinct(F.transform(cells, lambda c: c["x"])))
    ys = F.array_sort(F.array_distinct(F.transform(cells, lambda c: c["y"])))
    return F.flatten(F.transform(xs, lambda xv: F.transform(ys, lambda yv: F.struct(
        xv.alias("x"), yv.alias("y"),
        _sum_n(F.filter(cells, lambda c: (c["x"] == xv) & (c["y"] == yv))).alias("n")))))


def chi_square_of_grid(grid: Column) -> Column:
    """struct(n, statistic, df, p_value) of a full grid (see ``chi_square`` for the rules)."""
    def with_margins(g: Column) -> Column:
        total = _sum_n(g)
        r = F.size(F.array_distinct(F.transform(g, lambda c: c["x"])))
        k = F.size(F.array_distinct(F.transform(g, lambda c: c["y"])))
        return F.struct(total.alias("total"), ((r - 1) * (k - 1)).alias("dof"), g.alias("g"))

    def stat(m: Column) -> Column:
        g, total, dof = m["g"], m["total"], m["dof"]

        def term(c: Column) -> Column:
            row_n = _sum_n(F.filter(g, lambda o: o["x"] == c["x"]))
            col_n = _sum_n(F.filter(g, lambda o: o["y"] == c["y"]))
            expected = row_n.cast("double") * col_n.cast("double") / total.cast("double")
            return let(expected, lambda e: let(F.abs(c["n"] - e), lambda d: let(
                F.when(dof == 1, d - F.least(F.lit(0.5), d)).otherwise(d), lambda cd: cd * cd / e)))

        chi2 = F.aggregate(F.transform(g, term), F.lit(0.0), lambda a, t: a + t)
        p = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), dof.cast("double") / 2.0, chi2 / 2.0).cast("double")
        return F.struct(total.alias("n"),
                        F.when(dof == 0, F.lit(0.0)).otherwise(chi2).alias("statistic"),
                        dof.cast("int").alias("df"),
                        F.when(dof == 0, F.lit(1.0)).otherwise(p).alias("p_value"))

    return let(let(grid, with_margins), stat)


def spearman_of_cells(cells: Column) -> Column:
    """struct(n, rho, p_value) from (x, y, n) cells of numeric codes; mid-ranks per distinct value."""
    def ranks(axis: str) -> Column:
        values = F.array_sort(F.array_distinct(F.transform(cells, lambda c: c[axis])))
        counted = F.transform(values, lambda v: F.struct(
            v.alias("v"), _sum_n(F.filter(cells, lambda c: c[axis] == v)).alias("cnt")))
        return let(counted, lambda cs: F.transform(cs, lambda c, i: F.struct(
            c["v"].alias("v"),
            (F.aggregate(F.slice(cs, 1, i), F.lit(0).cast("bigint"), lambda a, u: a + u["cnt"]).cast("double")
             + (c["cnt"].cast("double") + 1.0) / 2.0).alias("rank"))))

    def moments(rx: Column, ry: Column) -> Column:
        total = _sum_n(cells)

        def rank_of(rs: Column, v: Column) -> Column:
            return F.get(F.filter(rs, lambda r: r["v"] == v), 0)["rank"]

        def body(t: Column) -> Column:
            mean = (t.cast("double") + 1.0) / 2.0
            parts = F.transform(cells, lambda c: let(
                F.struct((rank_of(rx, c["x"]) - mean).alias("dx"), (rank_of(ry, c["y"]) - mean).alias("dy"),
                         c["n"].cast("double").alias("w")),
                lambda d: F.struct((d["w"] * d["dx"] * d["dy"]).alias("xy"), (d["w"] * d["dx"] * d["dx"]).alias("xx"),
                                   (d["w"] * d["dy"] * d["dy"]).alias("yy"))))
            zero = F.struct(F.lit(0.0).alias("xy"), F.lit(0.0).alias("xx"), F.lit(0.0).alias("yy"))
            s = F.aggregate(parts, zero, lambda a, q: F.struct((a["xy"] + q["xy"]).alias("xy"),
                                                               (a["xx"] + q["xx"]).alias("xx"),
                                                               (a["yy"] + q["yy"]).alias("yy")))
            return F.struct(t.alias("n"), s.alias("s"))

        return let(total, body)

    def finish(m: Column) -> Column:
        s, n = m["s"], m["n"]
        rho = F.when((s["xx"] > 0) & (s["yy"] > 0),
                     F.least(F.lit(1.0), F.greatest(F.lit(-1.0), s["xy"] / F.sqrt(s["xx"] * s["yy"]))))
        dof = n.cast("double") - 2.0
        p = (F.when(rho.isNull() | (dof <= 0), F.lit(None).cast("double"))
             .when(F.abs(rho) >= 1.0, F.lit(0.0))
             .otherwise(F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), F.lit(1.0) - rho * rho, dof / 2.0,
                                  F.lit(0.5)).cast("double")))
        return F.struct(n.alias("n"), rho.alias("rho"), p.alias("p_value"))

    return let(let(ranks("x"), lambda rx: let(ranks("y"), lambda ry: moments(rx, ry))), finish)
