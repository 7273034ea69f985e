"""Matching free-text product names to the demand catalog and store profiles.

Both lookups run against an array of reference rows beside each row, so they
are plain per-row expressions.  A short table is inlined whole, without a join
or shuffle; of a long catalog, each row gets the entries its names can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stallwise.functions.lambdas import let
from stallwise.functions.text import norm_key
from stallwise.operators.catalog_index import attach_entries

# What an unknown product is assumed to sell.
DEFAULT_DEMAND_SCORE = 2.0
DEFAULT_PURCHASE_RATE = 10.0
DEFAULT_WEEKLY_BASE = 10

# Profile used for an unknown or missing store type.
FALLBACK_PROFILE = "mixed"
# Weekly revenue range for a store type with no profile of its own.
DEFAULT_REVENUE_LOW = 25000
DEFAULT_REVENUE_HIGH = 50000


def catalog_match(name: Column, entries: Column) -> Column:
    """Struct(matched_key, match_kind, demand_score, purchase_rate_pct, weekly_units_base).

    The lower-cased, trimmed name matches a catalog product exactly, else the
    first product (by ``ord``) whose leading keywords all occur in it as
    substrings, else nothing, with the default demand figures.  One pass over
    the catalog ranks every entry (0 exact, 1 partial) and the smallest
    (rank, position) wins; the catalog array is ordered by ``ord``.
    """
    def best_of(n: Column) -> Column:
        ranked = F.transform(entries, lambda e, i: F.struct(
            F.when(e["product"] == n, 0)
            .when(F.forall(e["keywords"], lambda k: F.instr(n, k) > 0), 1).alias("rank"),
            i.alias("idx")))
        best = F.array_min(F.filter(ranked, lambda r: r["rank"].isNotNull()))
        return let(best, lambda b: F.struct(b["rank"].alias("rank"), F.get(entries, b["idx"]).alias("e")))

    def result(b: Column) -> Column:
        hit = b["e"]
        kind = (F.when(b["rank"] == 0, F.lit("exact")).when(b["rank"] == 1, F.lit("partial"))
                .otherwise(F.lit("none")))
        return F.struct(
            hit["product"].alias("matched_key"),
            kind.alias("match_kind"),
            F.coalesce(hit["demand_score"], F.lit(DEFAULT_DEMAND_SCORE)).alias("demand_score"),
            F.coalesce(hit["purchase_rate_pct"], F.lit(DEFAULT_PURCHASE_RATE)).alias("purchase_rate_pct"),
            F.coalesce(hit["weekly_units_base"], F.lit(DEFAULT_WEEKLY_BASE)).alias("weekly_units_base"),
        )

    return let(let(norm_key(name), best_of), result)


def own_profile(store_type: Column, profiles: Column) -> Column:
    """The profile whose store type equals ``store_type`` exactly, else null."""
    return F.get(F.filter(profiles, lambda p: p["store_type"] == store_type), 0)


def resolve_profile(store_type: Column, profiles: Column) -> Column:
    """The vendor's own profile, else the fallback (mixed) profile."""
    fallback = F.get(F.filter(profiles, lambda p: p["store_type"] == F.lit(FALLBACK_PROFILE)), 0)
    return F.coalesce(own_profile(store_type, profiles), fallback)


CATALOG_COL, PROFILES_COL = "_catalog", "_profiles"


def attach_reference(df, catalog: Column | DataFrame | None = None, profiles: Column | None = None,
                     names: Column | None = None):
    """Add the reference arrays as columns so higher-order functions can use them.

    Spark evaluates each inlined array once per query; lambdas then read the column.
    A catalog that is too long to be inlined comes as a DataFrame: each row then gets
    the entries that its ``names`` (an array of all names to be matched) can match.
    Returns (frame, catalog column, profiles column).
    """
    cols = {}
    if isinstance(catalog, DataFrame):
        df = attach_entries(df, names, catalog, CATALOG_COL)
    elif catalog is not None:
        cols[CATALOG_COL] = catalog
    if profiles is not None:
        cols[PROFILES_COL] = profiles
    out = df.withColumns(cols) if cols else df
    return (out, F.col(CATALOG_COL) if catalog is not None else None,
            F.col(PROFILES_COL) if profiles is not None else None)
