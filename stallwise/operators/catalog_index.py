"""Catalogs too long to be looked through for every product name.

A name meets only the entries whose rarest three characters it holds. Every row then carries the few entries that its names
can match, in catalog order, and the expression that matches names with a short catalog gives the same answer from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stallwise.functions.text import leading_words, norm_key
from stallwise.operators.contains import patterns_in_texts, word_sets_in_texts

# Parts in which a long catalog meets the groups that are scored on it.
BLOCKS = 64


def first_entries(names: DataFrame, entries: DataFrame) -> DataFrame:
    """(name, e): the first entry that equals ``name``, and the first whose keywords all stand in it.

    ``names.name`` is distinct, and ``entries.e`` has ``product`` and ``keywords`` and sorts in catalog order. Entries
    without keywords are matched by their whole name only.
    """
    exact = names.join(entries.groupBy(F.col("e.product").alias("name")).agg(F.min("e").alias("e")), "name")
    sets = (entries.filter(F.size("e.keywords") > 0).groupBy(F.col("e.keywords").alias("words"))
            .agg(F.min("e").alias("e")))
    held = word_sets_in_texts(names.select(F.col("name").alias("text")), sets.select("words"))
    partial = held.join(sets, "words").groupBy(F.col("text").alias("name")).agg(F.min("e").alias("e"))
    return exact.select("name", "e").unionByName(partial)


def attach_entries(df: DataFrame, names: Column, entries: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column``: the entries that the row's ``names`` (an array) can match, in catalog order.

    Rows with the same names share one list. Null names match nothing but an entry without keywords, which fits any name.
    """
    keys = F.array_sort(F.array_distinct(F.array_compact(F.transform(names, norm_key))))
    keyed = df.withColumn("_names", F.coalesce(keys, F.array().cast("array<string>")))
    listed = keyed.select("_names").distinct().select("_names", F.explode("_names").alias("name"))
    found = first_entries(listed.select("name").distinct(), entries)
    own = listed.join(found, "name").groupBy("_names").agg(F.collect_set("e").alias("_own"))
    fits_all = entries.filter(F.size("e.keywords") == 0).agg(F.min("e")).scalar()
    both = F.flatten(F.array_compact(F.array(F.col("_own"), F.array(fits_all))))
    return (keyed.join(own, "_names", "left").withColumn(column, F.sort_array(F.array_compact(both)))
            .drop("_names", "_own"))


def groups_with_products(groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every group with every catalog product (``ord``, ``product``), as each gets a score."""
    parts = catalog.select(F.pmod(F.xxhash64("ord"), F.lit(BLOCKS)).cast("int").alias("block"), "ord", "product")
    return (groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
            .join(parts, "block").drop("block"))


def complaint_matches(labels: DataFrame, catalog: DataFrame, by: list[str]) -> DataFrame:
    """(by..., ord, matched_label, complaints): the first label that holds a leading word of the product."""
    words = catalog.select("ord", F.explode(F.array_distinct(leading_words(F.col("product"), "/", 2))).alias("pattern"))
    texts = labels.select(F.col("option").alias("id"), F.array(F.lower("option")).alias("texts")).distinct()
    held = patterns_in_texts(texts, words.select("pattern").distinct()).withColumnRenamed("id", "option")
    # One label is kept for each word before the words meet their products.
    first = labels.join(held, "option").groupBy(*by, "pattern").agg(
        F.min(F.struct("first_seen", F.col("option").alias("matched_label"), F.col("mentions").alias("complaints")))
        .alias("m"))
    return (first.join(words, "pattern").groupBy(*by, "ord").agg(F.min("m").alias("m"))
            .select(*by, "ord", "m.matched_label", "m.complaints"))


def purchase_counts(bought: DataFrame, catalog: DataFrame, by: list[str]) -> DataFrame:
    """(by..., ord, purchases): mentions equal to one of a product's survey options."""
    options = catalog.select("ord", F.explode(F.array_distinct("survey_options")).alias("option"))
    return bought.join(options, "option").groupBy(*by, "ord").agg(F.sum("mentions").alias("purchases"))
