"""Which of many short patterns occur in which of many texts, without trying each pair.

Texts are listed under every run of three characters that they hold, and a pattern looks only under its own rarest run.
What it finds there is compared in full. Patterns of one or two characters look under the pattern itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

RUN = 3


def _runs(text: Column, size: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)


def _all_runs(text: Column) -> Column:
    return reduce(F.concat, [_runs(text, n) for n in range(1, RUN + 1)])


def _own_runs(pattern: Column) -> Column:
    return F.when(F.length(pattern) < RUN, F.array(pattern)).otherwise(_runs(pattern, RUN))


def _under_rarest(listed: DataFrame, own: DataFrame, key: str) -> DataFrame:
    """(id, key): texts in ``listed`` (id, run) that hold the rarest of the runs which ``own`` (key, run) needs."""
    times = (listed.join(own.select("run").distinct(), "run", "left_semi").groupBy("run")
             .agg(F.count(F.lit(1)).alias("times")))
    rarest = (own.join(times, "run", "left").groupBy(key)
              .agg(F.min_by("run", F.struct(F.coalesce("times", F.lit(0)), "run")).alias("run")))
    return listed.join(rarest, "run").select("id", key)


def patterns_in_texts(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(id, pattern) for every row of ``texts`` (``id``, ``texts``: an array) of which some text contains ``pattern``.

    ``patterns.pattern`` is distinct and not empty. A pair is returned once; null texts contain nothing.
    """
    listed = texts.select("id", F.explode(F.array_distinct(F.flatten(F.transform(
        F.array_compact("texts"), _all_runs)))).alias("run"))
    own = patterns.select("pattern", F.explode(F.array_distinct(_own_runs(F.col("pattern")))).alias("run"))
    # Only ids travel with the runs; the texts are met again once a pattern may be in them.
    return (_under_rarest(listed, own, "pattern").join(texts, "id")
            .filter(F.exists("texts", lambda t: t.contains(F.col("pattern")))).select("id", "pattern"))


def word_sets_in_texts(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """(text, words) for every distinct ``text`` in which all ``words`` of a row of ``sets`` (distinct arrays) occur."""
    # Texts with one hash only add to what is compared.
    keyed = texts.select(F.xxhash64("text").alias("id"), "text")
    listed = keyed.select("id", F.explode(F.array_distinct(_all_runs(F.col("text")))).alias("run"))
    own = sets.select("words", F.explode(F.array_distinct(F.flatten(F.transform("words", _own_runs)))).alias("run"))
    return (_under_rarest(listed, own, "words").distinct().join(keyed, "id")
            .filter(F.forall("words", lambda w: F.col("text").contains(w))).select("text", "words"))
