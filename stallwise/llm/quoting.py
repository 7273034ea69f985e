"""Rebuilding conversations from messages that quote each other.

Lines that start with ``>`` are quotes, one level for each mark. A passage is a run of lines of one level; passages are
compared by the hash of their text without marks, case, punctuation and line breaks. Many messages may hold the same
passage ("Hi"), so a quote is also compared by neighbouring passages and by whole levels. What the fewest earlier
messages hold tells most about whom a message answers, and of these messages the latest is the one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.lambdas import let

MARKS = r"^(?:[\s>]*>)?"
#: The line above a quote that names its author, such as "On Monday Ada wrote:".
INTRODUCTION = r"(?i)^.{0,200}\bwrote:\s*$"


def quote_level(line: Column) -> Column:
    return F.length(F.translate(F.regexp_extract(line, MARKS, 0), " \t", ""))


def passages(text: Column) -> Column:
    """Array of structs (level, body): runs of lines of one quote level, marks removed, in order.

    Introductions of quotes and blank lines are left out; a blank line ends a passage.
    """
    lines = F.transform(F.split(text, r"\r\n|\r|\n"), lambda line: F.struct(
        quote_level(line).alias("level"), F.regexp_replace(line, MARKS + r"\s?", "").alias("body")))
    told = F.filter(lines, lambda x: ~((x.level == 0) & x.body.rlike(INTRODUCTION)))
    numbered = let(told, lambda all_told: F.transform(all_told, lambda x, i: F.struct(
        x.level.alias("level"), x.body.alias("body"),
        ((i > 0) & (F.get(all_told, i - 1).level == x.level) & (F.trim(F.get(all_told, i - 1).body) != ""))
        .alias("goes_on"))))
    kept = F.filter(numbered, lambda x: F.trim(x.body) != "")
    # Lines that go on are glued to the one before with a mark that no line can hold, and the marks are cut at the end.
    glued = F.array_join(F.transform(kept, lambda x: F.concat(
        F.when(x.goes_on, "\n").otherwise(F.concat(F.lit("\r"), x.level.cast("string"), F.lit("\n"))), x.body)), "")
    return F.transform(F.filter(F.split(glued, "\r"), lambda p: p != ""), lambda p: F.struct(
        F.substring_index(p, "\n", 1).cast("int").alias("level"),
        F.substr(p, F.locate("\n", p) + 1).alias("body")))


def passage_key(body: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " ")))


def excerpt_keys(parts: Column) -> Column:
    """Hashes of what an answer may quote of a message with these passages.

    These are each passage, each two neighbours, and all passages down to each level, if the author wrote some of it.
    """
    hashed = F.transform(parts, lambda p: F.struct(p.level.alias("level"), passage_key(p.body).alias("key")))
    excerpts = let(hashed, lambda every: F.concat(
        F.transform(every, lambda p: F.array(p)),
        F.transform(F.slice(every, F.lit(2), F.size(every)), lambda p, i: F.array(F.get(every, i), p)),
        F.transform(F.array_distinct(F.transform(every, lambda p: p.level)),
                    lambda level: F.filter(every, lambda p: p.level <= level))))
    own = F.filter(excerpts, lambda e: F.exists(e, lambda p: p.level == 0))
    return F.array_distinct(F.transform(own, lambda e: F.xxhash64(e)))


def answered_messages(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of the messages that quote an earlier one.

    ``messages`` has the excerpt keys of each ``message_id`` (``written``) and of its quote (``quoted``). Sorted by key
    and id, each quote follows the messages that it may come from. The sorted rows are cut into parts of similar size,
    so that a key of very many messages is spread over several, each of which goes on from the one before.
    """
    rows = lambda column, own: messages.select(F.explode(column).alias("key"), "message_id", F.lit(own).alias("own"))
    parts = (rows("written", True).union(rows("quoted", False)).repartitionByRange("key", "message_id", "own")
             .withColumn("part", F.spark_partition_id()))
    so_far = Window.partitionBy("part", "key").orderBy("message_id", "own").rowsBetween(Window.unboundedPreceding, 0)
    author = F.when(F.col("own"), F.col("message_id"))
    found = parts.select("part", "key", "message_id", "own", F.count(author).over(so_far).alias("authors"),
                         F.last(author, ignorenulls=True).over(so_far).alias("latest")).checkpoint()
    # Only the last key of a part can go on in the next.
    same_key = Window.partitionBy("end.key").orderBy("part")
    before = (found.groupBy("part").agg(F.max(F.struct("key", "authors", "latest")).alias("end"))
              .select("part", F.struct("end.key", F.sum("end.authors").over(same_key).alias("authors"),
                                       F.max("end.latest").over(same_key).alias("latest")).alias("end"))
              .select("part", F.lag("end").over(Window.orderBy("part")).alias("before")))
    goes_on = F.col("before.key") == F.col("key")
    return (found.where("not own").join(F.broadcast(before), "part")
            .select("message_id",
                    (F.col("authors") + F.when(goes_on, F.col("before.authors")).otherwise(0)).alias("authors"),
                    F.coalesce("latest", F.when(goes_on, F.col("before.latest"))).alias("latest"))
            .where("latest is not null").groupBy("message_id")
            .agg(F.max(F.struct(-F.col("authors"), "latest")).alias("best"))
            .select("message_id", F.col("best.latest").alias("parent_id")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (``message_id``, ``text``; ids rise with time).

    Returns one row per message: ``conversation_id`` (the message that began it), ``depth`` (answers since then),
    ``message_id``, ``parent_id`` and ``text`` without quotes, ordered so that a message follows what it answers.
    Only earlier messages can be answered, so there are no circles. Messages without a quote, or whose quote nobody
    wrote, begin conversations. Null text counts as empty; rows without an id are left out; of rows that share one,
    the first in order of text counts.
    """
    quote = F.transform(F.filter("parts", lambda p: p.level > 0), lambda p: F.struct(
        (p.level - 1).alias("level"), p.body.alias("body")))
    parsed = (messages.where("message_id is not null").groupBy("message_id")
              .agg(F.min("text").alias("text"))
              .select("message_id", passages(F.coalesce("text", F.lit(""))).alias("parts"))
              .select("message_id", excerpt_keys(F.col("parts")).alias("written"), excerpt_keys(quote).alias("quoted"),
                      F.array_join(F.transform(F.filter("parts", lambda p: p.level == 0), lambda p: p.body), "\n\n")
                      .alias("text")).checkpoint())
    replies = parsed.select("message_id").join(answered_messages(parsed), "message_id", "left").checkpoint()
    trail = replies.where("parent_id is not null").select(
        "message_id", F.col("parent_id").alias("above"), F.lit(1).alias("depth"), F.lit(False).alias("arrived"))
    finished = replies.where("parent_id is null").select(
        "message_id", F.col("message_id").alias("above"), F.lit(0).alias("depth"), F.lit(True).alias("arrived"))
    # Each pass doubles the length of the steps. Messages that have arrived at a beginning only show others the way.
    while not trail.where("not arrived").isEmpty():
        higher = trail.select(F.col("message_id").alias("above"), F.col("above").alias("top"),
                              F.col("depth").alias("more"), F.col("arrived").alias("at_beginning"))
        moved = trail.where("not arrived").join(higher, "above", "left").select(
            "message_id", F.coalesce("top", "above").alias("above"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("at_beginning", F.lit(True)).alias("arrived"))
        trail = trail.where("arrived").union(moved).checkpoint()
    placed = trail.union(finished)
    return (parsed.select("message_id", "text").join(replies.join(placed, "message_id"), "message_id")
            .select(F.col("above").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
            .orderBy("conversation_id", "depth", "message_id"))
