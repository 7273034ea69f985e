"""SimHash near-duplicates through an inverted index over the bytes of a fingerprint.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of their eight bytes. The index lists
fingerprints by byte position and value; a pair is kept if the bytes it shares reach that minimum, then its bits are
compared. Lists of one byte each would hold a fixed share of the corpus, so a list stands for several positions at
once: a pair with 8 - d shared bytes shares 7 - d of the first seven and meets in at least one of those lists. For d = 3
that is four bytes a list, and 35 lists for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.components import connected_components

HASH_SEED = 42
#: Words that are hashed together; a longer text takes several rounds.
BLOCK_WORDS = 500_000
#: In lists up to this length all pairs are compared at once; longer ones are searched from member to member.
SHORT_LIST = 24


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each 1 if it is set in over half of the text's shingle hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # for bytes, lower() and split() know ASCII only
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, BLOCK_WORDS):
        part = words[start:start + BLOCK_WORDS + size - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of each text over shingles of ``shingle`` words, as a long."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def close(a: np.ndarray, b: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    """Which pairs share enough bytes and, of those, differ in at most ``max_bits`` bits."""
    differs = np.atleast_1d(a ^ b)
    shared = (differs.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    found = shared >= 8 - max_bits
    found[found] = np.bitwise_count(differs[found]) <= max_bits
    return found


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a list's members exactly as all its close pairs would, at most one for each member."""
    left = prints
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = close(left, at, max_bits)
            if near.any():
                yield np.full(near.sum(), at), left[near]
                front.extend(left[near])
                left = left[~near]


def links_in_lists(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within whole lists; ``lists`` is in order."""
    starts = np.flatnonzero(np.concatenate(([True], lists[1:] != lists[:-1])))
    sizes = np.diff(starts, append=len(lists))
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        yield from spanning_links(prints[start:start + size], max_bits)
    short = np.repeat((sizes > 1) & (sizes <= SHORT_LIST), sizes)
    lists, prints = lists[short], prints[short]
    for lag in range(1, SHORT_LIST):
        together = np.flatnonzero(lists[lag:] == lists[:-lag])
        if not len(together):
            break
        found = together[close(prints[together], prints[together + lag], max_bits)]
        yield prints[found], prints[found + lag]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join distinct ``prints.fingerprint`` values of at most ``max_bits`` different bits.

    Every close pair is connected by links, though not each by one of its own: a list of many near copies gives one
    link for each member, not all its pairs.
    """
    chosen = list(combinations(range(7), 7 - max_bits))
    masks = [sum(0xFF << 8 * byte for byte in group) for group in chosen]
    listed = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("group", "value"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, columns = ["a", "b"], [np.zeros(0, np.int64)] * 3
        held = [columns]

        def found(upto: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            group, value, members = upto
            if len(group) > 1:
                new = np.concatenate(([True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])))
                for a, b in links_in_lists(np.cumsum(new), members.view(np.uint64), max_bits):
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names)

        for batch in batches:
            arrived = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            changes = np.flatnonzero((arrived[0] != arrived[0][-1]) | (arrived[1] != arrived[1][-1]))
            last = changes[-1] + 1 if len(changes) else 0  # the last list may go on in the next batch
            same = bool(len(held[-1][0])) and held[-1][0][-1] == arrived[0][-1] and held[-1][1][-1] == arrived[1][-1]
            if last or not same:
                yield from found([np.concatenate(c) for c in zip(*held, [c[:last] for c in arrived])])
                held = []
            held.append([c[last:] for c in arrived])
        yield from found([np.concatenate(c) for c in zip(*held)])

    return (listed.repartition("group", "value").sortWithinPartitions("group", "value")
            .select("group", "value", "fingerprint").mapInArrow(find, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id") -> DataFrame:
    """Each document's SimHash ``fingerprint`` (long) and ``component_id``, the smallest id among its near-duplicates.

    Documents are linked at ``max_bits`` or fewer different bits, and links carry on from document to document. Texts
    without words, null included, share the fingerprint 0 and are linked like any others. Rows with a repeated id stay
    separate rows; a component in which no row has an id gets null. Other columns are left out.
    """
    marked = docs.select(id_column, fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min(id_column).alias("least")).checkpoint()
    linked = connected_components(fingerprint_links(prints, max_bits))
    placed = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
