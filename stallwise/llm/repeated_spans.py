"""Removing passages that stand anywhere else in the corpus, byte for byte.

This is a suffix sort that looks no deeper than the length of a passage. The windows of a text are sorted by their most
significant digit first: a window's first digit is the smallest hash among its short grams, which neighbouring windows
share, so a run of them is dealt out as one row. Runs whose digit occurs once are unique and go no further. The others
bring their bytes to where their digit is sorted; there, further passes split the groups by one stretch of the window
after the other and drop groups of one. Groups that are left after the last stretch are the repeated windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.common import blocks, stored, text_key

GRAM = 24
DIGITS = 4
#: Text that is hashed at once, and windows that are sorted at once (a group is never split).
BLOCK_BYTES = 1 << 19
BLOCK_WINDOWS = 1 << 17
#: Bytes that a task compares before it sends them on.
SENT_BYTES = 1 << 24
#: Runs with one first digit beyond which their windows are dealt out one by one, each by its whole content.
CROWDED = 20_000
WHOLE_TEXT = (1 << 63) - 1
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    n = len(data) - GRAM + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = words[:n] * np.uint64(MIX[0])
    for i in (1, 2):
        mixed ^= mixed >> np.uint64(31)
        mixed += words[8 * i:8 * i + n]
        mixed *= np.uint64(MIX[i])
    return mixed ^ mixed >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def window_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First digits of the windows of a text: (first window, number of windows, digit) of runs that share one."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - length + 1, BLOCK_BYTES):
        block = data[start:start + BLOCK_BYTES + length - 1]
        grams = gram_hashes(block)
        digits = sliding_minimum(grams, length - GRAM + 1)
        # A run also ends where its smallest gram falls out of the window and an equal one takes over, so that two equal
        # windows never share a run.
        ends = (digits[1:] != digits[:-1]) | (grams[:len(digits) - 1] == digits[:-1])
        first = np.flatnonzero(np.concatenate(([True], ends)))
        yield first + start, np.diff(first, append=len(digits)), digits[first].view(np.int64)


def repeated_windows(group: np.ndarray, rows: list[bytes], length: int) -> list[np.ndarray]:
    """For each row (``group`` numbers rows with the same first digit) which of its windows stand elsewhere in the group.

    Each pass takes the next stretch of all windows that are left, most significant first.
    """
    counts = np.array([len(r) - length + 1 for r in rows])
    data = np.frombuffer(b"".join(rows), np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(r) for r in rows])[:-1]))
    of_row = np.repeat(np.arange(len(rows)), counts)
    ends = np.cumsum(counts)
    at = np.arange(len(of_row)) - (ends - counts)[of_row] + starts[of_row]
    key, alive = group[of_row].astype(np.uint64), np.arange(len(of_row))
    powers = np.full(len(data) + 1, MIX[3], np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    # The hash of a stretch is a difference of two sums, brought to the same power of the base.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers[:-1])))
    for k in range(DIGITS):
        a, b = at[alive] + length * k // DIGITS, at[alive] + length * (k + 1) // DIGITS
        digit = (sums[b] - sums[a]) * powers[len(data) - a]
        key = (key ^ digit ^ digit >> np.uint64(29)) * np.uint64(MIX[k])
        key ^= key >> np.uint64(32)
        _, place, times = np.unique(key, return_inverse=True, return_counts=True)
        several = times[place] > 1
        alive, key = alive[several], key[several]
    found = np.zeros(len(of_row), bool)
    found[alive] = True
    return np.split(found, ends[:-1])


def _marks(found: np.ndarray, first: int, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the windows marked in ``found``, the first of which starts at ``first``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], found, [False])).astype(np.int8)))
    return [(first + int(a), first + int(b) - 1 + length) for a, b in zip(edges[::2], edges[1::2])]


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without the bytes of ``text`` covered by any ``length``-byte string that also starts anywhere else.

    Adds ``text_bytes`` and ``kept`` (binary: what is left of the UTF-8 text), ``n_removed`` and ``n_spans`` (runs of
    removed bytes). Matches do not cross documents; both places of a match are removed, and other places in the same
    document count. Null text counts as empty. Rows may repeat: each counts as a text of its own. Columns of ``docs``
    with one of the new names are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    keyed = docs.select(text_key(F.col("text")).alias("_text"), F.coalesce("text", F.lit("")).alias("body"))
    # Copies of a text are one row from here on. Spark reuses this shuffle as long as every step takes all its columns.
    texts = keyed.groupBy("_text").agg(F.first("body").alias("body"))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for first, n, digit in window_runs(text.as_py().encode(), length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(n), pa.binary()), pa.array(first, pa.int64()), pa.array(n, pa.int64()),
                         pa.array(digit)], ["_text", "first", "n", "digit"])

    long_texts = texts.where(F.octet_length("body") >= length)
    runs = long_texts.mapInArrow(find_runs, "_text binary, first long, n long, digit long")
    # Stored, because Spark splits a digit of very many runs only where two plain tables are joined.
    shared = stored(runs.groupBy("digit").agg(F.count("*").alias("times")).where("times > 1"), "digits")
    open_runs = (runs.join(shared, "digit").groupBy("_text")
                 .agg(F.collect_list(F.struct("first", "n", "digit", (F.col("times") > CROWDED).alias("crowded")))
                      .alias("runs")))

    row_type = "_text binary, start long, stop long, digit long, bytes binary"
    columns = ("_text", "start", "stop", "digit", "bytes")
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary())

    def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bytes of the open runs. Those that a task sees more than once are decided: it sends on one copy without an
        owner, for others to meet, and the places without their bytes, to anywhere."""
        met: dict[tuple[int, bytes], list[tuple[bytes, int, int]]] = {}
        size = 0

        def sent() -> pa.RecordBatch:
            rows = []
            for (digit, content), places in met.items():
                if len(places) == 1:
                    rows.append((*places[0], digit, content))
                else:
                    rows.append((None, 0, 0, digit, content))
                    rows += [(*place, int.from_bytes(place[0][:7]) ^ place[1], None) for place in places]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], columns)

        for batch in batches:
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                raw = text.as_py().encode()
                parts = (runs.values.field(i).to_pylist() for i in range(4))
                for first, n, digit, crowded in zip(*parts):
                    if crowded:
                        for i in range(first, first + n):
                            content = xxhash.xxh3_128_digest(raw[i:i + length])
                            digit = int.from_bytes(content[:8], "big", signed=True)
                            met.setdefault((digit, content), []).append((key, i, i + length))
                    else:
                        stop = first + n - 1 + length
                        met.setdefault((digit, raw[first:stop]), []).append((key, first, stop))
                    size += length + n
                if size > SENT_BYTES:
                    yield sent()
                    met.clear()
                    size = 0
        if met:
            yield sent()

    rows = texts.join(open_runs, "_text").select("_text", "body", "runs").mapInArrow(cut_rows, row_type)

    def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0

        def decide(part: list[tuple]) -> pa.RecordBatch:
            found = [r[:3] for r in part if r[4] is None]
            alone = [r for r in part if r[4] is not None and len(r[4]) < length]  # single windows, known by content
            times = Counter(r[4] for r in alone)
            found += [r[:3] for r in alone if times[r[4]] > 1]
            runs = [r for r in part if r[4] is not None and len(r[4]) >= length]
            if runs:
                marks = repeated_windows(np.array([r[3] for r in runs]), [r[4] for r in runs], length)
                found += [(r[0], a, b) for r, m in zip(runs, marks) for a, b in _marks(m, r[1], length)]
            found = [r for r in found if r[0] is not None]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, kinds)], columns[:3])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if windows > BLOCK_WINDOWS and row[3] != held[-1][3]:
                    yield decide(held)
                    held, windows = [], 0
                held.append(row)
                windows += max(1, len(row[4] or b"") - length + 1)
        if held:
            yield decide(held)

    marks = (rows.repartition("digit").sortWithinPartitions("digit")
             .mapInArrow(sort_groups, "_text binary, start long, stop long"))
    copied = keyed.groupBy("_text").count().where("count > 1").select(
        "_text", F.lit(0).cast("long").alias("start"), F.lit(WHOLE_TEXT).alias("stop"))
    marked = stored(marks.union(copied).groupBy("_text").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("marks")), "marks")

    @F.arrow_udf("struct<text_bytes: long, kept: binary, n_removed: long, n_spans: long>")
    def cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kinds = {"text_bytes": pa.int64(), "kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        for texts, marks in ((t[part], m[part]) for t, m in batches for part in blocks(t)):
            rows = []
            for text, gone in zip(texts, marks):
                raw = (text.as_py() or "").encode()
                kept, done, spans = [], 0, 0
                for mark in gone.as_py() or [] if len(raw) >= length else []:
                    if mark["start"] > done or not spans:
                        kept.append(raw[done:mark["start"]])
                        spans += 1
                    done = max(done, min(mark["stop"], len(raw)))
                kept = b"".join([*kept, raw[done:]])
                rows.append((len(raw), kept, len(raw) - len(kept), spans))
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    # Else a filter on the result cuts every text a second time, in a Python worker of its own.
    cut_out = cut_out.asNondeterministic()
    # Only the places to cut are joined, so whole texts move once more at most.
    rest = docs.drop("text_bytes", "kept", "n_removed", "n_spans")
    return (rest.select(F.struct(*rest.columns).alias("row"), text_key(F.col("text")).alias("_text"))
            .join(marked, "_text", "left").select("row", cut_out("row.text", "marks").alias("found"))
            .select("row.*", "found.*"))
