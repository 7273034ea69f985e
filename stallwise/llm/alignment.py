"""Aligning the tokens of two tokenizers, and how often each pair of tokens is linked in a corpus.

Two tokens are linked where their bytes end at the same place, so the bytes of one end with those of the other. That
bounds the distinct pairs by the vocabularies, however large the corpus is: some hundred thousand for two of 50,000. A
minimal perfect hash numbers these pairs. Both tokenizers read each text once. A first pass over their ids counts links into one
dense vector for each task, and the vectors are summed as a tree. A second pass aligns the ids again and looks the counts
up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.common import blocks, stored
from stallwise.llm.packing import ByteEncoder
from stallwise.llm.pieces import PieceModel

#: Counts that travel as one row, and vectors that one task adds up.
SLICE, FAN_IN = 1 << 16, 64
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(FACTORS[0])
    x = (x ^ x >> np.uint64(32)) * np.uint64(FACTORS[1])
    return x ^ x >> np.uint64(29)


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to n - 1.

    Each level has two places for each key that is left. Keys that are alone at theirs are numbered; the others go on to
    the next level. The keys themselves are kept by number, so that strangers are told.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        rest, numbered = keys, 0
        while len(rest):
            place = mixed(rest, len(self.levels)) % np.uint64(2 * len(rest))
            alone = np.bincount(place.astype(np.int64), minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + numbered, -1).astype(np.int32))
            rest, numbered = rest[~alone[place]], numbered + int(alone.sum())
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self.places(keys)] = keys

    def places(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.levels if len(keys) else ()):
            found[left] = table[mixed(keys[left], level) % np.uint64(len(table))]
            left = left[found[left] < 0]
            if not len(left):
                break
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that is none of the ``n`` is an error."""
        found = self.places(keys)
        if len(keys) and ((found < 0).any() or (self.keys[found] != keys).any()):
            raise ValueError("a pair of tokens is linked whose bytes do not end alike")
        return found


def linkable_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """All pairs of tokens of which one's bytes end with the other's, as ``first id * len(second) + second id``."""
    of_first, of_second = defaultdict(list), defaultdict(list)
    for ids, tokens in ((of_first, first), (of_second, second)):
        for i, token in enumerate(tokens):
            if token:
                ids[token].append(i)
    pairs = [a * len(second) + b for token, ids in of_first.items() for cut in range(len(token))
             for b in of_second.get(token[cut:], ()) for a in ids]
    pairs += [a * len(second) + b for token, ids in of_second.items() for cut in range(1, len(token))
              for a in of_first.get(token[cut:], ()) for b in ids]
    return np.array(pairs, np.int64)


class TokenPair:
    """What two vocabularies say about aligning the ids of one text."""

    def __init__(self, first: list[bytes], second: list[bytes]):
        self.widths = [np.array([len(t) for t in tokens]) for tokens in (first, second)]
        self.sizes = len(first), len(second)
        # Each id as written inside a group and, after all ids of its side, at the end of one.
        self.names = np.array([f"{i}{mark}" for size, end in zip(self.sizes, "|;") for mark in ("," + end)
                               for i in range(size)], object)

    def shared_ends(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in both sequences of the tokens that end at the same byte."""
        ends = [np.cumsum(widths[ids]) for widths, ids in zip(self.widths, (first, second))]
        marked = np.zeros(int(ends[0][-1]) + 1 if len(first) else 1, bool)
        marked[ends[0]] = True
        at_second = np.flatnonzero(marked[ends[1]])
        return np.searchsorted(ends[0], ends[1][at_second]), at_second

    def groups(self, first: np.ndarray, second: np.ndarray, at_first: np.ndarray, at_second: np.ndarray) -> str:
        """Tokens between shared ends as ``a1,a2|b1;a3|b2,b3``."""
        named = np.zeros(len(first) + len(second), np.int64)
        before = (np.concatenate(([0], at_second + 1))[:-1], at_first + 1)  # of the other side, for each group
        start = 0
        for ids, at, others, size in zip((first, second), (at_first, at_second), before, self.sizes):
            names = ids.astype(np.int64) + start
            names[at] += size
            named[np.arange(len(ids)) + np.repeat(others, np.diff(at, prepend=-1))] = names
            start += 2 * size
        return "".join(self.names[named].tolist())[:-1]


def summed(vectors: DataFrame) -> np.ndarray:
    """The sum of the tasks' count vectors (``slice``, ``part``, ``counts``), in rounds of ``FAN_IN``."""
    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c.as_buffer(), np.int64) for c in rows["counts"]], axis=0)
        return pa.table({"slice": rows["slice"][:1], "part": pa.array([rows["part"][0].as_py() // FAN_IN], pa.int64()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    for _ in range(2):
        vectors = vectors.groupBy("slice", F.floor(F.col("part") / FAN_IN)).applyInArrow(add, vectors.schema)
    found: dict[int, np.ndarray] = {}
    # Only for more than FAN_IN * FAN_IN tasks is there more than one row for a slice.
    for row in vectors.orderBy("slice").toLocalIterator():
        found[row["slice"]] = found.get(row["slice"], 0) + np.frombuffer(row["counts"], np.int64)
    return np.concatenate([np.zeros(0, np.int64), *found.values()])


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_column: str = "doc_id") -> DataFrame:
    """How the tokens of two tokenizers line up in each text, and how usual its links are in all of ``docs``.

    The first tokenizer reads a space and the text, the second the text, to which it adds that space itself; strings of
    special tokens are plain text to both. Places where a token of each ends cut a text into ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``; the two tokens that end there are linked. Returns for each row its id, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent of all with its second token,
    ties included), ``count_sum`` (how often the pairs of all its links are linked in ``docs``) and ``groups``. Null and
    empty texts, and those that one tokenizer does not give back byte for byte, have no tokens: zeros and ''. Repeated
    rows count each. Other columns are left out. An empty table gives no rows.
    """
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    id_field = T.StructField(id_column, docs.schema[id_column].dataType)
    token_type = T.StructType([id_field, T.StructField("first", T.BinaryType()), T.StructField("second", T.BinaryType())])
    result_type = T.StructType([id_field, *(T.StructField(c, T.LongType()) for c in numbers),
                                T.StructField("groups", T.StringType())])
    first_tokens, second_tokens = ByteEncoder(byte_vocabulary).token_bytes(), PieceModel(piece_model).raw
    index, size = PerfectHash(linkable_pairs(first_tokens, second_tokens)), len(second_tokens)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = ByteEncoder(byte_vocabulary, special=False)
        second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        for batch in (b[part] for b in batches for part in blocks(b.column(1))):
            rows = []
            for text in batch.column(1).to_pylist():
                ids = second.encode(text, return_type="numpy").astype("<u4") if text else np.zeros(0, "<u4")
                same = text and b"".join(map(second_tokens.__getitem__, ids.tolist())) == (" " + text).encode()
                rows.append((first.encode(" " + text).astype("<u4").tobytes(), ids.tobytes()) if same else (b"", b""))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1))], token_type.names)

    tokens = stored(docs.select(id_column, "text").mapInArrow(tokenize, token_type), "tokens")

    def linked(batches: Iterator[pa.RecordBatch], pair: TokenPair) -> Iterator[tuple]:
        """Each batch, its aligned rows, and the numbers of all their links."""
        for batch in (b[part] for b in batches for part in blocks(b.column("first"))):
            rows, keys = [], [np.zeros(0, np.int64)]
            for ids in zip(*(batch.column(c).to_pylist() for c in ("first", "second"))):
                first, second = (np.frombuffer(i, "<u4") for i in ids)
                rows.append((first, second, *pair.shared_ends(first, second)))
                keys.append(first[rows[-1][2]].astype(np.int64) * size + second[rows[-1][3]])
            yield batch, rows, index.numbers(np.concatenate(keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.keys), np.int64)
        for _, _, links in linked(batches, TokenPair(first_tokens, second_tokens)):
            counts += np.bincount(links, minlength=len(counts))
        slices = [counts[i:i + SLICE].tobytes() for i in range(0, len(counts), SLICE)]
        part = [TaskContext.get().partitionId()] * len(slices)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int64()), pa.array(part, pa.int64()),
                                          pa.array(slices, pa.binary())], ["slice", "part", "counts"])

    counts = summed(tokens.select("first", "second").mapInArrow(count, "slice long, part long, counts binary"))
    if not len(counts):
        return docs.sparkSession.createDataFrame([], result_type)
    highest = np.zeros(size, np.int64)
    np.maximum.at(highest, index.keys % size, counts)
    best = counts == highest[index.keys % size]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(first_tokens, second_tokens)
        for batch, rows, links in linked(batches, pair):
            sizes = [len(row[2]) for row in rows]
            ends = np.cumsum([0, *sizes])
            of_best, of_counts = (np.diff(np.concatenate(([0], np.cumsum(v[links])))[ends]) for v in (best, counts))
            columns = [len(r[0]) for r in rows], [len(r[1]) for r in rows], sizes, sizes, of_best, of_counts
            yield pa.RecordBatch.from_arrays([batch.column(id_column), *(pa.array(c, pa.int64()) for c in columns),
                                              pa.array([pair.groups(*r) for r in rows], pa.string())], result_type.names)

    return tokens.mapInArrow(look_up, result_type)
