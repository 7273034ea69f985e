"""Packing token sequences into fixed windows with minimum bin slack.

Each task packs the documents it reads, so nothing is shuffled and a lost task is simply run again. Whole windows are
cut from long documents at once. What remains of each document waits in a pool; a window takes the longest waiting
piece and the multiset of others that leaves the least slack, found by subset-sum over a bitset. If some slack is left,
one more piece is cut to fill it. The last tokens of a task, fewer than a window, are laid out in sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stallwise.llm.token_counts import PRE_TOKENS, byte_characters, text_blocks

#: Tokens that wait in a task for a fitting window, and pieces sent on at once.
POOL_WINDOWS = 512
BATCH_PIECES = 2_000
LONG_SPACE = 100_000
SPACES = regex.compile(r"\s{%d}" % LONG_SPACE)


class ByteEncoder:
    """Ids of a byte-level BPE file, by the faster of two public encoders; both give the same ids.

    Strings of special tokens in a text are their own token, or plain text if ``special`` is false.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = {c: b for b, c in byte_characters().items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(map(to_byte.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items()
                      if piece not in self.special}
        self.fast = tiktoken.Encoding("corpus", pat_str=PRE_TOKENS.pattern, mergeable_ranks=self.ranks,
                                      special_tokens=self.special)
        self.allowed = "all" if special else set()
        self.path, self.other = path, None

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        tokens = {i: t for t, i in self.ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        return [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_SPACE and SPACES.search(text):  # more white space in a row than the fast one can take
            if self.other is None:
                self.other = tokenizers.Tokenizer.from_file(self.path)
                self.other.encode_special_tokens = not self.allowed
            return np.array(self.other.encode(text, add_special_tokens=False).ids, np.uint32)
        parts = [self.fast.encode_to_numpy(b, allowed_special=self.allowed, disallowed_special=())
                 for b in text_blocks(text)]
        return np.concatenate([np.zeros(0, np.uint32), *parts])


def least_slack(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window best, the longest piece being one of them.

    Bit n of ``reach`` says that some multiset adds up to n. Each step allows up to ``take`` more pieces of a length;
    going back over the steps finds one multiset for the highest bit.
    """
    longest = max(counts)
    reach, steps = 1 << longest, []
    within = (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, take = counts[length] - (length == longest), 1
        while left > 0 and length * take <= capacity - longest and not reach >> capacity & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & within
            left, take = left - take, take * 2
        if reach >> capacity & 1:
            break
    fill, chosen = reach.bit_length() - 1, defaultdict(int, {longest: 1})
    for length, take, before in reversed(steps):
        if not before >> fill & 1:
            chosen[length] += take
            fill -= length * take
    return dict(chosen)


class Packer:
    """Lays pieces (document, start, ids, document's tokens) into numbered sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = defaultdict(list)
        self.waiting, self.done = 0, []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self.close([(doc, start, ids[start:start + self.capacity], len(ids))])
        if whole < len(ids):
            self.wait((doc, whole, ids[whole:], len(ids)))
        if self.waiting >= POOL_WINDOWS * self.capacity:
            self.fill(down_to=POOL_WINDOWS * self.capacity // 2)

    def wait(self, piece: tuple) -> None:
        self.pool[len(piece[2])].append(piece)
        self.waiting += len(piece[2])

    def take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= length
        return piece

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def cut(self, length: int, size: int) -> tuple:
        """The first ``size`` ids of a waiting piece; the others wait on."""
        doc, start, ids, total = self.take(length)
        if size < length:
            self.wait((doc, start + size, ids[size:], total))
        return doc, start, ids[:size], total

    def fill(self, down_to: int) -> None:
        while self.waiting >= max(down_to, self.capacity):
            chosen = least_slack({n: len(p) for n, p in self.pool.items()}, self.capacity)
            slack = self.capacity - sum(n * k for n, k in chosen.items())
            for _ in range(min(len(self.pool[n]) // k for n, k in chosen.items()) if not slack else 1):
                window = [self.take(n) for n, k in chosen.items() for _ in range(k)]
                if slack:
                    window.append(self.cut(max(self.pool), slack))
                self.close(window)

    def finish(self) -> None:
        self.fill(down_to=0)
        while self.waiting:
            room, window = 1 << self.waiting.bit_length() - 1, []
            while room:
                length = max(self.pool)
                window.append(self.cut(length, min(room, length)))
                room -= len(window[-1][2])
            self.close(window)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id") -> DataFrame:
    """Pieces of ``docs.text`` laid into sequences of at most ``capacity`` tokens.

    One row per piece: the document's id, ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every document ends
    with ``end_id``, so null and empty texts are one token long. Ids may be null or repeated: each row is packed as a
    document of its own. Other columns are left out. An empty table gives no rows.
    """
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteEncoder(vocabulary)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        id_type = None

        def ready() -> pa.RecordBatch:
            columns = list(zip(*packer.done))
            packer.done = []
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc.as_py(), np.append(coder.encode(text.as_py() or ""), end_id).astype("<u4"))
                if len(packer.done) >= BATCH_PIECES:
                    yield ready()
        packer.finish()
        if packer.done:
            yield ready()

    return docs.select(id_column, "text").mapInArrow(pack, schema)
