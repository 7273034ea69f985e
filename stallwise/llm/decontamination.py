"""Benchmark decontamination with a stored positional index of the training corpus.

The corpus is indexed in segments. A segment is one row: its distinct words, and for each of them the increasing
positions at which it stands. A phrase is looked up in a segment from its rarest word: each posting of that word
proposes a start, and the postings of the other words, moved back by their place in the phrase, must hold it too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.common import stored

#: Bytes of text in a segment (a longer document has a segment to itself) and of queries that are sent out at once.
SEGMENT_BYTES = 8_000_000
QUERY_BYTES = 64_000_000
#: Starts that are checked together.
CANDIDATES = 2_000_000
#: A-Z become a-z; other ASCII characters than letters and digits separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def index_documents(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Store the positional index of ``docs.text``, one row per segment, and return it.

    ``ids`` and ``ends`` give the documents of a segment and where their words end; ``words``, ``word_ends`` and
    ``gaps`` the postings (steps between positions, 32-bit). Null and empty texts are documents without words.
    """
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("ids", T.ArrayType(docs.schema[id_column].dataType)), 
        T.StructField("ends", T.BinaryType()), T.StructField("words", T.ArrayType(T.BinaryType())),
        T.StructField("word_ends", T.BinaryType()), T.StructField("gaps", T.BinaryType())])

    def segment(number: int, ids: list, ends: list[int], words: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
        coded = pa.array(words, pa.binary()).dictionary_encode()
        codes = coded.indices.to_numpy()
        positions = np.argsort(codes, kind="stable").astype(np.int32)
        word_ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[word_ends[:-1]] = positions[word_ends[:-1]]
        pack = lambda a: pa.array([a.astype("<i4").tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([ids], pa.list_(id_type)), pack(np.array(ends, np.int64)),
             pa.array([coded.dictionary.to_pylist()], pa.list_(pa.binary())), pack(word_ends), pack(gaps)],
            schema.names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, ends, words, size, id_type = [], [], [], 0, None
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                ids.append(doc.as_py())
                words += words_of(text)
                ends.append(len(words))
                size += len(text or "")
                if size >= SEGMENT_BYTES:
                    yield segment(number, ids, ends, words, id_type)
                    number += 1
                    ids, ends, words, size = [], [], [], 0
        if ids:
            yield segment(number, ids, ends, words, id_type)

    return stored(docs.select(id_column, "text").mapInArrow(build, schema), "positional-index")


class Segment:
    """One segment's postings, ready for lookups."""

    def __init__(self, words: list[bytes], word_ends: np.ndarray, gaps: np.ndarray, ends: np.ndarray):
        self.code = {w: i for i, w in enumerate(words)}
        self.sizes = np.diff(word_ends, prepend=0)
        self.first = word_ends - self.sizes
        steps = gaps.astype(np.int64)
        total = np.cumsum(steps)
        before = np.where(self.first > 0, total[self.first - 1], 0) if len(gaps) else self.first
        self.positions = total - np.repeat(before, self.sizes)
        self.span = int(ends[-1]) + 1 if len(ends) else 1
        self.keys = np.repeat(np.arange(len(words)), self.sizes) * self.span + self.positions
        self.ends = ends

    def find(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which phrase (rows of word codes, -1 unknown) stands where: row, first and last position of each match.

        With ``slop`` above 0, each word may stand that many positions before or after its place in the phrase, counted
        from the phrase's rarest word.
        """
        rows = np.flatnonzero((phrases >= 0).all(axis=1))
        sizes = self.sizes[phrases[rows]]
        order = np.argsort(sizes, axis=1, kind="stable")
        n = np.take_along_axis(sizes, order[:, :1], axis=1)[:, 0] if len(rows) else np.zeros(0, np.int64)
        found = [(np.zeros(0, np.int64),) * 3]
        cut = np.flatnonzero(np.diff(np.cumsum(n) // CANDIDATES, prepend=0)) if len(rows) else []
        for part in np.split(np.arange(len(rows)), cut):
            if len(part):
                found.append(self._intersect(phrases, rows[part], order[part], n[part], slop))
        return tuple(map(np.concatenate, zip(*found)))

    def _intersect(self, phrases, rows, order, n, slop):
        of = np.repeat(np.arange(len(rows)), n)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        at = self.positions[self.first[phrases[rows, order[:, 0]]][of] + nth]
        start, low, high = at - order[of, 0], at, at
        for k in range(1, phrases.shape[1]):
            place = order[of, k]
            base = phrases[rows[of], place] * self.span
            least = np.maximum(start + place - slop, 0)
            i = np.minimum(np.searchsorted(self.keys, base + least), len(self.keys) - 1)
            at = self.keys[i] - base
            ok = (at >= least) & (at <= start + place + slop) & (start + place + slop >= 0)
            of, start = of[ok], start[ok]
            low, high = np.minimum(low[ok], at[ok]), np.maximum(high[ok], at[ok])
        same = np.searchsorted(self.ends, low, "right") == np.searchsorted(self.ends, high, "right")
        return rows[of[same]], low[same], high[same]


def windows_of(words: list[bytes], size: int) -> list[list[bytes]]:
    """All windows of ``size`` consecutive words; the whole sequence if it is shorter."""
    return [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []


def search_index(index: DataFrame, items: DataFrame, window: int = 13, slop: int = 0,
                 id_column: str = "doc_id") -> DataFrame:
    """Find every window of ``items.text`` (``items.item_id`` names it) in the indexed documents.

    Returns one row per document: its id, ``n_words``, ``hits`` (positions of its words inside any match) and ``items``
    (ids, as strings, of the items that match). Items without an id count in ``hits`` only, items without words match
    nothing. Items are sent to the segments in blocks of bounded size, so their number is not limited.
    """
    spark = index.sparkSession
    items = items.where("text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = size // QUERY_BYTES + 1
    id_type = index.schema["ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("place", T.IntegerType()),
        T.StructField(id_column, id_type), T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.IntegerType())), T.StructField("items", T.ArrayType(T.StringType()))])

    def search(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, phrases = block.value
            ints = lambda cell: np.frombuffer(cell.as_py(), "<i4").astype(np.int64)
            for batch in batches:
                for number, ids, ends, words, word_ends, gaps in zip(*batch.columns):
                    ends = ints(ends)
                    part = Segment(words.as_py(), ints(word_ends), ints(gaps), ends)
                    codes = np.array([part.code.get(w, -1) for w in vocabulary], np.int64)
                    starts = np.concatenate(([0], ends[:-1]))
                    hits, names = [set() for _ in ends], [set() for _ in ends]
                    for owners, rows in phrases:
                        for row, low, high in zip(*(a.tolist() for a in part.find(codes[rows], slop))):
                            doc = int(np.searchsorted(ends, low, "right"))
                            hits[doc].update(range(low - int(starts[doc]), high + 1 - int(starts[doc])))
                            if owners[row] is not None:
                                names[doc].add(owners[row])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number.as_py()] * len(ends), pa.int64()), pa.array(range(len(ends)), pa.int32()),
                        ids.values, pa.array(ends - starts, pa.int64()),
                        pa.array(map(sorted, hits), pa.list_(pa.int32())),
                        pa.array(map(sorted, names), pa.list_(pa.string()))], schema.names)
        return run

    results = []
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        vocabulary: dict[bytes, int] = {}
        by_size: dict[int, tuple[list, list]] = {}
        for item in rows:
            for phrase in windows_of(words_of(item.text), window):
                owners, coded = by_size.setdefault(len(phrase), ([], []))
                owners.append(item.item_id)
                coded.append([vocabulary.setdefault(w, len(vocabulary)) for w in phrase])
        block = spark.sparkContext.broadcast((list(vocabulary), [(o, np.array(c)) for o, c in by_size.values()]))
        results.append(index.mapInArrow(search(block), schema))
    if n_blocks > 1:
        merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        results = [reduce(DataFrame.union, results).groupBy("segment", "place").agg(
            F.first(id_column).alias(id_column), F.first("n_words").alias("n_words"), merged("hits"), merged("items"))]
    return results[0].select(id_column, "n_words", "hits", "items")
