"""Exact token counts of a byte-level BPE vocabulary, merged in numpy.

Pre-tokens of a block of text are held as one ragged array of symbols. In every pass each pre-token finds its
lowest-ranked pair of neighbours and all its occurrences merge at once, in all pre-tokens together. What is left when
no pair has a rank is the number of tokens. A very long pre-token keeps a list of the places of each rank, so that a pass
touches only what it merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family cut text before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A cut before white space that follows other text never splits a pre-token.
SAFE_CUT = regex.compile(r"(?<=\S)\s")
BLOCK_CHARS = 1_000_000
REMEMBERED_WORDS = 300_000
#: Characters from which a pre-token is merged by lists of places.
LONG_WORD = 1_000
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeTable:
    """Ranks of symbol pairs, looked up for whole arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        self.of_byte = np.array([vocab[c] for _, c in sorted(byte_characters().items())], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.remembered: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NO_RANK)

    def count_symbols(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token; none may be empty."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        result, word = np.zeros(len(raw), np.int64), np.arange(len(raw))
        while len(word):
            first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
            rank[first + sizes - 1] = NO_RANK  # the last symbol of a word has no right neighbour
            lowest = np.minimum.reduceat(rank, first)
            going = lowest < NO_RANK
            result[word[~going]] = sizes[~going]
            of_symbol = np.repeat(np.arange(len(word)), sizes)
            hit = (rank < NO_RANK) & (rank == lowest[of_symbol])
            # In a row of overlapping hits, such as "aaaa", every other one merges, from the left.
            index = np.arange(len(hit))
            row_start = np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), index, 0))
            hit &= (index - row_start) % 2 == 0
            symbols = np.where(hit, self.merged[np.where(hit, rank, 0)], symbols)
            stays = ~np.concatenate(([False], hit[:-1])) & going[of_symbol]
            sizes = np.add.reduceat(stays.astype(np.int64), first)[going]
            symbols, word = symbols[stays], word[going]
        return result

    def count_long(self, word: str) -> int:
        """Tokens of one long pre-token."""
        symbols = self.of_byte[np.frombuffer(word.encode("utf-8", "replace"), np.uint8)]
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def rank_pairs(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            left = left[left >= 0]
            left = left[after[left] < size]
            return left, self.ranks(symbols[left], symbols[after[left]])

        def offer(left: np.ndarray) -> None:
            left, ranks = rank_pairs(left)
            left, ranks = left[ranks < NO_RANK], ranks[ranks < NO_RANK]
            order = np.argsort(ranks, kind="stable")
            ends = np.flatnonzero(np.diff(ranks[order], append=-1)) + 1
            for start, end in zip([0, *ends[:-1]], ends):
                rank = int(ranks[order[start]])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(left[order[start:end]])

        offer(np.arange(size))
        while waiting:
            rank = heapq.heappop(waiting)
            left = np.unique(np.concatenate(places.pop(rank)))
            left, ranks = rank_pairs(left[symbols[left] >= 0])
            left = left[ranks == rank]  # others have merged since
            # In a row of overlapping pairs every other one merges, from the left.
            index = np.arange(len(left))
            goes_on = np.concatenate(([False], after[left[:-1]] == left[1:]))[:len(left)]
            left = left[(index - np.maximum.accumulate(np.where(goes_on, 0, index))) % 2 == 0]
            right = after[left]
            symbols[left], symbols[right] = self.merged[rank], -1
            after[left] = after[right]
            inner = after[left] < size
            before[after[left][inner]] = left[inner]
            offer(np.unique(np.concatenate((before[left], left))))
        return int((symbols >= 0).sum())

    def count_texts(self, texts: Iterable[str | None]) -> np.ndarray:
        """Tokens of each text. Pre-tokens are merged together for many short texts, or for one block of a long one."""
        totals, held, held_chars = [], [], 0
        for row, text in enumerate(texts):
            parts = [text or ""]
            for mark in self.special:
                parts = [p for part in parts for p in part.split(mark)]
            totals.append(len(parts) - 1)
            for block in (b for part in parts for b in text_blocks(part)):
                held.append((row, PRE_TOKENS.findall(block)))
                held_chars += len(block)
                if held_chars > BLOCK_CHARS:
                    self._add(held, totals)
                    held, held_chars = [], 0
        self._add(held, totals)
        return np.array(totals, np.int64)

    def _add(self, held: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self.remembered) > REMEMBERED_WORDS:
            self.remembered.clear()
        if unseen := list({w for _, words in held for w in words if w not in self.remembered}):
            short = [w for w in unseen if len(w) <= LONG_WORD]
            self.remembered.update(zip(short, self.count_symbols(short).tolist()))
            self.remembered.update((w, self.count_long(w)) for w in unseen if len(w) > LONG_WORD)
        for row, words in held:
            totals[row] += sum(map(self.remembered.__getitem__, words))


def text_blocks(text: str) -> Iterator[str]:
    """``text`` in blocks of about ``BLOCK_CHARS`` that are tokenized independently."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (cut := SAFE_CUT.search(text, start + BLOCK_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens (long) of each text under the BPE file ``vocabulary``; null and empty text count 0.

    Special strings of the vocabulary count as one token each; nothing is added, cut or padded. Memory is bounded by
    a block of text and the longest single pre-token, whatever the length of the text.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = MergeTable(vocabulary)
        for texts in batches:
            yield pd.Series(table.count_texts(texts))

    return count(text)
