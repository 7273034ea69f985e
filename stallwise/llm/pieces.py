"""SentencePiece encoding that knows where every piece comes from, and decoding.

A text is normalised first: at each place the longest entry of the model's character map is replaced, and every character
of the result remembers the byte it came from. Normal text is cut before each space, where no piece can reach across, and
neighbours in such a unit merge best pair first. The ends of the pieces then lead back to bytes of the original text.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from stallwise.llm.common import blocks

SPACE = "▁"
#: Units that a task remembers between blocks of text, and how many characters these may have.
REMEMBERED_UNITS, SHORT_UNIT = 200_000, 64
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class CharacterMap:
    """Replacements of a compiled character map: a double-array trie over UTF-8, and texts that end with a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size:]
        # ASCII characters with no entry of their own, nor one that goes on in ASCII, pass in runs.
        begins = {chr(b): self.child(self.first_child(0), b) for b in range(1, 128)}
        plain = [c for c, node in begins.items() if node is None or not self.units[node] >> 8 & 1 and not any(
            self.child(self.first_child(node), b) for b in range(1, 128))]
        some = "[" + re.escape("".join(plain)) + "]"
        self.run = re.compile(f"{some}+(?={some}|$)" if plain else "(?!)")

    def first_child(self, node: int) -> int:
        """The place from which the children of ``node`` are counted."""
        unit = self.units[node]
        return node ^ (unit >> 10) << (unit >> 6 & 8)

    def child(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, text: str, at: int) -> tuple[int, str] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        node, found = 0, None
        for end in range(at, len(text)):
            for byte in text[end].encode():
                node = self.child(self.first_child(node), byte)
                if node is None:
                    return found
            if self.units[node] >> 8 & 1:
                start = self.units[self.first_child(node)] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start:self.texts.index(b"\0", start)].decode()
        return found

    def replace(self, text: str) -> tuple[str, np.ndarray]:
        """The mapped text, and for each of its characters the number of the character it came from."""
        parts, sources, at = [], [], 0
        while at < len(text):
            if run := self.run.match(text, at):
                size, new = run.end() - at, run.group()
                sources.append(np.arange(at, run.end()))
            else:
                size, new = self.longest(text, at) or (1, text[at])
                sources.append(np.full(len(new), at))
            parts.append(new)
            at += size
        return "".join(parts), np.concatenate([np.zeros(0, np.int64), *sources])


class PieceModel:
    """A byte-fallback BPE model file. Other kinds of model are refused."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            spec = model_format.ModelProto.FromString(f.read())
        kinds = {p.type for p in spec.pieces}
        if spec.trainer_spec.model_type != 2 or BYTE not in kinds or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{path}: only BPE models with byte pieces and without user-defined or unused ones are read")
        rules = spec.normalizer_spec
        if spec.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError(f"{path}: the model must mark spaces and write them before words")
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.strip = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        #: The smaller, the sooner neighbours merge into the piece.
        self.score = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL}
        self.byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == BYTE]
        self.begin, self.end = (next(i for i, p in enumerate(spec.pieces) if p.piece == mark) for mark in ("<s>", "</s>"))
        #: What each id stands for in bytes.
        self.raw = [" ⁇ ".encode() if p.type == UNKNOWN else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                    else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.controls = {i for i, p in enumerate(spec.pieces) if p.type == CONTROL}
        self.words = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.units = re.compile(r"(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.remembered: dict[str, bytes] = {}
        # Pieces are numbered by id, and characters that only stand inside pieces after them; all others are -1.
        known = self.ids | {c: len(spec.pieces) + n for n, c in enumerate(sorted(set("".join(self.ids)) - self.ids.keys()))}
        self.of_character = np.full(0x110000, -1, np.int64)
        for c in filter(lambda piece: len(piece) == 1, known):
            self.of_character[ord(c)] = known[c]
        unions = sorted((p for p in self.ids if len(p) > 1), key=self.score.__getitem__)
        self.unions = np.array([self.ids[p] for p in unions], np.int64)
        self.symbols = len(known) + len(spec.pieces) + 1
        scores = np.array([self.score[p] for p in unions])
        self.score_order = np.append(np.searchsorted(scores, scores), len(unions))
        pairs = {(known[p[:cut]] + 1) * self.symbols + known[p[cut:]] + 1: n for n, p in enumerate(unions)
                 for cut in range(1, len(p)) if p[:cut] in known and p[cut:] in known}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_union = np.array([pairs[key] for key in self.pairs.tolist()], np.int64)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normal text, and the original byte at which each of its characters begins; one more entry is the end."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        begins = np.concatenate(([0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))))
        source = begins
        if self.map:
            text, origin = self.map.replace(text)
            source = np.append(begins[origin], begins[-1])
        if self.strip:
            space = np.frombuffer(text.encode("utf-32-le"), "<u4") == 32
            kept = np.flatnonzero(~(space & np.concatenate(([True], space[:-1]))))
            end = source[-1]
            if len(kept) and space[kept[-1]]:
                kept, end = kept[:-1], source[kept[-1]]
            text, source = "".join(map(text.__getitem__, kept)), np.append(source[kept], end)
        if self.prefix and text:
            text, source = " " + text, np.concatenate((source[:1], source))
        return text.replace(" ", SPACE), source

    def merge_short(self, units: list[str]) -> None:
        """Remember the pieces of short units, which are merged side by side: one pair of each unit in every pass.

        The neighbours whose union has the best score merge first, the leftmost of equals.
        """
        points = np.frombuffer("".join(units).encode("utf-32-le"), "<u4")
        symbols, widths = self.of_character[points], np.ones(len(points), np.int64)
        sizes, unit = np.fromiter(map(len, units), np.int64, len(units)), np.arange(len(units))
        nothing, done = len(self.unions), []
        union = np.append(self.pair_unions(symbols[:-1], symbols[1:]), nothing)
        while len(unit):
            last = np.cumsum(sizes) - 1
            union[last] = nothing
            # The place breaks ties between equal scores.
            order = self.score_order[union] * len(symbols) + np.arange(len(symbols))
            left = np.minimum.reduceat(order, last - sizes + 1) % len(symbols)
            going = union[left] < nothing
            left, of_symbol = left[going], np.repeat(going, sizes)
            done.append((np.repeat(unit[~going], sizes[~going]), symbols[~of_symbol], widths[~of_symbol]))
            symbols[left] = self.unions[union[left]]
            widths[left] += widths[left + 1]
            of_symbol[left + 1] = False
            left = np.cumsum(of_symbol)[left] - 1
            symbols, widths, union = symbols[of_symbol], widths[of_symbol], union[of_symbol]
            sizes, unit = sizes[going] - 1, unit[going]
            # Only the pairs beside a new piece are new.
            for at in (left[left > 0] - 1, left[left < len(symbols) - 1]):
                union[at] = self.pair_unions(symbols[at], symbols[at + 1])
        unit, symbols, widths = (np.concatenate(column) for column in zip(*done))
        symbols[symbols >= len(self.raw)] = -1
        order = np.argsort(unit, kind="stable")
        pairs = np.stack([symbols[order], widths[order]], axis=1).astype("<i4")
        ends = np.cumsum(np.bincount(unit, minlength=len(units)))
        plain = np.minimum.reduceat(pairs[:, 0], np.concatenate(([0], ends[:-1]))) >= 0
        raw = pairs.tobytes()
        for text, start, end, whole in zip(units, [0, *ends.tolist()], ends.tolist(), plain.tolist()):
            self.remembered[text] = raw[8 * start:8 * end] if whole else self.with_bytes(text, pairs[start:end, 1])

    def pair_unions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which of ``unions`` each pair of symbols forms; their number if none."""
        key = (left + 1) * self.symbols + right + 1
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_union[at], len(self.unions))

    def with_bytes(self, unit: str, widths: Iterable[int]) -> bytes:
        """Pieces of a unit cut by ``widths`` as pairs of 32-bit numbers: id and number of characters.

        A character without a piece becomes its bytes, the last of which stands for the character.
        """
        pieces, at = [], 0
        for width in widths:
            symbol = unit[at:at + width]
            at += width
            if symbol in self.ids:
                pieces += self.ids[symbol], width
            else:
                for byte in symbol.encode():
                    pieces += self.byte_ids[byte], 0
                pieces[-1] = 1
        return struct.pack(f"<{len(pieces)}i", *pieces)

    def merge_long(self, unit: str) -> bytes:
        """Pieces of a long unit, whose pairs wait in a heap."""
        symbols, last = list(unit), len(unit)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        waiting: list[tuple[float, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < last:
                union = symbols[left] + symbols[after[left]]
                if union in self.score:
                    heapq.heappush(waiting, (self.score[union], left, len(union)))

        for left in range(last - 1):
            offer(left)
        while waiting:
            _, left, size = heapq.heappop(waiting)
            right = after[left]
            # A pair is out of date if either side has merged since.
            if not symbols[left] or right == last or len(symbols[left]) + len(symbols[right]) != size:
                continue
            symbols[left], symbols[right], after[left] = symbols[left] + symbols[right], "", after[right]
            if after[left] < last:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return self.with_bytes(unit, [len(s) for s in symbols if s])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, and the first and last byte (exclusive) of its UTF-8 form that each stands for."""
        normal = [self.normalise(text) for text in texts]
        units = [self.units.findall(text) for text, _ in normal]
        if len(self.remembered) >= REMEMBERED_UNITS:
            self.remembered.clear()
        unseen = set(chain.from_iterable(units)).difference(self.remembered)
        if short := [u for u in unseen if len(u) <= SHORT_UNIT]:
            self.merge_short(short)
        long = {u: self.merge_long(u) for u in unseen if len(u) > SHORT_UNIT}
        known = self.remembered | long if long else self.remembered
        for (_, source), found in zip(normal, units):
            pieces = np.frombuffer(b"".join(map(known.__getitem__, found)), "<i4").reshape(-1, 2)
            ends = np.cumsum(pieces[:, 1])
            # The bytes of one character but the last are empty places where it begins.
            yield pieces[:, 0], source[ends - pieces[:, 1]], source[ends]

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``. Bytes that are no UTF-8 each become U+FFFD; the space before the first word goes."""
        parts, start = [], 0
        stops = [] if self.controls.isdisjoint(ids) else [at for at, i in enumerate(ids) if i in self.controls]
        for stop in [*stops, len(ids)]:  # bytes on two sides of a control id never make a character together
            parts.append(b"".join(map(self.raw.__getitem__, ids[start:stop])).decode(errors="surrogateescape"))
            start = stop + 1
        text = re.sub("[\udc80-\udcff]", "\ufffd", "".join(parts))
        gone = 0
        for i in ids if self.prefix or self.strip else ():
            if i not in self.controls:
                gone += i in self.words
                if not self.strip or i not in self.words or self.raw[i] != b" ":  # lone spaces before the first word all go
                    break
        return text[gone:]


def encode_pieces(text: Column, model: str) -> Column:
    """Pieces of each text under the SentencePiece file ``model``, between its begin and end ids.

    A struct of ``ids`` (little-endian unsigned 32-bit numbers), the arrays ``starts`` and ``ends`` (the bytes of the UTF-8
    text that each id stands for), and ``back``, the text that the ids decode to. Begin and end ids and inner bytes of a character stand for empty places. Null
    and empty texts have only the begin and end ids. Texts may be of any length.
    """
    kinds = {"ids": pa.binary(), "starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32()), "back": pa.string()}

    @F.arrow_udf("struct<ids: binary, starts: array<int>, ends: array<int>, back: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(model)
        for batch in (b[part] for b in batches for part in blocks(b)):
            texts, rows = [t or "" for t in batch.to_pylist()], []
            for text, (ids, starts, ends) in zip(texts, pieces.encode(texts)):
                ids = np.concatenate(([pieces.begin], ids, [pieces.end]))
                last = len(text.encode())
                rows.append((ids.astype("<u4").tobytes(), np.concatenate(([0], starts, [last])),
                             np.concatenate(([0], ends, [last])), pieces.decode(ids.tolist())))
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of each binary of little-endian unsigned 32-bit ids under the SentencePiece file ``model``; null stays null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(model)
        for batch in batches:
            yield pa.array([None if raw is None else pieces.decode(np.frombuffer(raw, "<u4").tolist())
                            for raw in batch.to_pylist()], pa.string())

    return decode(ids)
