"""Language identification: known words first, then ever shorter character n-grams.

A word of the vocabulary adds its log frequency in each language. Any other word is scored by the longest of its
character n-grams that are known, down to single characters. The language with the highest sum wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.common import sampled

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
#: Texts are read in blocks, so that a very long one needs no more memory.
BLOCK_CHARS = 1_000_000
REMEMBERED_WORDS = 200_000
SMOOTHING = 0.1


def gram_rows(words: DataFrame) -> DataFrame:
    """A row for every character n-gram of every word (``piece``) with a space at both ends."""
    marked = F.concat(F.lit(" "), "piece", F.lit(" "))
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.length("marked"), F.lit(LONGEST_GRAM))))
    starts = F.explode(F.sequence(F.lit(1), F.length("marked") - F.col("size") + 1))
    return (words.select("lang", "n", marked.alias("marked")).select("*", sizes.alias("size"))
            .select("*", starts.alias("at"))
            .select("lang", "size", F.substring("marked", F.col("at"), F.col("size")).alias("piece"), "n"))


@dataclass
class LanguageModel:
    """Where each known word and character n-gram has its log frequencies by language; the fit bounds their number."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    remembered: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def known_pieces(self, word: str) -> list[int]:
        """The word itself if it is known, else its longest known n-grams, all of one length."""
        if word in self.words:
            return [self.words[word]]
        marked, grams = f" {word} ", self.grams
        for size in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            if found := [grams[g] for i in range(len(marked) - size + 1) if (g := marked[i:i + size]) in grams]:
                return found
        return []

    def remember(self, words: set[str]) -> None:
        """Score new words: each is the mean of its known pieces, or says nothing if it has none."""
        if self.scores is None or len(self.remembered) + len(words) > len(self.scores):
            self.remembered.clear()
            self.scores = np.zeros((max(REMEMBERED_WORDS, len(words)), len(self.languages)))
        new = [w for w in words if w not in self.remembered]
        pieces = [self.known_pieces(w) for w in new]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        rows = np.arange(len(self.remembered), len(self.remembered) + len(new))
        self.remembered.update(zip(new, rows.tolist()))
        self.scores[rows] = 0
        if some := sizes[sizes > 0].tolist():
            flat = np.fromiter(chain.from_iterable(pieces), np.int64, sum(some))
            sums = np.add.reduceat(self.table[flat], np.cumsum([0, *some[:-1]]), axis=0)
            self.scores[rows[sizes > 0]] = sums / np.array(some)[:, None]

    def text_scores(self, text: str) -> tuple[np.ndarray, int]:
        """Summed log frequencies of a text's words, and how many words it has."""
        total, n = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), BLOCK_CHARS):
            words = WORDS.findall(text[start:start + BLOCK_CHARS].lower())
            self.remember(set(words))
            rows = np.fromiter(map(self.remembered.__getitem__, words), np.int64, len(words))
            total += self.scores[rows].sum(axis=0)
            n += len(words)
        return total, n

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNDETERMINED, 0.0
        total, n = self.text_scores(text)
        odds = np.exp((total - total.max()) / max(n, 1) ** 0.5)  # words of one text are not independent evidence
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(docs: DataFrame, sample_rows: int = 2_000, vocabulary: int = 20_000,
                       grams: int = 20_000) -> LanguageModel:
    """Learn from ``docs.text`` and ``docs.lang``; rows without either are left out.

    About ``sample_rows`` documents of each language are read, chosen by a hash of id (if there is one) and text, so that
    copies of one text are not chosen all together; the same ones in every run. The model keeps
    the ``vocabulary`` commonest words and the ``grams`` commonest n-grams of each length and language.
    """
    labelled = docs.where("lang is not null and text is not null")
    rows = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns])
    chosen = F.lit(False)
    for lang in languages:
        chosen = chosen | (F.col("lang") == lang) & sampled(key, sample_rows, rows[lang])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter[str]] = defaultdict(Counter)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[lang].update(WORDS.findall(text.lower()))
            for lang, of_word in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(of_word), pa.string()), pa.array([0] * len(of_word), pa.int32()),
                     pa.array(of_word.keys(), pa.string()), pa.array(of_word.values(), pa.int64())],
                    ["lang", "size", "piece", "n"])

    schema = "lang string, size int, piece string, n long"
    add_up = lambda df: df.groupBy("lang", "size", "piece").agg(F.sum("n").alias("n"))
    words = add_up(labelled.where(chosen).select("lang", "text").mapInArrow(count_words, schema)).checkpoint()
    counts = words.union(add_up(gram_rows(words))).checkpoint()
    commonest = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "piece")
    known = (counts.withColumn("place", F.row_number().over(commonest))
             .where(F.col("place") <= F.when(F.col("size") == 0, vocabulary).otherwise(grams))
             .select("size", "piece").distinct())
    rows = counts.join(known, ["size", "piece"]).toArrow().to_pandas()
    table = (rows.pivot_table(index=["size", "piece"], columns="lang", values="n", aggfunc="sum", fill_value=0)
             .reindex(columns=languages, fill_value=0) + SMOOTHING).astype(float)
    if len(table):
        table = np.log(table / table.groupby(level="size").transform("sum"))
    place = {key: i for i, key in enumerate(table.index)}
    return LanguageModel(languages, {p: i for (size, p), i in place.items() if size == 0},
                         {p: i for (size, p), i in place.items() if size > 0}, table.to_numpy(float))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of the most likely language of each text and its share of the evidence (0 to 1).

    Null text, text without a letter, and any text under a model without languages give ``und`` and 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
