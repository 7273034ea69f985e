"""Language, tokens, packing and quality against libraries, brute force and held-out texts. All texts are made up."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stallwise.llm import language_id, packing, quality, token_counts

ODD_TEXTS = [None, "", " ", "\n\n a  b ", "don't 123abc ½²", "é ü 漢字 🙂", "<|endoftext|>x<|endoftext|>", "aaaaaaaaaaa" * 50,
             "tab\t\x1c\x1f mix\u00a0\u2003z", "x" * 3000]


def library_ids(vocabulary):
    coder = Tokenizer.from_file(vocabulary)
    return lambda text: coder.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.characters(codec="utf-8"), max_size=40))
def test_any_text_counts_as_the_library_does(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    test_any_text_counts_as_the_library_does.table = table = getattr(
        test_any_text_counts_as_the_library_does, "table", None) or (token_counts.MergeTable(path), library_ids(path))
    assert table[0].count_texts([text])[0] == len(table[1](text))


def test_token_counts_of_odd_texts(table, vocabulary):
    rows = table("id int, text string, n int", *[(i, t, 0) for i, t in enumerate(ODD_TEXTS)])
    got = {r.id: r.tokens for r in rows.withColumn("tokens", token_counts.token_count(F.col("text"), vocabulary)).collect()}
    ids = library_ids(vocabulary)
    assert got == {i: len(ids(t)) for i, t in enumerate(ODD_TEXTS)}
    assert rows.limit(0).select(token_counts.token_count(F.col("text"), vocabulary)).collect() == []


def test_long_text_is_counted_in_blocks(vocabulary, monkeypatch):
    text = "one two  three\n\nfour! " * 200
    whole = token_counts.MergeTable(vocabulary).count_texts([text])[0]
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 50)
    assert token_counts.MergeTable(vocabulary).count_texts([text])[0] == whole == len(library_ids(vocabulary)(text))


def test_packing_keeps_every_token_once(table, vocabulary):
    dice = random.Random(3)
    texts = ODD_TEXTS + ["word " * dice.randint(0, 700) for _ in range(60)] + ["same text here"] * 20
    docs = table("doc_id int, text string, offset string", *[(i, t, "x") for i, t in enumerate(texts)], (None, "no id", "y"))
    pieces = packing.pack_documents(docs.coalesce(2), vocabulary, capacity=256).collect()
    assert packing.pack_documents(docs.limit(0), vocabulary).collect() == []
    coder, whole, sequences = library_ids(vocabulary), {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        whole.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc, text in [*enumerate(texts), (None, "no id")]:
        ids = [i for _, part, _ in sorted(whole[doc]) for i in part]
        assert ids == coder(text) + [1]
        assert {n for _, _, n in whole[doc]} == {len(ids)}
    lengths = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        lengths.append(end)
    assert all(n == 256 or n & n - 1 == 0 and n < 256 for n in lengths)


def test_least_slack_matches_trying_all_fills():
    dice = random.Random(5)
    for _ in range(200):
        counts = {dice.randint(1, 30): dice.randint(1, 4) for _ in range(dice.randint(1, 6))}
        sums = {0}
        longest = max(counts)
        for n, k in counts.items():
            sums = {s + n * i for s in sums for i in range(k + 1 - (n == longest))}
        chosen = packing.least_slack(counts, 40)
        assert all(0 < k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(longest + s for s in sums if longest + s <= 40)


def test_language_of_unseen_texts(table):
    words = {"en": "the house and with water thing where", "de": "das haus und mit wasser ding wohin",
             "it": "la casa con acqua cosa dove sono"}
    dice = random.Random(1)
    text = lambda lang: " ".join(dice.choices(words[lang].split(), k=12))
    known = table("text string, lang string, score int", *[(text(x), x, 1) for x in words for _ in range(20)],
                  (None, "en", 1), ("", "de", 1), ("lost", None, 1))
    model = language_id.fit_language_model(known)
    new = table("text string, want string", *[(text(x), x) for x in words], (None, "und"), ("", "und"), ("12 ½ !!", "und"),
                ("Wassers", "de"), ("häuser wässrig", "de"), (text("it") * 2000, "it"))
    got = new.select("want", language_id.identify_language(F.col("text"), model).alias("f")).collect()
    assert [r.f.lang_pred for r in got] == [r.want for r in got]
    assert all(0 <= r.f.score <= 1 for r in got)
    empty = language_id.fit_language_model(known.limit(0))
    assert empty.predict("the house") == ("und", 0.0)


def test_documents_without_any_language_label_are_kept(spark, table):
    docs = table("doc_id int, lang string, text string", (1, None, "Some words"), (2, None, "12 !"), (3, None, None),
                 (4, None, "7 \u00e9"), (5, "en", None))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_quality_of_unseen_texts(table):
    dice = random.Random(2)
    good = lambda: " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(40))
    bad = lambda: " ".join("".join(dice.choices("ABC#!", k=5)) for _ in range(40))
    texts = [(i, good() if i % 4 else bad(), int(bool(i % 4))) for i in range(400)]
    docs = table("doc_id long, text string, quality string", *[(i, t, "z") for i, t, _ in texts], (None, None, None))
    labels = table("doc_id long, quality int", *[(i, q) for i, _, q in texts if i % 3 == 0], (None, 1), (5000, None))
    model = quality.fit_quality_model(docs, labels)
    new = table("text string, want boolean", (good(), True), (bad(), False), (good(), True), (bad(), False))
    assert all((r.s >= 0.7) == r.want for r in new.select(
        "want", quality.quality_score(F.col("text"), model).alias("s")).collect())
    odd = table("text string", (None,), ("",), (good() * 3000,)).select(
        quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert quality.fit_quality_model(docs, labels.limit(0)) is None
    assert docs.limit(1).select(quality.quality_score(F.col("text"), None).alias("s")).first().s == 0.5


def test_crc_is_that_of_the_ids(table, vocabulary):
    piece = packing.pack_documents(table("doc_id int, text string", (1, "hello")), vocabulary).select(
        "ids", F.crc32("ids").alias("crc")).first()
    assert piece.crc == zlib.crc32(bytes(piece.ids))
