"""Columns of the corpus jobs, calculated again in plain Python, and the whole pipeline. All texts are made up."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from stallwise.llm import neighbours, queries, quoting, token_counts

DICE = random.Random(8)
ENGLISH = "the of and to in that was with his for it not are but from have they which one you were all her she there".split()
FRENCH = "le de la et les des en un du une que est pour qui dans par plus pas au sur ne se sont avec il ce ont ses".split()


def prose(words, n):
    return " ".join(DICE.choice(words) + DICE.choice(["", "", "s", "t"]) for _ in range(n))


PASSAGE, EXAM = prose(ENGLISH, 70), prose(ENGLISH, 20)
TEXTS = {1: (prose(ENGLISH, 200), "en"), 2: (prose(FRENCH, 200), "fr"), 3: (None, None), 4: ("", "en"), 5: ("12 34", None),
         6: (prose(ENGLISH, 90) + " " + PASSAGE, "en"), 7: (PASSAGE + " " + prose(ENGLISH, 90), "en"),
         8: (prose(ENGLISH, 30) + " " + EXAM.upper(), "en"), 9: (prose(FRENCH, 3000), "fr")}
TEXTS |= {20 + i: (TEXTS[1][0], "en") for i in range(5)}
TEXTS |= {40 + i: (prose(words, 60), lang) for i, (words, lang) in enumerate([(ENGLISH, "en"), (FRENCH, "fr")] * 10)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # Extra columns bear names that the stages use inside.
    rows = [(i, t, lang, "web", len(t or ""), "x", 1) for i, (t, lang) in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, _text int"
                          ).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("exam", EXAM), ("none", None), ("other", prose(FRENCH, 15))], "item_id string, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")
    return path


def sha(raw):
    return hashlib.sha256(raw).hexdigest()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_languages(spark, folder):
    for i, row in by_id(queries.document_languages(spark, folder)).items():
        text, lang = TEXTS[i]
        assert row.held_out == held_out(i) and 0 <= row.score <= 1
        assert row.lang_pred == (lang if text and re.search("[a-z]", text) else "und"), i


def test_contamination(spark, folder):
    for i, row in by_id(queries.benchmark_contamination(spark, folder)).items():
        words = (TEXTS[i][0] or "").split()
        assert row.n_words == len(words)
        assert (row.n_hit, row.n_items, row.contaminated) == ((20, 1, True) if i == 8 else (0, 0, False))
        assert row.items_sha256 == sha(b"exam" if i == 8 else b"")


def test_fingerprints(spark, folder):
    got = by_id(queries.document_near_duplicates(spark, folder))
    for i, row in got.items():
        words = re.findall(r"[^\x20\x09-\x0d]+", (TEXTS[i][0] or "").lower())
        grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        assert row.fingerprint == f"{sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)):016x}"
    assert {got[i].component_id for i in (1, 20, 21, 22, 23, 24)} == {1} and got[4].component_id == 3


def test_token_counts_and_packing(spark, folder, vocabulary):
    coder = Tokenizer.from_file(vocabulary)
    ids = {i: coder.encode(t or "", add_special_tokens=False).ids for i, (t, _) in TEXTS.items()}
    for i, row in by_id(queries.document_token_counts(spark, folder)).items():
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((TEXTS[i][0] or "").encode()), len(ids[i]), len(ids[i]) > 512)
    seen = dict.fromkeys(TEXTS, 0)
    for piece in queries.packed_documents(spark, folder).collect():
        whole = ids[piece.doc_id] + [1]
        part = np.array(whole[piece.start:piece.start + piece.length], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (zlib.crc32(part.tobytes()), len(whole))
        seen[piece.doc_id] += len(part)
    assert seen == {i: len(t) + 1 for i, t in ids.items()}


def test_repeated_passages(spark, folder):
    raw = {i: (t or "").encode() for i, (t, _) in TEXTS.items()}
    times = {}
    for text in raw.values():
        for at in range(len(text) - 199):
            times[text[at:at + 200]] = times.get(text[at:at + 200], 0) + 1
    for i, row in by_id(queries.repeated_passages(spark, folder)).items():
        gone = np.zeros(len(raw[i]), bool)
        for at in range(len(raw[i]) - 199):
            if times[raw[i][at:at + 200]] > 1:
                gone[at:at + 200] = True
        kept = np.frombuffer(raw[i], np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(raw[i]), int(gone.sum()), sha(kept))


def test_every_stage_does_its_work(spark, folder):
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        ids[name] = {r.doc_id: r for r in docs.collect()}
    every = set(TEXTS)
    assert set(ids["language"]) == every - {3, 4, 5}
    assert set(ids["near_duplicates"]) == every - {3, 4, 5, 20, 21, 22, 23, 24}
    kept = ids["repeated_passages"]
    assert set(kept) == set(ids["near_duplicates"])
    assert PASSAGE not in kept[6].text + kept[7].text and kept[9].text == TEXTS[9][0]
    assert all(r.n_chars == len(r.text) and (r.key, r["_text"]) == ("x", 1) for r in kept.values())
    assert set(ids["contamination"]) == set(kept) - {8}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept) - {8}


def test_stages_take_empty_tables_and_repeated_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
    twice = docs.where("doc_id in (2, 3, 9)")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, twice.union(twice), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 9]


def test_quotes_under_very_many_marks(table):
    messages = table("message_id long, text string", (1, "hello there"), (2, ">" * 100_000 + " deep\n> hello there\nanswer"))
    assert [r.parent_id for r in quoting.link_quotations(messages).collect()] == [None, 1]


def test_repeated_vectors_count_once(table):
    numbers = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(numbers.standard_normal((60, 4)).tolist())]
    vectors = table("vec_id long, embedding array<double>", *rows, *rows[:30], (5, [90.0, 0.0, 0.0, 0.0]))
    found = neighbours.nearest(neighbours.build_index(vectors, 2), vectors.where("vec_id < 10"), 2, k=8).collect()
    first = {i: min(v for j, v in rows + [(5, [90.0, 0, 0, 0])] if j == i) for i in range(60)}
    for q in range(10):
        score = {i: float(np.dot(first[q], first[i])) for i in first if i != q}
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert got == sorted(score, key=lambda i: (-score[i], i))[:8]


@pytest.mark.parametrize("word", ["ab" * 50_000, " " * 200_000, "".join(DICE.choices("etaoinshrdlu", k=100_000)), "aab" * 700])
def test_long_words_count_as_the_library_does(vocabulary, word):
    want = len(Tokenizer.from_file(vocabulary).encode(word, add_special_tokens=False).ids)
    assert token_counts.MergeTable(vocabulary).count_texts([word])[0] == want
