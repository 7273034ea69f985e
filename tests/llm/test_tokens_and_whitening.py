"""Pieces and alignments against the tokenizers' own libraries, and whitening against numpy, on made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from sentencepiece import sentencepiece_model_pb2 as model_format

from stallwise.llm import alignment, packing, pieces, queries, whitening

DICE = random.Random(5)
ODD_TEXTS = [None, "", " ", "   a ", "\n\n", "plain words, twice: plain words", "<s> </s> <|endoftext|> <0x0A>", "a▁b",
             "\x00 café café 梦\U0001f600 ｶﾞ ½", "x" * 5_000, "word " * 3_000, "​ 　 ﬁn"]
TEXTS = ODD_TEXTS + ["".join(DICE.choices("ab  \nthe ing!é梦", k=DICE.randint(1, 60))) for _ in range(60)]


@pytest.fixture(scope="session")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(params=["as it is", "nmt_nfkc", "nfkc_cf"])
def any_piece_file(request, piece_file, tmp_path):
    """The vocabulary with the character maps that the library brings, and with extra spaces removed."""
    if request.param == "as it is":
        return piece_file
    with open(piece_file, "rb") as f:
        spec = model_format.ModelProto.FromString(f.read())
    rules = model_format.ModelProto.FromString(
        sentencepiece.SentencePieceNormalizer(rule_name=request.param).serialized_model_proto()).normalizer_spec
    spec.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = request.param == "nmt_nfkc"
    changed = tmp_path / "changed.model"
    changed.write_bytes(spec.SerializeToString())
    return str(changed)


def test_pieces_and_their_places_match_the_library(any_piece_file):
    model, library = pieces.PieceModel(any_piece_file), sentencepiece.SentencePieceProcessor(model_file=any_piece_file)
    texts = [t or "" for t in TEXTS]
    for text, (ids, starts, ends) in zip(texts, model.encode(texts)):
        want = library.encode(text, return_type="proto").pieces
        assert (ids.tolist(), ends.tolist()) == ([p.id for p in want], [p.end for p in want])
        # An empty piece before the first word may stand before or after the spaces that were removed there.
        assert starts[1:].tolist() == [p.begin for p in want][1:]
        assert model.decode(ids.tolist()) == library.decode(ids.tolist())


def test_any_ids_decode_like_the_library(piece_file):
    model, library = pieces.PieceModel(piece_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    for _ in range(500):
        ids = DICE.choices([0, 1, 2, 3, 35, 200, 230, 159, 260, 28705, 259, 5000], k=6)
        assert model.decode(ids) == library.decode(ids)


def test_piece_columns(table, piece_file):
    rows = table("doc_id long, text string, ids string", *[(i, t, "x") for i, t in enumerate(TEXTS)])
    found = rows.select("text", pieces.encode_pieces(rows.text, piece_file).alias("found"))
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    for row in found.select("text", "found.*", pieces.decode_pieces(found.found.ids, piece_file).alias("back")).collect():
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert row.back == text.replace("▁", " ")
        assert len(row.starts) == len(row.ends) == len(row.ids) // 4
        assert row.starts[0] == 0 and row.ends[-1] == len(text.encode())
    assert rows.limit(0).select(pieces.encode_pieces(rows.text, piece_file)).collect() == []


@pytest.mark.parametrize("text", [" " * 3_000_000, "\n" * 1_000_001 + "x", "ab" * 300_000])
def test_long_runs_have_the_library_s_ids(vocabulary, text):
    want = tokenizers.Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert packing.ByteEncoder(vocabulary).encode(text).tolist() == want


def test_perfect_hash_numbers_each_key_once():
    keys = np.array(DICE.sample(range(1 << 40), 5_000))
    index = alignment.PerfectHash(keys)
    assert sorted(index.numbers(keys).tolist()) == list(range(5_000))
    with pytest.raises(ValueError):
        index.numbers(np.array([1 << 41]))


def brute_alignment(texts, vocabulary, piece_file):
    """Groups and links of each text, by walking over single bytes."""
    first, second = tokenizers.Tokenizer.from_file(vocabulary), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    raw = packing.ByteEncoder(vocabulary).token_bytes()
    piece = lambda i: (bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                       else second.id_to_piece(i).replace("▁", " ").encode())
    rows = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        groups, links = [], []
        if text and b"".join(map(piece, b)) == (" " + text).encode():
            end_a, at = {}, 0
            for n, i in enumerate(a):
                at += len(raw[i])
                end_a[at] = n
            at, from_a, from_b = 0, 0, 0
            for n, i in enumerate(b):
                at += len(piece(i))
                if at in end_a:
                    groups.append(f"{','.join(map(str, a[from_a:end_a[at] + 1]))}|{','.join(map(str, b[from_b:n + 1]))}")
                    links.append((a[end_a[at]], i))
                    from_a, from_b = end_a[at] + 1, n + 1
        else:
            a = b = []
        rows.append((len(a), len(b), groups, links))
    return rows


def test_alignment_matches_brute_force(table, vocabulary, piece_file):
    texts = TEXTS + TEXTS[-5:]
    rows = table("doc_id long, text string, groups string", *[(i, t, "x") for i, t in enumerate(texts)]).repartition(5)
    got = {r.doc_id: r for r in alignment.align_tokens(rows, vocabulary, piece_file).collect()}
    want = brute_alignment(texts, vocabulary, piece_file)
    counts = Counter(link for *_, links in want for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, (n_a, n_b, groups, links) in enumerate(want):
        assert (got[i].n_a, got[i].n_b, got[i].groups) == (n_a, n_b, ";".join(groups)), texts[i]
        assert got[i].n_groups == got[i].n_links == len(links)
        assert got[i].count_sum == sum(counts[k] for k in links)
        assert got[i].n_best == sum(counts[k] == highest[k[1]] for k in links)
    assert len(got) == len(texts)
    assert alignment.align_tokens(rows.limit(0), vocabulary, piece_file).collect() == []


@pytest.mark.parametrize("values", [[5, 3, 3, 3, 1, 0.5], [1, 1, 1, 1], [9, 1e-3, 1e-6, 1e-9], [4]])
def test_components_match_numpy(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.principal_components(matrix, 3)
    assert np.allclose(found, sorted(values, reverse=True)[:3], rtol=0, atol=1e-14 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-14 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-14)


def test_whitened_rows(table):
    numbers = np.random.default_rng(2)
    rows = (numbers.standard_normal((300, 6)) @ np.diag([9, 5, 3, 2, 1, 0])).tolist()
    odd = [None, [], [1.0, None, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    lone = [[1.0, 2.0]]
    vectors = table("id long, vector array<double>, n string", *[(i, v, "x") for i, v in enumerate(rows + rows[:9] + odd + lone)])
    got = whitening.whiten(vectors, 4).orderBy("id").collect()
    assert [r.id for r in got] == [*range(309), 314]
    assert got[-1].whitened == [] and got[-1].n == 1
    fitted = np.array(rows + rows[:9])
    values, turn = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (fitted - fitted.mean(axis=0)) @ turn[:, :-5:-1] / np.sqrt(values[:-5:-1])
    white = np.array([r.whitened for r in got[:-1]])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-9)
    assert np.allclose(got[0].explained, values[:-5:-1] / values.sum()) and got[0].identity_error < 1e-9 and got[0].n == 309
    assert whitening.whiten(vectors.limit(0)).collect() == []


def test_digests_of_the_token_jobs(spark, tmp_path, vocabulary, piece_file):
    """The jobs' columns, calculated again from the libraries' ids."""
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    for row in queries.document_pieces(spark, str(tmp_path)).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids).encode()))
    want = brute_alignment(TEXTS, vocabulary, piece_file)
    for row in queries.token_alignment(spark, str(tmp_path)).collect():
        groups = ";".join(want[row.doc_id][2])
        assert row.groups_sha256 == (sha(groups.encode()) if groups else "")


def test_columns_of_whitened_embeddings(spark, tmp_path):
    numbers = np.random.default_rng(3).standard_normal((200, 5)).astype(np.float32).tolist()
    spark.createDataFrame([*enumerate(numbers), (900, None), (901, [float("nan")] * 5)],
                          "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(64 * np.array(numbers)).astype(int) + 1_000_000
    got = queries.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(200) for c in range(1, 6)]
    assert all(r.n == 200 and r.identity_error < 1e-4 for r in got)
    assert all(r.deviation == sum((200 * int(x) - int(s)) ** 2 for x, s in zip(whole[r.vec_id], whole.sum(axis=0)))
               for r in got)
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose([r.explained for r in got[:5]], values / values.sum())
