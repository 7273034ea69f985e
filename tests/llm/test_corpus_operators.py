"""Duplicates, repeated passages, benchmark search, URLs, quotes and neighbours against brute force on made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from stallwise.llm import (components, decontamination, neighbours, quoting, repeated_spans, simhash, url_reputation)

DICE = random.Random(11)


def prose(n, words="abcdefghij"):
    return " ".join("".join(DICE.choices(words, k=DICE.randint(2, 7))) for _ in range(n))


def smallest_reachable(nodes, linked):
    best = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    best[a] = best[b] = min(best[a], best[b])
    return best


def test_components_of_long_chains_and_stars(table):
    links = [(i, i + 1) for i in range(20, 50)] + [(3, i) for i in range(60, 70)] + [(5, 5), (3, 60), (60, 3)]
    got = {r.node: r.component for r in components.connected_components(table("a long, b long", *links)).collect()}
    assert got == {i: 20 for i in range(20, 51)} | {i: 3 for i in [3, *range(60, 70)]}


def test_fingerprint_counts_bits_of_all_shingles():
    words = prose(50).upper().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).lower(), 42) for i in range(48)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 48)
    assert simhash.text_fingerprint("\t".join(words), 3) & (1 << 64) - 1 == want
    assert simhash.text_fingerprint("Two\u00a0words x", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest("two\u00a0words x", 42)


@pytest.mark.parametrize("short_list", [1, 24])
def test_linked_fingerprints_match_all_pairs(table, monkeypatch, short_list):
    monkeypatch.setattr(simhash, "SHORT_LIST", short_list)
    centre, prints = DICE.getrandbits(63), set()
    for _ in range(60):
        flipped = DICE.choice([centre, DICE.getrandbits(63)])
        for _ in range(DICE.randint(0, 6)):
            flipped ^= 1 << DICE.randrange(63)
        prints.add(flipped)
    links = simhash.fingerprint_links(table("fingerprint long", *[(p,) for p in prints])).collect()
    pairs = {(r.a, r.b) for r in links} | {(r.b, r.a) for r in links}
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    assert (smallest_reachable(prints, lambda a, b: (a, b) in pairs)
            == smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 3))


def test_near_duplicate_groups(table):
    text = prose(300)
    rows = [(7, text, "c"), (4, text.upper(), "c"), (9, prose(300), "c"), (2, None, "c"), (3, " \n", "c"), (None, text, None)]
    got = simhash.near_duplicates(table("doc_id long, text string, component_id string", *rows)).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(7, 4), (4, 4), (None, 4), (9, 9), (2, 2), (3, 2)}
    assert simhash.near_duplicates(table("doc_id long, text string", *[]).limit(0)).collect() == []


def brute_repeats(texts, length):
    places = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            places.setdefault(t[i:i + length], []).append((d, i))
    gone = [np.zeros(len(t), bool) for t in texts]
    for found in places.values():
        if len(found) > 1:
            for d, i in found:
                gone[d][i:i + length] = True
    return gone


@pytest.mark.parametrize("crowded", [1, 20_000])
def test_repeated_passages_match_brute_force(table, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    shared, hot = prose(60), prose(15)
    texts = [prose(40) + shared + prose(30), shared[:150] + prose(9), prose(30) + shared[20:130], prose(80), "é" * 120,
             "ab" * 100, "xyz" + "ab" * 30, hot + prose(5), *[prose(4) + hot + prose(4) for _ in range(12)],
             shared[10:110] + prose(3) + shared[10:111], None, "", "short", prose(99)]
    texts += [texts[-1], texts[3][:99] + "!" + texts[3][100:]]
    rows = [(i, t, "kept", 5) for i, t in enumerate(texts)]
    docs = table("doc_id int, text string, kept string, n_spans int", *rows, (None, prose(70), None, None)).repartition(3)
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(docs, length=100).collect()}
    assert len(got) == len(texts) + 1
    raw = [(t or "").encode() for t in texts]
    for i, gone in enumerate(brute_repeats(raw, 100)):
        kept = np.frombuffer(raw[i], np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (kept, int(gone.sum()), runs), i
    assert repeated_spans.remove_repeats(docs.limit(0)).collect() == []


def test_a_filter_on_what_is_left_does_not_cut_texts_again(table, capsys):
    found = repeated_spans.remove_repeats(table("doc_id int, text string", (1, prose(90)), (2, "short")))
    found.where("n_removed = 0 and length(kept) > 5").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def brute_hits(text, items, size):
    words = decontamination.words_of(text)
    hits, names = set(), set()
    for name, item in items:
        for w in decontamination.windows_of(decontamination.words_of(item), size):
            for i in range(len(words) - len(w) + 1):
                if words[i:i + len(w)] == w:
                    hits.update(range(i, i + len(w)))
                    names.update([name] if name else [])
    return sorted(hits), sorted(names)


@pytest.mark.parametrize("query_bytes", [64_000_000, 200])
def test_benchmark_search_matches_brute_force(table, monkeypatch, query_bytes):
    monkeypatch.setattr(decontamination, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 600)
    items = [("b", prose(20)), ("a", prose(30)), ("10", "Only four words here"), ("c", "ab ab ab ab ab ab"), ("e", None),
             ("f", ""), (None, "only four words here"), ("a", prose(14)), (None, prose(12))]
    texts = [None, "", "!!", prose(50) + " " + items[0][1].upper() + " " + prose(4), "only, four\nWORDS here and only four words",
             "ab " * 9, items[1][1][8:90], *[prose(20) for _ in range(9)], items[7][1] + " " + items[1][1], prose(3) + " " + items[8][1]]
    docs = table("doc_id int, text string, items int", *[(i, t, 1) for i, t in enumerate(texts)], (None, "only four words here", 1))
    found = decontamination.search_index(decontamination.index_documents(docs.repartition(2)),
                                         table("item_id string, text string", *items), window=5)
    got = {r.doc_id: r for r in found.collect()}
    for i, text in [*enumerate(texts), (None, "only four words here")]:
        assert (got[i].hits, got[i].items) == brute_hits(text, items, 5), i
        assert got[i].n_words == len(decontamination.words_of(text))
    assert decontamination.search_index(decontamination.index_documents(docs.limit(0)),
                                        table("item_id string, text string", *items)).collect() == []


def test_proximity_search_allows_moved_words(table):
    index = decontamination.index_documents(table("doc_id int, text string", (1, "red big old house"), (2, "red house"),
                                                  (3, "house of the very old red")))
    items = table("item_id string, text string", ("x", "red old house"))
    exact = decontamination.search_index(index, items)
    near = decontamination.search_index(index, items, slop=1)
    assert {r.doc_id for r in exact.where("size(hits) > 0").collect()} == set()
    assert {r.doc_id for r in near.where("size(hits) > 0").collect()} == {1}


def test_url_rules_and_parts(table):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"))
    urls = {"http://EXAMPLE.com/en/1?q": ("example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "x://badexample.com/en/://": ("badexample.com", "/en/://", "com/", "allow"),
            "http://example.com?en/": ("example.com", "", None, "allow"), "nothing": ("", "", None, "allow"),
            "http://a.org\n/b#c": ("a.org\n", "/b", None, "allow"), "": ("", "", None, "allow")}
    pages = table("url string, rule int", *[(u, 1) for u in urls], (None, 1))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(
        pages, table("host string, bad boolean", ("a.org", True)).limit(0), rules).collect()}
    assert got == urls | {None: ("", "", None, "allow")}


def test_few_bad_pages_do_not_block_a_host(table):
    outcomes = [(f"good{i}.org", False) for i in range(40) for _ in range(20)] + [("bad.net", True)] * 60 + [
        ("new.org", True), (None, True), ("x.org", None)]
    found = {r.host: r for r in url_reputation.host_reputation(table("host string, bad boolean", *outcomes)).collect()}
    assert found["bad.net"].lower > 0.5 > found["new.org"].share > found["good1.org"].share
    assert found["new.org"].share < 0.5 < 60 / 61


def test_hosts_without_outcomes_are_judged_by_the_levels_above(table):
    outcomes = [(f"good{i}.org", False) for i in range(40) for _ in range(40)] + [("ok.bad.net", False)] * 30
    outcomes += [(f"{h}{i}{rest}", True) for i in range(20) for _ in range(20) for h, rest in (("h", ".bad.net"), ("d", ".evil"))]
    outcomes += [("10.9.0.1", True)] * 50
    want = {"h1.bad.net": "block", "ok.bad.net": "allow", "new.bad.net": "block", "new.bad.net:8080": "block",
            "new.good1.org": "allow", "new.org": "allow", "www.new.evil": "block", "10.2.0.1": "allow",
            "10.9.0.1": "block", "new.example": "allow", "": "allow"}
    judged = lambda *known: {r.host: r.verdict for r in url_reputation.judge_urls(
        table("url string", *[(f"http://{h}/",) for h in want]), table("host string, bad boolean", *known)).collect()}
    assert judged(*outcomes) == want
    assert set(judged((None, True)).values()) == {"allow"}


def test_conversations_from_quotes(table):
    rows = [(1, "Shall we meet?\nAt noon."), (2, "Yes.\n\nOn Monday Ada wrote:\n> Shall we meet?\n> At noon."),
            (3, "Good!\n\n> Yes.\n>\n> > Shall we meet?\n> > At noon."), (4, "> never written\nHm"), (5, None), (6, ""),
            (7, "> SHALL we meet, at noon\nToo late"), (None, "lost"), (1, "Zz repeated id"),
            (8, "> Too late\rWhy?\r\rIt is\r\nearly")]
    got = [(r.conversation_id, r.depth, r.message_id, r.parent_id, r.text) for r in quoting.link_quotations(
        table("message_id long, text string, depth string", *[(*r, "d") for r in rows])).collect()]
    assert got == [(1, 0, 1, None, "Shall we meet?\nAt noon."), (1, 1, 2, 1, "Yes."), (1, 1, 7, 1, "Too late"),
                   (1, 2, 3, 2, "Good!"), (1, 2, 8, 7, "Why?\n\nIt is\nearly"), (4, 0, 4, None, "Hm"), (5, 0, 5, None, ""), (6, 0, 6, None, "")]
    assert quoting.link_quotations(table("message_id long, text string", (1, "a")).limit(0)).collect() == []


def test_long_and_short_chains_of_answers(table):
    """Made-up mail: one chain of 40 answers, and ten answers to its third message."""
    rows = [(0, "word 0")] + [(i, f"word {i}\n\n> word {i - 1}") for i in range(1, 41)]
    rows += [(i, f"word {i}\n\n> word 2") for i in range(50, 60)]
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id)
           for r in quoting.link_quotations(table("message_id long, text string", *rows)).collect()}
    assert got == {0: (0, 0, None)} | {i: (0, i, i - 1) for i in range(1, 41)} | {i: (0, 3, 2) for i in range(50, 60)}


@pytest.mark.parametrize("partitions", ["8", "50"])
def test_answers_to_passages_that_many_messages_hold(spark, table, partitions):
    """Made-up mail: common openings, copied conversations, and answers that only their deeper quotes tell apart."""
    rows, want = [], {}

    def send(number, text, parent=None):
        rows.append((number, text))
        want[number] = parent

    for start in range(0, 600, 10):  # copies of one conversation
        send(start, "Hi")
        send(start + 1, "Hello, who is it?\n\n> Hi", start)
        send(start + 2, "Me\n\n> Hello, who is it?\n>\n> > Hi", start + 1)
    for side, topic in enumerate(["tea", "coffee"]):  # two conversations at the same time
        send(1000 + side, f"Shall we have {topic}?")
        send(1010 + side, f"Yes\n\n> Shall we have {topic}?", 1000 + side)
        send(1020 + side, f"Great\n\n> Yes\n\n> > Shall we have {topic}?", 1010 + side)
        send(1030 + side, f"Bye\n\n> Great\n\n> > Yes\n\n> > > Shall we have {topic}?", 1020 + side)
    send(1100, "Hi\n\nThe boiler is broken.\n\nCan you come?")
    send(1101, "Hi\n\nI am ill.")
    send(1102, "Tomorrow.\n\n> Hi\n>\n> Can you come?", 1100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.message_id: r.parent_id
               for r in quoting.link_quotations(table("message_id long, text string", *rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want


def test_neighbours_match_brute_force(table):
    random_ = np.random.default_rng(4)
    points = random_.normal(size=(900, 12)).astype("float32") * random_.uniform(0.5, 2, (900, 1)).astype("float32")
    points[100:400] = points[100]  # many copies of one vector
    rows = [(i, p.tolist(), 3) for i, p in enumerate(points)]
    odd = [(2000, None, 1), (2020, [0.0] * 12, 1), (2040, [float("nan")] * 12, 1), (2060, [None] * 12, 1), (None, [1.0] * 12, 1),
           (2080, [1.0, 2.0], 1)]
    vectors = table("vec_id long, embedding array<float>, rank int", *rows, *odd)
    got = neighbours.nearest(neighbours.build_index(vectors, 3), vectors.where("vec_id % 20 = 0"), 3, k=10).collect()
    exact, hit = points.astype(float) @ points.astype(float).T, 0
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r)
        assert abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9
    assert sorted(found) == list(range(0, 900, 20))
    for q, nearest in found.items():
        assert [r.rank for r in sorted(nearest, key=lambda r: (-r.score, r.vec_id))] == list(range(1, 11))
        best = sorted((-s, i) for i, s in enumerate(exact[q]) if i != q)[:10]
        hit += len({i for _, i in best} & {r.vec_id for r in nearest})
    assert hit / (10 * len(found)) >= 0.9


def test_graph_whose_upper_layer_exceeds_a_block():
    points = np.random.default_rng(8).normal(size=(4000, 16)).astype("float32")
    found = neighbours.SmallWorld(points).search(points[:100], 96)
    exact = np.argsort(-(points[:100] @ points.T), axis=1)[:, :20]
    assert sum(len(set(a) & set(b)) for a, b in zip(exact.tolist(), found.tolist())) / 2000 >= 0.9
