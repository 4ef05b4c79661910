"""Operators on small hand-built tables against plain Python; all texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracemetrics.llm import hidden_markov, html_extraction, near_duplicates, quality_rules, token_files
from tracemetrics.llm.decontamination import benchmark_overlap, overlap_report, without_spans
from tracemetrics.llm.line_spread import without_boilerplate
from tracemetrics.llm.packing import packed_sequences
from tracemetrics.llm.separator_scan import document_token_counts
from tracemetrics.llm.tables import connected_components
from tracemetrics.llm.textbytes import text_buffer
from tracemetrics.llm.tokens import Encoder, tokenizer_file
from tracemetrics.llm.url_filter import judged_urls

# The clashing column names are on purpose: operators must not trip over them.
DOCS = "doc_id long, text string, source string, line string, component string, a string"


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10_000)}" for _ in range(n)]


def odd_texts():
    base = words(300, 1)
    near = base[:150] + ["changed"] + base[151:]
    long = " ".join(words(30_000, 2))
    return [" ".join(base), " ".join(near), " ".join(base).upper(), None, "", "   \n\t ", "one two", "One  TWO", "une naïve café — 日本 語", long, long, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}", "line", "component", "a") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def spaced(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for i, text in enumerate(odd_texts()):
        own = spaced(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                component[i] = min(component[i], component[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 0.8).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_links_chain_through_a_group():
    # 0-1 and 1-2 are similar enough, 0-2 are not; 3 stands alone.
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 8, 16, 500)]
    assert near_duplicates.linked(np.concatenate(sets), np.arange(5) * 100, 85).tolist() == [0, 0, 0, 3]


def test_connected_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}


def test_decontamination_matches_brute_force(spark, docs, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    base = words(300, 1)
    items = [(1, " ".join(base[20:40])), (2, "one, TWO!"), (3, None), (4, "..."), (5, "Café — 日本"), (6, " ".join(base[20:40]))]
    found = defaultdict(set)
    for item, text in items:
        own = word.findall((text or "").lower())
        n = min(10, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            found[tuple(own[k:k + n])].add(item)
    overlap = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: r for r in overlap_report(overlap).collect()}
    for i, text in enumerate(odd_texts()):
        own, hit, ids = word.findall((text or "").lower()), set(), set()
        for n in {len(k) for k in found}:
            for k in range(len(own) - n + 1):
                if match := found.get(tuple(own[k:k + n])):
                    ids |= match
                    hit |= set(range(k, k + n))
        names = ",".join(sorted(map(str, ids)))
        assert tuple(got[i])[1:] == (len(own), len(hit), len(ids), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    assert benchmark_overlap(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert not overlap_report(benchmark_overlap(docs, spark.createDataFrame([], "item_id long, text string"))).where("contaminated").count()


def test_spans_leave_the_text(spark):
    frame = spark.createDataFrame([("keep this, take that out. End", [(2, 5)]), ("whole", [])], "text string, spans array<struct<start:long,end:long>>")
    assert [r[0] for r in frame.select(without_spans(F.col("text"), F.col("spans"))).collect()] == ["keep this. End", "whole"]


def test_packing_keeps_every_token_once_without_padding(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packed_sequences(docs, size=64, windows=2).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        texts[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    for i, text in enumerate(odd_texts()):
        ids = b"".join(p.ids for p in sorted(texts[i], key=lambda p: p.start))
        assert np.frombuffer(ids, np.uint32).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for own in sequences.values():
        end = 0
        for piece in sorted(own, key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 64 and end & (end - 1) == 0
    assert packed_sequences(empty).count() == 0


def test_every_id_equals_the_tokenizers():
    from tokenizers import Tokenizer

    path = tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(8)
    parts = ["a", "b", "don't", "'s", "'", "''", "'LL", "ß", "é", "×", "÷", "Ω", "日本", "7", "42", "½", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u2003",
             "\u3000", "\u0085", "\x00", "\x1c", "\x7f", "-", "(", "!?", "%", "—", "…", "😀", "e\u0301", "<|endoftext|>", "<|endof", "text|>", "<|", "|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(20_000)] + ["a <|endoftext|> b", "<|endoftext|>" * 3, "<|endof", "text|>"]
    for k in range(0, len(texts), 4000):
        data, offsets = text_buffer(pa.array(texts[k:k + 4000]))
        ids, counts = Encoder.of(path).encode(data, offsets)
        expected = [e.ids for e in tokenizer.encode_batch(texts[k:k + 4000], add_special_tokens=False)]
        wrong = [t for t, own, e in zip(texts[k:], np.split(ids, np.cumsum(counts)[:-1]), expected) if own.tolist() != e]
        assert not wrong, wrong[:3]


def test_token_files_round_trip(spark, docs, empty, workdir):
    token_files.write_token_files(docs, f"{workdir}/tokens")
    rows = sorted(token_files.read_token_files(spark, f"{workdir}/tokens").collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(odd_texts())))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    assert rows[3].ids == rows[4].ids == bytes([2, 0, 0, 0]) and rows[9].ids == rows[10].ids
    token_files.write_token_files(empty, f"{workdir}/none")
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


@pytest.mark.parametrize("count", [0, 1, 4, 7, 90_000])
def test_ranked_codes_round_trip(count):
    ids = np.random.default_rng(count).integers(0, 1 << 32, count, dtype=np.uint32)
    assert np.array_equal(token_files.decode_ids(*token_files.encode_ids(ids), count), ids)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_separator_scan_stitches_blocks(spark, workdir, block):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 10, 11, 0], "b": [0], "c": [1, 2, 3], "d": [4, 0, 5], "e": []}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{workdir}/{name}")
    got = sorted((r.file[-1], r.document, r.start, r.n_tokens, r.closed) for r in document_token_counts(spark, workdir, 0, 2, block).collect())
    assert got == [("a", 0, 0, 3, True), ("a", 1, 3, 1, True), ("a", 2, 4, 6, True), ("b", 0, 0, 1, True), ("c", 0, 0, 3, False),
                   ("d", 0, 0, 2, True), ("d", 1, 2, 1, False)]


def test_separator_scan_reads_files_over_two_gigabytes(spark, workdir):
    ends = [4, (1 << 30) + 5]
    with open(f"{workdir}/large 100%.ids", "wb") as file:  # sparse: takes no room on disk
        for end in ends:
            file.seek(2 * end)
            file.write(b"\x07\x00")
    got = sorted((r.document, r.start, r.n_tokens, r.closed) for r in document_token_counts(spark, workdir, 7).collect())
    assert got == [(0, 0, 5, True), (1, 5, (1 << 30) + 1, True)]


def test_quality_counts_and_verdicts(spark, docs, empty):
    rows = {r.doc_id: r for r in quality_rules.text_signals(docs).collect()}
    for i, text in enumerate(odd_texts()):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {k + d for k in range(len(own) - 2) for d in range(3) if windows[own[k], own[k + 1], own[k + 2]] > 1}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
    prose = "the cat and the dog sat in a house of stone with a view to the sea and it was as good as any "
    texts = [prose + " ".join(words(60, k)) for k in range(40)] + [" ".join(f"{w}&&&" for w in words(80, k)) for k in range(100, 110)] + ["a\na\n\na b"]
    judged = {r.doc_id: r for r in quality_rules.judged_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(judged[k].kept for k in range(40)) and not any(judged[k].kept for k in range(40, 51))
    assert judged[50].n_dup_lines == 1 and judged[50].base_failed
    assert quality_rules.judged_quality(empty).count() == 0


def test_prose_in_other_languages_and_source_code_are_kept(spark):
    rng = random.Random(4)
    # Made-up texts: shuffled words, and junk with several faults at once.
    pick = lambda some, n: " ".join(rng.choice(some.split()) + rng.choice(["", "", "", ","]) for _ in range(n))
    english = [pick("the of and to in stone river house view morning walked quiet garden letter window", 90) + " " + " ".join(words(60, k)) for k in range(200)]
    junk = [" ".join(f"{w}&&&" for w in words(80, k)) for k in range(30)] + [" ".join(f"{w.upper()}QXZ!!" for w in words(80, k)) for k in range(30)]
    clean = [pick("утром старый рыбак вышел из дома и медленно пошёл к реке где его ждала лодка под высокими деревьями возле моста", 120),
             pick("το πρωί ο γέρος ψαράς βγήκε από σπίτι και πήγε αργά προς ποτάμι όπου τον περίμενε βάρκα κάτω δέντρα", 120),
             "\n".join(f"int value{k} = read(input{k}, {k});\nif (value{k} > limit{k}) return fail{k};" for k in range(20))]
    texts = english + junk + clean
    judged = {r.doc_id: r.kept for r in quality_rules.judged_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [judged[k] for k in range(len(texts))] == [True] * 200 + [False] * 60 + [True] * 3


def test_boilerplate_lines_stay_once(spark, empty):
    rows = [(k, f"own {k}\n Cookie notice \n\nown {k}", f"site{k % 8}") for k in range(16)] + [(20, None, "s"), (21, "Cookie notice", None), (22, "", "s")]
    rows += [(30 + k, "same site line", "one") for k in range(9)]
    got = {r.doc_id: r for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), 5).collect()}
    assert got[0].text == "own 0\n Cookie notice \n\nown 0" and got[0].n_removed == 0
    assert got[9].text == "own 9\n\nown 9" and (got[9].n_lines, got[9].n_removed) == (4, 1)
    assert got[20].text is None and got[21].text == "" and got[22].text == "" and got[31].text == "same site line"
    assert without_boilerplate(empty).count() == 0


def test_very_short_lines_need_shared_neighbours(spark):
    menu = "Home\nAbout\nLogin"
    texts = [f"{menu}\nstory number {k} begins\nYes.\nit goes on as {k}\n}}\n}}\nReferences\nbook number {k} of many\n(c) us\nAll rights reserved." for k in range(12)]
    rows = [(k, text, f"site{k}") for k, text in enumerate(texts)]
    got = {r.doc_id: r for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), 5).collect()}
    assert got[0].text == texts[0]
    for k in range(1, 12):
        assert got[k].text == f"story number {k} begins\nYes.\nit goes on as {k}\n}}\n}}\nReferences\nbook number {k} of many"


def test_urls_follow_rules_and_links(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = [(1, "http://Good.com/a?q", link.format("friend.org")), (2, "https://friend.org/p", None), (3, "http://bad.net/es/1", ""),
             (4, "http://farm.org/?u=http://x.com/", link.format("bad.net")), (5, "http://alone.org", ""), (6, None, None), (7, "no url", "<p>"), (8, "http://bad.net/esx", "")]
    rules = [("com/", "allow"), ("net/es/", "block"), ("net/", "block")]
    got = {r.page_id: tuple(r)[1:5] for r in judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {1: ("good.com", "/a", "com/", "allow"), 2: ("friend.org", "/p", None, "allow"), 3: ("bad.net", "/es/1", "net/es/", "block"),
                   4: ("farm.org", "/", None, "block"), 5: ("alone.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("bad.net", "/esx", "net/", "block")}


def test_main_text_of_a_made_up_page():
    page = ("<html><head><title>t</title></head><body><header>Site</header><div class='cookie-notice'>We use cookies.</div><main><article>"
            "<h1>Title &amp; more</h1><p>First   <b>para</b> with <a href=x>a link</a>.<p>Second<br>line.<form>Name<input></form></article>"
            "<div id=comments><p>I like this article very much indeed.</p></div></main><aside>Related reading here.</aside><footer>&copy; us</footer>")
    assert html_extraction.main_text(page) == "Title & more\n\nFirst para with a link.\n\nSecond line."
    assert [html_extraction.main_text(x) for x in (None, "", "<", "a < b", "<script>x")] == ["", "", "<", "a < b", ""]


STORY = "The old bridge was closed in spring, and the whole town had to take the ferry until the repairs were done. Nobody minded the wait."


@pytest.mark.parametrize("page", [
    f"<html><head><title>t</title><meta charset=utf-8><body><p>{STORY}</p></body></html>",
    f"<html><head><title>t</title><p>{STORY}</p></html>",
    f"<body><div class='page has-sidebar'><p>{STORY}</p></div>",
    f"<body><div class='layout-no-sidebar'><p>{STORY}</p></div>",
    f"<body><div class='sidebar left'><article><p>{STORY}</p></article></div>",
    f"<body><form id=page><nav>Home</nav><div><p>{STORY}</p></div><form>Search</form></form>",
    f"<body><form id=page><main><p>{STORY}</p></main></form>",
])
def test_articles_survive_open_heads_layout_names_and_page_forms(page):
    assert html_extraction.main_text(page) == STORY


def test_minimum_cut_is_cheapest():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randrange(1, 8)
        costs = [(rng.random(), rng.random()) for _ in range(n)]
        edges = [(a, b, rng.random()) for a in range(n) for b in range(a) if rng.random() < 0.5]
        price = lambda side: sum(c[s] for c, s in zip(costs, side)) + sum(w for a, b, w in edges if side[a] != side[b])
        best = min(price([bool(k >> j & 1) for j in range(n)]) for k in range(1 << n))
        assert abs(price(html_extraction.minimum_cut(costs, edges)) - best) < 1e-6


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 3, 2).T
    line, borders = np.array([0, 2, 1, 1, 0]), np.array([0, 4, 5])
    expected = []
    for a, b in zip(borders, borders[1:]):
        total = 0
        for path in np.ndindex(*[2] * (b - a)):
            p = start[path[0]] * emit[line[a], path[0]]
            for t in range(1, b - a):
                p *= move[path[t - 1], path[t]] * emit[line[a + t], path[t]]
            total += p
        expected.append(np.log(total))
    model = hidden_markov.Model(start, move, emit)
    assert np.allclose(hidden_markov.log_likelihood(model, line, borders), expected)
    counts = hidden_markov.expected_counts(model, line, borders)
    assert np.isclose(counts.emit.sum(), 5) and np.isclose(counts.move.sum(), 3) and np.isclose(counts.start.sum(), 2)


def test_long_texts_count_as_a_whole(monkeypatch):
    rng = np.random.default_rng(5)
    model = hidden_markov.Model(rng.dirichlet([1] * 3), rng.dirichlet([0.2] * 3, 3), rng.dirichlet([0.2] * 6, 3).T)
    borders = np.array([0, 1, 41, 48, 148, 155, 155 + 7 * 9])
    line = rng.integers(0, 6, borders[-1])
    score, whole = hidden_markov.log_likelihood(model, line, borders), hidden_markov.expected_counts(model, line, borders)
    monkeypatch.setattr(hidden_markov, "STRETCH", 7)
    monkeypatch.setattr(hidden_markov, "HELD_SYMBOLS", 30)
    assert np.allclose(hidden_markov.log_likelihood(model, line, borders), score)
    cut = hidden_markov.expected_counts(model, line, borders)
    assert np.allclose(cut.start, whole.start) and np.allclose(cut.move, whole.move) and np.allclose(cut.emit, whole.emit)
    assert np.isclose(whole.move.sum(), borders[-1] - 6)


def test_base_scores_and_known_words_match_a_plain_count(spark, docs):
    # Repeated so that some texts lie in the held-out fold; the last row has no id.
    texts = [(i, text) for i, text in enumerate(odd_texts() * 3)] + [(None, "une une")]
    rows = hidden_markov.scored_texts(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    counts = Counter(word for i, text in texts if not hidden_markov.is_held_out(i) for word in [*spaced(text), None])
    total, types = sum(counts.values()), len(counts)
    plain = lambda text: [*spaced(text), None]
    expected = {i: (hidden_markov.is_held_out(i), len(plain(text)), sum(counts[w] > 0 for w in plain(text)), total,
                    sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in plain(text))) for i, text in texts}
    assert len(rows) == len(texts) and any(r.held_out for r in rows)
    for r in rows:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:4] and math.isclose(r.base_score, expected[r.doc_id][4])


def test_frequent_words_are_those_above_a_common_count(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "OWN_SYMBOLS", 5)
    counts = spark.createDataFrame([(w, w % 3, c) for w, c in enumerate([90, 80, 70, 2, 2, 2, 2, 1])], "word long, kind int, total long")
    lexicon = hidden_markov._lexicon(counts, 4)
    assert sorted(lexicon.totals.tolist()) == [70, 80, 90] and (lexicon.tokens, lexicon.types) == (253, 9)
    assert lexicon.class_tokens.sum() == 9 and lexicon.class_types.sum() == 5 and np.isclose(lexicon.shares.sum(), 1)


def test_language_model_beats_unigrams_on_held_out_texts(spark, docs, empty):
    rng = random.Random(1)
    tongues = [[f"{letter}{k}" for k in range(50)] for letter in "xyz"]
    texts = [" ".join(rng.choices(tongues[k % 3], k=80)) for k in range(300)]
    rows = hidden_markov.scored_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("held_out").collect()
    assert len(rows) > 20 and sum(r.score for r in rows) > sum(r.base_score for r in rows) + 10 * len(rows)
    odd = {r.doc_id: r for r in hidden_markov.scored_texts(docs).collect()}
    assert len(odd) == len(odd_texts()) and odd[3].n_tokens == odd[4].n_tokens == 1 and all(r.score < 0 for r in odd.values())
    assert hidden_markov.scored_texts(empty).count() == 0


COMMENT = "I have read this twice now, and I still think that the author is wrong about the bridge, as my own trip there last May showed. " * 2


@pytest.mark.parametrize("around", ["<div class='comments'>{}</div>", "<section id=comments><article class=comment-body><p>{}</p></article></section>",
                                    "<div class='sidebar'><p>{}</p></div>", "<div class=cookie-notice>{}</div>", "<div class='advert'>{}</div>", "<aside>{}</aside>",
                                    "<form><h1>Write to us</h1><p>{}</p></form>", "<div class=newsletter><p>{}</p></div>"])
def test_long_boilerplate_goes(around):
    for page in ("<body><article><h1>Bridge</h1><p>{1}</p></article>{0}", "<body>{0}<div><p>{1}</p></div>", "<body><main><p>{1}</p>{0}</main>"):
        text = html_extraction.main_text(page.format(around.format(COMMENT), STORY))
        assert STORY in text and COMMENT[:40] not in text
    assert html_extraction.main_text(f"<body>{around.format(COMMENT)}</body>") == ""


@pytest.mark.parametrize("page", ["<p data-x=it's>{}</p><p>It's late.</p>", "<p title='a>b' x=\"c>d\">{}</p><p>It's late.</p>", "<p>{}</p><!-- <p>no --><p>It's late.</p>",
                                  "<div class='menu-page'><h1></h1><p>{}</p><p>It's late.</p></div>", "<div id=comments-on><main><p>{}</p><p>It's late.</p></main></div>"])
def test_stray_quotes_and_wrappers_lose_nothing(page):
    assert html_extraction.main_text(page.format(STORY)) == f"{STORY}\n\nIt's late."


def test_formulas_stay():
    assert html_extraction.main_text(f"<p>{STORY} <math><mi>a</mi><mo>=</mo><mn>2</mn></math></p>") == f"{STORY} a=2"


def test_neighbours_decide_about_a_line_of_links():
    line = "<p><a href=/x>The second part of this story</a></p>"
    blocks = html_extraction.text_blocks(f"<body><div><p>{STORY}</p>{line}<p>{STORY}</p></div>")
    alone = [boilerplate > content for boilerplate, content in map(html_extraction.block_costs, blocks)]
    assert alone == [True, False, True]
    assert html_extraction.main_text(f"<body><div><p>{STORY}</p>{line}<p>{STORY}</p></div>").count("second part") == 1
    assert html_extraction.main_text(f"<body>{line}") == ""


def test_weights_follow_pages_that_mark_their_parts(spark):
    page = "<nav><p>Read all our stories of today here</p></nav><article>" + f"<p>{STORY}</p>" * 3 + "</article>"
    pages = spark.createDataFrame([(k, "u", page + str(k)) for k in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    weights = html_extraction.learned_weights(pages)
    menu = html_extraction.Block("Read all our stories of today here", 0, 0.0, None)
    costs = [html_extraction.block_costs(menu, w) for w in (html_extraction.WEIGHTS, weights)]
    assert costs[0][0] > costs[0][1] and costs[1][0] < costs[0][0]
    assert html_extraction.learned_weights(pages.limit(0)) == html_extraction.WEIGHTS and html_extraction.extracted_pages(pages.limit(0)).count() == 0


def test_trust_walks_on_until_nothing_moves(spark):
    page = lambda k, host, to: (k, f"http://{host}/", f'<a href="http://{to}/">')
    chain = [page(k, f"h{k}.org", f"h{k + 1}.org") for k in range(60)] + [page(100, "a.com", "b.org"), page(101, "b.org", "a.com")]
    got = {r.host: r.trust for r in judged_urls(spark.createDataFrame(chain, "page_id long, url string, html string"), [("h0.org/", "allow"), ("com/", "allow")]).collect()}
    assert all(abs(got[f"h{k}.org"] - 0.85 ** k) < 1e-9 for k in range(60))
    assert abs(got["a.com"] - 1 / (1 - 0.85 ** 2)) < 1e-5  # its trust comes back by two links each time


def test_blocks_of_items_judge_rows_one_by_one(spark, monkeypatch):
    from tracemetrics.llm import decontamination

    items = [(k, " ".join(words(12, 100 + k))) for k in range(20)]
    docs = [(7, items[3][1]), (7, items[4][1]), (None, "clean"), (None, items[3][1] + " and " + items[9][1]), (8, None)]
    report = lambda: sorted(map(repr, overlap_report(benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))).collect()))
    whole = report()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    assert report() == whole and len(whole) == 5
