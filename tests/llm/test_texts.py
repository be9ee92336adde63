"""Text operators against brute force, round trips and held-out rows; all texts are made up."""

import bisect
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import language, main_text, mixing, packing, personal_data, sketches, token_counts, toxicity
from ledgerloom.llm.tokens import default_tokenizer, encode

DOCS = "doc_id long, text string, source string, id string"
LONG = " ".join(f"word{i}" for i in range(9000))
ROWS = [(1, "One line.\nTwo lines here. And more.", "a", "x"), (2, None, None, None), (3, "", "a", "x"), (4, LONG, "b", "y"),
        (5, "same text", "b", "y"), (6, "same text", "b", "y"), (6, "same text", "b", "y")]


def test_edited_versions_and_their_likeness(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    rows = sorted((r.id, r.n_chars, r.edited_sha256) for r in sketches.compared(docs).collect())
    texts = [t or "" for _, t, *_ in ROWS]
    expected = []
    for k, (i, *_) in enumerate(ROWS):
        text, after = texts[k], texts[(k + 1) % len(ROWS)]
        half = len(text) // 2
        expected.append((i, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()))
    assert rows == sorted(expected)
    assert sketches.compared(docs.limit(0)).count() == 0


def test_likeness_is_the_share_of_common_pieces(spark):
    rng = random.Random(4)
    lines = [f"sentence {i} {rng.random()}" for i in range(60)]
    rows = [(i, "\n".join(rng.sample(lines, rng.randint(1, 40)))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def pieces(text):
        return {p.strip(" ") for p in re.findall(r"[^\n.!?]+[.!?]*", text)}

    for scale in (1, 2):  # the smaller tables leave more pairs to larger ones
        got = {r.id: r.near_next for r in sketches.compared(docs, scale=scale).collect()}
        for i, text in rows:
            a, b = pieces(text), pieces(rows[(i + 1) % len(rows)][1])
            assert abs(got[i] - len(a & b) / len(a | b)) < 1e-9


def test_texts_without_sentences_are_like_their_edited_versions(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10 ** rng.randint(1, 9))}" for _ in range(n)) for n in (60, 500, 6000)] + ["a" * 200, "same " * 50, "x" * 5000 + " y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in sketches.compared(docs).collect():
        assert 0 < r.near_edited < 1, r.id


def test_mix_meets_targets_with_whole_copies(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["big"] * 6 + ["b", "c", None]), "x") for i in range(600)] + [(600, None, "b", "x"), (601, "", "only", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.copies(docs).collect()
    assert len(found) == len(rows)
    taken, targets = Counter(), {}
    for r in found:
        assert 0 <= r.copies <= 2 and (r.size or not r.copies)
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(r.size for r in found)) < 1e-6 * sum(targets.values())
    assert sorted(map(tuple, mixing.copies(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, found), key=str)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.copies(docs.limit(0)).count() == 0


def _fewest(items, capacity):
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for b in {bins[k]: k for k in range(len(bins)) if bins[k] + items[i] <= capacity}.values():
            bins[b] += items[i]
            place(i + 1, bins)
            bins[b] -= items[i]
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_bin_completion_is_optimal_on_small_cases():
    rng = random.Random(9)
    for _ in range(150):
        capacity = rng.randint(8, 30)
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 10))), reverse=True)
        found, least = packing.complete_bins(Counter(items), capacity, effort=None, steps=None)
        assert least <= sum(times for _, times in found)
        assert Counter(n for f, times in found for _ in range(times) for n in f) == Counter(items)
        assert all(sum(f) <= capacity for f, _ in found)
        assert sum(times for _, times in found) == _fewest(items, capacity)


def test_bin_completion_never_needs_more_than_best_fit():
    def one_by_one(items):
        rooms = []
        for n in sorted(items, reverse=True):
            at = bisect.bisect_left(rooms, n)
            bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else packing.CAPACITY) - n)
        return len(rooms)

    rng = random.Random(5)
    cases = [[max(1, int(rng.gauss(690, 60))) for _ in range(5000)]]
    for _ in range(19):
        low = rng.randint(1, 1500)
        high = rng.randint(low, packing.CAPACITY)
        cases.append([rng.randint(low, high) for _ in range(rng.choice([20, 400, 3000]))])
    for items in cases:
        found, least = packing.complete_bins(Counter(items))
        assert Counter({n: sum(f.count(n) * times for f, times in found) for n in set(items)}) == Counter(items)
        assert -(-sum(items) // packing.CAPACITY) <= least <= sum(times for _, times in found) <= one_by_one(items)


def test_packed_pieces_rebuild_every_document(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    rows = packing.pack(docs, capacity=64, with_ids=True).collect()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    assert len({(r.id, r.piece, r.copy) for r in rows}) == len(rows) and {r.copy for r in rows if r.id == 6} == {0, 1}
    whole = Tokenizer.from_file(default_tokenizer())
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.id, []).append(r)
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(n for _, n in places) <= 64
    for i, text, *_ in ROWS:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = {r.piece: r for r in pieces[i]}
        assert sum(r.length for r in own.values()) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own.values())
    assert packing.pack(docs.limit(0)).count() == 0


def test_copies_in_a_row_are_encoded_once(monkeypatch):
    encoded = []
    monkeypatch.setattr(packing, "encode", lambda text, *_, **__: encoded.append(text) or np.arange(len(text or "")))
    ids = [i.tolist() for i in packing.document_ids([None, "ab", "ab", "", None, "abc", "ab"], "")]
    assert ids == [[0], [0, 1, 0], [0, 1, 0], [0], [0], [0, 1, 2, 0], [0, 1, 0]]
    assert encoded == ["ab", "", None, "abc", "ab"]


def test_token_ids_are_sorted_once_and_never_held_in_windows(spark):
    plan = packing.pack(spark.createDataFrame(ROWS, DOCS), with_ids=True)._jdf.queryExecution().executedPlan().toString()
    with_ids = [line for line in plan.splitlines() if "ids#" in line]
    assert sum(" Sort [" in line for line in plan.splitlines()) == 2 and plan.count("Window [") == 1
    assert with_ids and not any("Window" in line or "Join" in line for line in with_ids)


def test_tokens_are_those_of_the_whole_tokenizer():
    whole = Tokenizer.from_file(default_tokenizer())
    for text in ("a  b\n\n c\t\t d", "it's café 漢字 🎉   x\x1cy  ", "   ", "x" * 3000 + " y"):
        assert encode(text, default_tokenizer()).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_literals_of_added_tokens(spark):
    whole, path = Tokenizer.from_file(default_tokenizer()), default_tokenizer()
    text = "a<|endoftext|>b"
    ids = whole.encode(text, add_special_tokens=False).ids
    assert encode(text, path, added=True).tolist() == ids and len(ids) == 3
    assert ids[1] not in encode(text, path)
    row = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.length, row.ids_crc32) == (4, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))


def test_separators_are_found_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    expected = set()
    for name, size in (("a.bin", 4000), ("b.bin", 1), ("c.bin", 0), ("d.bin", 37)):
        ids = rng.integers(0, 40, size).astype("<u2")
        (tmp_path / name).write_bytes(ids.tobytes())
        ends = [*np.flatnonzero(ids == 7).tolist(), *([size] if size and ids[-1] != 7 else [])]
        expected |= {(name, k, start, end - start) for k, (start, end) in enumerate(zip([0, *(e + 1 for e in ends)], ends))}
    files = token_counts.token_files(spark, str(tmp_path))
    for block in (16, 1 << 20):
        got = token_counts.document_tokens(files, 7, block=block).collect()
        assert {(r.path.rsplit("/", 1)[1], r.number, r.start, r.tokens) for r in got} == expected and len(got) == len(expected)


def test_factorization_machine_learns_pairs():
    rng = np.random.default_rng(3)
    samples, labels = [], []
    for _ in range(3000):  # only both words together make a text toxic
        one, other = rng.random(2) < 0.5
        words = [f"w{i}" for i in rng.integers(0, 300, 8)] + ["insult"] * int(one) + ["group"] * int(other)
        samples.append(toxicity.terms(" ".join(words)))
        labels.append(float(one and other))
    model = toxicity.fit(samples[:2400], np.array(labels[:2400]))
    right = [(model.score(s) >= 0.5) == y for s, y in zip(samples[2400:], labels[2400:])]
    assert np.mean(right) > 0.95
    assert toxicity.fit([], np.array([])).score(toxicity.terms(None)) == 0.5


def test_toxic_rows_are_dropped_and_odd_ones_scored(spark):
    rows = [(i, f"plain words number {i}" + " idiot" * (i % 4 == 0), "a", "x") for i in range(200)] + [(900, None, None, None), (901, LONG, "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, toxicity.learned(docs, labels))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in rows if i >= 200 or i % 4}


def test_languages_of_mixed_texts(spark):
    words = {"xx": "kala bora mito sula".split(), "yy": "drenk sprot wulft grimf".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(60) for lang in [("xx", "yy")[i % 2]]]
    model = language.learn(spark.createDataFrame(rows, "id long, text string, lang string"))
    shares = model.proportions("kala bora mito sula " * 30 + "drenk sprot wulft " * 10)
    assert set(shares) == {"xx", "yy"} and 0.6 < shares["xx"] < 0.85
    assert set(model.proportions("bora sula kala")) == {"xx"}
    docs = spark.createDataFrame([(1, None), (2, "12 .. 3"), (3, "wulft grimf"), (3, "wulft grimf")], "doc_id long, text string")
    assert sorted((r.id, r.lang_pred) for r in language.languages(docs, model).collect()) == [(1, "und"), (2, "und"), (3, "yy"), (3, "yy")]


def test_strict_spans_match_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def plain(text):
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == 2 and 16 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                    yield kind, *m.span()

    rng = random.Random(6)
    parts = ["a", "b@", "@", ".", "c.d", "x-y", "1", "25", "300", "4111111111111111", "+", " ", "-", "(5)", "é", "1.2.3.4", "0001"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert personal_data.strict_spans(text) == list(plain(text)), text


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", "x"), (2, "write to é.b@c.example or +1 (555) 555-0100", "a", "x"), (3, LONG, "a", "x")], DOCS)
    rows = {r.id: r for r in personal_data.personal_spans(docs, personal_data.learn(docs)).collect()}
    assert rows[2].strict == "email:10:22,phone:26:43" and rows[1].spans == rows[3].spans == ""
    assert personal_data.redact("call +1 555 555 0100 now", "phone:5:20") == "call [phone] now"


def test_loose_forms_of_personal_data_are_found(spark):
    rng = random.Random(8)

    def number(n):
        return "".join(rng.choices("123456789", k=n))

    def card():
        return personal_data._checked("4" + number(14))

    def prose(n):
        return " ".join(rng.choices("the story of a river that runs in to town and is read by many people".split(), k=n))

    # All addresses and numbers are made up for the test.
    def strict():
        return rng.choice([f"{prose(1)}.{number(2)}@mail.example.com", f"+1 ({number(3)}) 555-{number(4)}", card()])

    def personal():
        d = card()
        return rng.choice([f"({number(3)}) 555-{number(4)}", f"030/{number(7)}", f"{number(3)}-555-{number(4)}", f"{d[:4]}.{d[4:8]}.{d[8:12]}.{d[12:]}",
                           f"{d[:4]}/{d[4:8]}/{d[8:12]}/{d[12:]}", "jo at example dot com", "ann.lee [at] post [dot] example [dot] org"])

    def other():
        d = card()
        return rng.choice(["look at polka dot dresses", f"order no. {number(10)}", f"2021-0{number(1)}-1{number(1)}", f"{d[:4]}.{d[4:8]}.{d[8:12]}.{d[12:15]}{(int(d[15]) + 1) % 10}",
                           f"token a{number(10)}f", "1914-1918", f"$ {number(9)}"])

    # The corpus also holds many loose forms, which must not count against them.
    rows = [(i, f"{prose(12)} {make()} {prose(12)}") for i in range(900) for make in [(strict, personal, other)[i % 3]]]
    judge = personal_data.learn(spark.createDataFrame(rows, "doc_id long, text string"))
    hits = wrong = 0
    for _ in range(400):
        before, span, decoy = prose(9) + " ", personal(), other()
        found = judge.added(before + span + " " + prose(9), [])
        hits += [(s, e) for _, s, e in found] == [(len(before), len(before + span))]
        wrong += bool(judge.added(f"{before}{decoy} {prose(9)}", []))
    assert hits >= 380 and wrong <= 4


def test_main_text_loses_repeated_branches(spark):
    def page(i):
        return (f"<html><body><div class='top'><p>Same words on all pages</p></div><div class='story'><p>Story {i} &amp; <b>more</b>\n text"
                f"<p>Part {i * 7}</div><div class='comments'>Reader {i}</div><script>x='</p>'</script></body></html>")
    article = "<body><nav>Menu</nav><article><h1>Head</h1><p>Body&nbsp;text<br>next</article><footer>End</footer>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(8)] + [(90, None, None), (91, "no host", ""), (92, "http://b.example", article)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more text Part {i * 7}" for i in range(8)} | {90: "", 91: "", 92: "Head Body text next"}


def test_main_text_loses_repeated_branches_of_articles(spark):
    def page(host, i, story):
        return i, f"http://{host}.example/{i}", f"<body><article><h1>Head {story}</h1><div class='box'>Seen on all pages</div><p>Story {story}</article>"

    rows = [page("news", i, i) for i in range(8)] + [page("copies", i, "one") for i in range(10, 14)]
    rows = [(i, url, html + f"<!-- {i} -->") for i, url, html in rows]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    copied = "Head one Seen on all pages Story one"  # an article that repeats as a whole stays whole
    assert got == {i: f"Head {i} Story {i}" for i in range(8)} | dict.fromkeys(range(10, 14), copied)


def test_names_around_the_article_are_no_noise():
    story = "<h1>Head</h1><p>The whole story of the day, told at length</p>"
    aside = "<div class='sidebar'>Other</div><div class='comments'>Reader</div>"
    whole = "Head The whole story of the day, told at length"
    for article in (f"<article>{story}</article>", f"<div class='story'>{story}</div>"):
        for start in ("<html class='no-comments'><body class='single no-sidebar'>", "<body class='has-header'>", "<body class='share'>",
                      "<body><div class='layout right-sidebar'>", "<body><form action='/'>", "<body><form><div class='menu-left'>",
                      *["<body><div>Site</div><div class='page comments-open'>"] * ("<article" in article)):
            assert main_text.main_text(start + article + aside, {}) == whole, start
    # Comments may be longer than the article, and declared as articles of their own.
    for comment in ("<p>Long words</p>" * 20, "<article>Long words</article>" * 20):
        for article in (f"<article>{story}</article>", f"<div class='story'>{story}</div>"):
            assert "Long" not in main_text.main_text(f"<body>{article}<div class='comments'>{comment}</div>", {})


def test_articles_keep_recurring_headings_and_paragraphs(spark):
    def recipe(i):
        return (f"<body><article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>Salt<li>Thing {i}</ul><div class='title'><h2>Method</h2></div>"
                f"<p>Cook {i}</p><p>Serve hot</p><div class='box'><p>Seen on all pages</p></div></article>")

    rows = [(i, f"http://food.example/{i}", recipe(i)) for i in range(8)]
    rows += [(i, f"http://flow.example/{i}", f"<body><article><h1>Head {i}</h1><p>One text</p></article>") for i in (20, 21)]
    rows += [(i, f"http://box.example/{i}", f"<body><article><h1>Head {i}</h1><div class='body'><p>One text</p></div></article>") for i in (30, 31)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"Dish {i} Ingredients Salt Thing {i} Method Cook {i} Serve hot" for i in range(8)}
                   | {i: f"Head {i} One text" for i in (20, 21, 30, 31)})


def test_undeclared_articles_that_recur_stay(spark):
    top = "<div class='top'><p>Same words on all pages</p></div>"

    def page(i, story, body="<body>"):
        return f"<html>{body}{top}<div class='story' id='s{i}'>{story}</div><div class='comments'>Reader {i}</div></body></html>"

    def recipe(i):
        return f"<h1>Dish {i}</h1><p>Cook {i} slowly</p><h2>Method</h2><blockquote>Serve hot</blockquote>"

    long = "<h1>Head</h1><p>The same article on both pages of the site, told at length.</p>"
    rows = [(i, f"http://two.example/{i}", page(i, long)) for i in (1, 2)]
    rows += [(i, f"http://food.example/{i}", page(i, recipe(i))) for i in range(10, 18)]
    rows += [(i, f"http://blog.example/{i}", page(i, recipe(i), f"<body class='single postid-{i}'>")) for i in range(20, 28)]
    rows += [(i, f"http://head.example/{i}", f"<!-- {i} --><body>{top}<div class='title'><h1>Head</h1></div><div class='text'><p>A text that both pages have, longer than what surrounds it</p></div>") for i in (30, 31)]
    rows += [(i, f"http://only.example/{i}", f"<body>{top}<div class='ad'>{i}</div>") for i in (40, 41, 42)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "Head The same article on both pages of the site, told at length."
    assert got == (dict.fromkeys((1, 2), whole) | {i: f"Dish {i} Cook {i} slowly Method Serve hot" for i in (*range(10, 18), *range(20, 28))}
                   | dict.fromkeys((30, 31), "Head A text that both pages have, longer than what surrounds it") | dict.fromkeys((40, 41, 42), "Same words on all pages"))
    none = spark.createDataFrame(rows, "page_id long, url string, html string").limit(0)
    assert main_text.extract(none).collect() == []
