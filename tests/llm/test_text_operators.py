"""Text operators against plain Python on small rows made up for these tests:
null, empty, repeated and long texts, ties, and columns with clashing names."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each
from jobsight.llm import leaks, main_text, mixing, pitman_yor, quality, quotes, repeats, separators, set_join, url_rules

SPLIT = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, size long, row string, found string, target double"


def make_texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abdeghilmnorstuü", k=draw.randint(2, 9))) for _ in range(300)]

    def words(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    base, passage = words(200), words(60)
    texts = [None, "", " \n\t ", "one two", "One two", "a b c d", " ".join(base), " ".join(base).upper()]
    for changes in (1, 2, 3, 4, 5, 8, 12, 20, 40):
        near = list(base)
        for at in draw.sample(range(200), changes):
            near[at] = draw.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [" ".join(words(30) + passage + words(draw.randint(5, 50))) for _ in range(6)]
    texts += ["\n".join([" ".join(words(9))] * 5 + [" ".join(words(40))]), "na " * 300, " ".join(words(9000))]
    return texts + [" ".join(words(draw.randint(1, 120))) for _ in range(30)]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "é"][i % 4], 1, "x", "y", 2.0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_alike_texts_are_grouped(docs, texts, empty):
    def runs(text):
        words = re.findall(SPLIT, lower(text))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets = [runs(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    want = {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert {tuple(r) for r in set_join.group_alike(docs).collect()} == want
    assert len({g for _, _, g in want}) <= len(want) - 5  # the texts do hold groups
    assert set_join.group_alike(empty).count() == 0


def test_one_of_each_document_stays(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(80)) for w in ("red", "green", "blue"))
    rows = [(1, one), (1, one), (None, one), (2, one.upper()), (3, other), (3, third), (None, third + " end"), (4, None)]
    found = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, one), (3, third), (3, other), (4, None)]


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.plan_copies(docs).collect()
    sizes = collections.Counter()
    for r in rows:
        assert r["size"] == len(re.findall(SPLIT, r["row"]["text"] or ""))
        sizes[r["row"]["source"]] += r["size"]
    targets = {r["row"]["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    weights = dict(zip(["a", "b", "é", None], [3, 1, 2, 3], strict=True))
    level = max(targets[s] / w for s, w in weights.items())
    for source, weight in weights.items():
        assert targets[source] == pytest.approx(min(2 * sizes[source], level * weight))
    assert all(r["source_size"] == sizes[r["row"]["source"]] and 0 <= r["copies"] <= 2 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_copies(docs.repartition(5)).collect()))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_quality_counts(docs, texts, empty, spark):
    def count(text):
        text = text or ""
        words, lines = re.findall(SPLIT, text), [x for x in text.split("\n") if re.search(SPLIT, x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated))

    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(999, 0), (3, None)], "doc_id long, quality int")
    rows = quality.judge_quality(docs, labels).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        counts = count(texts[r["row"]["doc_id"]])
        assert tuple(r["found"])[:5] == counts
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert r["kept"] == (not r["base_failed"])  # too few labels to reject anything else
    assert quality.judge_quality(empty, labels).count() == 0


def test_cutoffs_keep_good_texts(spark):
    names = list(quality.rules())
    good = [("en", 1, *[i % 100 / 1000] * len(names)) for i in range(3000)]
    rows = [*good, *[("xx", 1, *[0.0] * len(names))] * 5]
    chosen = quality.choose_cutoffs(spark.createDataFrame(rows, ["stratum", "quality", *names])).collect()
    assert [r["stratum"] for r in chosen] == ["en"]
    for cutoff in chosen[0]["cutoffs"].values():
        assert 0.09 <= cutoff <= 0.1 and sum(g[2] > cutoff for g in good) <= 0.01 * len(good)
    exact = sum(math.comb(50, k) * 0.1 ** k * 0.9 ** (50 - k) for k in range(4))
    assert quality.chance_of_at_most(3, 50, 0.1) == pytest.approx(exact)


def test_few_labels_give_cutoffs(spark):
    names = list(quality.rules())
    sizes = {"de": 300, "es": 50, "fr": 45, None: 40}
    rows = [(s, 1, *[0.0, 0.02, 0.0, 0.05, 0.0]) for s, n in sizes.items() for _ in range(n)]
    schema = ", ".join(["stratum string", "quality int", *[f"{n} double" for n in names]])
    chosen = {r["stratum"]: r["cutoffs"] for r in quality.choose_cutoffs(spark.createDataFrame(rows, schema)).collect()}
    assert set(chosen) == set(sizes)
    for cutoffs in chosen.values():
        assert set(cutoffs) == set(names) and cutoffs["symbols"] < 0.05 and cutoffs["capitals"] >= 0.02


def test_separators_across_blocks(spark):
    draw, end = random.Random(3), 7
    rows, want = [], []
    for file in "ab":
        sizes = [draw.choice([0, 1, 3, 12, 40]) for _ in range(30)]
        tokens = [t for n in sizes for t in [*[1] * n, end]] + [1] * (5 if file == "b" else 0)
        want += [(file, i, n, True) for i, n in enumerate(sizes)] + ([(file, 30, 5, False)] if file == "b" else [])
        rows += [(file, i // 10, bytearray(b"".join(t.to_bytes(2, "little") for t in tokens[i:i + 10])))
                 for i in range(0, len(tokens), 10)]
    blocks = spark.createDataFrame([*rows, ("c", 0, None)], "file string, block long, tokens binary")
    found = separators.scan_documents(blocks, end).select("file", "document", "n_tokens", "closed")
    assert sorted(map(tuple, found.collect())) == want


def test_leaks_with_other_values(spark, empty):
    asked = ("Tom has 12 apples and gives 5 apples to Mary, so how many apples does he then have "
             "if he buys 12 more apples at the market today")
    other = asked.replace("12", "30").replace("5", "7").replace("Mary", "Anna")
    said = [asked, f"once more: {other} thanks", other.replace("buys 30", "buys 31"), "quite another text " * 9, None, ""]
    benchmark = spark.createDataFrame([(1, asked), (2, None), (3, "short one")], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    assert {r["doc_id"]: r["exact"] for r in leaks.find_leaks(rows, benchmark).collect()} == {0: True, 1: False}
    assert {r["doc_id"] for r in leaks.find_leaks(rows, benchmark, broadcast_runs=0).collect()} == {0, 1}
    assert sorted(r["doc_id"] for r in leaks.without_leaks(rows, benchmark).collect()) == [2, 3, 4, 5]
    assert leaks.find_leaks(empty, benchmark).count() == 0


def test_leaks_with_many_values(spark):
    asked = "Sort 3, 7, 8, 12, 14, 21, 23, 31, 37, 40, 45, 52, 58, 61 and 70 by size"
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    said = [f"{'so ' * k}{asked} now" for k in range(7)] + [asked.replace("12, 14", "13, 15").replace("37, 40", "38, 41")]
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    assert {r["doc_id"]: r["exact"] for r in leaks.find_leaks(rows, benchmark).collect()} == dict.fromkeys(range(7), True)


def test_leaks_with_values_made_equal(spark):
    asked = "she buys 3 apples and then 5 pears at the shop before going home again"
    long = " ".join(f"word{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'xyz'[i // 26]}" for i in range(56))
    twice = f"take 12 of them and add 12 more {long}"
    benchmark = spark.createDataFrame([(1, asked), (2, twice)], "item_id long, text string")
    said = [asked.replace("3", "4").replace("5", "4"), asked.replace("3", "5"), twice.replace("add 12", "add 13")]
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["exact"]) for r in leaks.find_leaks(rows, benchmark).collect()}
    assert found == {(0, 1, False), (1, 1, False), (2, 2, False)}


def test_one_everyday_phrase_is_no_leak(spark):
    asked = "What is one of the most important things in the life cycle of a frog after it leaves the egg"
    short = "Name the largest city on the river that runs from the lake to the sea"
    benchmark = spark.createDataFrame([(1, asked), (2, short)], "item_id long, text string")
    phrase = "one of the most important things in"
    said = [f"{'so ' * k}we all know that trust is {phrase} every team that wants to last" for k in range(7)]
    held = [f"{'so ' * k}{q.replace('frog', 'toad')} ends here" for k in range(7) for q in (asked, short)]
    rows = spark.createDataFrame(list(enumerate([*said, *held, phrase])), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in leaks.find_leaks(rows, benchmark).collect()) == list(range(7, 21))


def test_leaks_equal_a_search_word_by_word(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(200)]
    asked = [[draw.choice(vocabulary) for _ in range(draw.choice([14, 20, 35, 60]))] for _ in range(12)]
    said = [[draw.choice(vocabulary) for _ in range(draw.randint(0, 80))] for _ in range(60)]
    for i in range(0, 60, 2):
        said[i][3:3] = asked[i % 12]
    found = leaks.find_leaks(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(said)], "doc_id long, text string"),
                             spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(asked)], "item_id long, text string"))
    want = {(d, q) for d, text in enumerate(said) for q, words in enumerate(asked)
            if any(text[p:p + len(words)] == words for p in range(len(text)))}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_main_text():
    page = ("<html><head><title>No</title></head><body><nav><a href=/>Menu</a></nav><div class='ad'>Buy</div><article>"
            "<h1>A &amp; B</h1><p>Some  text,<br>with <b>words</b> in it.<p>Short.</p><div class=comments><p>First!</p></div>"
            "<script>var x='</p>'</script></article><footer>&copy; me</footer></body>")
    assert main_text.main_text(page) == "A & B\nSome text, with words in it.\nShort."
    assert main_text.main_text(None) == main_text.main_text("<p></p>") == ""
    assert main_text.main_text("<div class=ad>Buy<article><p>Text stays.</article>") == "Text stays."


def test_main_text_is_found_behind_any_name():
    text = "<p>" + "The text of the page goes on. " * 9 + "</p>"
    want = " ".join(text[3:-4].split())
    for begin, end in [('<div class="elementor-widget text-editor">', "</div>"), ('<div class="content has-sidebar">', "</div>"),
                       ("<form action=/go>", "</form>"), ('<form><div id="page-sidebar"><div class="widget">', "</div></div></form>")]:
        assert main_text.main_text(f"<body><div><a href=/>Start</a></div>{begin}{text}{end}</body>") == want
    kept = f'<article><div class="article-header"><h1>Title</h1></div>{text}<p id="related-work">See also.</p></article>'
    assert main_text.main_text(kept) == f"Title\n{want}\nSee also."
    assert main_text.main_text(f"<div class=sidebar><script>{'x = 1; ' * 99}</script>No</div>") in ("", "No")


def test_main_text_of_deep_pages_takes_linear_time():
    took = []
    for depth in (5_000, 20_000):
        begin = time.perf_counter()
        assert main_text.main_text("<div>" * depth + "<p>Some text is here." * 3) == "\n".join(["Some text is here."] * 3)
        took.append(time.perf_counter() - begin)
    assert took[1] < 12 * took[0]


def test_main_text_keeps_short_parts():
    items = [f"Item {i} of the list" for i in range(6)]
    long = ["many words " * 45 + str(i) for i in range(4)]
    listed = "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
    page = (f"<body><div><a href=/>Start</a></div><div><p>{long[0]}</p><p>{long[1]}</p>{listed}"
            f"<blockquote>Short.</blockquote><p>{long[2]}</p><p>{long[3]}</p></div><div><a href=/>End</a></div></body>")
    assert main_text.main_text(page) == "\n".join([*long[:2], *items, "Short.", *long[2:]])
    unclosed = f"<body><div><p><a href=/>Link</p><p>{long[0]}</p><p>{long[1]}</p></div></body>"
    assert main_text.main_text(unclosed) == "\n".join(["Link", *long[:2]])


def test_url_rules_follow_links(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "https://a.example.org/es/x", None), (2, "http://Mirror.net/x?y#z", link("https://a.example.org/es/x")),
            (3, "http://far.net/", '<meta http-equiv="refresh" content="0; url=http://mirror.net/x?y">'),
            (4, "http://b.net/", link("http://c.com/fr/1")), (5, "http://b.net/#top", link("http://c.com/de/1")),
            (6, "http://c.com/fr/1", ""), (7, "http://c.com/de/1", ""), (8, None, None), (9, "no address", "")]
    judged = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r["row"]["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert found == {1: ("a.example.org", "example.org/es/", "block"), 2: ("mirror.net", None, "block"),
                     3: ("far.net", None, "block"), 4: ("b.net", None, "allow"), 5: ("b.net", None, "allow"),
                     6: ("c.com", "com/fr/", "allow"), 7: ("c.com", "com/de/", "block"), 8: ("", None, "allow"),
                     9: ("", None, "allow")}


def test_relative_links_are_followed(spark):
    targets = {"/b": "http://h.net/b", "//o.net/b": "http://o.net/b", "b?x=1&amp;y=2": "http://h.net/d/e/b?x=1&y=2",
               "../b": "http://h.net/d/b", "./b": "http://h.net/d/e/b", "https://o.net/": "https://o.net/", "": None, "#a": None}
    rows = spark.createDataFrame([(t, "http://h.net/d/e/f?q=/z") for t in targets], "target string, url string")
    found = rows.select("target", url_rules.resolved(F.col("target"), F.col("url")).alias("full")).collect()
    assert {r["target"]: r["full"] for r in found} == targets
    pages = spark.createDataFrame([(1, "http://example.org/es/a", '<link rel=canonical href="/b">'), (2, "http://example.org/b", "")],
                                  "page_id long, url string, html string")
    assert {r["row"]["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages).collect()} == {1: "block", 2: "allow"}


def test_quotes_make_threads(spark):
    rows = [(1, 0, "user", "How are\nyou?"), (1, 1, "bot", "> How are\n> you?\n\nFine."), (1, 2, "user", "New topic"),
            (1, 3, "user", ">> you?\n> Fine.\nGood!"), (1, 4, "user", None), (2, 1, "user", "> Fine.\nWho?"),
            (3, 1, "user", "Run it."), (3, 2, "bot", "> Run it.\n> ls -l\nDone.")]
    threads = quotes.build_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = sorted((r["conv_id"], r["turn"], r["thread"], r["text"], r["reply_to"]) for r in threads.collect())
    assert found == [(1, 0, 0, "How are\nyou?", None), (1, 1, 0, "Fine.", 0), (1, 2, 2, "New topic", None),
                     (1, 3, 0, "Good!", 1), (1, 4, 4, "", None), (2, 1, 1, "> Fine.\nWho?", None),
                     (3, 1, 1, "Run it.", None), (3, 2, 1, "> ls -l\nDone.", 1)]


def test_quotes_mean_the_latest_writer(spark):
    # Made-up messages.
    rows = [(1, 1, "user", "Yes, please."), (1, 2, "bot", "> Yes, please.\nDone."), (1, 5, "user", "Yes, please."),
            (1, 6, "bot", "> Yes, please.\nAlso done."), (1, 7, "user", "Yes, please.")]
    links = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["turn"]: r["reply_to"] for r in links.collect()} == {2: 1, 6: 5}


def test_scores_are_probabilities(docs, texts, empty):
    rows = pitman_yor.score_texts(docs, F.col("doc_id") % 4 == 1).collect()
    tokens = {i: [*re.findall(SPLIT, lower(t)), None] for i, t in enumerate(texts)}
    learnt = collections.Counter(w for i in [*tokens, 6] if i % 4 != 1 for w in tokens[i])
    total = sum(learnt.values())
    for r in rows:
        own = tokens[r["row"]["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(learnt[w] > 0 for w in own), total)
        base = sum(math.log10((learnt[w] + 1) / (total + len(learnt) + 1)) for w in own)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert pitman_yor.score_texts(empty, F.lit(False)).count() == 0


def test_every_frequent_word_is_a_context(spark):
    # Each of 400 words is always followed by a word of its own.
    texts = [" ".join(f"a{i} b{i}" for i in range(k, 400, 4)) for k in range(4)] * 110
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r["score"] / r["n_tokens"] for r in pitman_yor.score_texts(rows, F.col("doc_id") < 4).collect() if r["held_out"]]
    assert len(scores) == 4 and min(scores) > -0.5


def test_repeats_are_cut(docs, texts, empty):
    every = [(t or "").encode() for t in [*texts, texts[6]]]
    often = collections.Counter(b[p:p + 200] for b in every for p in range(len(b) - 199))
    want = []
    for data in every:
        gone = {q for p in range(len(data) - 199) if often[data[p:p + 200]] > 1 for q in range(p, p + 200)}
        kept = bytes(x for q, x in enumerate(data) if q not in gone)
        want.append((len(data), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(docs).select("n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(want) and sum(w[1] for w in want) > 1000
    assert repeats.remove_repeats(empty).count() == 0
