"""Operators on web pages and their archives. All pages and URLs here are made up for the tests."""

import time

from patronage.llm import maintext, urls, warc

PAGES = [
    (1, "https://a.com/x", "<html><head><title>T</title></head><body><nav><ul><li><a>menu</a></li></ul></nav><div class='ad'>buy this now</div>"
     "<article><h1>Head &amp; tail</h1><p>One <b>t</b>wo<br>three<script>var x='</p>';</script><p> four\n five </article><footer>end notes</footer>"),
    (2, None, None), (3, "no host", ""), (4, "https://b.org/", "<nav>only a menu"),
    (5, "https://c.org/", "<body><article>Short.</article><form>your name and address please</form><div id=comments>first reader says hello</div>"),
]


def test_main_text(spark):
    pages = spark.createDataFrame([(*x, "extra") for x in PAGES], "page_id long, url string, html string, text string")
    weights = maintext.fit_page_weights(pages)
    found = dict(map(tuple, pages.select("page_id", maintext.main_text(weights)).collect()))
    assert found == {1: "Head & tail\n\nOne two three\n\nfour five", 2: "", 3: "", 4: "", 5: "Short."}


def test_boxes_inside_an_article_do_not_cut_it():
    text = lambda word, n: " ".join([word] * n)
    weights = maintext.PageWeights({}, {})
    box = f"<div class='newsletter'><p>{text('box', 40)}</p></div>"
    parts = [text("first", 30), text("middle", 300), text("last", 20)]
    menu, end = f"<nav>{text('menu', 40)}</nav>", f"<footer>{text('end', 40)}</footer><div>stray words</div>"
    paragraphs, sections = (box.join(f"{a}{x}{b}" for x in parts) for a, b in (("<p>", "</p>"), ("<section><p>", "</p></section>")))
    for article in (f"<article>{paragraphs}</article>", f"<article>{sections}</article>", f"<div class=page><main><div>{paragraphs}</div></main></div>",
                    f"<div id=content>{paragraphs}</div>", f"<div class=page><div>{paragraphs}</div></div>"):
        page = f"<html><body><div>stray words</div>{menu}{article}{end}</body></html>"
        assert weights.main_text(page).split("\n\n") == parts
    # A box beside the article still parts it from other text.
    assert weights.main_text(f"<body><div><p>{text('other', 30)}</p></div>{box}<article>{parts[1]}</article>") == parts[1]


def test_listed_and_mined_rules(spark):
    known = {"https://x.com/a": ("com/", "allow"), "http://WWW.Example.com/en/1?q": ("www.example.com/en/", "allow"),
             "http://m.example.com/en/": ("example.com/en/", "block"), "http://example.com/english": ("com/", "allow"),
             "http://a.net/es/1": ("net/es/", "block"), "http://a.net/es": (None, "block"), "http://notexample.com/en/": ("com/", "allow"),
             "http://x.com": (None, "allow"), "a.com/x": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    rows = list(enumerate([*known, *["http://spam.net/fr/casino"] * 30, *["http://good.com/news"] * 30, "http://other.org/casino"]))
    found = {x.page_id: (x.rule, x.verdict) for x in urls.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows)
    assert [found[i] for i in range(len(known))] == list(known.values())
    assert found[len(rows) - 1] == (None, "block")
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_covered_hosts_and_languages_are_not_blocked_wholesale(spark):
    listed = ["http://plain.net/fr/1", "http://m.example.com/en/2", "http://shop.com/casino"] * 20 + ["http://x.net/es/casino"] * 400
    other = {"http://plain.net/en/1": "allow", "http://new.net/de/1": "allow", "http://b.org/en/1": "allow", "http://b.org/fr/1": "allow",
             "http://b.org/en/casino": "block", "http://new.net/x/es/1": "block"}
    found = {x.page_id: x.verdict for x in urls.judge_urls(
        spark.createDataFrame(list(enumerate([*other, *listed])), "page_id long, url string")).collect()}
    assert [found[i] for i in range(len(other))] == list(other.values())


def test_replica_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\n", f"text {i} " * (i * 37 % 900)) for i in range(400)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    files = [tuple(x) for x in warc.warc_files(pages.coalesce(2)).collect()]
    assert sum(len(list(warc.split_records(bytes(x[1])))) for x in files) == 401
    original = spark.createDataFrame(files, "file string, content binary")
    assert warc.audit_replicas(original, original).count() == 0
    name, content = files[0][0], bytearray(files[0][1])
    places = list(warc.split_records(bytes(content)))
    for i in (3, 70):
        content[places[i][0] + places[i][1] - 6] ^= 1
    replica = spark.createDataFrame([(name, bytes(content)), *files[1:], ("new.warc", b"junk")], "file string, content binary")
    found = {(x.file, x.offset, x.kind) for x in warc.audit_replicas(original, replica).collect()}
    assert found == {(name, places[3][0], "changed"), (name, places[70][0], "changed"), ("new.warc", 0, "added")}


def test_deep_nesting_takes_time_in_proportion():
    weights = maintext.PageWeights({}, {})
    start = time.process_time()
    page = "<div class='a b'>word " * 100_000
    assert weights.main_text(page).split() == ["word"] * 100_000
    assert weights.main_text("<nav>menu " + "<i>x</i>".join(f"<div class=c{i}>" for i in range(50_000)) + "</nav><p>text") == "text"
    assert time.process_time() - start < 30
