"""Language, toxicity, decontamination, page text and url verdicts on rows built here."""

import random

import pytest

from jamcast.llm import decontamination, extraction, language, reputation, toxicity

VOCABULARY = {
    "aa": "kela moro tisa kelamo rotisa sakela moti".split(),
    "bb": "brunk stolf gritz brunkst olfgri tzbrun kolf".split(),
    "cc": "çuéja ñiolé çué jañiol élaçu ñué jalé".split(),
}


def sentence(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, VOCABULARY[lang]).upper() if i % 5 == 0 else sentence(rng, VOCABULARY[lang]), lang)
            for i, lang in enumerate(rng.choices(list(VOCABULARY), k=300))]
    odd = [(900, None, "aa"), (901, "", None), (902, "123 ### !!", "bb"), (903, "kela moro", None)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit_language_filter(frame.filter("doc_id % 3 != 0"))
    found = {r["doc_id"]: r for r in language.identify_language(frame, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.fit_language_filter(frame.filter("lang = 'zz'"))
    assert {r["lang_pred"] for r in language.identify_language(frame, nothing).collect()} == {"und"}


def test_severity_rises_with_grade(spark):
    """The marking words are made up for the test."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    rows, grades = [], []
    for i in range(600):
        grade = rng.choices([0, 1, 2], [6, 2, 2])[0]
        text = [rng.choice(words) for _ in range(60)] + [["mild"], ["grim", "mild"]][grade - 1] * 2 * (grade > 0)
        rng.shuffle(text)
        rows.append((i, ", ".join(text).title(), "x"))
        grades.append((i, grade))
    frame = spark.createDataFrame([*rows, (1000, None, "x"), (1001, "", None)], "doc_id long, text string, grade string")
    model = toxicity.fit_severity(frame, spark.createDataFrame([(i, g) for i, g in grades if i % 3], "doc_id long, grade long"))
    found = {r["doc_id"]: r for r in toxicity.grade_severity(frame, model).collect()}
    held_out = [(i, g) for i, g in grades if i % 3 == 0]
    assert sum(found[i]["toxic"] == (g > 0) for i, g in held_out) >= 0.98 * len(held_out)
    mean = [sum(found[i]["expected_severity"] for i, g in held_out if g == k) / sum(g == k for _, g in held_out) for k in range(3)]
    assert mean[0] < 0.3 < mean[1] < 1.5 < mean[2] and not found[1000]["toxic"] and not found[1001]["toxic"]
    kept = toxicity.drop_toxic(frame, model)
    assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if not r["toxic"]}
    # Without labels, or with toxic ones only, there is nothing to tell apart.
    for labels in ([], [(i, 1) for i in range(50)]):
        none = toxicity.fit_severity(frame, spark.createDataFrame(labels, "doc_id long, grade long"))
        assert toxicity.drop_toxic(frame, none).count() == frame.count()


def test_texts_with_one_doc_id_are_separate_samples(spark):
    """The marking words are made up for the test."""
    rows = [(i % 100, f"word{i} {'grim' if i % 2 else 'calm'} day", i) for i in range(400)]
    frame = spark.createDataFrame(rows * 2, "doc_id long, text string, row int")
    model = toxicity.fit_severity(frame, spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, grade long"))
    assert {(r["doc_id"] % 2 == 1) == r["toxic"] for r in toxicity.grade_severity(frame, model).collect()} == {True}


ITEM = "A train leaves at 9 and meets Anna after 120 km near the old bridge. How many hours does Anna wait there?"


@pytest.mark.parametrize(("text", "found"), [
    ("Filler text first. " + ITEM + " And more.", True),
    (ITEM.lower(), True),
    (ITEM.replace("Anna", "Boris").replace("120", "85.5").replace("km", "miles"), True),
    ("A train leaves the old bridge after many hours.", False),
    ("", False),
    (None, False),
])
def test_benchmark_questions(spark, text, found):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "What is it?")], "item_id long, text string")
    documents = spark.createDataFrame([(5, text, "x"), (6, "Nothing of the kind.", "y")], "doc_id long, text string, item_id string")
    rows = decontamination.find_contamination(documents, benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in rows] == ([(5, 1)] if found else [])
    assert decontamination.drop_contaminated(documents, benchmark).count() == 2 - found


def test_replaced_values_must_be_consistent(spark):
    item = "Now Anna has 5 apples and then Anna eats 2 daily"
    texts = [item.replace("Anna", "Boris").replace("5", "7"), item.replace("Anna has", "Boris has").replace("5", "7"), item.replace("5", "2")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    # One name for the question's one name; not two names, nor one number for its two.
    assert [r["doc_id"] for r in decontamination.find_contamination(documents, benchmark).collect()] == [0]


def test_names_that_open_a_sentence(spark):
    items = ["Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?", "Tom sells 4 pears to his aunt", "What is the capital city of France?"]
    texts = [items[0].replace("Tom", "Anna"), "First this. " + items[1].replace("Tom", "Anna"), "Berlin is the capital city of Germany.", "So what and how?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1)]


def test_short_items_match_whole(spark):
    benchmark = spark.createDataFrame([(1, "Name the river that crosses Lorn twice")], "item_id long, text string")
    documents = spark.createDataFrame([(5, "So: name the river that crosses Lorn twice! Then go."), (6, "name the river that crosses")], "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_contamination(documents, benchmark).collect()] == [5]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home {i}</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title&nbsp;{i}</h1><p>Share this page</p><p><b>First &amp;  second<br>line &eacute;</b> {i}<p>Same text
<div class="comments"><p>Nice!</p></div><form>Mail <input></form></article><aside>More</aside><footer>&copy; us</footer>"""


def test_main_text(spark):
    pages = [(i, f"http://a.org/{i}", PAGE.replace("{i}", str(i))) for i in range(12)]
    pages += [(50, None, None), (51, "http://b.org/", ""), (52, "http://b.org/x", "<div id=main>Plain <i>te</i>xt</div><div class=sidebar>No</div>"), (53, "x", "no markup")]
    found = {r["page_id"]: r["text"] for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: found[i] for i in range(12)} == {i: f"Title {i}\nShare this page\nFirst & second line é {i}\nSame text" for i in range(12)}
    assert [found[i] for i in range(50, 54)] == ["", "", "Plain text", "no markup"]


def test_copies_of_one_article_keep_their_text(spark):
    article = "<article><h1>One title</h1><p>The first paragraph.<p>The second paragraph.<p>Seen: {i}</article>"
    pages = [(i, f"http://a.org/1?ref={i}", article.replace("{i}", str(i))) for i in range(12)]
    pages += [(20 + i, f"http://b.org/1?ref={i}", article) for i in range(12)]
    found = {r["page_id"]: r["text"] for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "One title\nThe first paragraph.\nThe second paragraph.\nSeen: "
    assert found == {i: f"{text}{i}" for i in range(12)} | {20 + i: f"{text}{{i}}" for i in range(12)}


@pytest.mark.parametrize(("html", "text"), [
    ("<div class='layout has-sidebar'><article>Own</article><div class=sidebar><article>Teaser</article></div></div>", "Own"),
    ("<form id=aspnetForm><nav>Menu</nav><main>Own</main>Mail <input></form>", "Own"),
    ("<main><form><article>Own</article></form></main>", "Own"),
    ("<div class=page-header><article>Own</article></div><ol class=comment-list><li><article>Nice!</article></ol>", "Own"),
    ("<article>Own<div class=newsletter><article>Teaser</article></div></article>", "Own"),
])
def test_articles_inside_dropped_wrappers(html, text):
    assert extraction.Page(html).text(frozenset()) == text


RULES = [("com/", "allow"), ("shop.com/x/", "block")]


def test_url_verdicts(spark):
    urls = ["http://Shop.COM/x/1?q=/y", "https://a.shop.com/x", "ftp://myshop.com/x/", "http://shop.com", "no scheme", None, "http://bad.org/#a", "http://good.org?u=1"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'bad' if i % 2 else 'good'}.org/{i}") for i in range(80)]
    outcomes = [(100 + i, i % 2) for i in range(80)]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad int"), RULES).collect()}
    assert [found[i] for i in range(8)] == [
        ("shop.com", "/x/1", "shop.com/x/", "block"), ("a.shop.com", "/x", "com/", "allow"), ("myshop.com", "/x/", "com/", "allow"),
        ("shop.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "/", None, "block"), ("good.org", "", None, "allow")]


def test_reputation_shrinks_towards_the_domain(spark):
    rows = [(f"h{i}.bad.org", 1) for i in range(30) for _ in range(5)] + [(f"h{i}.fine.net", 0) for i in range(30) for _ in range(5)]
    rows += [("new.bad.org", None), ("new.fine.net", None), ("one.fine.net", 1)]
    share = {r["host"]: r["share"] for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert share["new.bad.org"] > 0.8 and share["new.fine.net"] < 0.2 and share["new.fine.net"] < share["one.fine.net"] < 0.9


def test_domains_of_hosts(spark):
    hosts = ["a.b.example.com", "www.shop.co.uk", "shop.co.uk", "localhost", "", "x.de"]
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(h,) for h in hosts], "h string").select(reputation.registered_domain(F.col("h")), reputation.suffix(F.col("h"))).collect()
    assert [tuple(r) for r in rows] == [("example.com", "com"), ("shop.co.uk", "co.uk"), ("shop.co.uk", "co.uk"), ("localhost", "localhost"), ("", ""), ("x.de", "de")]


def test_domains_of_odd_hosts(spark):
    hosts = {"a.bad.org:8080": ("bad.org", "org"), "10.0.0.1": ("10.0.0.1", ""), "10.0.0.1:80": ("10.0.0.1", ""), "[::1]:80": ("[::1]", ""), "x.or.jp": ("x.or.jp", "or.jp"),
             "me@x.de.": ("x.de", "de"), "www.x.gob.mx:": ("x.gob.mx", "gob.mx"), "co.uk": ("co.uk", "co.uk")}
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(h,) for h in hosts], "h string").select("h", reputation.registered_domain(F.col("h")), reputation.suffix(F.col("h"))).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == hosts


def test_numbers_are_no_letters(spark):
    model = language.fit_language_filter(spark.createDataFrame([(i, "kela moro tisa", "aa") for i in range(9)], "doc_id long, text string, lang string"))
    frame = spark.createDataFrame([(1, "½ ² Ⅷ"), (2, "½ kela moro")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify_language(frame, model).collect()} == {1: "und", 2: "aa"}
