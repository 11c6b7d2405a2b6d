"""The text of made-up pages: what browsers close, what names mean and what a host's template fills."""

import random
import time

import pytest

from jamcast.llm import extraction

SCHEMA = "page_id long, url string, html string"


def texts(spark, pages):
    return {r["page_id"]: r["text"] for r in extraction.extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}


@pytest.mark.parametrize(("html", "text"), [
    ("<article><p class=advert>Ad<p>First<p>Second</article>", "First\nSecond"),
    ("<article><ul><li class=promo>Ad<li>One<li>Two<ul><li>Inner</ul>after</ul></article>", "One\nTwo\nInner\nafter"),
    ("<article><section class=related-work><h2>Related work</h2></section><div class='form-and-function'>Form</div></article>", "Related work\nForm"),
    ("<div class=bbc-nav>Menu</div><div class=related-posts>More</div><div id=sidebar-left2>Side</div><div class=cookie-policy>Own</div>", "Own"),
    ("<table><tr><td><p>One<td>Two</p><tr><td>Three</table>End", "One\nTwo\nThree\nEnd"),
    ("<p>One <b>bold<p>Two</b> more</div></span> text</p><div>Three</p>Four</div>", "One bold\nTwo more\ntext\nThree\nFour"),
    ("<p>a <span class=ad>no<i>no</span> b</i> c <span hidden>no</span></p>", "a\nb c"),
])
def test_slots_of_single_pages(html, text):
    assert extraction.Page(html).text(frozenset()) == text


@pytest.mark.parametrize("pages", [2, 7, 20])
@pytest.mark.parametrize("around", ["article", "div"])
def test_repeated_headings_stay_and_menus_go(spark, pages, around):
    """The menu and the notice have names that tell nothing."""
    rng = random.Random(pages)

    def words(n):
        return " ".join(rng.choices(["stir", "bake", "flour", "butter", "slowly", "oven"], k=n))

    made = []
    for i in range(pages):
        body = f"<h2>Ingredients</h2><p>{i} {words(12)}<h2>Method</h2><p>{words(30)}"
        notice = "<div class=x9><p>This site moves soon</div>" if i % 3 == 0 else ""
        menu = "<div class=k1><ul><li>Home<li>Recipes</ul><div>About us</div></div>"
        made.append((i, body, f"<body class=page-{i}>{menu}<{around} id=r{i}>{body}</{around}>{notice}<div class=k2>Imprint</div></body>"))
    found = texts(spark, [(i, f"http://food.example/{i}", html) for i, _, html in made])
    for i, body, _ in made:
        assert found[i].split("\n")[:4] == [t for t in body.replace("<p>", "<h2>").replace("</h2>", "").split("<h2>") if t]
        assert "Home" not in found[i] and "Imprint" not in found[i] and ("moves" not in found[i] or pages == 2 and around == "div")


def test_copies_of_an_article_without_its_own_element(spark):
    page = "<div class=k1>Print Mail</div><div class=k3><p>One long paragraph of the article itself.<p>Another one.</div><div>Seen {i}</div>"
    found = texts(spark, [(i, f"http://a.example/?ref={i}", page.replace("{i}", str(i))) for i in range(9)])
    assert all("One long paragraph of the article itself.\nAnother one." in t for t in found.values())


def test_time_grows_with_the_length(spark):
    start = time.perf_counter()
    for part in ("<p>a</b></i></x>", "<div><li>a</li>", "<b><i>a</b>", "</div>"):
        assert extraction.Page(part * 100_000).text(frozenset()).count("a") in (0, 100_000)
    assert time.perf_counter() - start < 60


def test_odd_rows(spark):
    rows = [(1, None, "<p>a"), (1, None, "<p>a"), (None, "http://x.example/", "<p>b"), (3, "http://x.example/", None), (4, "http://x.example/", "")]
    found = extraction.extract_text(spark.createDataFrame([(*r, "t", 1) for r in rows], f"{SCHEMA}, template string, part int")).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in found) == [(0, "b"), (1, "a"), (1, "a"), (3, ""), (4, "")]
    assert texts(spark, []) == {}
