"""Main text of invented pages, and of whole tables against what their article elements hold."""

import html
import re
import time

from eventide.llm.html import extracted, main_text, page_texts


def test_invented_pages():
    page = """<html><head><title>T</title></head><body><div id="header">Site, name.</div><ul class="menu"><li>Home<li>About</ul>
        <div class="content"><h1>Head</h1><p>First, one &amp; two.<p>Second
        line<br>more.<aside>note</aside><form>Name<input></form><script>var a = "</p>";</script></div>
        <div class="comments"><p>I, for one, liked it. Really, a lot.</p></div><div class=sidebar>x</div><footer>f</footer>"""
    assert main_text(page) == "Head\nFirst, one & two.\nSecond line more."
    assert main_text("<main><header><h1>A</h1></header><p>b</p><article class=comment><p>Long, long comment.</p></article></main>") == "A\nb"
    assert main_text("&lt;b&gt; &#233; &am") == "<b> é &am" and main_text("") == "" and main_text("<p>a<p>b</i>c") == "a\nbc"
    assert main_text("<article>" + "<p>word, </p>" * 50_000).count("\n") == 49_999


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, "<p>a</p>", None), (None, "", "y")], "page_id long, html string, text string")
    assert sorted(r.text for r in extracted(pages).collect()) == ["", "", "a"]
    assert extracted(pages.limit(0)).count() == 0


def test_whole_table(spark, odd_dir):
    found = {r.page_id: r for r in page_texts(spark, odd_dir).collect()}
    for page in spark.read.parquet(f"{odd_dir}/pages.parquet").collect():
        article = re.search(r"(?s)<article>(.*?)</article>", page.html or "")
        blocks = re.split(r"</?(?:p|h1)>", article[1].replace("<br>", " ")) if article else []
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        assert found[page.page_id].text == "\n".join(t for t in texts if t)
        assert found[page.page_id].n_chars == len(found[page.page_id].text)


LONG = "One two three, four five six; seven, eight. " * 9


def test_labels_alone_drop_no_article():
    page = "<div class='{}'><{}><header class='entry-header'><h1>Head</h1></header><p>" + LONG + "</p></{}></div><div class=sidebar>Other things.</div>"
    for label in ("content no-sidebar", "widget", "page has-sidebar"):
        for tag in ("article", "div"):
            assert main_text(page.format(label, tag, tag)) == "Head\n" + LONG.strip()
    assert main_text(f"<form id=aspnet><div><p>{LONG}</div></form>") == LONG.strip()


def test_teaser_in_an_article_element_does_not_replace_the_body():
    page = f"<div class=text><h1>Head</h1><p>{LONG}</p><p>Short.</p></div><article><p>More to read.</p></article>"
    assert main_text(page).startswith(f"Head\n{LONG.strip()}\nShort.")
    assert main_text(f"<article><p>{LONG}</p></article><div><span>Imprint</span></div>") == LONG.strip()


def test_short_lists_quotes_and_tables_stay_in_long_articles():
    items = "<ul>" + "<li>A list item of some length</li>" * 5 + "</ul><blockquote><p>Quoted</p></blockquote><table><tr><td>Cell</table>"
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    for n in (1, 10, 200):
        text = main_text(f"<body>{menu}<div>{f'<p>{LONG}</p>' * n}{items}<p>{LONG}</p>{items}</div>{menu}")
        assert text.count("A list item") == 10 and text.count("Quoted") == text.count("Cell") == 2 and "Home" not in text


def test_short_article_survives_long_comments_and_sidebars():
    for beside in ("<div id=comments><div><p>{}</p></div></div>", "<div class=sidebar>{}</div>", "<section class='comments'><p>{}</p><p>{}</p></section>"):
        assert main_text("<article><h1>Head</h1><p>Short, but whole.</p></article>" + beside.replace("{}", LONG * 3)) == "Head\nShort, but whole."


def test_formulas_stay():
    assert main_text(f"<article><p>{LONG}</p><p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.</p></article>").endswith("\nSo a=1 holds.")


def test_unclosed_elements_take_little_time():
    began = time.process_time()
    assert main_text("<div>" * 16_000 + LONG) == LONG.strip()
    assert time.process_time() - began < 2
