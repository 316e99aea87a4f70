"""Main text of pages.  The pages are made up for the tests."""

import re
import time
from html.parser import HTMLParser

import pytest

from carteira.llm import main_text
from carteira.llm.queries import page_texts

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="has-sidebar"><header>Site</header><nav><a href="/">Menu</a></nav>
<div class="cookie-notice">We use cookies</div>
<article class="post-12"><h1>A &amp; B</h1><p>One  <b>bold</b>&nbsp;word<br><p title="a > b">Two
lines<!-- <p>no --></p><div class="ad">Buy</div><ul><li>x<li>y</ul><form><input>Send</form></article>
<section id="comments"><p>First!</p></section><aside>More</aside><footer>&copy;</footer></body></html>"""
TEXT = "A & B\nOne bold word\nTwo lines\nx\ny"


def extract(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    return {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}


def test_only_the_article_is_left(spark):
    assert extract(spark, [(1, "https://a.example/x", PAGE, "p")]) == {1: TEXT}


def test_host_agrees_on_a_path_and_other_layouts_fall_back(spark):
    plain = '<body><div class="box"><p>Words here</p></div><div class="late"><p>{}</p></div></body>'
    rows = [(i, f"http://H.example/{i}", plain.format("x" * 5), None) for i in range(4)]
    rows += [(8, "http://h.example/8", "<p>Just text", None), (9, None, None, None), (10, "no address", "", None)]
    found = extract(spark, rows)
    assert found[0] == "Words here\nxxxxx"
    assert (found[8], found[9], found[10]) == ("Just text", "", "")


@pytest.mark.parametrize("tag", [
    "<svg-icon></svg-icon>", '<svg class="a > b" />', "<svg/>", "<title-bar></title-bar>", "<select-box>",
    "<svg><path d='M0'/><text>no</text></svg>",
])
def test_text_goes_on_after_icons_and_custom_elements(tag):
    assert main_text.main_text(f"<article><p>One</p>{tag}<p>Two</p></article>", None) == "One\nTwo"


STORY = "<p>A story that is longer than all the rest of this page.</p>"


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar"><article>{STORY}</article><div class="sidebar">Side</div></div><p>End</p>',
    f'<div class="sidebar-left"><nav>Menu</nav><main>{STORY}</main></div><div>End</div>',
    f'<main><div class="social header"><article>{STORY}</article></div></main>',
    f'<form action="x"><div class="menu"><a href="/">{"Menu " * 40}</a></div><div class="box">{STORY}</div></form>',
    f'<div class="comments">{STORY}</div>',
    f'<div class="content">{STORY}</div><div id="comments"><article>{"I think so too. " * 40}</article></div>',
    f'<main>{STORY}<section id="comments"><article>{"I think so too. " * 40}</article></section></main>',
])
def test_wrappers_with_classes_of_asides_keep_the_article(page):
    assert main_text.main_text(page, None) == STORY[3:-4]


@pytest.mark.parametrize("page", ["<", "<<p>a", "<p class='x>a", "</div></p>a", "<!-- a", "<script>a", "<p " + "a=" * 50_000])
def test_broken_markup_ends(page):
    assert main_text.main_text(page, None) in ("", "a", "<", "< a", "<\na", "<p class='x>a") or len(page) > 1000


def test_every_page_of_the_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    found = page_texts(spark, sf001)
    assert found.count() == pages.count()
    assert found.filter("text like '%track(%' or text like '%</p>%'").count() == 0


def test_topics_and_data_attributes_are_no_layout():
    page = """<article><header><h1>Title</h1></header><p data-id="ad-7">One<p data-role="header">Two
    <h2 id="related-work">Three</h2><h2 id="notice">Four</h2><div id="share">No</div><p title="x class=ad">Five</article>"""
    assert main_text.main_text(page, None) == "Title\nOne\nTwo\nThree\nFour\nFive"


@pytest.mark.parametrize("tags", ["<div>a ", "<section class='ad'>a ", "<p>a ", "<ul><li>a "])
def test_deeply_nested_pages_end_soon(tags):
    start = time.monotonic()
    page = tags * (100_000 // tags.count("<"))
    assert main_text.page_vote(page) is None or main_text.main_text(page, None)
    assert time.monotonic() - start < 60


class PlainReader(HTMLParser):
    """Blocks inside the article, read event by event with the standard library."""

    ASIDE = ("nav", "header", "footer", "aside", "form", "script", "style", "noscript")

    def __init__(self):
        super().__init__()
        self.open, self.blocks, self.text = [], [], []

    def end_block(self):
        self.blocks.append(" ".join("".join(self.text).split()))
        self.text.clear()

    def handle_starttag(self, tag, attrs):
        if tag not in main_text.INLINE:
            self.end_block()
        if tag not in main_text.VOID:
            names = " ".join(str(v) for k, v in attrs if k in ("class", "id"))
            aside = tag in self.ASIDE or (tag not in ("body", "article") and not main_text.ASIDE_WORDS.isdisjoint(re.findall("[a-z]+", names)))
            self.open.append((tag, aside))

    def handle_endtag(self, tag):
        if tag not in main_text.INLINE:
            self.end_block()
        if tag in [t for t, _ in self.open]:
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if any(t == "article" for t, _ in self.open) and not any(aside for _, aside in self.open):
            self.text.append(data)


def test_whole_pages_agree_with_a_plain_reader(spark, sf001):
    compared = 0
    for (page,) in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect():
        if page and page.count("<article") == 1:
            plain = PlainReader()
            plain.feed(page)
            plain.close()
            plain.end_block()
            assert main_text.main_text(page, None) == "\n".join(filter(None, plain.blocks))
            compared += 1
    assert compared > 50


def test_empty_table_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", PAGE, "x", "y")], "page_id long, url string, html string, host string, path string")
    assert [(r["host"], r["path"], r["text"]) for r in main_text.extract_main_text(pages).collect()] == [("x", "y", TEXT)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
