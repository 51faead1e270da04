"""Main text of made-up pages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from surveytab.llm.html_text import extract_text, fit_block_tree, main_text
from tests.llm.rows import prose

TREE = fit_block_tree()


def test_article_without_its_surroundings():
    long, other = prose(60, 1), prose(45, 2)
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style><script>var a = "</p><p>no";</script></head><body>
      <header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav>
      <div class="cookie-notice"><p>{other}</p></div><div id="topAd">Buy now</div>
      <article><h1>Head &amp; line</h1><p>{long}<p>Short.</p><!-- <p>no</p> --><p>Two<br>lines,
      <a href="x">a link</a> and&nbsp;caf&eacute; &#8212; <b>bold</b></p><aside>Related</aside><ul><li>one<li>two</ul></article>
      <section class="comments"><p>{other}</p></section><form><label>Name</label><input><button>Send</button></form>
      <div class="sidebar"><p>{other}</p></div><footer>&copy; No one</footer></body></html>"""
    blocks = ["Head & line", long, "Short.", "Two lines, a link and café — bold", "one", "two"]
    assert extract_text(page, TREE) == "\n\n".join(blocks)


def test_blocks_decide_where_no_element_tells():
    long, other = prose(60, 3), prose(50, 4)
    page = f"<div><a href=a>Home</a></div><div><a href=b>News</a></div><div><p>{long}</p><p>Yes.</p><p>{other}</p></div><div><a href=c>Next</a></div>"
    assert extract_text(page, TREE) == f"{long}\n\nYes.\n\n{other}"


@pytest.mark.parametrize("opening", [
    '<form id="page"><nav><a href="/">Home</a></nav><div>', '<div class="site has-sidebar comments-open">',
    '<div class="post category-share tag-news">', '<div role="main">', '<form><main>', '<div itemprop="articleBody">',
])
def test_an_article_is_found_inside_what_surrounds_the_whole_page(opening):
    long, other = prose(30, 5), prose(25, 6)
    page = f"<body>{opening}<h1>Head line</h1><p>{long}</p><p>{other}</p><div class='sidebar'><p>{other}</p></div>"
    assert extract_text(page, TREE) == f"Head line\n\n{long}\n\n{other}"


@pytest.mark.parametrize("around", [
    "<form class='newsletter'><h1>Join</h1><p>{}</p></form>", "<form><label>{}</label></form>", "<div id='CookieBar'><p>{}</p></div>",
    "<article class='comment'><p>{}</p></article>", "<div class='widget'><p>{}</p></div>",
])
def test_long_text_around_the_article_is_left_out(around):
    long, other = prose(30, 7), prose(40, 8)
    assert extract_text(f"<article><p>{long}</p></article>{around.format(other)}", TREE) == long


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main>{}</main></div>", "<div class='elementor-widget'><article>{}</article></div>",
    "<div id='widget-page'><form><div class='banner-layout navbar'><main>{}</main></div></form></div>", "<div class='widget'><h1>Head line</h1>{}</div>",
])
def test_an_article_is_found_inside_a_wrapper_named_like_an_aside(page):
    long, other = prose(60, 9), prose(20, 10)
    text = extract_text(f"<nav>Home</nav>{page.format(f'<p>{long}</p>')}<div class='related'><article><p>{other}</p></article></div>", TREE)
    assert text.removeprefix("Head line\n\n") == long


@pytest.mark.parametrize("around", ["<div class='related'><article><p>{}</p></article></div>", "<div class='masthead'><h1>{}</h1></div>"])
def test_a_smaller_article_or_heading_in_an_aside_is_left_out(around):
    long, other = prose(60, 11), prose(20, 12)
    assert extract_text(f"{around.format(other)}<div><p>{long}</p></div>", TREE) == long


@pytest.mark.parametrize("part", [
    "<div class='overflow-hidden'><p>{}</p></div>", "<section id='discussion'><p>{}</p></section>",
    "<p class='share-price'>{}</p>", "<blockquote class='banner-quote'>{}</blockquote>", "<div class='text-widget-body'><p>{}</p></div>",
])
def test_parts_of_an_article_stay_whatever_their_class(part):
    for words in (6, 40):
        long, other = prose(60, 13), prose(words, 14)
        assert extract_text(f"<article><p>{long}</p>{part.format(other)}<p>{long}</p></article>", TREE) == f"{long}\n\n{other}\n\n{long}"


@pytest.mark.parametrize("part", [
    "<div class='post-comments'><p>{}</p></div>", "<div class='inline-ad'>{}</div>", "<ul class='share-buttons'><li><a href=x>{}</a></ul>",
    "<div class='hidden'>{}</div>", "<aside>{}</aside>", "<div class='newsletter-box'><p>{}</p></div>", "<div class='social-links'><a href=x>{}</a></div>",
])
def test_comments_and_adverts_inside_an_article_go(part):
    long, other = prose(60, 15), prose(30, 16)
    assert extract_text(f"<article><p>{long}</p>{part.format(other)}<p>{long}</p></article>", TREE) == f"{long}\n\n{long}"


#: Made-up layouts: what holds the article, and what surrounds it.
HOLDERS = [
    "<article>{}</article>", "<main><div class='post'>{}</div></main>", "<div id='content'>{}</div>", "<div role='main'>{}</div>",
    "<table><tr><td>{}</td></tr></table>", "<div class='entry-content overflow-hidden'>{}</div>", "<section itemprop='articleBody'>{}</section>",
]
AROUND = [
    "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>{}<footer><p>All rights kept. {other}</p></footer>",
    "<div class='menu'><a href=/>Home</a> <a href=/n>News</a></div>{}<div class='sidebar'><p>{other}</p></div>",
    "<header><h2>The site</h2></header>{}<section class='comments'><h3>Comments</h3><p>{other}</p><p>{other}</p></section>",
    "<div id='cookieNotice'>{other}</div>{}<ul class='related-posts'><li><a href=a>{other}</a></ul>",
    "<div><a href=/>Home</a></div><div><a href=/a>About</a></div>{}<form><label>Name</label><textarea>{other}</textarea></form>",
]


def test_words_found_on_pages_of_many_layouts():
    """Of 35 made-up pages, nearly every word of the articles is found and hardly any other."""
    found = right = wanted = 0
    for i, holder in enumerate(HOLDERS):
        for j, around in enumerate(AROUND):
            parts = [prose(n, 100 * i + 10 * j + k) for k, n in enumerate((45, 12, 80, 25))]
            page = around.replace("{}", holder.format("".join(f"<p>{p}</p>" for p in parts))).replace("{other}", prose(35, 9000 + i + j))
            got, expected = extract_text(f"<html><body>{page}</body></html>", TREE).split(), " ".join(parts).split()
            common = sum((Counter(got) & Counter(expected)).values())
            found, right, wanted = found + len(got), right + common, wanted + len(expected)
    assert right / wanted > 0.99 and right / found > 0.97


def test_the_only_block_of_a_page_is_its_text():
    assert extract_text("<html><body><p>Hello there.</p></body></html>", TREE) == "Hello there."
    assert extract_text("<nav>Hello there.</nav>", TREE) == ""


def test_odd_pages(spark):
    long = "<article>" + "<p>word</p>" * 20_000
    pages = [None, "", " ", "<", "<script>", "<!--", "<p class='", "<article>x < y", "</div></p>", long, "<article><p>a</article></article>b"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", main_text(F.col("html")))
    texts = {r.page_id: r.text for r in rows.collect()}
    assert texts[0] == texts[1] == texts[4] == texts[5] == ""
    assert texts[7] == "x < y" and texts[9] == "\n\n".join(["word"] * 20_000) and texts[10].startswith("a")
    assert rows.where("page_id < 0").count() == 0
