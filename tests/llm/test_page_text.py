"""Article texts of small made-up pages."""

import random
import tracemalloc

import pytest

from tidewater.llm.page_text import article_text, extract_articles, page_blocks, read_template

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy</div>
<article><h1>Title {n}</h1><p><b>One &amp; two<br><p>Three
  four</p><aside>Side</aside><div class="comments"><p>First!</p></div></article><footer>&copy; x</footer></body></html>"""


def test_article_of_one_page():
    assert article_text(PAGE.format(n=1), read_template("")) == "Title 1\nOne & two\nThree four"


def test_broken_markup():
    assert page_blocks("")[1] == [] and page_blocks("a < b <p")[1][0][1] == "a < b <p"
    assert article_text("<p>x<!-- y", read_template("")) == "x"
    assert article_text("<p>x<!-- y > z", read_template("")) == "x"
    assert article_text("<p>x<script>if (a > b) c", read_template("")) == "x"
    assert article_text("<p>x<script>a</script> y <b", read_template("")) == "x y <b"
    assert article_text("</div></p>plain &lt;text&gt;", read_template("")) == "plain <text>"
    assert article_text("<div a='" * 20000, read_template("")) is not None


@pytest.mark.parametrize("html,text", [
    ('<p>one</p><svg class="i"/><p>two</p>', "one\ntwo"),
    ("<p>one <svg><path d='x'/><g><text>icon</text></g></svg>and<button>Press</button> two</p>", "one and two"),
    ("<article><p>one<button>Press</p><p>two</p></article>", "one\ntwo"),
    ("<div><p>one<button>Press</div><p>two</p>", "one\ntwo"),
    ('<article><section id="related-work"><p>one</p></section><div class="share-price">two</div></article>', "one\ntwo"),
    ('<article class="post social-policy"><p>one</p></article>', "one"),
    ('<article><p class="advert">Buy</p><p>one <span class="ad">now <b>or</b> never</span>two</p></article>', "one two"),
    ('<article><p class="advert">Buy<p>one<ul><li class="ad">Buy<li>two</ul></article>', "one\ntwo"),
    ('<article><div class="share-buttons">Like</div><div class="cookie-notice">OK</div><p>one</p></article>', "one"),
    ("<article><p>one</p><iframe src='x'/><p>two</p><textarea>mine</textarea></article>", "one\ntwo"),
])
def test_articles_lose_and_gain_nothing(html, text):
    assert article_text(html, read_template("")) == text


def test_nested_pages_need_memory_in_proportion():
    def peak(depth):
        tracemalloc.start()
        assert article_text("<div>" * depth + "deep", read_template("")) == "deep"
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(20_000) < 20 * peak(2000)


def plain_template(pages):
    """Texts that stand in the same place on all pages of a host, by comparing page with page."""
    seen = [{(block[0].mark, block[1]) for block in page_blocks(html)[1]} for html in pages]
    return set.intersection(*seen)


def test_templates_of_small_hosts_equal_a_comparison_of_pages(spark):
    draw = random.Random(4)
    rows, wanted = [], {}
    for host in range(5):
        menu = [f"Fixed text {draw.random()}" for _ in range(draw.randint(1, 3))]
        pages = []
        for _ in range(draw.randint(3, 6)):
            story = "".join(f"<p>Story {draw.random()} told at some length</p>" for _ in range(draw.randint(2, 9)))
            top, *rest = [f"<div>{text}</div>" for text in menu]
            pages.append(f"<html><body><section>{top}</section><div id=t>{story}</div>{''.join(rest)}</body></html>")
        fixed = plain_template(pages)
        for html in pages:
            wanted[len(rows)] = "\n".join(text for place, text in page_blocks(html)[1] if (place.mark, text) not in fixed)
            rows.append((len(rows), f"http://h{host}.example/{len(rows)}", html))
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == wanted


def test_fixed_texts_of_a_host_without_articles(spark):
    def page(i):
        return (f"<html><body><div id='top'>Welcome to our site</div><div id='text'><p>Story number {i}</p>"
                f"<p>{'More' if i % 2 else 'Less'} of it</p></div></body></html>")

    rows = [(i, "http://plain.example/x", page(i), "z") for i in range(8)]
    rows += [(100, "http://News.example/1", PAGE.format(n=5), "z"), (101, None, None, "z"), (102, "no url", "", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r["page_id"]: r for r in extract_articles(pages).collect()}
    assert found[3]["text"] == "Story number 3\nMore of it"
    assert found[100]["text"] == "Title 5\nOne & two\nThree four"
    assert (found[101]["text"], found[102]["text"], found[101]["n_chars"]) == ("", "", 0)
    assert found[3]["n_chars"] == len(found[3]["text"])
    assert extract_articles(pages.limit(0)).count() == 0


def test_copied_articles_of_a_host_stay(spark):
    story = "".join(f"<p>Paragraph {i} of a story that two pages tell</p>" for i in range(6))
    rows = [(i, f"http://{host}.example/{i}", f"<html><body><div>{story}<p>{end}</p></div></body></html>")
            for i, (host, end) in enumerate([("same", "End"), ("same", "End"), ("edited", "End"), ("edited", "New end")])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"].split("\n") for r in extract_articles(pages).collect()}
    assert [len(found[i]) for i in range(4)] == [7, 7, 7, 7] and found[3][-1] == "New end"


def test_notices_that_a_host_repeats_inside_main(spark):
    rows = [(i, f"http://main.example/{i}", f"<html><body><main><p>Join our readers</p><p>Story number {i} of the week"
             "</p></main></body></html>") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_articles(pages).collect()} == {
        i: f"Story number {i} of the week" for i in range(6)}
