"""Main texts of small pages made up for the tests."""

from __future__ import annotations

import pytest

from kestrel.llm.extraction import main_texts, parse_page


@pytest.mark.parametrize("html, text", [
    ('<main class="site-main no-sidebar"><p>Story</p></main>', "Story"),
    ('<div class="content with-sidebar"><p>Story</p></div>', "Story"),
    ('<article class="post category-social"><p>Story</p></article>', "Story"),
    ('<article class="social"><p>Story</p></article>', "Story"),
    ('<div class="content sidebar"><article><p>Story</p></article></div>', "Story"),
    ('<article><h2 id="related-work">Work</h2><h2 id="related">More</h2><section id="ad-hoc-queries"><p>Ask</p></section>'
     '<section id="notice"><p>Note</p></section></article>', "Work\n\nMore\n\nAsk\n\nNote"),
    ('<article><p>Story</p><div class="share">Send</div><div class="box related-posts">Next</div></article>', "Story"),
    ('<main><article><p>A long story</p></article><div class="comments-area"><article><p>Nice</p></article></div></main>', "A long story"),
    ('<div class="site_header">Site</div><p>Story <span class="ad">Buy</span></p>', "Story"),
])
def test_names_never_remove_the_article(html, text):
    assert parse_page(html).main_text(set()) == text


def texts(spark, pages):
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_copies_keep_the_lists_of_their_article(spark, tag):
    page = f"<{tag}><p>A story told at some length</p><ul><li>One</li><li>Two</li></ul></{tag}><footer>Visit %d</footer>"
    assert texts(spark, [page % i for i in range(8)]) == ["A story told at some length\n\nOne\n\nTwo"] * 8


def test_copies_without_a_marked_article_count_once(spark):
    page = "<div>First half of it</div><div>Other half of it</div><div>Third half of it</div><footer>Visit %d</footer>"
    assert texts(spark, [page % i for i in range(8)]) == ["First half of it\n\nOther half of it\n\nThird half of it"] * 8


def test_boxes_repeated_around_different_texts_are_removed(spark):
    page = "<div>Join us</div><p>Story number %d is told here</p>"
    assert texts(spark, [page % i for i in range(8)]) == [f"Story number {i} is told here" for i in range(8)]


def test_boxes_are_removed_on_large_hosts_too(spark):
    pages = [f"{'<div>Join us</div>' if i < 6 else ''}<p>Story number {i} is told here</p>" for i in range(400)]
    assert texts(spark, pages) == [f"Story number {i} is told here" for i in range(400)]
