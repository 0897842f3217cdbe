"""What belongs to an article and what to its site. All pages are made up."""

from __future__ import annotations

import pytest

from roadlens.llm import html_text
from test_text_operators import article_texts, frame


def test_names_with_a_marked_word_can_be_content(spark):
    names = ["related-work", "share-price", "ad-hoc", "social-history", "notice-period"]
    page = "<article><p>First</p>" + "".join(f"<div class='{x}'>{x}</div>" for x in names) + "</article>"
    assert article_texts(spark, [page]) == ["First " + " ".join(names)]


@pytest.mark.parametrize("name", ["ad", "ad-slot", "share-buttons", "related-posts", "comments-area", "comment-list", "cookie-notice",
                                  "newsletter-signup", "social-media-icons", "x advert"])
def test_names_of_site_parts_are_left_out(spark, name):
    assert article_texts(spark, [f"<article><p>One</p><div class='{name}'>Site</div><p>Two</p></article>"]) == ["One Two"]


def test_marked_parts_of_a_line_are_left_out(spark):
    page = ("<article><p>Do not <b>stop</b>p<span class='advert'>BUY <b>NOW</b></span>ing <a class='share-link' href='x'>Tell</a>"
            "here.</p><p>Next <span class='ad'>unclosed</p><p>End <span class='price'>5</span></p></article>")
    assert article_texts(spark, [page]) == ["Do not stopping here. Next End 5"]


def test_articles_inside_main(spark):
    page = ("<main><h1>Title</h1><div>Site</div><article><p>One</p></article><article>Two</article>"
            "<div class='pagination'>Next page</div><h2>More</h2></main>")
    assert article_texts(spark, [page, "<main><h1>Title</h1><p>Text</p></main>"]) == ["Title One Two", "Title Text"]


def test_the_wrapper_finds_the_sites_links_in_articles(spark, monkeypatch):
    """A box of links that reads the same on all pages is the site's; a page's own links and repeated texts aren't."""
    page = ("<article><h2><a href='#s'>Summary</a></h2><p>Text {0}</p><div><p><a href='/buy'>Buy our book</a></p></div>"
            "<ul class='refs'><li><a href='/{0}'>Source {0}</a></li></ul><blockquote>Motto</blockquote></article>")
    pages = [page.format(i) for i in range(6)]
    expected = "Summary Text {0} Source {0} Motto"
    assert article_texts(spark, pages) == [expected.format(i) for i in range(6)]
    assert html_text.extract(pages[0], None) == "Summary Text 0 Buy our book Source 0 Motto"


def test_other_columns_are_kept_whatever_their_names(spark):
    pages = frame(spark, [("http://a.com", "<p>x</p>", 1, 2, 3, "old")],
                  "url string, html string, _host int, place int, host int, main_text string")
    assert html_text.with_main_text(pages).first().asDict() == {
        "url": "http://a.com", "html": "<p>x</p>", "_host": 1, "place": 2, "host": 3, "main_text": "x"}
