"""Tests for main text extraction, using synthetic pages with known article text."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm.alignment import longest_common_subsequence
from plumbline.llm.html_lines import extract_text_lines
from plumbline.llm.main_text import extract_main_text, hash_lines, extract_page_text
from plumbline.llm.reports import page_texts
from tests.support import assert_rows_equal, query

PAGES_SCHEMA = "url string, html string"


def make_unmarked_page(lines, site="shop"):
    """Build a page whose boilerplate cannot be identified by tag or class name."""
    article = "".join(f"<div>{line}</div>" for line in lines)
    return (
        f"<div><div>Welcome to the {site}</div><div>We use biscuits</div></div>"
        f"<div>{article}<div>Tell a friend</div></div><div>All about the {site}</div>"
    )


def extract_text_without_boilerplate(page, *reference_pages):
    return extract_page_text(
        page,
        [hash_lines(extract_text_lines(reference)) for reference in reference_pages],
    )[0]


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[pos] in right_iter for pos in positions)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;\n  b&#33;<p><b>c<br><p>d <i>e</i>f", "a & b!\nc\nd ef"),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<nav>n</nav><div class='topAd'>a</div><p>kept<aside>s</aside><form>f</form>",
            "kept",
        ),
        ("<p>a<span hidden>x</span><button>go</button>b<svg/>c</p>", "abc"),
        (
            "<p>out</p><article><header><h1>T</h1></header>x<footer>f</footer></article>",
            "T\nx",
        ),
        (
            "<article><p>x</p><div id=comments><p>c</div><article>reply</article></article>",
            "x",
        ),
        (
            "<article>teaser</article><form><article><h1>T</h1>x</article></form>",
            "T\nx",
        ),
        (
            "<div class='has-sidebar'><ul><li><a>Home<li><a>Shop</ul><p>x <a>y</a> z</div>",
            "x y z",
        ),
        (
            "<article class='comments-open'><h2 id=related-work>R</h2>x</article>",
            "R\nx",
        ),
        (
            "<pre><span class=comment># a</span>\nrun()</pre><p>cut <a href='",
            "# a run()\ncut",
        ),
    ],
)
def test_extracts_text_using_markup_only(page, text):
    assert extract_text_without_boilerplate(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <nav> <li> <svg> <!-- < > ' = &#0; x".split()
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(parts):
    for line in extract_text_lines("".join(parts)):
        assert line.text == " ".join(line.text.split()) != ""


def test_preserves_article_despite_duplicate_pages_and_shared_lines():
    lines = ["first line", "a common saying", "last line"]
    page = make_unmarked_page(lines)
    other_page = make_unmarked_page(["new", "a common saying", "end"])
    near_duplicate = make_unmarked_page(["first line", "changed", "last line"])
    for reference_pages in [
        (other_page,),
        (page, other_page),
        (near_duplicate, other_page),
    ]:
        assert extract_text_without_boilerplate(page, *reference_pages) == "\n".join(
            lines
        )


def test_removes_boilerplate_inside_article_tag_but_keeps_paragraphs():
    format_page = (
        "<article><p>Agency report</p><p>{}</p><div>Print this</div></article>".format
    )
    assert (
        extract_text_without_boilerplate(format_page("one"), format_page("two"))
        == "Agency report\none"
    )


@pytest.mark.usefixtures("either_size")
def test_compares_pages_within_same_host_and_directory(table):
    page_counts = {"a.example/news": 150, "a.example/shop": 3, "b.example/news": 2}
    pages = {
        f"https://{site}/{number}?from=feed": (
            [f"story {number}", f"of {site} {number}"],
            site,
        )
        for site, count in page_counts.items()
        for number in range(count)
    }
    result_df = extract_main_text(
        table(PAGES_SCHEMA, *[(url, make_unmarked_page(*pages[url])) for url in pages])
    )
    expected = [(url, "\n".join(lines), 4) for url, (lines, _) in pages.items()]
    assert_rows_equal(result_df.select("url", "text", "shared_lines"), expected)


@pytest.mark.usefixtures("either_size")
def test_finds_distinct_reference_pages_for_duplicates_and_same_path_urls(table):
    articles = {f"http://a.example/{number}": "the same story" for number in range(70)}
    articles["http://a.example/other"] = "another story"
    articles |= {
        f"http://b.example/view.php?id={number}": f"story {number}"
        for number in range(5)
    }
    pages_df = table(
        PAGES_SCHEMA,
        *[(url, make_unmarked_page([article])) for url, article in articles.items()],
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("url", "text"), articles.items()
    )


def test_preserves_article_across_recrawls_of_same_page(table):
    rows = [
        (f"http://a/1?utm_source={n}", make_unmarked_page(["story", f"ad {n}"]))
        for n in range(3)
    ]
    assert all(
        "story" in row.text
        for row in extract_main_text(table(PAGES_SCHEMA, *rows)).collect()
    )


def test_handles_edge_case_rows(table):
    long_article = [f"line {number}" for number in range(40_000)]
    rows = [
        (None, "<p>alone"),
        ("no host", "<p>alone"),
        ("http://a/1", None),
        ("http://a/2", ""),
    ]
    rows += [("http://b/1", make_unmarked_page(["x"]))] * 2 + [
        ("http://b/2", make_unmarked_page(long_article))
    ]
    pages_df = table(
        f"{PAGES_SCHEMA}, text int, key int, nearest int",
        *[(*row, 1, 2, 3) for row in rows],
    )
    texts = ["alone", "alone", "", "", "x", "x", "\n".join(long_article)]
    expected = [(url, text, 2) for (url, _), text in zip(rows, texts)]
    assert_rows_equal(
        extract_main_text(pages_df).select("url", "text", "key"), expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page in query("FROM pages", sample):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        page_texts(spark, sample).drop("shared_lines", "marked_lines"), expected
    )


def test_decodes_character_references_of_any_length():
    page = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#000000066;</p>"
    assert extract_page_text(page, [])[0] == "A \ufffd B"
