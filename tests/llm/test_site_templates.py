"""Tests for main text extraction from synthetic HTML pages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from segmentry.bounded import create_small_df
from segmentry.llm.page_tree import parse_page
from segmentry.llm.site_templates import (
    TemplateRule,
    extract_main_text,
    extract_host,
    extract_page_text,
)
from tests.llm.made_up import prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_single_page(html):
    return extract_page_text(parse_page(html), {}, 0, TemplateRule())[0]


def make_unmarked_page(paragraphs, offer_id=0):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        "<body><div class=q1><div>Welcome to our site</div><div>Home | About</div></div>"
        f"<div class=q2>{article}<div class=q3>Offer number {offer_id}</div><p>Thanks for reading.</p></div>"
        "<table><tr><td>Made with care<td>Imprint</table>"
    )


def run_extraction(spark, rows, rule=TemplateRule()):
    pages_df = with_clashing_columns(
        create_small_df(spark, rows, PAGE_SCHEMA)
    ).withColumn("host", lit("mine"))
    return extract_main_text(pages_df.repartition(3), rule).collect()


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&lt;i&gt;\n\t c </p><p> </p><p>d",
            "a &amp; b é<i> c\n\nd",
        ),
        (
            "<h1>Title<p><b>one<br>two<p>un<i>broken</i></b></p></div></span>",
            "Title\n\none two\n\nunbroken",
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p><p>no"</script><!-- <p>no -->yes',
            "yes",
        ),
        (
            "<div>before<ul><li>one<li>two</ul>after<hr>end</div>",
            "before\n\none\n\ntwo\n\nafter\n\nend",
        ),
        (
            "<header>Site</header><article><header><h1>Own</h1></header><p>Text</article><p>Out",
            "Own\n\nText",
        ),
        (
            "<nav>a</nav><aside>b</aside><form>c</form><div id=cookieNotice>d</div><p>e</p><footer>f</footer>",
            "e",
        ),
        (
            "<main><p>a <span class=ad>buy <span>now</span>!</span><button>x</button>b<p hidden>c</main>",
            "a b",
        ),
        (
            "<article><p>Short.</article><div class=comments><article><p>A much longer reply.</article></div>",
            "Short.",
        ),
        (
            "<div class=with-sidebar><h1>Title</h1><p>Text of it</p><div class=sidebar>b</div></div>",
            "Title\n\nText of it",
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>Blog</a></div><div><p>Text<p><a href=/c>Link</a></div>",
            "Text\n\nLink",
        ),
        (
            "<h2 id=comments>On comments</h2><pre>x <span class=comment># y</span></pre>",
            "On comments\n\nx # y",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("<![if odd]><p>a < b<![endif]>", "a < b"),
        ("", ""),
    ],
)
def test_extracts_text_without_site_template(html, expected):
    assert extract_single_page(html) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <b> </b> <td> <nav> <svg> <h1> <![ <!-- &# < x".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_single_page(" ".join(fragments)).split("\n\n")
    )


def test_handles_deeply_nested_and_long_pages():
    assert extract_single_page("<div><b>" * 20_000 + "deep") == "deep"
    assert extract_single_page("<p>line" * 50_000) == "\n\n".join(["line"] * 50_000)


def test_extracts_host_from_url(spark):
    urls = [
        "HTTPS://user@Example.org:80/a?b",
        "//example.org#top",
        "http://[::1]/",
        "no url",
        "",
        None,
    ]
    actual = (
        create_small_df(spark, zip(urls), "url string")
        .select(extract_host("url"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        "example.org",
        "example.org",
        "[::1]",
        None,
        None,
        None,
    ]


@pytest.mark.usefixtures("either_join")
def test_removes_template_subtrees_but_keeps_shared_paragraphs_and_duplicate_articles(
    spark,
):
    rng = random.Random(1)
    articles = [
        prose(rng).split("\n") + ["A paragraph that a third have."] * (n % 3 == 0)
        for n in range(24)
    ]
    articles += [articles[0]] * 4
    rows = [
        (n, f"http://one.example/{n}", make_unmarked_page(article, n % 5))
        for n, article in enumerate(articles)
    ]
    actual = sorted(run_extraction(spark, rows, TemplateRule(use_markup=False)))
    assert [row.text for row in actual] == [
        "\n\n".join(article) for article in articles
    ]
    assert {row.template_chars for row in actual} == {85}


def test_template_detection_is_per_host_and_ignores_duplicate_rows(spark):
    rows = [
        (
            n,
            f"http://one.example/{n}",
            make_unmarked_page([f"The long enough text of page {n}."]),
        )
        for n in range(8)
    ]
    page = make_unmarked_page(["The long enough text of another page."])
    rows += [(8, "http://two.example/", page)] * 7 + [
        (9, None, page),
        (None, "http://one.example/", None),
    ]
    actual = run_extraction(spark, rows)
    assert len(actual) == len(rows)
    text_by_id = {row.page_id: row.text for row in actual}
    assert text_by_id[0] == "The long enough text of page 0." and text_by_id[None] == ""
    assert (
        text_by_id[8] == text_by_id[9] == extract_single_page(page)
        and "Welcome" in text_by_id[8]
    )


def test_empty_input_produces_empty_output(spark):
    assert run_extraction(spark, []) == []
