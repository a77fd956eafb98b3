import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.html_outline import outline
from rollbook.llm.site_templates import extract_main_text, main_text
from tests.llm.support import create_documents, sort_nulls_first
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_page_texts(spark, rows) -> list[tuple]:
    return collect_sorted_rows(
        extract_main_text(create_documents(spark, rows, PAGES_SCHEMA)),
        "page_id",
        "text",
    )


def build_unlabelled_page(page_id: int) -> str:
    quote = "<p>Often quoted.</p>" * (page_id % 2)
    return (
        f"<div><div>Welcome to <b>our</b> site</div><div>Offer {page_id % 3}</div></div>"
        f"<div><p>The long story of page {page_id}, told at leisure.</p>{quote}<div>Tell a friend</div></div>"
        "<div>All rights reserved</div>"
    )


def test_removes_boilerplate_only_on_host_where_it_repeats(spark):
    rows = [
        (
            page_id,
            f"http{'s' * (page_id % 2)}://Big.example:80/{page_id}",
            build_unlabelled_page(page_id),
        )
        for page_id in range(12)
    ]
    other_host_rows = [
        (20, "https://small.example/", build_unlabelled_page(0)),
        *((21 + n, None, build_unlabelled_page(0)) for n in range(2)),
    ]
    article_text = "The long story of page {}, told at leisure."
    full_text = f"Welcome to our site Offer 0 {article_text.format(0)} Tell a friend All rights reserved"
    assert extract_page_texts(spark, rows + other_host_rows) == [
        *(
            (page_id, article_text.format(page_id) + " Often quoted." * (page_id % 2))
            for page_id in range(12)
        ),
        *((page_id, full_text) for page_id in (20, 21, 22)),
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rows = [
        (
            n // 2,
            "//a.example",
            f"<aside>{n // 2}</aside><article><p>The only story</p></article>",
        )
        for n in range(20)
    ]
    assert extract_page_texts(spark, rows) == [
        (n // 2, "The only story") for n in range(20)
    ]


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "plain text": "plain text",
        "<div>" * 30_000 + "deep": "deep",
        "<p>x" * 50_000: "x " * 50_000,
    }
    rows = [
        (page_id or None, "https://odd.example/", page)
        for page_id, page in enumerate(cases)
    ]
    assert extract_page_texts(spark, rows) == sort_nulls_first(
        (page_id, cases[page].strip()) for page_id, _, page in rows
    )
    assert extract_page_texts(spark, []) == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>a&amp;b &#x41;&copy;",
            "a&b A©",
        ),
        (
            "<p>un<b>bro</b>ken<br>line\n\t two<p><i>next</p>after",
            "unbroken line two next after",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one two a b c",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><form>f</form><aside>s</aside><footer>f</footer>",
            "text",
        ),
        (
            '<div id="cookieNotice">c</div><p class="shadow">text <span class="ad">buy</span></p><p hidden>h',
            "text",
        ),
        (
            'teaser<article><p>text</p><div class="comments"><article>mine</article></div></article>',
            "text",
        ),
        (
            "<article><header><h1>Title</h1>by line</header><p>A longer text.</article>",
            "Title A longer text.",
        ),
        (
            '<form><div class="with-sidebar"><main>text</main><div role="navigation">n</div></div></form>',
            "text",
        ),
        (
            "<div><a>Home</a> | <a>About</a></div><p>text with <a>a link</a></p>",
            "text with a link",
        ),
        (
            "</div>a < b <![bad]> &#" + "9" * 5000 + "; c",
            "a < b \N{REPLACEMENT CHARACTER} c",
        ),
    ],
)
def test_parses_tags_and_attributes_like_a_browser(page, text):
    assert main_text(*outline(page)) == text


@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <? [ -- & # ; = " p li td svg script article nav a x'.split(" ")
            + [" "]
        )
    )
)
def test_parser_handles_malformed_markup(parts):
    text = main_text(*outline("".join(parts)))
    assert text == " ".join(text.split())


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
                )
            ).split()
        )

    pages = collect_sorted_rows(read_table(spark, sample, "pages"))
    actual = collect_sorted_rows(
        jobs.page_texts(spark, sample), "page_id", "url", "text", "n_chars"
    )
    assert actual == [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
