"""Test that HTML extraction recovers the original articles from synthetic pages."""

from __future__ import annotations

from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from changeweir.frames import create_dataframe
from changeweir.llm.html_extraction import HtmlExtractor
from changeweir.llm.html_templates import ROOT_CLASS_ID, Template
from changeweir.llm.html_tokens import read_page
from tests.llm.support import collect_by_id, prose, with_conflicting_columns
from tests.support import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <form> <h1> <a> <li> < x &".split()


def make_single_line_text(seed: object, num_words: int) -> str:
    return " ".join(prose(str(seed), num_words).split())


def article(n: int) -> list[str]:
    return [
        make_single_line_text(("title", n), 5),
        *[make_single_line_text((n, k), 60) for k in range(2 + n % 3)],
    ]


def unmarked_page(n: int, blocks: list[str]) -> str:
    """Build a page with no semantic tags or class names to separate content from boilerplate."""
    title, *paragraphs = blocks
    return (
        f"<div><div>Welcome to our site</div><div>{make_single_line_text(('teaser', n), 30)}</div></div>"
        f"<div><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}"
        f"<h6>Tell your friends about this page</h6></div><div>{make_single_line_text('terms', 400)}</div>"
    )


def marked_page(n: int, blocks: list[str]) -> str:
    title, *paragraphs = blocks
    comments = (
        n
        % 4
        * f"<div class=comment><p>{make_single_line_text(('comment', n), 300)}</div>"
    )
    return (
        f"<!DOCTYPE html><title>{title}</title><script>'</p>'</script>"
        "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav>"
        f"<main class=has-sidebar><article id=post-10{n}><header><h1>{title}"
        f"</h1></header><div class='ad-slot'>{make_single_line_text(('ad', n), 9)}</div><p>{'<p>'.join(paragraphs)}"
        f"<form><label>Your name</label></form></article>{comments}</main><footer>{n}</footer>"
    )


def boxed_page(n: int, blocks: list[str]) -> str:
    """Build a page with opaque class names and rotating ads inside the article.

    The comments container has the same class as the article container.
    """
    title, first, *rest = blocks
    comments = "".join(
        f"<div class=c4><p>{make_single_line_text((n, k, 'c'), 40)}</div>"
        for k in range(n % 7)
    )
    return (
        f"<div class=c1><h2>{title}</h2><p>{first}<div class=c2>{make_single_line_text(n % 2, 12)}</div>"
        f"<p>{'<p>'.join(rest)}</div><div class=c1><p>By {n}{comments}</div>"
    )


def table_page(n: int, blocks: list[str]) -> str:
    """Build a table-based page whose paragraphs are separated only by ``<br>`` tags."""
    return (
        f"<table><tr><td>Issue {n}<tr><td><a href=/>Home</a><td>{'<br> <br>'.join(blocks)}"
        f"<td>{make_single_line_text(('side', n), 20)}<tr><td><td>Printed on day {n}</table>"
    )


def extract_without_template(html: str) -> str:
    return Template(None).main_text(read_page(html))


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just text", "just text"),
        (
            "<p>a<b>b</b>\n c&nbsp;&amp;lt; &#x65E5;<br>d<p> <p>1 < 2",
            "ab c &lt; 日 d\n\n1 < 2",
        ),
        (
            "<P title='a>b'>one<!-- <p>no --></b></div><svg>no</svg><p>cut <a hr",
            "one\n\ncut",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>",
            "one\n\ntwo\n\na\n\nb",
        ),
        (
            "<div><div>one</div><div>two</div></div><div hidden>secret words</div>",
            "one\n\ntwo",
        ),
        (
            "<form><div id=body><p>in a form</p><button>Send</button></div></form>",
            "in a form",
        ),
        (
            "<div id=a><h2>A</h2><p>B</p><div id=b><p>the rest</div></div>",
            "A\n\nB\n\nthe rest",
        ),
        (
            "<div class=sidebar-wrap><main>text</main><div>more than the text</div></div>",
            "text",
        ),
        (
            "<div class=t>one</div><h2>2</h2><div class=t>three</div>",
            "one\n\n2\n\nthree",
        ),
        ("<nav>menu</nav><script>never closed <p>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=count(),
)
def test_extracts_main_text_without_template(html, text):
    assert extract_without_template(html) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_malformed_html(fragments):
    assert extract_without_template("".join(fragments)).count("x") <= fragments.count(
        "x"
    )


@pytest.mark.parametrize(
    "tokens, broken",
    [([1, 8, 9, 8, 9, 2, 3], []), ([1, 8, 2, 9, 3], [20]), ([1, 8, 9, 3, 2], [10])],
)
def test_template_fit_flags_out_of_order_or_misnested_classes(tokens, broken):
    tokens_by_class = {10: [1, 2, 3], 20: [8, 9]}
    template = Template(
        [
            {"id": n, "members": [{"token": t} for t in tokens_by_class[n]]}
            for n in tokens_by_class
        ]
    )
    fit = template.fit(tokens)
    assert (fit.parents, fit.broken) == ({10: ROOT_CLASS_ID, 20: 10}, set(broken))


def test_templates_recover_articles_missed_by_single_page_extraction(spark):
    articles = [
        *map(article, range(14)),
        *7 * [article(0)],
        ["Brief", "Shorter than the teaser."],
    ]
    assert extract_without_template(unmarked_page(0, articles[0])) != "\n\n".join(
        articles[0]
    )
    rows = [
        (f"http://{layout.__name__}.test/{n}", layout(n, blocks), "\n\n".join(blocks))
        for layout in (unmarked_page, marked_page, boxed_page, table_page)
        for n, blocks in enumerate(articles)
    ]
    pages = create_dataframe(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(rows)], PAGE_SCHEMA
    )
    extracted = HtmlExtractor().extract(with_conflicting_columns(pages).repartition(5))
    assert to_multiset(extracted) == to_multiset(
        (n, url, text, len(text)) for n, (url, _, text) in enumerate(rows)
    )


def test_handles_null_empty_duplicate_and_large_pages(spark):
    blocks = article(1)
    long_article = ["Long", *[f"Paragraph {n}." for n in range(30_000)]]
    rows = [
        (None, None, None, ""),
        (1, "http://a.test/", "", ""),
        (1, "http://a.test/", "", ""),
    ]
    rows += [(2, None, marked_page(0, long_article), "\n\n".join(long_article))]
    rows += [
        (3, "http://m.test/", marked_page(n, blocks), "\n\n".join(blocks))
        for n in range(6)
    ]
    extracted = HtmlExtractor().extract(
        create_dataframe(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    assert to_multiset(extracted) == to_multiset(
        (n, url, text, len(text)) for n, url, _, text in rows
    )
    assert (
        collect_by_id(HtmlExtractor().extract(create_dataframe(spark, [], PAGE_SCHEMA)))
        == {}
    )


def test_decodes_numeric_character_references_of_any_length():
    html = f"<p>&#{'9' * 5000};<p>&#{'0' * 5000}65;<p>&#{'0' * 5000}<p>&#x{'f' * 5000};<p>&#233;"
    assert [block.text for block in read_page(html).blocks] == list(
        "\ufffdA\ufffd\ufffdé"
    )
