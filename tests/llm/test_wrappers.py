"""Test main text extraction on pages with known article text."""

import random

import pytest

from stormlane.llm.dom import parse_html
from stormlane.llm.wrappers import extract_main_text, extract_cohort_texts, match_trees
from tests.llm.support import to_multiset, prose, with_conflicting_columns
from tests.support import make_df

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
# Templates mark their sections with semantic tags, with class or ID names, or not at all. "{other}" varies per page.
TEMPLATES = {
    "semantic": """<html><head><title>{title}</title><script>let a = "</p>";</script></head><body>
        <header><h1>The Site</h1></header><nav><a href="/">{other}</a></nav><div class=ad>{other}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="share-box">{other}</div></article>
        <section id="comments"><article><p>{other} {other}</p></article></section></main>
        <aside>{other}</aside><form><p>{other}</p></form><footer>{other}</footer></body></html>""",
    "named": """<div class="page has-sidebar"><div id="cookie-notice"><p>{other}</p></div>
        <div class="post post-{n}"><h1>{title}</h1><div class="body">{body}</div></div>
        <div class="sidebar">{other}</div><div class="comment">{other}</div></div>""",
    "bare": """<div><div><a href="/a">{other}</a> <a href="/b">Home</a></div>
        <div>{legal}</div><div><h1>{title}</h1>{body}<div>Thank you for reading.</div></div>
        <div>{other}</div><div>Page {n}</div></div>""",
    "table": """<table><tr><td><a href=/>{other}</a><td><h1>{title}</h1>{body}<td>{legal}<tr><td>Page {n}</table>""",
}
LEGAL_BOILERPLATE = "All use of this site is subject to its terms. " * 60


def make_site_pages(template, count, seed=0):
    """Yield (HTML, expected article text) pairs generated from one template."""
    rng = random.Random(seed)
    for n in range(count):
        title, paragraphs = prose(rng, 5), [
            prose(rng, rng.randint(15, 30)) for _ in range(rng.randint(2, 12))
        ]
        body = "".join(
            f"<p>{paragraph}" + rng.choice(["</p>", ""]) for paragraph in paragraphs
        )
        markup = template.format(
            title=title, body=body, other=prose(rng, 8), legal=LEGAL_BOILERPLATE, n=n
        )
        yield markup, "\n".join([title, *paragraphs])


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark, PAGE_SCHEMA, (dict(zip(PAGE_SCHEMA, row)) for row in rows)
        ).repartition(3)
    )


@pytest.mark.parametrize("count", [2, 3, 30])
@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_article_from_each_template(name, count):
    html_pages, articles = zip(*make_site_pages(TEMPLATES[name], count))
    assert extract_cohort_texts(html_pages) == list(articles)


def test_removing_unmarked_boilerplate_requires_page_alignment():
    html_pages, articles = zip(
        *make_site_pages("<div><h1>{title}</h1>{body}<p>Subscribe today.</div>", 6)
    )
    assert extract_cohort_texts(html_pages[:1]) == [f"{articles[0]}\nSubscribe today."]
    assert extract_cohort_texts(html_pages) == list(articles)


def test_handles_multiple_templates_on_one_host():
    html_pages, articles = zip(
        *(
            page
            for n, template in enumerate(TEMPLATES.values())
            for page in make_site_pages(template, 6, n)
        )
    )
    assert extract_cohort_texts(html_pages) == list(articles)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    html_pages = [
        f"<div>Advert {n}</div><article><h1>Title</h1><p>The one and only story.</article>"
        for n in range(9)
    ]
    assert set(extract_cohort_texts(html_pages)) == {"Title\nThe one and only story."}


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "plain &lt;b&gt; &amp;amp; &#233;&#x1F600; a < b",
            "plain <b> &amp; é😀 a < b",
        ),
        (
            "<P title='a>b'> in<B>line</B>\n\t text<br>goes on <!-- <p>no --><p><p>next",
            "inline text goes on\nnext",
        ),
        ("<article>a<p>b</p>c<ul><li>d<li>e</ul><hr>f</article>", "a\nb\nc\nd\ne\nf"),
        (
            "<p>shown<span hidden>not</span> <button>no</button><p style='display: none'>no<script>a<p>b",
            "shown",
        ),
        ("</div></p><p>cut off <a href='", "cut off"),
        (
            "<div class=post-header><h1>Title</h1></div><div class=post-body><p>The text.</div>",
            "Title\nThe text.",
        ),
        (
            "<div class=content-sidebar-wrap><h1>Title</h1><p>Text<div class=sidebar>no</div></div>",
            "Title\nText",
        ),
        ("<nav>only a menu</nav>", ""),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<h2>a</h2><p>b</p>" * 20_000, "\n".join("ab" * 20_000), id="wide"
        ),
        pytest.param(
            "<p>a" + "<svg>" * 20_000 + "<" * 50_000, "a" + "<" * 50_000, id="unclosed"
        ),
    ],
)
def test_extracts_text_from_edge_case_markup(markup, text):
    assert extract_cohort_texts([markup]) == [text]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    left = parse_html("<div></div><div><p></p><ul></ul></div><pre></pre>")
    right = parse_html("<pre></pre><div><p></p><ul></ul></div>")
    assert match_trees(left, right) == (4, [(1, 1, [(0, 0, []), (1, 1, [])])])


def test_aligns_pages_per_host_and_preserves_all_rows(spark, either_size):
    cases = [
        (f"https://{name}.example/{n}", *page)
        for name, count in (("bare", 200), ("table", 4), ("semantic", 1))
        for n, page in enumerate(make_site_pages(TEMPLATES[name], count))
    ]
    cases += [
        (None, "<div>Same</div>", "Same"),
        ("", "<div>Same</div> ", "Same"),
        ("https://bare.example/", None, ""),
    ]
    rows = [*enumerate(cases), *[(0, cases[0])] * 100, (None, cases[1])]
    extracted_df = extract_main_text(
        pages(spark, [(page_id, url, markup) for page_id, (url, markup, _) in rows])
    )
    assert to_multiset(extracted_df) == to_multiset(
        (page_id, url, text) for page_id, (url, _, text) in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
