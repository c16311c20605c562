"""Test that main text extraction removes boilerplate and preserves articles on synthetic sites."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landbase.llm import jobs
from landbase.llm.html_page import Page
from landbase.llm.main_text import SubtreeFrequency, extract_page_text
from landbase.llm.site_templates import (
    extract_main_text,
    learn_templates,
    remove_templates,
)
from landbase.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.support import (
    create_df,
    generate_prose,
    records,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.settings import spark_settings

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_without_template(markup: str) -> str:
    return extract_page_text(Page.of(markup), {})[0]


def make_paragraphs(seed: int) -> list[str]:
    return [f"Title {seed}", *generate_prose(seed, 90).split("\n")]


def make_unmarked_page(lines: list[str], variant: int = 0) -> str:
    """Build a page with no tags or class names that identify its boilerplate."""
    article = "".join(f"<p>{line}</p>" for line in lines)
    return (
        f'<div class="a{variant}"><div>Home and away</div><div>Offer {variant % 3} of the week</div></div>'
        f"<div>{article}<p>Tell a friend about this page</p></div><div>\n  Run by <b>the site</b></div>"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        (
            "<p> a \n\t b&nbsp;c </p><p></p><p>&lt;d&gt; &amp;amp; &#x1F600; &eacute;</p>",
            "a b c\n<d> &amp; 😀 é",
        ),
        (
            "<P>un<B>bro</b>ken<br>next<p><i>open<li>one<li>two</ul></div>",
            "unbroken\nnext\nopen\none\ntwo",
        ),
        (
            '<title>t</title><script>var s="</p><p>x";</script><style>p{}</style><!-- <p>c -->a < b',
            "a < b",
        ),
        (
            '<p title="a > b">kept</p><p hidden>no</p><span style="display: none">no</span><p class="x',
            "kept",
        ),
        (
            "<header>site</header><nav>menu</nav><p>text</p><form>log in</form><footer>end</footer>",
            "text",
        ),
        (
            "<p>teaser</p><article><header><h1>T</h1></header><p>a</p><aside>b</aside></article>",
            "T\na",
        ),
        (
            '<main><p>a</p><div id="comments"><article>first!</article></div></main>',
            "a",
        ),
        (
            '<div class="cookieNotice">ok?</div><div class="ad">buy</div><div class="shadow read">a</div>',
            "a",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>long enough</p></div></form>',
            "T\nlong enough",
        ),
        (
            '<ul><li><a href="/">one</a><li><a href="/2">two</a></ul><p><a>link</a> <a>only</a></p>',
            "link only",
        ),
        (
            '<pre>x <span class="comment"># why</span></pre><svg/><p>after</p>',
            "x # why\nafter",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "a\nb\nc\nd"),
    ],
)
def test_extracts_text_without_template(markup, text):
    assert extract_without_template(markup) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>",
        "<a ",
        "<!--",
        '<p a="',
        "</i>",
        "<div class=header>x",
        "<script ",
    ],
)
def test_deeply_nested_or_malformed_markup_parses_in_linear_time(piece):
    assert (
        extract_without_template("<article>start</article>" + piece * 50_000) == "start"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <article> <nav> <b/> </b> < > & ' x".split()
        )
    )
)
def test_extracted_lines_are_trimmed_and_non_empty(fragments):
    text = extract_without_template(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_removes_recurring_subtrees_and_preserves_articles(spark, broadcast_bytes):
    # A third of the pages duplicate one article, and a third of the rest quote the same line.
    articles = [
        make_paragraphs(seed) + ["A much quoted line"] * (seed % 3 == 0)
        for seed in range(18)
    ] + [make_paragraphs(1)] * 9
    pages = [
        (n, f"https://Site.example/{n}", make_unmarked_page(lines, n))
        for n, lines in enumerate(articles)
    ]
    article_texts = ["\n".join(lines) for lines in articles]
    unfiltered_text = "\n".join(
        [
            "Home and away",
            "Offer 0 of the week",
            *make_paragraphs(1),
            "Tell a friend about this page",
        ]
    )
    edge_cases = [
        (100, "http://site.example:80/empty", make_unmarked_page([]), ""),
        (101, "https://site.example/null", None, ""),
        (
            102,
            "https://site.example/long",
            make_unmarked_page(["word " * 200_000]),
            ("word " * 200_000).strip(),
        ),
        *[
            (
                103,
                "https://copies.example/",
                make_unmarked_page(make_paragraphs(1)),
                f"{unfiltered_text}\nRun by the site",
            )
        ]
        * 6,
        (
            None,
            None,
            make_unmarked_page(make_paragraphs(1)),
            f"{unfiltered_text}\nRun by the site",
        ),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, pages + [row[:3] for row in edge_cases]),
        "host",
        "text",
        "recurring",
    )
    with spark_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual_df = extract_main_text(pages_df, learn_templates(pages_df)).drop(
            "n_template_chars"
        )
    expected_texts = article_texts + [row[3] for row in edge_cases]
    assert_same_rows(
        actual_df,
        [
            (*page[:2], text, len(text))
            for page, text in zip(pages + edge_cases, expected_texts, strict=True)
        ],
    )


def test_removes_menu_from_small_section_of_large_host(spark):
    # The section has under 1% of the host's pages. The line its articles share is not boilerplate.
    articles = [
        [f"The whole story number {n}"] + ["A much quoted line"] * (n < 110)
        for n in range(12_000)
    ]
    pages = [
        (
            n,
            f"https://large.example/{n}",
            "<div>Chess corner</div>" * (n < 110) + make_unmarked_page(lines, n),
        )
        for n, lines in enumerate(articles)
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, pages)
    actual_df = extract_main_text(pages_df, learn_templates(pages_df)).select(
        "page_id", "text"
    )
    assert_same_rows(actual_df, enumerate(map("\n".join, articles)))


def test_preserves_text_shared_by_versions_of_a_tagged_article():
    page = Page.of(
        "<div>Site name</div><article><p>The long shared story</p><p>v2</p></article>"
    )
    shared_digests = (
        page.digests()
        & Page.of("<div>Site name</div><p>The long shared story</p>").digests()
    )
    assert extract_page_text(
        page, dict.fromkeys(shared_digests, SubtreeFrequency.SITE_WIDE)
    ) == ("The long shared story\nv2", len("Site name"))


def test_preserves_articles_with_misleading_attributes_and_removes_unmarked_boilerplate(
    spark,
):
    people_table = '<table><tr><td><a href="/a">Ada</a><td><a href="/b">Bo</a></table>'
    article_sections = '<section id="related-work"><p>Work {n}</p></section><h2 id="market-share">Share {n}</h2>'
    notice = f"<p>{'This site uses a very long notice. ' * 20}</p>"
    layouts = {
        "tagged": '<article class="post category-social">{story}</article>',
        "one-word": '<div id="sidebar"><article class="post social">{story}</article></div><p>Run by us</p>',
        "wrapped": '<div class="layout has-sidebar"><div>{story}</div><div class="sidebar">Top {n}</div></div>',
        "advert-beside": "<main>{advert}<div>{story}</div></main>",
        "advert-within": "<main>{story}{advert}</main>",
        "advert-in-article": "<article>{story}{advert}</article>",
        "notice": f"<article>{{story}}{notice}</article>",
        "sections": f"<article>{{story}}{article_sections}{{people}}</article>",
        "undeclared-sections": f"<div>{{story}}{article_sections}{{people}}</div>",
    }
    pages, expected = [], []
    for host, n in product(layouts, range(90)):
        lines = [
            f"Title {n}",
            *(f"{line} {n}" for line in generate_prose(n, 3 + 4 * n).split("\n")),
        ]
        story = f"<h2>{lines[0]}</h2>" + "".join(f"<p>{line}</p>" for line in lines[1:])
        optional_blocks = {
            "advert": "<div><p>Buy our hats</p></div>" * (n % 3 == 0),
            "people": people_table * (n == 1),
        }
        pages.append(
            (
                len(pages),
                f"https://{host}.example/",
                layouts[host].format(story=story, n=n, **optional_blocks),
            )
        )
        if host.endswith("sections"):
            lines += [f"Work {n}", f"Share {n}", *["Ada", "Bo"] * (n == 1)]
        expected.append((pages[-1][1], "\n".join(lines)))
    assert_same_rows(
        remove_templates(create_df(spark, PAGES_SCHEMA, pages)).select("url", "text"),
        expected,
    )


def test_selects_first_block_when_text_lengths_tie():
    first = '<div class="menu-one"><p>same size</p></div>'
    second = '<div class="menu-two"><p>size same</p></div>'
    assert (
        extract_without_template(first + second),
        extract_without_template(second + first),
    ) == ("same size", "size same")


def test_subtree_counts_per_host_match_reference(spark):
    rng = random.Random(1)
    pages = []
    counts = Counter()
    for n in range(400):
        host = rng.choice("aaabc")
        items = [f"<li>item {int(rng.expovariate(0.4))}</li>" for _ in range(2)]
        subtrees = [
            f"<ul>{''.join(items)}</ul>",
            f"<p>story {n}</p>",
            "<div>everywhere</div>",
        ]
        pages += [(n, f"http://{host}/", "".join(subtrees))] * rng.randint(1, 2)
        counts.update((host, subtree) for subtree in {*items, *subtrees})

    def build_expected_row(host: str, markup: str) -> tuple:
        count = counts[host, markup]
        page_fraction = counts[host, markup] / counts[host, "<div>everywhere</div>"]
        frequency_level = (
            3
            if page_fraction >= 0.8
            else 2 if count >= 20 and page_fraction >= 0.2 else 1
        )
        return host, Page.of(markup).elements[-2].digest, count, frequency_level

    expected = [build_expected_row(*key) for key, count in counts.items() if count >= 3]
    assert {row[-1] for row in expected} == {1, 2, 3}
    assert_same_rows(learn_templates(create_df(spark, PAGES_SCHEMA, pages)), expected)


def test_empty_input_returns_no_rows(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [])
    assert records(extract_main_text(pages_df, learn_templates(pages_df))) == []


def extract_article_text(markup: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_job_extracts_articles_from_sample_pages(spark, large_zone):
    results_by_id = collect_by_key(
        jobs.extract_page_texts(spark, large_zone), "page_id"
    )
    for page in read_table_rows(large_zone, "pages"):
        assert results_by_id[page["page_id"]]["text"] == extract_article_text(
            page["html"]
        )
    assert any(row["n_template_chars"] for row in results_by_id.values())


def test_learned_templates_recover_articles_without_semantic_tags_or_classes(
    spark, large_zone
):
    # Footers rotate, so an exact match is only possible for pages whose footer recurs on their host.
    pages = read_table_rows(large_zone, "pages")
    footers = {
        page["page_id"]: re.search("(?s)<footer>.*</footer>", page["html"])[0]
        for page in pages
    }
    footer_counts = Counter(footers.values())
    articles = {
        p["page_id"]: extract_article_text(p["html"])
        for p in pages
        if footer_counts[footers[p["page_id"]]] >= 4
    }
    unmarked_html_expr = "regexp_replace(regexp_replace(html, '(</?)(article|nav|footer)', '$1div'), ' class=[^>]*', '')"
    pages_df = spark.read.parquet(f"{large_zone}/pages.parquet").selectExpr(
        "page_id", "url", f"{unmarked_html_expr} AS html"
    )

    def count_exact_matches(templates_df) -> int:
        return sum(
            row["text"] == articles.get(row["page_id"])
            for row in records(extract_main_text(pages_df, templates_df))
        )

    templates_df = learn_templates(pages_df)
    assert (
        count_exact_matches(templates_df) > 0.98 * len(articles) > 300
        and count_exact_matches(templates_df.limit(0)) == 0
    )
