"""Tests for HTML main text extraction. All pages and sites are synthetic."""

import html
import re
from random import Random

import pytest

from broadsheet.llm.html_extraction import extract_main_text
from broadsheet.llm.html_nodes import Node
from broadsheet.llm.page_templates import Template
from broadsheet.llm.queries import page_texts
from broadsheet.llm.tables import read_table
from tests.llm.prose import collect_by_id, prose

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "nameless.example": (
        '<div class="qa"><a href="/">{0}</a> <a href="/x">{1}</a></div><div class="qb"><div class="qc">{2}</div>'
        '<div class="qd">{article}<p>Sign up to hear from us.</p></div><div class="qe">{comments}</div></div>'
        '<div class="qf">'
        + "A long legal notice that is the same on every page. " * 40
        + "</div>"
    ),
    "tables.example": "<table><tr><td class=l>{0}<br>{1}<td class=m>{article}<tr><td class=b>Printed {2}</table>",
    "flat.example": "<body><div class=u>{0}</div><ul><li><a href=/a>{1}</a></ul>{article}<div class=v>{2}</div>",
    "bare.example": "<div>{0}</div><div>{article}</div><div><p>{1}</p></div><div>"
    + "Small print. " * 200
    + "</div>",
    "named.example": (
        '<form id="page"><header><h1>{0}</h1></header><div class="cookieBanner">{1}</div>'
        '<div class="layout has-sidebar"><main><article class="post tag-social">{article}<div class="ad-slot">{2}</div>'
        '<form><p>{0}</p></form><section id="comments">{comments}</section></article></main><aside>{comments}</aside>'
        "</div><footer>{1}</footer></form>"
    ),
}


def extracted(spark, pages: list[tuple]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    rows_by_id = collect_by_id(extract_main_text(pages_df), "page_id")
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    return [rows_by_id[page_id].text for page_id in range(len(pages))]


def test_learns_template_per_host_even_without_semantic_markup(shuffling_spark):
    rng, pages, expected = Random(24), [], []
    for host, layout in LAYOUTS.items():
        for index in range(12):
            blocks = [prose(rng, 5), *[prose(rng, 60) for _ in range(index % 6)]]
            blocks += ["A line that many articles share."] * (index % 2)
            article = f"<h1>{blocks[0]}</h1>" + "".join(
                f"<p>{block}</p>" for block in blocks[1:]
            )
            comments = "".join(
                f"<div><p>{prose(rng, 40)}</p></div>" for _ in range(rng.randrange(9))
            )
            page = layout.format(
                *[prose(rng, 12) for _ in range(3)], article=article, comments=comments
            )
            pages.append(
                (f"https://{host.upper() if index % 2 else host}:8080/{index}", page)
            )
            expected.append("\n".join(blocks))
    assert extracted(shuffling_spark, pages) == expected


def test_detects_rare_layout_on_large_host_and_keeps_duplicate_articles(spark):
    rng = Random(29)
    common_layout = "<div class=a><p>{}</p></div>"
    rare_layout = (
        "<div class=b><p>{}</p><p>Write to us.</p></div><div class=c>"
        + "Small print. " * 200
        + "</div>"
    )
    articles = [
        (layout, prose(rng, 40)) for layout in [common_layout] * 200 + [rare_layout] * 6
    ]
    articles += [("<div class=a><blockquote>{}</blockquote></div>", prose(rng, 40))] * 6
    actual = extracted(
        spark, [("http://a.example", layout.format(text)) for layout, text in articles]
    )
    assert actual == [text for _, text in articles]


def test_merges_article_sections_split_by_template(spark):
    rng = Random(27)
    page_sections = [[prose(rng, length) for length in (100, 8, 80)] for _ in range(4)]
    layout = "<div class=a><p>{}</div><div class=b>{}</div><div class=c><p>{}</div>"
    actual = extracted(
        spark, [("http://a.example", layout.format(*texts)) for texts in page_sections]
    )
    assert actual == [f"{first}\n{last}" for first, _, last in page_sections]


def test_handles_markup_entities_and_whitespace_without_template(spark):
    cases = {
        '<title>T</title><script>x="</p>"</script><style>p{}</style><p title="a>b">one<!-- <p>no -->two': "onetwo",
        "<P> a&amp;b\n\t&#x1F600;&nbsp;&lt;p&gt; 1 < 2 </P><p></p>": "a&b 😀 <p> 1 < 2",
        "<p>bo<B>ld</b><br>next": "bold\nnext",
        "<article><header><h1>Head</h1></header><ul><li>a<li>b</ul><p><a href=x>cited</a>": "Head\na\nb\ncited",
        "<div><h1>Head</h1><div><p>the story</p><p hidden>no</p><button>Like</button></div></div>": "Head\nthe story",
        "<nav>menu</nav><div class=ad>a long advert</div><article></article><footer>foot</footer>": "",
        "</div></p>bare text <a href='unfinished": "bare text",
        "<div>" * 20_000 + "deep": "deep",
    }
    assert extracted(
        spark, [(f"http://site{n}.example", page) for n, page in enumerate(cases)]
    ) == list(cases.values())


def test_keeps_article_when_all_host_pages_are_identical(spark):
    assert (
        extracted(
            spark, [("http://a.example", "<article><p>same story</p></article>")] * 8
        )
        == ["same story"] * 8
    )


@pytest.mark.parametrize(
    "tokens, valid",
    [
        ("abxyxyc", "abcxy"),
        ("axbyc", "abc"),
        ("abyxc", "abc"),
        ("abxc", "abc"),
        ("acbxy", "xy"),
    ],
)
def test_equivalence_class_is_valid_only_if_ordered_and_nested(tokens, valid):
    token_positions = {
        ord(token): (class_id, rank)
        for class_id, members in enumerate(["abc", "xy"])
        for rank, token in enumerate(members)
    }
    assert Template(token_positions, [3, 2]).match(
        [Node(ord(token), None) for token in tokens]
    ) == set(map(ord, valid))


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(Random(25), 80_000)
    rows = [
        (1, None, None, "x"),
        (1, "http://a.example", "", None),
        (None, "not a url", f"<p>{long_text}", "x"),
    ]
    pages_df = spark.createDataFrame(rows + rows[1:2], f"{PAGE_SCHEMA}, text string")
    actual = extract_main_text(pages_df).collect()
    assert sorted((row.text, row.page_id) for row in actual) == [
        ("", 1),
        ("", 1),
        ("", 1),
        (long_text, None),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_extracts_sample_articles(spark, corpus):
    actual = collect_by_id(page_texts(spark, corpus), "page_id")
    for page in read_table(spark, corpus, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert actual[page.page_id].text == "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
