"""Test that articles embedded in synthetic site templates are extracted exactly."""

from __future__ import annotations

from random import Random

import pytest

from fleetgauge.llm import html_extraction
from fleetgauge.llm.html_extraction import extract_main_text
from fleetgauge.llm.html_tree import Node, parse_page
from fleetgauge.llm.html_wrapper import Slot, Wrapper, simple_tree_matching
from fleetgauge.llm.queries import page_texts
from fleetgauge.sources.dataset import Dataset
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Each {other} placeholder holds non-article text that varies from page to page.
SITE_TEMPLATES = {
    "semantic": """<head><title>{other}</title><script>var t="</p>"</script><style>p{{}}</style>
        <body><header><h1>Site</h1></header><nav><a>{other}</a></nav><div class="ad">{other}</div>
        <article><header><h1>{title}</h1></header>{body}<aside>{other}</aside>
        <section id="comments"><article><p>{other}</article></section></article>
        <form><p>{other}</form><footer>{other}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="mainMenu">{other}</div>
        <div class="cookie-notice">{other}</div><main><h1>{title}</h1><div class="text">{body}
        <span hidden>{other}</span></div><ul class="comment_list"><li>{other}<li>{other}</ul></main>
        <div role="complementary">{other}</div></div></form>""",
    "unnamed": """<div><div>{boilerplate}</div>{optional}<div><a>{other}</a> <a>More</a></div>
        <div><h1>{title}</h1><div>{body}<p>Thank you for reading.</div></div>
        <div>Seen {number} times</div><div><p>{boilerplate}<p>Write to us.</div></div>""",
    "obscure": """<div class="qz">{boilerplate}</div><div class="xk"><h1>{title}</h1>{body}</div>
        <div class="wv">{comments}</div>""",
    "tabular": """<table><tr><td colspan=2>{boilerplate}<tr><td><a>{other}</a><br><a>Home</a>
        <td><h1>{title}</h1>{body}<tr><td>Made by hand</table>""",
}


def extract_page_texts(*pages):
    trees = [parse_page(html) for html in pages]
    wrapper = Wrapper(trees)
    return [wrapper.extract(tree) for tree in trees]


def make_page(site, page_index):
    blocks = [
        generate_prose(6 if n == 0 else 30, 10 * page_index + n)
        for n in range(3 + page_index % 4)
    ]
    html = SITE_TEMPLATES[site].format(
        title=blocks[0],
        body="".join(f"<p>{block.replace(' ', ' <i> ', 1)}" for block in blocks[1:]),
        other=generate_prose(200, -page_index - 10**6),
        boilerplate=generate_prose(400, 10**7),
        optional="<section>We are hiring.</section>" * (page_index % 2),
        comments=f"<div><div>Reader</div><p>{generate_prose(40, 10**8 + page_index)}</div>"
        * 5,
        number=page_index,
    )
    return html, "\n\n".join(blocks)


@pytest.mark.parametrize("cohort_pages", [1000, 20])
def test_extracts_articles_from_all_templates_regardless_of_cohort_size(
    spark, cohort_pages
):
    pages = [
        (site, *make_page(site, page_index))
        for site in SITE_TEMPLATES
        for page_index in range(60)
    ]
    rows = [
        (n, f"https://{site}.example/{n}", html)
        for n, (site, html, _) in enumerate(pages)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)), cohort_pages
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, page[2]) for n, page in enumerate(pages)
    ]


def test_detects_template_despite_many_duplicate_pages(spark):
    pages = [make_page("unnamed", page_index) for page_index in range(60)]
    rows = [(n, f"https://one.example/{n}", html) for n, (html, _) in enumerate(pages)]
    duplicates_df = spark.range(60, 6460).crossJoin(
        create_df(spark, rows[:1], PAGES_SCHEMA).drop("page_id")
    )
    result_df = extract_main_text(
        create_df(spark, rows, PAGES_SCHEMA).union(duplicates_df)
    )
    expected = [(n, pages[n if n < 60 else 0][1]) for n in range(6460)]
    assert collect_sorted_rows(result_df, "page_id", "text") == expected


@pytest.mark.parametrize("cohort_pages", [2, 64])
def test_counts_boilerplate_per_host_across_cohorts(spark, cohort_pages):
    articles = [
        [generate_prose(6, n), generate_prose(30, 1000 + n)] for n in range(300)
    ]
    rows = [
        (
            n,
            f"https://one.example/{n}",
            f"<main class='{'abcdef'[n % 6]}'><h1>{title}</h1><p>{body}"
            + "<section>We are hiring.</section>" * (n < 3),
        )
        for n, (title, body) in enumerate(articles)
    ]
    other_host_row = (300, "https://two.example/", rows[0][2])
    result_df = extract_main_text(
        create_df(spark, [*rows, other_host_row], PAGES_SCHEMA), cohort_pages
    )
    expected = map("\n\n".join, [*articles, [*articles[0], "We are hiring."]])
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(expected)
    )


def test_detecting_unlabeled_boilerplate_requires_multiple_pages():
    html, article = make_page("unnamed", 0)
    assert "\n\n".join(extract_page_texts(html)[0]) != article
    assert (
        "\n\n".join(
            extract_page_texts(*[make_page("unnamed", n)[0] for n in range(3)])[0]
        )
        == article
    )


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate():
    text = generate_prose(100)
    assert extract_page_texts(*[f"<div><p>{text}</div>"] * 20) == [[text]] * 20
    near_duplicates = [f"<article><p>{text}<p>{n}</article>" for n in range(20)]
    assert extract_page_texts(*near_duplicates) == [[text, str(n)] for n in range(20)]


def test_tree_matching_preserves_order_and_prefers_equal_names():
    slots = [
        Slot("div", frozenset("a")),
        Slot("ul"),
        Slot("div", frozenset("b"), [Slot("ol")]),
    ]
    nodes = [Node("div", frozenset("b"), [Node("ol")]), Node("ul")]
    roots = Slot("body", children=slots), Node("body", children=nodes)
    weight, matching = simple_tree_matching(*roots)
    assert weight == 9
    assert {node: slot for node, (slot, _) in matching.items()} == {nodes[0]: slots[2]}


def test_tree_matching_finds_maximum_weight_for_random_trees():
    rng = Random(0)

    def build_random_tree(node_cls, depth, tag="div"):
        child_tags = rng.choices(["div", "ul"], k=rng.randrange(8) if depth else 0)
        return node_cls(
            tag,
            frozenset(rng.choice("ab")),
            [build_random_tree(node_cls, depth - 1, t) for t in child_tags],
        )

    def compute_max_weight(slot, node):
        if slot.tag != node.tag:
            return 0
        dp_row = [0] * (len(node.children) + 1)
        for child_slot in slot.children:
            prev_row, dp_row = dp_row, [0]
            for j, child in enumerate(node.children):
                dp_row.append(
                    max(
                        dp_row[j],
                        prev_row[j + 1],
                        prev_row[j] + compute_max_weight(child_slot, child),
                    )
                )
        return dp_row[-1] + (3 if slot.names == node.names else 1)

    for _ in range(100):
        slot, node = build_random_tree(Slot, 3), build_random_tree(Node, 3)
        assert simple_tree_matching(slot, node)[0] == compute_max_weight(slot, node)


@pytest.mark.parametrize("comments", [64, 65, 500])
def test_long_comment_thread_is_not_mistaken_for_article(comments):
    articles = [
        [generate_prose(6, n), generate_prose(30, 10 + n), generate_prose(30, 20 + n)]
        for n in range(6)
    ]
    pages = [
        SITE_TEMPLATES["obscure"].format(
            boilerplate=generate_prose(400, 10**7),
            title=title,
            body="".join(f"<p>{block}" for block in body),
            # Synthetic reader comments.
            comments="".join(
                f"<div><div>Reader</div><p>{generate_prose(40, 1000 * (n + 1) + k)}</div>"
                for k in range(5 if n else comments)
            ),
        )
        for n, (title, *body) in enumerate(articles)
    ]
    assert extract_page_texts(*pages) == articles


@pytest.mark.parametrize("siblings", [62, 64, 65, 500])
def test_article_with_many_children_keeps_text_and_drops_links(siblings):
    blocks = [generate_prose(10, n) for n in range(siblings)]
    body = "".join(f"<div>{block}</div>" for block in blocks)
    html = f"<article><h1>Title</h1>{body}<div><a>Next</a></div></article>"
    assert extract_page_texts(html) == [["Title", *blocks]]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;\n\tb&#x21; &lt;p&gt;<br>c<b>d</b>e</p> f",
            ["a & b! <p> cde", "f"],
        ),
        ("</div></p>a<![odd]><!-- <p>b --><p>c<hr>d<a href='", ["a", "c", "d"]),
        (
            "<article><h2>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        ("<pre>a <span class='comment'># b</span></pre>", ["a # b"]),
        ("<nav>a</nav><footer>b</footer>", []),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<div>wide</div>" * 5000, ["wide"] * 5000),
    ],
    ids=["inline", "broken", "blocks", "code", "no article", "deep", "wide"],
)
def test_extracts_text_blocks_from_single_page(html, blocks):
    assert extract_page_texts(html) == [blocks]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_prose(200_000)
    rows = [
        (None, None, None),
        (1, "no url", ""),
        *[(2, "http://[", f"<p>{long_text}")] * 2,
    ]
    result_df = extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_rows(result_df) == [
        (None, None, ""),
        (1, "no url", ""),
        *[(2, "http://[", long_text)] * 2,
    ]
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_distributes_identical_rows_across_cohorts(spark, monkeypatch):
    original_extract_cohort = html_extraction._extract_cohort

    def extract_with_size_check(cohort):
        if len(cohort) > 60:
            raise ValueError(f"a cohort of {len(cohort)} rows")
        return original_extract_cohort(cohort)

    monkeypatch.setattr(html_extraction, "_extract_cohort", extract_with_size_check)
    html, article = make_page("semantic", 0)
    pages_df = create_df(
        spark, [(None, "https://one.example/", html)] * 600, PAGES_SCHEMA
    )
    assert (
        collect_sorted_rows(extract_main_text(pages_df, cohort_pages=20), "text")
        == [(article,)] * 600
    )


def test_page_texts_returns_article_element_content(spark, medium_dir):
    pages = collect_sorted_rows(
        Dataset(spark, medium_dir).table("pages"), "page_id", "html"
    )
    articles = [
        (page_id, html[html.index("<article>") : html.index("</article>")])
        for page_id, html in pages
    ]
    expected = [
        (page_id, "\n\n".join(extract_page_texts(article)[0]))
        for page_id, article in articles
    ]
    assert (
        collect_sorted_rows(page_texts(spark, medium_dir), "page_id", "text")
        == expected
    )
