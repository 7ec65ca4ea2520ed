"""Tests for HTML main text extraction. All pages and reader comments defined here are synthetic."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_column_by_id, generate_text
from varve.llm import dom, queries
from varve.llm.boosting import BoostedTrees
from varve.llm.dom_features import DomForest
from varve.llm.extraction import decode, extract_main_text, train_extractor
from varve.llm.layouts import MAIN_TEXT_LETTER, SyntheticLayout

PAGE_SCHEMA = "page_id bigint, html string"
BLOCKS = [
    "A title",
    f"{generate_text(1, 60)}.",
    "Short one.",
    "A heading",
    f"{generate_text(2, 40)}, {generate_text(3, 30)}.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p>{{}}<h2>{}</h2><p>{}</p>".format(*BLOCKS)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"
COMMENTS_HTML = "".join(
    f"<div class='{{0}}'><b>reader</b><p>{generate_text(seed, 45)}.</p></div>"
    for seed in range(4, 8)
)
SITES = {
    "tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>
        {ARTICLE.format("<aside>Buy our things today.</aside>")}<footer>Filed under things.</footer></article>
        <section id=comments>{COMMENTS_HTML.format("c")}</section></main><aside><p>{generate_text(9, 50)}.</aside><footer>2020</footer>""",
    "names": f"""<div id=topNav>{LINKS}</div><div class="cookie-bar">{generate_text(8, 30)}.<button>OK</button></div>
        <div class="wrap has-sidebar"><div class=story>{ARTICLE.format("<div class='ad-slot'>Buy things.</div>")}
        <form><p>Sign up for more.<input></form><div class=commentList>{COMMENTS_HTML.format("comment")}</div></div>
        <div class=sidebar><p>{generate_text(9, 50)}.</div></div><div class=site-footer>All rights reserved.</div>""",
    "nothing": f"""<div>{LINKS}</div><div><div>{ARTICLE.format("")}</div><div><h3>More</h3>{LINKS}</div>
        <div>{COMMENTS_HTML.format("k7")}</div></div><div>Made in 2020. <a href=/i>Imprint</a></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE.format('')}<tr><td>Made in 2020. <a href=/i>Imprint</a></table>",
    "bare": ARTICLE.format(""),
}


@pytest.fixture(scope="module")
def model(frame):
    return train_extractor(frame(PAGE_SCHEMA))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\td&amp;lt; &#x41;&nbsp;&eacute;<p>e",
            ["a bc d&lt; A é", "e"],
        ),
        (
            "<title>t</title><SCRIPT>if(a<b)'</p>'</script ><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p title='a>b'>1 < 2<br>3<br> <br>4</div></p>5", ["1 < 2 3", "4", "5"]),
        (
            "<p>a<span hidden><span>b</span>c</span>d<div style='display: none'><p>e</div><svg/>f",
            ["ad", "f"],
        ),
        (
            "<b><p>a</b>b</p><select><option>c</select><script src=x />d<a href='",
            ["ab", "d"],
        ),
        (f"a&#{'9' * 5000};<script>never closed", ["a�"]),
    ],
    ids=["references", "scripts", "breaks", "hidden", "misnested", "unfinished"],
)
def test_parse_html_returns_visible_text_blocks(markup, blocks):
    assert [node.text for node in dom.parse_html(markup) if node.text] == blocks


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_highest_scoring_consistent_selection(nodes):
    parent = np.array(
        [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    )
    log_odds = np.array([float(value) for _, value in nodes])

    def is_consistent(selected: np.ndarray) -> bool:
        return set(parent[1:][selected[1:]]) == {
            node for node in parent[1:] if selected[node]
        }

    candidates = map(np.array, itertools.product([False, True], repeat=len(nodes)))
    selected = decode(parent, log_odds)
    assert is_consistent(selected) and log_odds @ selected == max(
        log_odds @ candidate for candidate in candidates if is_consistent(candidate)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4, 4000))
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    trees = BoostedTrees.fit(features[:, :3000], labels[:3000], n_trees=20, depth=3)
    assert np.mean((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.96


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_regardless_of_markup_style(frame, model, site):
    assert extract_main_text(
        frame(PAGE_SCHEMA, (1, SITES[site])), model
    ).first().text == "\n".join(BLOCKS)


def test_classifies_blocks_in_unseen_layouts(model):
    forest = DomForest(SyntheticLayout(seed).html() for seed in range(5000, 5300))
    is_text = forest.has(dom.TEXT)
    selected = decode(forest.parent, model.log_odds(forest.features()))
    is_main = np.array([MAIN_TEXT_LETTER in text for text in forest.texts.to_pylist()])
    assert np.mean((selected == is_main)[is_text]) > 0.98


def test_handles_empty_deeply_nested_and_long_pages(frame, model):
    paragraphs = [f"{generate_text(seed, 30)}." for seed in range(12_000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    pages = [
        None,
        "",
        "<html><body> </body>",
        "<" * 50_000 + "a " * 50_000,
        f"<nav>{LINKS}</nav>",
        long_page,
    ]
    texts = collect_column_by_id(
        extract_main_text(
            frame(PAGE_SCHEMA, *enumerate([*pages, "<div>" * 20_000 + SITES["bare"]])),
            model,
        ),
        "text",
    )
    assert [*texts[:3], *texts[4:]] == [
        "",
        "",
        "",
        "",
        "\n".join(paragraphs),
        "\n".join(BLOCKS),
    ]


def test_extraction_query_returns_exact_article_text(spark, corpus):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in article_html.split("<p>")
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{corpus}/pages.parquet").sort_by("page_id").to_pylist()
    assert sorted(queries.page_main_text(spark, corpus).collect()) == list(
        map(build_expected_row, pages)
    )
