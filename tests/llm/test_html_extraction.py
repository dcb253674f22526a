"""Tests for main-text extraction on synthetic pages, with inference checked against brute-force enumeration."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialscope.llm.corpus import SCHEMAS, read_table
from dialscope.llm.html_extraction import (
    SYNTHETIC_PAGE_COUNT,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    train_extractor,
)
from dialscope.llm.page_layouts import generate_synthetic_pages
from dialscope.llm.queries import page_texts
from dialscope.llm.tree_model import TreeModel, build_trees
from tests.builders import table, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import LONG_TEXT, make_prose, with_clashing_columns

LINES = ["A title", make_prose(1, 60, 60), "Short.", make_prose(2, 45, 60)]
PARTS = {
    "story": "<h1>{}</h1><p>{}<p>{}</p><p>{}</p>".format(*LINES),
    "menu": '<ul><li><a href="/a>b">Home</a><li><a href=/n>News</a><li><a>Sport</a></ul>',
    "remark": f"<p>{make_prose(3, 70, 99)}</p>",
    "blurb": make_prose(4, 14),
}
LAYOUTS = {
    "semantic": "<header>{blurb}<nav>{menu}</nav></header><main><article>{story}<aside>{blurb}</aside></article>"
    "<section id=comments><h2>Replies</h2>{remark}{remark}{remark}</section></main><footer>{blurb}</footer>",
    "named": '<div class="cookie-bar">{blurb}</div><div class="page has-sidebar"><div class="post-body">{story}'
    '<div class="ad">{blurb}</div></div><div id="sidebar">{remark}</div></div><form>{blurb}<input></form>',
    "nameless": '<div class="k1">{menu}</div><div class="k2"><div class="k3">{story}</div><div class="k4">'
    '<div class="k5"><b>ann</b>{remark}</div><div class="k5"><b>bo</b>{remark}</div></div></div><div>{blurb}</div>',
    "table": "<table><tr><td colspan=2>{blurb}<tr><td>{menu}<td>{story}<tr><td>{blurb} <a>Legal</a></table>",
    "flat": "<nav>{menu}</nav>{story}<footer>{blurb}</footer>",
    "in a form": '<form><input type=hidden><div>{menu}</div><div id="main">{story}</div><div>{blurb}</div></form>',
}


@pytest.fixture(scope="module")
def model():
    return fit_extractor(generate_synthetic_pages(SYNTHETIC_PAGE_COUNT))


def test_marginals_match_brute_force_enumeration():
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    rng = np.random.RandomState(1)
    model = TreeModel(rng.randn(3, 7), rng.randn(3, 3))
    nodes = np.arange(7)
    marginals = np.zeros((3, 7))
    edge_marginals = np.zeros((3, 3))
    has_parent = depths > 0
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parents[has_parent]], states[has_parent]
        weight = np.exp(
            model.node_weights[states, nodes].sum() + model.edge_weights[edges].sum()
        )
        marginals[states, nodes] += weight
        np.add.at(edge_marginals, edges, weight)
    inferred = model.infer(build_trees(parents, depths, nodes[None]))
    total = marginals[:, 0].sum()
    assert inferred[0] == pytest.approx(marginals / total) and inferred[
        1
    ] == pytest.approx(edge_marginals / total)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout].format(**PARTS)}</body></html>"
    assert predict_main_texts([page], model) == ["\n".join(LINES)]


def test_accuracy_on_held_out_layouts(model):
    pages, expected = zip(*generate_synthetic_pages(200, seed=1))
    assert sum(
        map(str.__eq__, predict_main_texts(list(pages), model), expected)
    ) > 0.9 * len(pages)


def test_handles_markup_entities_and_whitespace(model):
    page = (
        "<ARTICLE><h1> Fish &amp;\n chips </h1><script>if (a<b) w('</p>')</script><style>p{}</style><!-- <p>no</p> -->"
        "<p>un<b>bro</b>ken&nbsp;&#x1F4DE; &lt;p&gt; 1 < 2<br>next<div hidden>secret</div><p>left <i>open"
    )
    assert predict_main_texts([page], model) == [
        "Fish & chips\nunbroken 📞 <p> 1 < 2\nnext\nleft open"
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &;a",
                "<p",
                "<a>",
                "</div>",
                "<li>",
                "<td>",
                "<!--",
                "<script>",
                "</br>",
            ]
        )
    )
)
def test_malformed_markup_does_not_raise(model, fragments):
    assert len(predict_main_texts(["".join(fragments), "<p>x"], model)) == 2


def test_handles_edge_case_rows(spark, model):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    deep_page = "<div>" * 3000 + PARTS["story"]
    cases = [
        (None, ""),
        ("", ""),
        (long_page, LONG_TEXT),
        *[(deep_page, "\n".join(LINES))] * 2,
    ]
    pages_df = with_clashing_columns(
        table(spark, SCHEMAS["pages"], [(None, None, page) for page, _ in cases])
    )
    assert_same_rows(
        collect_tuples(extract_main_text(pages_df, model)),
        [(None, None, text) for _, text in cases],
    )
    assert extract_main_text(
        pages_df.filter("false"), train_extractor(pages_df.filter("false"), composed=5)
    ).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = str(data_root / "sf0.01")
    pages = collect_tuples(read_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(collect_tuples(page_texts(spark, data_dir)), expected)
