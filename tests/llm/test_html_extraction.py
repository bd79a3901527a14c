"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scenelake.llm import queries
from scenelake.llm.decision_tree import predict, fit_tree
from scenelake.llm.html_blocks import Block, extract_text_blocks
from scenelake.llm.html_extraction import (
    compute_block_features,
    load_bundled_labels,
    extract_main_text,
    extract_page_text,
    train_block_tree,
)
from tests.compare import assert_rows
from tests.llm.corpus import random_sentence, with_conflicting_columns
from tests.rows import make_df

BLOCK_TREE = train_block_tree(load_bundled_labels())
FIRST = random_sentence(1, 60)
SECOND = random_sentence(2, 45)
REMARK = random_sentence(3, 70)


def test_block_extraction_flattens_markup_decodes_entities_and_computes_stats():
    page = "<h2>A &amp;\n B</h2>one<b>word</b><br>two <a href=/>3 &#x34;</a><script>'</p>'</script> five<div> </div>"
    assert extract_text_blocks(page) == [
        Block("A & B", 3, 0.0, True, "unmarked"),
        Block("oneword two 3 4 five", 5, 0.4, False, "unmarked"),
    ]


def test_removes_boilerplate_from_page_with_semantic_markup():
    page = f"""<html><head><title>Title</title><style>p {{}}</style></head><body class="has-sidebar ads-on">
        <div id="cookie-notice">{REMARK}</div><header><h1>Site</h1><nav><a href=/>Home</a></nav></header>
        <main><article class="post tag-social"><header><h1>Headline</h1><p class="byline">By someone</p></header>
        <p>{FIRST}<div class="ad-slot">{REMARK}</div><p>Yes.<p hidden>{REMARK}<ul><li>one<li>two</ul>
        <p><a href=/>Read another story</a></p><form><label>{REMARK}</label><button>Go</button></form>
        <!-- {REMARK} --><p>{SECOND}</article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <aside>{REMARK}</aside><footer>{REMARK}</footer>"""
    assert extract_page_text(page, BLOCK_TREE).split("\n") == [
        "Headline",
        FIRST,
        "Yes.",
        "one",
        "two",
        SECOND,
    ]


def test_uses_word_count_and_link_density_without_semantic_markup():
    menu = "".join(f"<div><a href=/{n}>Link {n}</a></div>" for n in range(4))
    page = f"{menu}<h1>A plain old page</h1><div>{FIRST}</div><div>{SECOND}</div>{menu}<div>All rights reserved</div>"
    assert extract_page_text(page, BLOCK_TREE).split("\n") == [
        "A plain old page",
        FIRST,
        SECOND,
    ]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="page"><div>',
        '<div class="nav-open"><div class="layout-sidebar"><article>',
        '<article class="post comments-open">',
    ],
)
def test_wrapper_around_headline_and_most_content_is_not_boilerplate(wrapper):
    page = f"""{wrapper}<nav><a href=/>Home</a></nav><h1>A wrapped old page</h1><p>{FIRST}<p>{SECOND}
        <div id="comments"><p>{REMARK}</div>"""
    assert extract_page_text(page, BLOCK_TREE).split("\n") == [
        "A wrapped old page",
        FIRST,
        SECOND,
    ]


@pytest.mark.parametrize(
    "story", [f"<article>{FIRST}</article>", f"<h1>A plain old page</h1><p>{FIRST}</p>"]
)
def test_long_comment_section_with_own_headline_is_boilerplate(story):
    text = extract_page_text(
        f'{story}<div id="comments"><h1>Comments</h1>{f"<article>{REMARK}</article>" * 5}</div>',
        BLOCK_TREE,
    )
    assert FIRST in text and REMARK not in text


def test_keeps_article_text_regardless_of_length_and_adjacent_blocks():
    boilerplate = [
        Block("", n_words, density, False, "furniture")
        for n_words, density in product((1, 500), (0.0, 1.0))
    ]
    for prev_block, n_words, next_block in product(
        boilerplate, (1, 10, 10_000), boilerplate
    ):
        blocks = [prev_block, Block("", n_words, 0.0, False, "article"), next_block]
        assert [predict(BLOCK_TREE, row) for row in compute_block_features(blocks)] == [
            False,
            True,
            False,
        ]


@pytest.mark.parametrize("marked, least", [(True, 0.93), (False, 0.75)])
def test_block_tree_leave_one_page_out_accuracy(marked, least):
    labelled_rows = load_bundled_labels()
    is_correct = []
    for page in {row["page"] for row in labelled_rows}:
        tree = train_block_tree([row for row in labelled_rows if row["page"] != page])
        rows = [row for row in labelled_rows if row["page"] == page]
        block_stats = [
            (int(row["words"]), int(row["link_words"]) / int(row["words"]))
            for row in rows
        ]
        blocks = [
            Block("", *stats, row["heading"] == "1", marked and row["zone"])
            for stats, row in zip(block_stats, rows)
        ]
        is_correct += [
            predict(tree, row) == (label["main"] == "1")
            for row, label in zip(compute_block_features(blocks), rows)
        ]
    assert np.mean(is_correct) >= least


def test_extracts_articles_from_stored_pages_with_semantic_markup_stripped(data_dir):
    original_counts = Counter()
    stripped_counts = Counter()
    for page_index, page in enumerate(
        pq.read_table(f"{data_dir}/pages.parquet")["html"].drop_null().to_pylist()
    ):
        stripped_page = re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>",
            r"<\1div>",
            page,
        )
        assert {block.zone for block in extract_text_blocks(stripped_page)} <= {
            "unmarked"
        }
        original_counts.update(
            (page_index, word) for word in extract_page_text(page, BLOCK_TREE).split()
        )
        stripped_counts.update(
            (page_index, word)
            for word in extract_page_text(stripped_page, BLOCK_TREE).split()
        )
    assert (original_counts & stripped_counts).total() >= 0.98 * (
        original_counts | stripped_counts
    ).total()


def test_decision_tree_learns_threshold_rule():
    features = np.array(list(product(range(10), repeat=2)), float)
    labels = (features[:, 0] > 3) & (features[:, 1] < 7)
    tree = fit_tree(features, labels, max_depth=2, min_leaf=1)
    assert [predict(tree, row) for row in features] == labels.tolist()


HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<![",
    "<!--",
    "<p",
    "<a href",
    "<article>",
    "</b>",
    "&#",
    "9" * 5000,
    *"&x; \0",
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments), BLOCK_TREE).split("\n")
    )


def test_handles_edge_case_and_very_long_pages(spark):
    long_page = "<article>" + f"<div><b>{FIRST}" * 5000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (2, "", ""),
        (None, "<article>é😀 <a hre", "é😀"),
    ]
    cases.append((3, "<article>seen" + "<!-- never closed >" * 100_000, "seen"))
    cases.append((4, long_page, "\n".join([FIRST] * 5000)))
    cases.append((5, f"<article>a &#{'9' * 5000}; b", "a \ufffd b"))
    pages_df = make_df(
        spark,
        "page_id bigint, url string, html string",
        [{"page_id": c[0], "html": c[1]} for c in cases],
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", pages_df.url)
    )
    assert_rows(
        extracted_df, [(page_id, None, text, len(text)) for page_id, _, text in cases]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_returns_article_text(spark, data_dir):
    def extract_article(page):
        blocks = (
            re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
            if page
            else []
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert_rows(queries.page_texts(spark, data_dir), expected)
