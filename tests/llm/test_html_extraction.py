"""Tests for HTML block parsing and main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlens.llm import queries
from claimlens.llm.html_blocks import parse_text_blocks
from claimlens.llm.html_extraction import (
    FEATURES,
    Split,
    extract_main_text,
    fit_block_tree,
)
from claimlens.llm.labelled_pages import generate_labelled_pages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_prose,
    add_conflicting_columns,
)

ONE, TWO, CHATTER = (generate_prose(seed, 45, line_words=45) for seed in range(3))
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a></ul>"
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{ONE}<p>Short.<h2>More</h2><p>{TWO} <a href=/c>a link</a></p>"
)
ARTICLE_TEXT = f"A title\n{ONE}\nShort.\nMore\n{TWO} a link"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a <svg> </> <![x <li> <br/> & > w".split()
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{CHATTER}",
    f"<article>{ARTICLE_HTML}<section class=comments><article><p>{CHATTER}</article></section></article>",
    f"<div id=cookieBanner>{CHATTER}</div><div class='entry has-sidebar'>{ARTICLE_HTML}</div><p>Bye",
    f"<form><div class=nav>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class=ad-slot>{CHATTER}</div></form>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table><div>All rights reserved</div>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}<form><p>{CHATTER}<input></form>{MENU_HTML}</div><div>Imprint</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_page_texts(spark, tree, pages):
    pages_df = spark.createDataFrame([(page,) for page in pages], "html string")
    rows = extract_main_text(add_conflicting_columns(pages_df, "text"), tree).collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [row.text for row in rows]


def test_blocks_have_decoded_text_word_count_and_link_density():
    page = """<title>No</title><style>p{}</style><script>"</p>"</script><!-- no --><p hidden>No</p>
        <p> Fish &amp;\n<b>ch</b>ips&#33;<br>&lt;b&gt;<br> <br>Go <a href=x>there right now</a>"""
    actual = [
        (block.text, block.words, block.link_density)
        for block in parse_text_blocks(page.encode())
    ]
    assert actual == [("Fish & chips! <b>", 4, 0.0), ("Go there right now", 4, 0.75)]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    blocks = parse_text_blocks(" ".join(fragments).encode())
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)


def test_tree_classifies_blocks_of_unseen_pages(spark, tree):
    num_errors = num_blocks = 0
    for page in extract_main_text(
        generate_labelled_pages(spark, seed=1), tree
    ).collect():
        num_errors += len(set(page.text.split("\n")) ^ set(page.main_text.split("\n")))
        num_blocks += len(parse_text_blocks(page.html.encode()))
    assert num_errors / num_blocks < 0.02


def test_tree_fits_labels_using_neighbouring_block_features(spark):
    pages = [(f"<p>a<p><a href=x>b</a><p>c{i}<p>d", f"c{i}") for i in range(10)]
    fitted_tree = fit_block_tree(
        spark.createDataFrame(pages, "html string, main_text string")
    )
    assert fitted_tree == Split(FEATURES.index((-1, "link_density")), 0.5, False, True)
    assert fit_block_tree(generate_labelled_pages(spark, 0)) is True


def test_extracts_article_from_other_layouts(spark, tree):
    assert extract_page_texts(spark, tree, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_handles_edge_case_pages(spark, tree):
    deeply_nested = "<article>" + f"<div><p><b>{ONE}" * 5000
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}",
        ONE,
        ARTICLE_HTML,
        ARTICLE_HTML,
        deeply_nested,
    ]
    expected = [
        "",
        "",
        "",
        "",
        ONE,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([ONE] * 5000),
    ]
    assert extract_page_texts(spark, tree, pages) == expected
    assert extract_page_texts(spark, tree, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = {}
    for page in queries.read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    actual = queries.page_main_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
