"""Tests for main text extraction from HTML. The pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edulake.llm.main_text import extract_main_text, main_text
from edulake.llm.queries import page_main_texts
from tests.support import rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Nobody was hurt, officials said."
SECOND_PARAGRAPH = "Boats brought bread, water and post. The school, which stands on a hill, stayed open all week."
READER_COMMENT = "I was there, too. It was worse than this says, believe me!"
MENU_HTML = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Help</h2><ul><li>Bread<li>Water</ul><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nHelp\n\nBread\n\nWater\n\n{SECOND_PARAGRAPH}\n\nEnd."

LAYOUTS = {
    "semantic": f"""<header><h1>Gazette</h1><nav>{MENU_HTML}</nav></header><p>{READER_COMMENT * 9}</p><main><article>
        <header><h1>Flood</h1><p>By our staff.</p></header>{ARTICLE_HTML}<div class="ad-slot">{READER_COMMENT}</div>
        <form><p>{READER_COMMENT}</p></form><section id="comments"><article><p>{READER_COMMENT * 9}</p></article></section>
        </article><aside><p>{READER_COMMENT}</p></aside></main><footer>{READER_COMMENT}</footer>""",
    "named_boxes": f"""<div class="page has-sidebar"><div id="topMenu">{MENU_HTML}</div><div class="post"><h1>Flood</h1>
        <div class="entry">{ARTICLE_HTML}</div></div><div class="sidebar"><p>{READER_COMMENT}</p></div></div>
        <div class="cookie-notice">{READER_COMMENT}</div>""",
    "meaningless_classes": f"""<div class="k1">{MENU_HTML}</div><div class="w"><div class="q"><h1>Flood</h1>{ARTICLE_HTML}</div>
        <div class="z">{f'<div class="y"><b>Kim</b><p>{READER_COMMENT}</p></div>' * 12}</div></div>
        <div class="v">© Us.</div>""",
    "bare_boxes": f"<div>{MENU_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML}</div><div><p>{READER_COMMENT}</p></div><div>© Us.</div>",
    "numbered_classes": f'<div class="c1">{READER_COMMENT}</div><h1>Flood</h1><div class="c2">{ARTICLE_HTML}</div>',
    "one_class_for_all": f'<div class="box"><h1>Flood</h1>{ARTICLE_HTML}</div><div class="box"><p>{READER_COMMENT}<p>{READER_COMMENT}</div>',
    "boxes_as_paragraphs": f"<div><h2>Flood</h2>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{READER_COMMENT}</div>",
    "nested_remarks": f"<article><h1>Flood</h1>{ARTICLE_HTML}<section><article><p>{READER_COMMENT}</article></section></article>",
    "misleading_class": f'<article class="has-comments"><h1>Flood</h1>{ARTICLE_HTML}</article><div>{READER_COMMENT * 50}</div>',
    "unclosed_button": f"<div><button>Menu</div><div><h1>Flood</h1>{ARTICLE_HTML}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>Flood</h1>{ARTICLE_HTML}<td>{READER_COMMENT}<tr><td>© Us.</table>",
    "flat": f"<div>{MENU_HTML}</div><h1>Flood</h1>{ARTICLE_HTML}<div>© Us.</div>",
    "title_outside": f"<div>{MENU_HTML}</div><h1>Flood</h1><div>{ARTICLE_HTML}</div><div>© Us.</div>",
    "sections": f"""<section class="a">{MENU_HTML}</section><section class="b"><h1>Flood</h1>{ARTICLE_HTML}</section>
        <section class="c"><h3>Readers</h3><p>{READER_COMMENT}</p></section><section class="d">© Us.</section>""",
    "chapters": f"""<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><h2>Help</h2>
        <ul><li>Bread<li>Water</ul><p>{SECOND_PARAGRAPH}</p></section><section><p>End.</p></section></div><div>© Us.</div>""",
    "chapters_in_the_body": f"""<h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><h2>Help</h2>
        <ul><li>Bread<li>Water</ul><p>{SECOND_PARAGRAPH}</p></section><section><p>End.</p></section><div>© Us.</div>""",
    "lesser_title": f"""<header><h1>Gazette</h1></header><div class="layout with-sidebar"><div class="story">
        <h2>Flood</h2>{ARTICLE_HTML}</div><div class="sidebar"><p>{READER_COMMENT}</p></div></div>""",
    "header_in_a_box": f"""<header><h1>Gazette</h1></header><div class="post"><header><h1>Flood</h1></header>
        {ARTICLE_HTML}</div><div>© Us.</div>""",
    "site_header_in_a_box": f"""<div><header><h1>Gazette</h1>{MENU_HTML}</header><div><h2>Flood</h2>{ARTICLE_HTML}</div></div>""",
    "headed_remarks": f"""<article><h1>Flood</h1>{ARTICLE_HTML}<div class="x"><h3>12 Comments</h3>
        {f"<div><p>{READER_COMMENT * 3}</p></div>" * 12}</div></article>""",
    "remarks_beside_an_article": f"""<main><h1>Flood</h1><article>{ARTICLE_HTML}</article>
        <section class="x"><h2>Leave a reply</h2><p>{READER_COMMENT}</p></section></main>""",
    "dialog_role": f'<div><h1>Flood</h1>{ARTICLE_HTML}<div role="dialog"><p>{READER_COMMENT}</p></div></div>',
    "loose_notices": f'<p class="n">{READER_COMMENT}</p><div><h1>Flood</h1>{ARTICLE_HTML}</div><p>© Us.</p>',
    "inside_a_form": f'<form><div class="menu">{MENU_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML}</div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<html><head><title>Gazette</title></head><body>{LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


def test_strips_markup_and_decodes_html_entities():
    page = """<script>let end = "</p>";</script><style>p{}</style><!-- <p>no</p> --><![if x]>
        <P title="a > b">Fish&nbsp;&amp;amp; <b>ch</b>ips,<br>\n 1 &lt; 2 &#x1F600;
        <span hidden>no</span><br><br>Next &am"""
    assert main_text(page) == "Fish &amp; chips, 1 < 2 😀\n\nNext &am"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> </ul> <svg> <![ <! <? &# &#x 9 < > <a ' x .".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_handles_edge_case_pages(spark):
    pages = [None, "", f"<nav>{MENU_HTML}</nav>", "plain"]
    pages += [
        "<div>" * 20_000 + "deep",
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
        "&#" + "9" * 5000,
    ]
    df = spark.createDataFrame(
        [*enumerate(pages), (3, "plain")], "page_id long, html string"
    )
    expected = [
        "",
        "",
        "",
        "plain",
        "plain",
        "deep",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert [
        text
        for _, text in rows(
            extract_main_text(df.selectExpr("*", "1 AS text")), "page_id", "text"
        )
    ] == expected
    assert rows(extract_main_text(df.limit(0))) == []


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    expected = []
    for page in (
        pq.read_table(data_dir / "sf0.1" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_main_texts(spark, str(data_dir / "sf0.1"))) == expected
