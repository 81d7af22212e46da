"""Tests for main text extraction. The inline pages are synthetic, and some have deliberately malformed HTML."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetcast.llm import queries
from fleetcast.llm.main_text import extract_main_text, extract_article_text
from tests.helpers import make_df
from tests.llm.corpus import prose, collect_sorted_rows, with_conflicting_columns

ONE, TWO, THREE, OTHER = (
    f"{prose(seed, 25)}, {prose(seed + 10, 25)}." for seed in range(4)
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS_HTML = "<ul>" + f"<li><a href='/x'>{prose(9, 8)}</a>" * 8 + "</ul>"

PAGES = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</aside>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<p>About us, briefly.</div></div><div>© us</div>",
    "longer comments": f"<div class=post>{ARTICLE_HTML}</div><div id='userComments'>{f'<p>{OTHER}' * 9}</div>",
    "unnamed comments": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Ann</b><p>{OTHER[:150]}</div>' * 4}</div></div>",
    "advert inside": f"<article><p>{ONE}<div class='ad-slot'>{OTHER}</div><p>{TWO}{LINKS_HTML}<p>{THREE}<form>Join</form>",
    "split": f"<div class=part><p>{ONE}<p>{TWO}</div><div class=promo>{OTHER}</div><div class=part><p>{THREE}</div>",
    "wrapped paragraphs": "<main>"
    + "".join(f"<div><div><p>{x}</p></div></div>" for x in (ONE, TWO, THREE)),
    "page in a form": f"<form><div class='has-sidebar'><main>{ARTICLE_HTML}</main><div class=sidebar>{OTHER}</div></form>",
    "table layout": f"<table><tr><td>{LINKS_HTML}<td>{ONE}<br><br>{TWO}<br>\n<br>{THREE}<tr><td>© us</table>",
    "layout names": f"<div class='post has-comments no-ads'>{ARTICLE_HTML}</div><div class=comments>{OTHER}</div>",
    "hidden": f"<div>{ARTICLE_HTML}<p hidden>{OTHER}<p style='display: none'>x</p><script>'<p>'</script><!-- <p>y --></div>",
    "topic names": f"<article class='category-social tag-cookies'>{ARTICLE_HTML}</article><div id=comments><p>{OTHER}</div>",
    "sidebar wrapper": f"<div class=content-sidebar-wrap><div class=content>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}",
    "bare form wrapper": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "widget wrapper": f"<div class='widget Blog'><div class=post>{ARTICLE_HTML}</div></div><div class=widget>{OTHER}</div>",
    "page builder": f"<main><div class=text-widget><div class=widget-container>{ARTICLE_HTML}</div></div></main>",
    "unclosed header": f"<header>Site{LINKS_HTML}<main>{ARTICLE_HTML}</main><footer>© us</footer>",
    "inline adverts": f"<article><p>{ONE}</p><span class=ad><b>Buy</b> now</span><p>{TWO}<p>{THREE}</article>",
    "loose controls": f"<article>{ARTICLE_HTML}<div><label>Email</label><input><button>Go</button></div></article>",
}

COMMENT_THREAD_HTML = f"<li><a href=/ann>Ann</a><p>{OTHER}<p>{OTHER}" * 12
HEADLINED_PAGES = {
    "named header": f"<article><div class=entry-header><h1>Title</h1>By Ann</div><div>{ARTICLE_HTML}</div></article>",
    "wrapped headline": f"<article><header><div><h1>Title</h1></div><nav><h2>Menu</h2></nav></header>{ARTICLE_HTML}",
    "header of main": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{ARTICLE_HTML}</main>",
    "section header": f"<article><section><header><h2>Title</h2></header>{ARTICLE_HTML}</section></article>",
    "heading names": f"<div class=post><h2 class=section-header id=related-work>Title</h2>{ARTICLE_HTML}</div>",
    "unclosed menu": f"<nav>{LINKS_HTML}<article><h1>Title</h1>{ARTICLE_HTML}</article>",
    "thread beside": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div><h3>12 Comments</h3><ol>{COMMENT_THREAD_HTML}</ol></div>",
    "thread inside": f"<article><h1>Title</h1>{ARTICLE_HTML}<section><h2>Comments (12)</h2><ol>{COMMENT_THREAD_HTML}</ol></section>",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_body(name):
    assert (
        extract_article_text(
            f"<html><head><title>Site</title></head><body>{PAGES[name]}"
        )
        == f"{ONE}\n{TWO}\n{THREE}"
    )


@pytest.mark.parametrize("name", HEADLINED_PAGES)
def test_extracts_headline_and_article_body(name):
    assert (
        extract_article_text(HEADLINED_PAGES[name]) == f"Title\n{ONE}\n{TWO}\n{THREE}"
    )


@pytest.mark.parametrize(
    "box",
    ["aside", "div class=sidebar", "div class=widget", "div id=comments", "footer"],
)
def test_excludes_boilerplate_when_article_is_short_or_missing(box):
    assert extract_article_text(f"<nav>{LINKS_HTML}</nav><{box}>{ARTICLE_HTML}") == ""
    assert (
        extract_article_text(
            f"<article><p>Brief.</article><{box}><div class=content>{ARTICLE_HTML}"
        )
        == "Brief."
    )


def test_prefers_short_article_over_longer_generic_div():
    assert (
        extract_article_text(
            f"<div><p>{ONE}<p>{TWO}</div><article><h1>Title</h1><p>Brief.</article>"
        )
        == "Title\nBrief."
    )


def test_keeps_inline_text_with_boilerplate_class_inside_paragraph():
    html = f"<article><pre><i class=comment># x</i></pre>{ONE} <span class=social>y</span></article>"
    assert extract_article_text(html) == f"# x\n{ONE} y"


def test_decodes_entities_normalizes_whitespace_and_keeps_short_blocks():
    html = "<article><h1> A &amp;\n B</h1><p>x<b>y</b> <a href=/ title='a>b'>z</a>&lt;p&gt;&#233;"
    html += "<ul><li>1 < 2<li>ok</ul><p"
    assert extract_article_text(html) == "A & B\nxy z<p>é\n1 < 2\nok"


def test_keeps_headline_in_article_header_and_drops_nested_articles():
    html = f"<article><header><h1>Title</h1><p>By Ann</header>{ARTICLE_HTML}<article><p>{OTHER}</article></article>"
    assert extract_article_text(html) == f"Title\n{ONE}\n{TWO}\n{THREE}"


def test_treats_plain_divs_as_paragraphs():
    assert (
        extract_article_text(
            f"<div class=a><div>Yes.</div><div>{ONE}</div></div><div class=b>© us</div>"
        )
        == f"Yes.\n{ONE}"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- <![ p a div li td br script ' = hidden & # 9 text".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_article_text("".join(fragments)).split("\n")
    )


def test_sample_pages_match_article_element_text(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_articles(spark, corpus_dir)) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
        (4, "<div>" * 20_000 + ONE),
        (5, f"<p>{ONE}" * 5000),
    ]
    rows += [
        (6, f"<nav>{LINKS_HTML}</nav>" + "<a x='" * 50_000),
        (None, "<p>&#" + "9" * 5000),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string", rows)
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]
    assert texts == [
        "",
        "",
        "plain",
        "plain",
        ONE,
        "\n".join([ONE] * 5000),
        "",
        "\ufffd",
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
