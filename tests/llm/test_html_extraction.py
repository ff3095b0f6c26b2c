"""Tests for HTML main text extraction, using synthetic pages, some deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeworth.llm.html_extraction import extract_main_text, main_text
from homeworth.llm.queries import main_texts
from homeworth.runtime.frames import create_small_dataframe
from tests.helpers import get_physical_plan, read_parquet_rows
from tests.llm.helpers import generate_text, with_conflicting_columns

CONTENT_BLOCKS = [
    f"{generate_text(seed, 20)}, {generate_text(seed + 10, 20)}." for seed in range(4)
]
A, B, C, D = (f"<p>{block}</p>" for block in CONTENT_BLOCKS)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{seed}">{generate_text(seed, 9)}, more</a>' for seed in range(30)
)
BOILERPLATE_HTML = f"<p>{generate_text(40, 30)}, well, yes, no</p>" * 8

HTML_FRAGMENTS = "<p> </p> <div> </div> <a\thref=x> </a> <li> <h1> <header> <article> <br> x < &".split(
    " "
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{A}{B}<aside>{BOILERPLATE_HTML}</aside>"
    f"{C}{D}<form><p>Sign up, now</form><footer>Tags</footer></article></main><footer>{BOILERPLATE_HTML}</footer>",
    "named divs": f'<div id="cookieNotice">{BOILERPLATE_HTML}</div><div class="page has-sidebar"><div class="post">{A}{B}'
    f'<div class="ad-slot">Buy</div>{C}{D}</div><div class="sidebar">{BOILERPLATE_HTML}</div></div>',
    "longer comments": f'<div>{A}{B}{C}{D}</div><section id="comments"><article>{BOILERPLATE_HTML * 3}</article></section>',
    "no hints": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{A}{B}{C}{D}</div></div><div>All rights reserved</div>",
    "siblings": f"<div><div>{A}{B}{C}</div><div><ul>{NAV_LINKS_HTML}</ul></div><div>{D}</div></div>",
    "sections": f"<article><section>{A}{B}{C}</section><ul>{NAV_LINKS_HTML}</ul><section><div>{D}</div></section></article>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{'<br> <br>'.join(CONTENT_BLOCKS)}<tr><td>Imprint</table>",
    "divs as paragraphs": f"<div><div>{'</div><div>'.join(CONTENT_BLOCKS)}</div></div><div><a href=/>Home</a></div>",
    "form around all": f'<form><div class="menu">{NAV_LINKS_HTML}</div><article>{A}{B}{C}{D}</article></form>',
    "unclosed": "<body></i></div><div>"
    + "".join(f"<p><b>{block}<br>" for block in CONTENT_BLOCKS)
    + '<a href="cut',
    "hidden": f'<div>{A}{B}<p hidden>x</p><p style="display: none">y</p><!-- <p>z</p> -->{C}{D}'
    '<script>"</p><p>w"</script><style>p{}</style><noscript><p>v</p></noscript></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(
        f"<!DOCTYPE html><html><head><title>Tab</title></head>{LAYOUTS[layout]}"
    ) == "\n\n".join(CONTENT_BLOCKS)


def test_preserves_block_order_and_inline_text():
    page = """<article><header><h1>T &amp; U</h1><p>By us</p></header>
    <p> un<b>broken</b>\n <a href="a>b">link</a>,<br>1 < 2&nbsp;&#x1F600;&eacute; &amp;lt; <ul><li>one<li>two</ul>
    tail<h2>End</h2><pre> a\n  b</pre><p><a href=x>Source</a></article>"""
    expected_blocks = [
        "T & U",
        "unbroken link, 1 < 2 😀é &lt;",
        "one",
        "two",
        "tail",
        "End",
        "a b",
        "Source",
    ]
    assert main_text(page).split("\n\n") == expected_blocks


@pytest.mark.parametrize(
    "page",
    [
        f'<div><div class="entry-header"><h1>Title</h1>By us</div><div class="entry-content">{A}{B}</div></div>',
        f'<header><h1>Site</h1></header><div class="post"><header><h1>Title</h1></header>{A}{B}</div>',
        f"<h1>Site</h1><article><h1>Title</h1>{A}{B}</article>",
        f"<h1>Title</h1><article>{A}{B}</article>",
    ],
    ids=range(4),
)
def test_keeps_headline_and_drops_site_name(page):
    assert main_text(page).split("\n\n") == ["Title", *CONTENT_BLOCKS[:2]]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{BOILERPLATE_HTML}</footer>", ""),
        (f"<ul>{NAV_LINKS_HTML}</ul>", ""),
        ("plain", "plain"),
        ('<div class="ad">Buy, buy, buy</div><article><p>Hi</article>', "Hi"),
        (f"a&#{'9' * 5000};", "a�"),
    ],
    ids=["furniture", "links", "no markup", "tiny article", "endless number"],
)
def test_handles_pages_with_little_or_no_content(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<p>x</b>",
        "<b><div>x</b>",
        '<a b="',
        "<script ",
        "<!--",
        "<div class=a>x</div>",
    ],
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 20_000)
    assert time.process_time() - start_time < 4


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_returns_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, A), (2, A), (3, A * 5000)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, html string"), "text"
    )
    extracted_df = extract_main_text(pages_df)
    assert (
        extracted_df.columns == pages_df.columns
        and "Exchange" not in get_physical_plan(extracted_df)
    )
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        CONTENT_BLOCKS[0],
        CONTENT_BLOCKS[0],
        "\n\n".join(CONTENT_BLOCKS[:1] * 5000),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_dirty_dataset_matches_article_element_text(spark, dirty_dir):
    def build_expected_row(page: dict) -> tuple:
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in article.split("<p>")
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        return page["page_id"], page["url"], text, len(text)

    assert sorted(main_texts(spark, dirty_dir).collect()) == sorted(
        map(build_expected_row, read_parquet_rows(dirty_dir, "pages"))
    )
