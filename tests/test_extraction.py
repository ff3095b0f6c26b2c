"""Tests for HTML extraction. All markup is synthetic, and much of it is intentionally malformed."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from homeworth.functions.cards import _CardParser
from homeworth.functions.layouts import LAYOUTS, Element, Field, Layout
from homeworth.functions.urls import is_on_site, resolve_url
from homeworth.operators.cleaning import clean_listings
from homeworth.operators.extraction import (
    extract_cards,
    extract_next_links,
    salvage_cards,
)
from homeworth.plans.extract import extract_feed
from homeworth.queries import pages as queries
from homeworth.queries.streams import stream_extract_listings
from homeworth.runtime.frames import create_small_dataframe
from homeworth.schema import FIELDS
from homeworth.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    write_parquet,
    read_parquet_rows,
    table,
)

URL = "https://homes.example/ads/list?page=1"


def make_top_listing_html(body: str) -> str:
    return f'<div class="listtop-params">{body}</div>'


def make_vip_listing_html(body: str) -> str:
    return f'<div class="listvip-params">{body}</div>'


def make_captioned_param_html(caption: str, value: str, between: str = "") -> str:
    cell = f'<div class="ads-params-cell"><span class="ads-params-single">{value}</span></div>'
    return f'<div class="ads-param-title">{caption}</div>{between}{cell}'


def make_titled_param_html(title: str, value: str) -> str:
    return f'<span class="ads-params-multi" title="{title}">{value}</span>'


def make_fetched_pages(htmls) -> list[dict]:
    return [
        {"page_id": page_id, "url": URL, "http_status": 200, "html": html}
        for page_id, html in enumerate(htmls)
    ]


def test_extracts_size_from_markup_variants(spark):
    expected_sizes = {
        make_top_listing_html(
            make_captioned_param_html(
                "Квадратура:", "<b><i>\xa085&nbsp;m&#178; </i></b>"
            )
        ): ["85\xa0m²"],
        make_top_listing_html(
            make_captioned_param_html("<b>Квадра</b>тура: (общо)", "85<!-- c -->5")
        ): ["85"],
        make_top_listing_html(make_captioned_param_html("Квадратура:", " <b>85</b>")): [
            ""
        ],
        make_top_listing_html(
            make_captioned_param_html("Квадратура:", "")
            + make_captioned_param_html("Квадратура:", "90")
        ): ["90"],
        make_top_listing_html(
            make_captioned_param_html("Квадратура:", "85", between="text <!-- c -->")
        ): ["85"],
        make_top_listing_html(
            make_captioned_param_html("Квадратура:", "85", between="<br>")
        ): [""],
        make_top_listing_html(
            make_captioned_param_html("квадратура:", "85")
            + make_captioned_param_html("Квадратура", "86")
        ): [""],
        make_vip_listing_html(make_titled_param_html("Квадратура", "<b>lead</b>70"))
        * 2: ["70", "70"],
        make_vip_listing_html(make_titled_param_html("Квадратура ", "70")): [""],
        make_vip_listing_html("<p><li>" + make_titled_param_html("Квадратура", "1 < 2"))
        + make_titled_param_html("Квадратура", "3"): ["1 < 2"],
        make_vip_listing_html("<p>") + make_titled_param_html("Квадратура", "3"): [""],
        "<DIV data-x='a>b' CLASS='x listvip-params'><span title=Квадратура class=ads-params-multi>7": [
            "7"
        ],
        f"<!-- {make_vip_listing_html('')} --><script>'{make_vip_listing_html('')}'</script><div class='listvip-params-banner'></div>": [],
        "": [],
        None: [],
    }
    cards = collect_rows(
        extract_cards(table(spark, "result_pages", make_fetched_pages(expected_sizes)))
    )
    assert {
        html: [c["size"] for c in cards if c["page_id"] == page_id]
        for page_id, html in enumerate(expected_sizes)
    } == expected_sizes


def test_extracts_only_from_2xx_responses(spark):
    fetches = [
        {"page_id": status, "http_status": status, "html": make_vip_listing_html("")}
        for status in (None, 199, 200, 299, 300)
    ]
    cards = extract_cards(table(spark, "result_pages", fetches))
    assert sorted(card.page_id for card in cards.collect()) == [200, 299]


def test_random_malformed_html_matches_reference_parser(spark):
    fragments = [
        *(
            f'<div class="{name}">'
            for name in (
                "listtop-params",
                "listvip-params listtop-params",
                "ads-params-cell",
            )
        ),
        *(
            f'<div class="{name}">'
            for name in (
                "listtop-item-address",
                "listvip-item-address",
                "ads-param-title",
            )
        ),
        '<div class="ads-param-title">Цена:</div><div class="ads-params-cell">',
        '<span class="ads-params-single">',
        '<span class="ads-params-multi" title="Цена">',
        '<span class="ads-params-multi" title="Етаж">',
        '<span style="color: red; white-space: nowrap">',
        *"<i> </i> <p> </p> </div> </div> </span> </b> <br> <!--x--> <script><i>x</script> Етаж: a b&amp;".split(),
        *(f'<div class="list{layout}-item-address"><i>' for layout in ("top", "vip")),
        " ",
    ]
    rng = random.Random(2)
    pages = make_fetched_pages(
        "".join(rng.choices(fragments, k=60)) for _ in range(1_500)
    )
    expected = brute_force.extract_all_cards(pages)
    assert all(
        sum(card[name] != "" for card in expected) > 100
        for name in ("location", "price", "floor_type")
    )
    assert_same_rows(extract_cards(table(spark, "result_pages", pages)), expected)


def test_extracts_cards_with_custom_layout(spark):
    tile_layout = Layout(
        "tile", Element("article", "ad"), (Field("price", (Element("b", "amount"),)),)
    )
    pages = table(
        spark,
        "result_pages",
        make_fetched_pages(
            ['<article class="ad"><b>new</b><b class="amount">9 €</b></article>']
        ),
    )
    assert extract_cards(pages, layouts=[tile_layout]).select(
        "layout", "price", "size"
    ).collect() == [("tile", "9 €", "")]


def test_salvage_recovers_fields_from_malformed_html(spark):
    size_html = make_titled_param_html("Квадратура", "70")
    htmls = [
        make_vip_listing_html(size_html),
        "<b>" + make_vip_listing_html("</b>" + size_html),
        make_vip_listing_html(make_titled_param_html("Квадратура", "7</u>0")),
        make_vip_listing_html(size_html)[:-6] + "<span tit",
    ]
    salvaged_df = salvage_cards(
        table(spark, "result_pages", make_fetched_pages(htmls))
    ).select("page_id", "size", "damage")
    assert sorted(salvaged_df.collect()) == [
        (1, "70", "misnested_tags,unclosed_tags"),
        (2, "70", "stray_end_tag"),
        (3, "70", "cut_inside_tag,unclosed_tags"),
    ]


@pytest.mark.parametrize("tolerant", [False, True])
@pytest.mark.parametrize(
    "opening", ["", "<b><div>"], ids=["never opened", "opened outside"]
)
def test_parses_unmatched_end_tags_in_linear_time(opening, tolerant):
    start_time = time.process_time()
    cards = _CardParser(LAYOUTS, tolerant).cards(
        opening
        + "<p>x</b>" * 25_000
        + make_vip_listing_html(make_titled_param_html("Квадратура", "70"))
    )
    assert time.process_time() - start_time < 1 and "70" in cards[0]


def test_clean_table_includes_salvaged_cards(spark, tmp_path):
    write_parquet(
        tmp_path,
        "damaged_pages",
        make_fetched_pages(
            [
                make_vip_listing_html(make_titled_param_html("Квадратура", "70")),
                "<b>"
                + make_vip_listing_html(make_titled_param_html("Квадратура", "7</b>5")),
            ]
        ),
    )
    clean_df = queries.salvage_to_clean_job(spark, str(tmp_path)).select(
        "page_id", "size", "damage"
    )
    assert sorted(clean_df.collect()) == [
        (0, 70, None),
        (1, 75, "misnested_tags,unclosed_tags"),
    ]


def test_tolerant_parsing_only_affects_malformed_pages(spark, dirty_dir):
    salvaged_df = queries.salvage_to_clean_job(spark, dirty_dir)
    strict_df = clean_listings(
        extract_cards(
            read_table(spark, dirty_dir, "damaged_pages"), ["page_id", "crawl_id"]
        )
    )
    well_formed_df = salvaged_df.where("damage IS NULL").drop("damage")
    assert_same_rows(
        well_formed_df, strict_df.join(well_formed_df, "page_id", "left_semi")
    )
    assert (
        well_formed_df.count() > 0
        and salvaged_df.dropna(subset="size").count()
        > strict_df.dropna(subset="size").count()
    )


def test_extract_feed_overwrites_output_and_round_trips_special_characters(
    spark, tmp_path
):
    special_values = [
        'a "b", c',
        "line\nbreak",
        "a\r\nb\rc",
        "back\\slash\\",
        '"',
        "N/A",
        "#",
        '\\"',
        "a\0b",
        "\0",
    ]
    pages = make_fetched_pages(
        make_vip_listing_html(make_titled_param_html("Етаж", value))
        for value in special_values
    )
    extract_feed(
        spark,
        write_parquet(
            tmp_path / "old",
            "result_pages",
            make_fetched_pages([make_top_listing_html("")]),
        ),
        str(tmp_path / "feed"),
    )
    feed_df = extract_feed(
        spark,
        write_parquet(tmp_path / "new", "result_pages", pages),
        str(tmp_path / "feed"),
    )
    assert [card.floor_type for card in sorted(feed_df.collect())] == special_values


def test_empty_input_produces_empty_feed(spark, tmp_path):
    assert (
        extract_feed(
            spark,
            write_parquet(tmp_path / "pages", "result_pages", []),
            str(tmp_path / "feed"),
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "query", [queries.extract_listings_job, stream_extract_listings]
)
def test_batch_and_streaming_extraction_match_reference_parser(spark, dirty_dir, query):
    assert_same_rows(
        query(spark, dirty_dir),
        brute_force.extract_all_cards(read_parquet_rows(dirty_dir, "result_pages")),
    )


def test_salvage_recovers_cards_from_truncated_pages(spark, dirty_dir):
    salvaged_df = (
        queries.salvage_broken_pages(spark, dirty_dir)
        .where("damage = 'unclosed_tags'")
        .drop("damage")
    )
    truncated_page_ids = {card["page_id"] for card in collect_rows(salvaged_df)}
    assert truncated_page_ids
    pages = [
        page
        for page in read_parquet_rows(dirty_dir, "result_pages")
        if page["page_id"] in truncated_page_ids
    ]
    assert_same_rows(salvaged_df, brute_force.extract_all_cards(pages))


def test_backfill_matches_cleaned_feed(spark, small_dir):
    backfilled_df = queries.pages_to_clean_listings(spark, small_dir).drop(
        "crawl_id", "fetched_at"
    )
    assert_same_rows(
        backfilled_df, clean_listings(queries.extract_listings_job(spark, small_dir))
    )


def test_coverage_counts_empty_fields(spark, small_dir):
    card_counts, empty_counts = Counter(), Counter()
    for page in brute_force.filter_successful_pages(
        read_parquet_rows(small_dir, "result_pages")
    ):
        for card in brute_force.extract_page_cards(page["html"]):
            card_counts.update(
                (page["crawl_id"], card["layout"], name) for name in FIELDS
            )
            empty_counts.update(
                (page["crawl_id"], card["layout"], name)
                for name in FIELDS
                if card[name] == ""
            )
    expected = [
        (*key, count, empty_counts[key], empty_counts[key] / count)
        for key, count in card_counts.items()
    ]
    assert sorted(queries.extraction_coverage(spark, small_dir).collect()) == sorted(
        expected
    )


def test_extracts_next_link_from_markup_variants(spark):
    expected_urls = {
        '<a rel="next" href="?p=2&amp;a=1&region_id=3#top">': "https://homes.example/ads/list?p=2&a=1&region_id=3",
        "<A title='>' HREF=' ../b ' REL=next>": "https://homes.example/b",
        '<a rel="next">x</a><a data-href="/no" href=/yes rel=\'next\'>': "https://homes.example/yes",
        '<a rel="next" href="#top">': URL,
        '<a rel="next" href="//Other.example:80">': "https://Other.example:80",
        '<a rel="next" href=" "></a><a rel="next" href="/b">': None,
        '<a rel="next nofollow" href="/b"><a rel="Next" href="/b"><link rel="next" href="/b">': None,
        '<!-- <a rel="next" href="/b"> --><script><a rel="next" href="/b"></script>': None,
        "<p title='<a rel=next href=/b>'><abbr rel=next href=/b>": None,
        '<a rel="next" href="/cut': None,
        "<i></i>" * 30_000 + '<a rel="next" href="/far">': "https://homes.example/far",
        None: None,
    }
    actual = sorted(
        extract_next_links(
            table(spark, "result_pages", make_fetched_pages(expected_urls))
        ).collect()
    )
    assert [row.next_url for row in actual] == list(expected_urls.values())


def test_next_page_links_match_reference(spark, dirty_dir):
    pages = brute_force.filter_successful_pages(
        read_parquet_rows(dirty_dir, "result_pages")
    )
    expected = [
        {
            "page_id": page["page_id"],
            "url": page["url"],
            "next_url": brute_force.next_url(page),
        }
        for page in pages
    ]
    assert_same_rows(queries.next_page_links(spark, dirty_dir), expected)


def test_resolve_url_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    links_df = create_small_dataframe(
        spark, [(link,) for link in examples], "link string"
    )
    assert (
        dict(
            links_df.select(
                "link", resolve_url(F.lit("http://a/b/c/d;p?q"), F.col("link"))
            ).collect()
        )
        == examples
    )


def test_is_on_site_matches_only_same_host_or_subdomains(spark):
    expected_by_host = {
        "HOMES.example:8080": True,
        "m.homes.example": True,
        "myhomes.example": False,
        "homes.example@other.example": False,
    }
    urls_df = create_small_dataframe(
        spark,
        [(host, f"http://{host}/a") for host in expected_by_host],
        "host string, url string",
    )
    assert (
        dict(urls_df.select("host", is_on_site(F.col("url"), F.lit(URL))).collect())
        == expected_by_host
    )
