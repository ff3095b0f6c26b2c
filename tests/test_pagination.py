from itertools import groupby
from operator import itemgetter

import pytest

from homeworth.operators import joins, pagination, ranking
from homeworth.plans.extract import replay_crawls
from homeworth.queries.pages import crawl_to_feed_job, follow_pagination
from homeworth.sources import csv_tables
from homeworth.sources.csv_tables import read_csv
from homeworth.sources.files import Location
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    timestamp_at_day,
    write_parquet,
    read_parquet_rows,
    table,
)

SEARCH_PARAMS = {
    "base_url": "https://homes.example/ads",
    "region_id": "1",
    "location_ids": "2,3",
}
START_URL = "https://homes.example/ads?region_id=1&location_ids=2,3"


def make_fetch_record(
    crawl_id: int, url: str, next_url: str, day: int = 0, status: int = 200
) -> dict:
    html = f'<div class="listvip-params"></div><div class="listtop-params"></div><a rel="next" href="{next_url}">'
    url = url if "//" in url else f"https://homes.example{url}"
    return {
        "crawl_id": crawl_id,
        "url": url,
        "fetched_at": timestamp_at_day(day),
        "http_status": status,
        "html": html,
    }


CRAWLS = [{"crawl_id": crawl_id, **SEARCH_PARAMS} for crawl_id in range(1, 6)]
FETCHES = [
    # A failed fetch, a later duplicate fetch, and a cycle in the pagination links.
    make_fetch_record(1, START_URL, "/wrong", day=-1, status=503),
    make_fetch_record(1, START_URL, "/wrong", day=1),
    make_fetch_record(1, START_URL, "/2"),
    make_fetch_record(1, "/wrong", ""),
    *(
        make_fetch_record(
            1, f"/{page_number}", f"/{page_number + 1 if page_number < 11 else 4}"
        )
        for page_number in range(2, 12)
    ),
    # Subdomain links are followed; external links are not.
    make_fetch_record(2, START_URL, "https://m.homes.example/2"),
    make_fetch_record(2, "https://m.homes.example/2", "https://other.example/3"),
    make_fetch_record(2, "https://other.example/3", ""),
    # The next page was only fetched by other crawls.
    make_fetch_record(3, START_URL, "/2"),
    # Crawl 4 has no start page; crawl 9 is not in CRAWLS.
    make_fetch_record(4, "/2", "/3"),
    make_fetch_record(9, START_URL, ""),
]
PAGES = [{"page_id": 100 - index, **page} for index, page in enumerate(FETCHES)]


def compute_expected_items(crawls: list[dict], pages: list[dict]) -> list[dict]:
    pages_by_id = {page["page_id"]: page for page in pages}
    items = []
    for crawl_id, steps in groupby(
        brute_force.compute_crawl_steps(crawls, pages), itemgetter("crawl_id")
    ):
        for item_number, card in enumerate(
            brute_force.extract_all_cards(
                [pages_by_id[step["page_id"]] for step in steps]
            ),
            1,
        ):
            del card["card_number"]
            items.append({"crawl_id": crawl_id, "item_number": item_number, **card})
    return items


@pytest.mark.parametrize("short_crawl_pages", [2, pagination.SHORT_CRAWL_PAGES])
def test_pagination_stops_at_cycles_external_links_and_missing_pages(
    spark, monkeypatch, short_crawl_pages
):
    monkeypatch.setattr(pagination, "SHORT_CRAWL_PAGES", short_crawl_pages)
    expected = brute_force.compute_crawl_steps(CRAWLS, PAGES)
    assert [step["crawl_id"] for step in expected] == [1] * 11 + [2, 2, 3]
    steps_df = pagination.follow_links(
        table(spark, "crawls", CRAWLS), table(spark, "result_pages", PAGES)
    )
    assert_same_rows(steps_df, expected)


def test_feeds_match_reference_on_large_data_code_paths(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 5)
    items_df = pagination.build_crawl_feeds(
        table(spark, "crawls", CRAWLS), table(spark, "result_pages", PAGES)
    )
    assert_same_rows(items_df, compute_expected_items(CRAWLS, PAGES))


def test_replay_overwrites_only_replayed_crawl_partitions(spark, tmp_path):
    crawls_path = write_parquet(tmp_path / "in", "crawls", CRAWLS)
    feeds_dir = tmp_path / "feeds"
    replay_crawls(
        spark,
        crawls_path,
        write_parquet(tmp_path / "first", "result_pages", PAGES),
        str(feeds_dir),
    )
    partial_pages_path = write_parquet(tmp_path / "second", "result_pages", PAGES[:6])
    replay_crawls(
        spark,
        write_parquet(tmp_path / "second", "crawls", CRAWLS[:1]),
        partial_pages_path,
        str(feeds_dir),
    )

    def read_item_numbers(crawl_id: int) -> list[str]:
        (feed_file,) = (feeds_dir / f"crawl_id={crawl_id}").glob("*.csv")
        return [
            record[0] for record in brute_force.parse_csv_records(feed_file.read_text())
        ]

    assert read_item_numbers(1) == ["item_number", *"123456"]
    assert read_item_numbers(2) == ["item_number", *"1234"]

    replay_crawls(spark, crawls_path, partial_pages_path, str(feeds_dir))
    assert read_item_numbers(2) == ["item_number"]
    assert [row.crawl_id for row in read_csv(spark, str(feeds_dir)).collect()] == [
        1
    ] * 6


def test_stored_crawls_match_reference(spark, dirty_dir):
    crawls = read_parquet_rows(dirty_dir, "crawls")
    pages = read_parquet_rows(dirty_dir, "result_pages")
    assert_same_rows(
        follow_pagination(spark, dirty_dir),
        brute_force.compute_crawl_steps(crawls, pages),
    )
    assert_same_rows(
        crawl_to_feed_job(spark, dirty_dir), compute_expected_items(crawls, pages)
    )


def test_tasks_publish_small_feeds_directly_on_write_and_overwrite(spark, tmp_path):
    crawls_path = write_parquet(tmp_path / "in", "crawls", CRAWLS)
    feeds_dir = tmp_path / "my feeds"
    for run, pages in enumerate([PAGES, PAGES[:6]]):
        items_df = replay_crawls(
            spark,
            crawls_path,
            write_parquet(tmp_path / str(run), "result_pages", pages),
            str(feeds_dir),
        )
        assert [file.name for file in feeds_dir.glob("*/*")] == [
            "part-00000.csv"
        ] * len(CRAWLS)
        assert_same_rows(read_csv(spark, str(feeds_dir)).fillna(""), items_df)


def test_feeds_are_byte_identical_across_filesystems_and_overwrite_removes_stale_files(
    spark, tmp_path, monkeypatch
):
    texts = ['a "b", c', " x\r\ny ", "", None, "Къща\\", "#"]
    rows = [(1, number, text) for number, text in enumerate(texts, 1)]
    df = spark.createDataFrame(
        [*rows, (2, 1, "z")], "id bigint, number bigint, text string"
    )

    def write_and_read_back(input_df, dir_name: str) -> list[tuple[str, bytes]]:
        csv_tables.write_csv_partitions(
            input_df, spark.range(3), "number", str(tmp_path / dir_name)
        )
        return sorted(
            (file.parent.name, file.read_bytes())
            for file in (tmp_path / dir_name).glob("*/*.csv")
        )

    mounted_files = write_and_read_back(df, "mounted")
    with monkeypatch.context() as patch:
        patch.setattr(Location, "mounted_path", None)
        assert write_and_read_back(df, "remote") == mounted_files
    monkeypatch.setattr(csv_tables, "RECORDS_PER_FILE", 4)
    assert [partition for partition, _ in write_and_read_back(df, "mounted")] == [
        "id=0",
        "id=1",
        "id=1",
        "id=2",
    ]
    assert write_and_read_back(
        df.where("number < 3"), "mounted"
    ) == write_and_read_back(df.where("number < 3"), "fresh")
