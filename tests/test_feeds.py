"""Tests for CSV feed ingestion. All feed files are synthetic, and some are intentionally corrupt."""

import csv
import io
import random

import pytest

from homeworth.plans.clean import clean_feeds, clean_table, load_feeds, validate_folder
from homeworth.queries.cleaning import validate_feed_files
from homeworth.schema import FIELDS
from homeworth.sources import feeds
from homeworth.streaming.ingest import FeedIngestor
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, read_parquet_rows

HEADER = ",".join(FIELDS)
FEED_CONTENTS = {
    1: (
        f'{HEADER}\n"Център, Град",007,"say ""hi""", ,none,"N/A",a\\,"two\r\n\r\nlines"\n'
        "short,5\n1,2,3,4,5,6,7,8,9\n,\n"
    ),
    2: f'\ufeff"note",{",".join(reversed(FIELDS))}\r\n\r\nx,8,7,6,5,4,3,2,1\r\nx,8,7,6,5,4,3,2,1',
    3: f"{HEADER.replace('price', 'Price')}\n1,2,3,4,5,6,7,8\n",
    4: "",
    5: "\ufeff\r\n\n",
    6: f"\ufeff\n{HEADER}\n",
    7: f'\ufeff{HEADER}\n""\n',
}


def write_feed_files(feed_dir, contents: dict[int, str]) -> str:
    feed_dir.mkdir(exist_ok=True)
    for file_id, content in contents.items():
        (feed_dir / f"{file_id} [a+b] 100%.csv").write_bytes(content.encode())
    return str(feed_dir)


def parse_expected_listings(contents: dict[int, str]) -> list[dict]:
    return [
        {"file_id": file_id, **row}
        for file_id, content in contents.items()
        for row in brute_force.parse_feed_listings(content)
    ]


def generate_feed_csv(num_records: int, line_terminator: str) -> str:
    rng = random.Random(num_records)
    buffer = io.StringIO()
    fragments = ["a", "Б", "12", " ", ",", '"', "\n", "\r\n", "\\", "NA"]
    field_counts = rng.choices(range(6, 10), k=num_records)
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(3))) for _ in range(num_fields)]
        for num_fields in field_counts
    ]
    csv.writer(buffer, lineterminator=line_terminator).writerows([FIELDS, *rows])
    return buffer.getvalue()


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Lower the size thresholds so files over a few bytes use the large-file reader, with many input splits."""
    monkeypatch.setattr(feeds, "WHOLE_FILE_BYTES", 10)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_load_feeds_maps_columns_by_name_and_records_reject_reasons(spark, tmp_path):
    rejects_path = str(tmp_path / "rejects")
    raw_df = load_feeds(
        spark,
        write_feed_files(tmp_path / "in", FEED_CONTENTS),
        str(tmp_path / "raw"),
        rejects_path,
    )
    assert_same_rows(
        raw_df.select("file_id", *FIELDS), parse_expected_listings(FEED_CONTENTS)
    )
    first_record = (
        raw_df.where("file_id = 1 AND record_number = 1").select(*FIELDS).first()
    )
    assert first_record == (
        "Център, Град",
        "007",
        'say "hi"',
        " ",
        "none",
        None,
        "a\\",
        "two\r\n\r\nlines",
    )
    assert sorted(
        spark.read.parquet(rejects_path)
        .select("file_id", "record_number", "reason")
        .collect()
    ) == [
        (1, 3, "long_record"),
        (3, 0, "bad_header"),
        (3, 1, "bad_header"),
        (4, 0, "empty"),
        (5, 0, "empty"),
    ]


def test_corrupt_files_do_not_block_valid_files(spark, tmp_path):
    corrupt_contents = {
        8: f'{HEADER}\n"never closed,1\n2"x",3\n',
        9: f"{HEADER},size\n1\n",
    }
    feed_dir = write_feed_files(
        tmp_path / "in", {2: FEED_CONTENTS[2], **corrupt_contents}
    )
    (tmp_path / "in" / "10.csv").write_bytes(HEADER.encode() + b"\n\xff\xfe,1\n")
    clean_df = clean_feeds(
        spark, feed_dir, str(tmp_path / "clean"), str(tmp_path / "rejects")
    )
    expected = map(brute_force.clean, parse_expected_listings({2: FEED_CONTENTS[2]}))
    assert_same_rows(clean_df.where("file_id = 2").select("file_id", *FIELDS), expected)


def test_block_reads_match_whole_file_reads(spark, tmp_path, request):
    contents = {
        **FEED_CONTENTS,
        8: generate_feed_csv(300, "\r\n"),
        9: generate_feed_csv(200, "\n"),
    }
    feed_dir = write_feed_files(tmp_path / "in", contents)
    raw_df = load_feeds(
        spark, feed_dir, str(tmp_path / "raw"), str(tmp_path / "rejects")
    )
    assert_same_rows(
        raw_df.select("file_id", *FIELDS), parse_expected_listings(contents)
    )
    whole_file_records = collect_rows(
        feeds.split_records(feeds.read_feed_files(spark, feed_dir))
    )
    request.getfixturevalue("small_blocks")
    assert_same_rows(
        feeds.split_records(feeds.read_feed_files(spark, feed_dir)), whole_file_records
    )


def test_block_reads_match_whole_file_reads_with_malformed_quotes_and_line_endings(
    spark, tmp_path, request
):
    rng, plain_lines = random.Random(1), "a,1\n" * 500
    bodies = [
        f'5" pipe,1\n{plain_lines}5" pipe,2\n{plain_lines}',
        f'a,1\rb,"2\r3"\r\r{plain_lines}',
        f'a,"{plain_lines * 25}",b\n{plain_lines}',
        f'{plain_lines}"two\nlines","never closed\n{plain_lines}"",""""\n',
        *(
            "".join(rng.choices('a,"\n\r', [9, 4, quote_weight, 2, 1], k=3_000))
            for quote_weight in (0.02, 0.1, 1, 6) * 4
        ),
    ]
    feed_dir = write_feed_files(
        tmp_path / "in",
        {file_id: f"{HEADER}\n{body}" for file_id, body in enumerate(bodies)},
    )
    whole_file_records = collect_rows(
        feeds.split_records(feeds.read_feed_files(spark, feed_dir))
    )
    assert [
        sum(row["file_id"] == file_id for row in whole_file_records)
        for file_id in range(4)
    ] == [1_003, 503, 502, 1_003]
    request.getfixturevalue("small_blocks")
    assert_same_rows(
        feeds.split_records(feeds.read_feed_files(spark, feed_dir)), whole_file_records
    )


def test_unmatched_quote_does_not_drop_records_in_large_file(
    spark, tmp_path, small_blocks
):
    feed_dir = write_feed_files(
        tmp_path / "in",
        {
            1: f'{HEADER}\n5" pipe,0\n'
            + "".join(f"a,{price}\n" for price in range(1, 300))
        },
    )
    clean_df = clean_feeds(
        spark, feed_dir, str(tmp_path / "clean"), str(tmp_path / "rejects")
    )
    assert sorted(row.price for row in clean_df.collect()) == list(range(300))


def test_clean_table_accepts_single_csv_file(spark, tmp_path):
    (tmp_path / "ads.csv").write_bytes(FEED_CONTENTS[1].encode())
    clean_df = clean_table(spark, str(tmp_path / "ads.csv"), str(tmp_path / "clean"))
    assert_same_rows(
        clean_df.select(*FIELDS),
        map(brute_force.clean, brute_force.parse_feed_listings(FEED_CONTENTS[1])),
    )


def test_validation_reports_all_files_and_quarantines_invalid_files(spark, tmp_path):
    report_df = validate_folder(
        spark,
        write_feed_files(tmp_path / "in", FEED_CONTENTS),
        str(tmp_path / "report"),
        str(tmp_path / "aside"),
    )
    expected = [
        {"file_id": file_id, **brute_force.build_feed_report(content)}
        for file_id, content in FEED_CONTENTS.items()
    ]
    assert_same_rows(report_df.drop("file_name"), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "aside")).select(
        "file_id", "content"
    )
    assert dict(quarantined_df.collect()) == {
        file_id: FEED_CONTENTS[file_id] for file_id in (3, 4, 5)
    }


def test_validate_feed_files_matches_reference(spark, dirty_dir):
    files = read_parquet_rows(dirty_dir, "feed_files")
    expected = [
        {"file_id": file["file_id"], **brute_force.build_feed_report(file["content"])}
        for file in files
    ]
    assert_same_rows(validate_feed_files(spark, dirty_dir), expected)


def test_ingestor_processes_each_file_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "WHOLE_FILE_BYTES", 1_000)
    second_batch = {8: FEED_CONTENTS[1], 9: generate_feed_csv(100, "\n")}
    for contents in (FEED_CONTENTS, second_batch, {}):
        ingestor = FeedIngestor(
            spark, write_feed_files(tmp_path / "in", contents), str(tmp_path / "intake")
        )
        ingestor.start().awaitTermination()
    expected = map(
        brute_force.clean, parse_expected_listings({**FEED_CONTENTS, **second_batch})
    )
    assert_same_rows(ingestor.clean_table().select("file_id", *FIELDS), expected)
    assert {row.file_id for row in ingestor.rejects().collect()} == {1, 3, 4, 5, 8, 9}
