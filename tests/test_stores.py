import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from homeworth.models.tracking import RunLog
from homeworth.plans.stores import PageStore, SearchSnapshots
from homeworth.plans.track import register_best_models, track_runs
from homeworth.sources.batches import BatchTable, summed
from tests.helpers import timestamp_at_day, collect_rows, write_parquet, table


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    counts_table = BatchTable(
        spark, str(tmp_path), "id bigint, rows bigint", summed("rows"), compact_after=2
    )
    assert counts_table.read().count() == 0
    with pytest.raises((PySparkException, Py4JJavaError)):
        counts_table.add(
            spark.range(2).selectExpr(
                "id", "if(id = 1, raise_error('stopped'), 5) AS rows"
            ),
            "a",
        )
    assert counts_table.read().count() == 0
    for batch_name in "aabcda":
        counts_table.add(spark.range(2).selectExpr("id", "1 AS rows"), batch_name)
    assert sorted(counts_table.read().collect()) == [(0, 4), (1, 4)]
    assert len(counts_table.superseded()) == 3


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 1, 0]])
def test_page_store_keeps_latest_successful_fetch_regardless_of_load_order(
    spark, tmp_path, order
):
    columns = ("page_id", "fetched_at", "http_status", "html")
    batches = [
        [
            (1, timestamp_at_day(1), 200, "old"),
            (2, timestamp_at_day(0), 503, "failed"),
            (3, timestamp_at_day(5), 200, "tied"),
        ],
        [(4, timestamp_at_day(5), 200, "нов😀")],
        [
            (5, timestamp_at_day(9), 200, ""),
            (6, timestamp_at_day(9), None, "timeout"),
            (7, timestamp_at_day(9), 200, None),
            (8, timestamp_at_day(2), 200, "late"),
        ],
    ]
    for index in order:
        fetches = [
            {"url": "u", **dict(zip(columns, fetch))} for fetch in batches[index]
        ]
        PageStore(spark, str(tmp_path)).load(table(spark, "result_pages", fetches))
    (page,) = collect_rows(PageStore(spark, str(tmp_path)).read())
    assert (
        page["page_id"],
        page["html"],
        page["html_length"],
        page["first_fetched_at"],
    ) == (4, "нов😀", 4, timestamp_at_day(1))


def test_small_upsert_and_compaction_write_only_affected_buckets(spark, tmp_path):
    def make_fetches_df(urls: range, day: int):
        fetch = {
            "page_id": day,
            "fetched_at": timestamp_at_day(day),
            "http_status": 200,
            "html": "page",
        }
        return table(
            spark, "result_pages", [{"url": str(url), **fetch} for url in urls]
        )

    store = PageStore(spark, str(tmp_path))
    store.load(make_fetches_df(range(20), 0))
    initial_files = set(store.read().inputFiles())
    store.load(make_fetches_df(range(1), 1), "small")
    assert (
        len(store.table.parts("small")) == 1
        and len(store.read().inputFiles()) == len(initial_files) + 1 > 10
    )
    store.table.compact()
    assert (
        len(initial_files - set(store.read().inputFiles())) == 1
        and len(store.table.superseded()) == 2
    )
    assert sorted(
        row.page_id for row in PageStore(spark, str(tmp_path)).read().collect()
    ) == [0] * 19 + [1]


def test_newer_crawl_replaces_only_matching_search_snapshot(spark, tmp_path):
    crawl_specs = {1: ("a", 0), 2: ("a", 1), 3: ("a", 1), 4: ("a", 9), 5: ("b", 0)}
    crawls = [
        {
            "crawl_id": crawl_id,
            "base_url": base_url,
            "started_at": timestamp_at_day(day),
        }
        for crawl_id, (base_url, day) in crawl_specs.items()
    ]
    snapshots = SearchSnapshots(table(spark, "crawls", crawls), str(tmp_path))

    def load_and_read_ids(*row_ids: int) -> list[int]:
        snapshots.load(
            table(
                spark,
                "raw_listings",
                [{"row_id": row_id, "crawl_id": row_id // 10} for row_id in row_ids],
            )
        )
        return sorted(row.row_id for row in snapshots.read().collect())

    assert load_and_read_ids(10, 50, 90) == [10, 50]
    assert load_and_read_ids(20, 30) == [30, 50]
    snapshots.table.compact()
    assert load_and_read_ids(11, 30, 31) == [30, 31, 50]


def write_model_runs(data_dir, num_comparisons: int) -> tuple[str, str]:
    """Write two runs per comparison and their predictions. Higher IDs start earlier; comparison 2 has a failed run."""
    runs = [
        {
            "run_id": 10 * comparison_id + model_order,
            "comparison_id": comparison_id,
            "model_name": model_name,
            "model_order": model_order,
            "status": (
                "FAILED" if (comparison_id, model_order) == (2, 1) else "FINISHED"
            ),
            "started_at": timestamp_at_day(-comparison_id),
            "params": [{"name": "kind", "value": model_name}],
        }
        for comparison_id in range(1, num_comparisons + 1)
        for model_order, model_name in enumerate(["linear", "forest"], 1)
    ]
    errors = {run["run_id"]: 4.6 / run["model_order"] for run in runs}
    predictions = [
        {
            "run_id": run_id,
            "listing_id": actual,
            "actual": actual,
            "predicted": actual + error,
        }
        for run_id, error in errors.items()
        for actual in (0, 60)
    ]
    return write_parquet(data_dir, "model_runs", runs), write_parquet(
        data_dir, "holdout_predictions", predictions
    )


def test_track_runs_appends_only_new_comparisons_on_rerun(spark, tmp_path):
    runs_path = str(tmp_path / "log")
    initial_records = track_runs(
        spark, *write_model_runs(tmp_path / "first", 2), runs_path
    ).collect()
    updated_records = track_runs(
        spark, *write_model_runs(tmp_path / "second", 3), runs_path
    ).collect()
    assert (
        len(initial_records) == 6
        and len(updated_records) == 9
        and all(record in updated_records for record in initial_records)
    )
    best_models = {
        row.record_id: row.model_name
        for row in updated_records
        if row.run_level == "comparison"
    }
    assert best_models == {1: "forest", 2: None, 3: "forest"}
    assert all(
        dict(row.params) == {"kind": row.model_name}
        for row in updated_records
        if row.run_level == "model"
    )
    summary_df = (
        RunLog(spark, runs_path)
        .summary()
        .where("comparison_id = 1")
        .select("model_name", "mae", "r2")
    )
    assert sorted(summary_df.collect()) == [("forest", 2, 0.994), ("linear", 5, 0.976)]


def test_summary_includes_every_run(spark, tmp_path):
    track_runs(spark, *write_model_runs(tmp_path, 15), str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log" / "summary")).count() == 30


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]])
def test_run_statuses_are_independent_of_batch_order(spark, tmp_path, order):
    columns = ("run_id", "comparison_id", "status", "started_at", "ended_at")
    batches = [
        [
            (1, 1, "RUNNING", timestamp_at_day(0), None),
            (3, 2, "FINISHED", timestamp_at_day(0), timestamp_at_day(1)),
            (5, 3, "FINISHED", timestamp_at_day(0), timestamp_at_day(1)),
        ],
        [
            (1, 1, "FINISHED", timestamp_at_day(0), timestamp_at_day(2)),
            (4, 2, "RUNNING", timestamp_at_day(1), None),
        ],
        [(2, 1, "FAILED", timestamp_at_day(-1), None)],
    ]
    status_log = RunLog(spark, str(tmp_path)).statuses
    for index in order:
        status_log.record(
            table(
                spark,
                "model_runs",
                [
                    {"model_name": "m", **dict(zip(columns, run))}
                    for run in batches[index]
                ],
            )
        )
    records = sorted(
        tuple(row.values())
        for row in collect_rows(status_log.read().drop("comparison_id", "model_name"))
    )
    assert records[:3] == [
        ("comparison", 1, "FAILED", timestamp_at_day(-1), timestamp_at_day(2), True),
        ("comparison", 2, "RUNNING", timestamp_at_day(0), None, True),
        ("comparison", 3, "FINISHED", timestamp_at_day(0), timestamp_at_day(1), True),
    ]
    assert [record[-1] for record in records[3:]] == [False, True, False, True, True]


def test_register_best_models_appends_only_new_versions_on_rerun(spark, tmp_path):
    existing_versions_path = write_parquet(
        tmp_path, "model_versions", [{"model_version": 7, "model_name": "old"}]
    )
    registry_path = str(tmp_path / "registry")
    initial_versions = register_best_models(
        spark,
        *write_model_runs(tmp_path / "first", 2),
        registry_path,
        existing_versions_path
    ).collect()
    updated_versions = register_best_models(
        spark,
        *write_model_runs(tmp_path / "second", 4),
        registry_path,
        existing_versions_path
    ).collect()
    assert all(version in updated_versions for version in initial_versions)
    assert sorted((row.model_version, row.run_id) for row in updated_versions) == [
        (7, None),
        (8, 12),
        (9, 42),
        (10, 32),
    ]
    assert all(
        "forest" in row.description and row.params
        for row in updated_versions
        if row.run_id
    )
