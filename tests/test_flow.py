from pathlib import Path

import pytest

from homeworth import cli
from homeworth.models.least_squares import Linear
from homeworth.models.registry import Registry
from homeworth.operators.features import FeatureOptions
from homeworth.plans import flow
from homeworth.plans.flow import FlowPaths, Stage, run_flow, run_stages
from homeworth.queries.training import full_retrain_job, retrain_from_feed_job
from tests import brute_force
from tests.helpers import read_parquet_rows

LINEAR_ONLY = {"linear": Linear()}


@pytest.mark.usefixtures("short_ensembles")
def test_full_retrain_runs_end_to_end_from_pages(spark, small_dir):
    cards = brute_force.extract_all_cards(read_parquet_rows(small_dir, "result_pages"))
    priced_count = sum(brute_force.clean(card)["price"] is not None for card in cards)
    metrics = full_retrain_job(spark, small_dir).collect()
    assert {(row.raw_rows, row.train_rows + row.test_rows) for row in metrics} == {
        (len(cards), priced_count)
    }
    assert [row.model_name for row in metrics] == [
        "linear",
        "forest",
        "boosting",
        "deep_boosting",
    ]
    assert [row.mae for row in metrics if row.is_best] == [
        min(row.mae for row in metrics)
    ]


@pytest.mark.usefixtures("short_ensembles")
def test_retrain_from_feed_beats_mean_baseline(spark, small_dir):
    predictions_pdf = retrain_from_feed_job(spark, small_dir).toPandas()
    cleaned_rows = map(brute_force.clean, read_parquet_rows(small_dir, "raw_listings"))
    assert sorted(predictions_pdf["row_id"]) == sorted(
        row["row_id"] for row in cleaned_rows if row["price"] is not None
    )
    test_pdf = predictions_pdf[predictions_pdf["split"] == "test"]
    train_mean = predictions_pdf.loc[
        predictions_pdf["split"] == "train", "label"
    ].mean()
    assert (test_pdf["label"] - test_pdf["prediction"]).abs().mean() < 0.65 * (
        test_pdf["label"] - train_mean
    ).abs().mean()


def test_interrupted_flow_resumes_from_failed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    paths = FlowPaths(str(tmp_path))

    def run(**options) -> list[str]:
        pages_path = f"{small_dir}/result_pages.parquet"
        return list(
            run_flow(
                spark,
                paths.root,
                pages_path,
                resume=True,
                catalogue=LINEAR_ONLY,
                **options,
            ).values()
        )

    def fail_after_partial_write(*_):
        Path(paths.features, "split=train").mkdir(parents=True)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(flow, "build_features", fail_after_partial_write)
        run()
    assert not Path(paths.scorer).exists()
    assert run() == ["reused", "reused", "ran", "ran"]
    assert run() == ["reused"] * 4
    assert Registry(spark, paths.registry).versions().count() == 1
    assert run(options=FeatureOptions(seed=1)) == ["reused", "reused", "ran", "ran"]
    assert (
        run(tolerant=True) == ["ran"] * 4
        and "damage" in spark.read.parquet(paths.clean).columns
    )


@pytest.mark.parametrize("changed", ["source", "output"])
def test_stage_reruns_when_source_or_output_changes(spark, tmp_path, changed):
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.write_text("rows")
    stage = Stage(
        "copy",
        lambda: output.write_text(source.read_text()),
        str(source),
        (str(output),),
    )
    run_stages(spark, FlowPaths(str(tmp_path)), [stage])
    (tmp_path / changed).write_text("ro")
    assert run_stages(spark, FlowPaths(str(tmp_path)), [stage], resume=True) == {
        "copy": "ran"
    }


def test_extraction_retries_twice_with_60_second_delay(spark, tmp_path, monkeypatch):
    events = []

    def fail_extraction(*_):
        events.append("attempt")
        raise OSError("The pages cannot be read")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cannot be read"):
        patch.setattr(flow, "extract_feed", fail_extraction)
        patch.setattr(flow, "sleep", events.append)
        run_flow(spark, str(tmp_path / "flow"), str(tmp_path / "pages"))
    assert events == ["attempt", 60, "attempt", 60, "attempt"]
    assert not (tmp_path / "flow" / "clean").exists()


def test_skip_extraction_requires_raw_listings(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="There are no listings at"):
        run_flow(spark, str(tmp_path), skip_extraction=True)


def test_cli_runs_clean_job(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "clean",
            "--raw-path",
            f"{small_dir}/raw_listings.parquet",
            "--clean-path",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(
        read_parquet_rows(small_dir, "raw_listings")
    )


def test_cli_parses_flags_and_defaults():
    args = cli.build_parser().parse_args(["flow", "--root", "out", "--skip-extraction"])
    assert (args.skip_extraction, args.resume, args.retry_delay, args.raw_path) == (
        True,
        False,
        60,
        None,
    )
