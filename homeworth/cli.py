"""Command-line interface for the batch jobs: ``python -m homeworth <job> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from homeworth.plans.clean import clean_feeds, clean_table, load_feeds, validate_folder
from homeworth.plans.extract import backfill_clean_table, extract_feed, replay_crawls
from homeworth.plans.features import build_features
from homeworth.plans.flow import run_flow
from homeworth.plans.score import score_requests
from homeworth.plans.track import register_best_models, track_runs, track_statuses
from homeworth.plans.train import train_and_select
from homeworth.session import build_session

JOBS: dict[str, Callable] = {
    "flow": run_flow,
    "extract": extract_feed,
    "replay-crawls": replay_crawls,
    "backfill": backfill_clean_table,
    "validate-feeds": validate_folder,
    "load-feeds": load_feeds,
    "clean-feeds": clean_feeds,
    "clean": clean_table,
    "features": build_features,
    "train": train_and_select,
    "score": score_requests,
    "track": track_runs,
    "track-statuses": track_statuses,
    "register": register_best_models,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each str, bool or float parameter."""
    parser = argparse.ArgumentParser(prog="homeworth")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for parameter in inspect.signature(job).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif parameter.annotation is float:
                subparser.add_argument(option, type=float, default=parameter.default)
            elif parameter.annotation in (str, str | None):
                subparser.add_argument(option, required=required)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("homeworth").setLevel(logging.INFO)
    JOBS[options.pop("job")](build_session(), **options)
