import os
from dataclasses import replace
from functools import partial

import pytest

from homeworth.models.comparison import CATALOGUE
from homeworth.queries import training
from homeworth.session import build_session

pytest.register_assert_rewrite("tests.helpers")


def pytest_addoption(parser):
    parser.addoption(
        "--all-trees",
        action="store_true",
        help="compare ensembles of 200 trees, which takes minutes",
    )


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(medium_dir):
    """Return the path of the dataset with injected nulls and duplicates, falling back to the medium dataset."""
    dirty_path = data_dir("odd")
    return dirty_path if os.path.isdir(dirty_path) else medium_dir


@pytest.fixture
def short_ensembles(request, monkeypatch):
    """Reduce ensembles to a tenth of their size for jobs that fit many models, unless ``--all-trees`` is passed."""
    if not request.config.getoption("--all-trees"):
        for model_name, size_param in [
            ("forest", "trees"),
            ("boosting", "rounds"),
            ("deep_boosting", "rounds"),
        ]:
            monkeypatch.setitem(
                CATALOGUE,
                model_name,
                replace(CATALOGUE[model_name], **{size_param: 20}),
            )
        monkeypatch.setattr(
            training,
            "search_boosting",
            partial(training.search_boosting, rounds=(5, 10, 20)),
        )
