"""What every job reports about itself."""

import logging
import time
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame

logger = logging.getLogger("homeworth")

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def logged(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Log a job's duration. A failure is logged and raised."""

    @wraps(job)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        started = time.monotonic()
        try:
            result = job(*args, **kwargs)
        except Exception as error:
            logger.error("%s failed: %s", job.__name__, error)
            raise
        logger.info("%s finished in %.1f s", job.__name__, time.monotonic() - started)
        return result

    return run


def log_column_types(table: DataFrame) -> None:
    logger.info(
        "Column types: %s", ", ".join(f"{name} {kind}" for name, kind in table.dtypes)
    )
