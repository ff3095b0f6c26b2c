"""Model groups: subsets of rows that are prepared and modelled independently but share passes over the table.

Examples are cross-validation folds and segments that each get their own model. Groups are numbered from 0 in
the ``model_group`` column, which is optional for a single-group table. Statistics and models are returned as
lists with one item per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP_COLUMN = "model_group"


def group_id_column(num_groups: int) -> Column:
    """Return the group id column, or a literal 0 if there is only one group."""
    return F.col(GROUP_COLUMN) if num_groups > 1 else F.lit(0).alias(GROUP_COLUMN)


def lookup_by_group(values: Sequence, data_type: str = "double") -> Column:
    """Look up each row's item in ``values`` by group id. None becomes null."""
    literals = [F.lit(value) for value in values]
    return (
        F.array(*literals)[F.col(GROUP_COLUMN)] if len(values) > 1 else literals[0]
    ).cast(data_type)
