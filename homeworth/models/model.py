"""Tabular representation of a fitted model: an intercept, per-slot weights and tree nodes."""

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import SparkSession

from homeworth.sources.files import Location

WEIGHTS_SCHEMA = pa.schema({"slot": pa.int32(), "weight": pa.float64()})
NODES_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "slot": pa.int32(),
        "threshold": pa.float64(),
        "leaf_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class Model:
    """A model that predicts ``intercept`` plus the weighted sum of slot values plus one leaf value per tree.

    Each tree is rooted at node 1. Internal node k branches to node 2k if its slot value is at most its threshold,
    and to node 2k + 1 otherwise. All model types and the registry share this format.
    """

    intercept: float
    weights: pa.Table = field(default_factory=WEIGHTS_SCHEMA.empty_table)
    nodes: pa.Table = field(default_factory=NODES_SCHEMA.empty_table)
    name: str = ""
    params: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        model_dir = Location(spark, path)
        metadata = (model_dir / "model.json").read_json()
        tables = {
            name: (model_dir / f"{name}.parquet").read_parquet()
            for name in metadata["tables"]
        }
        return cls(
            metadata["intercept"],
            **tables,
            name=metadata["name"],
            params=metadata["params"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        model_dir = Location(spark, path)
        tables = {
            name: table
            for name, table in (("weights", self.weights), ("nodes", self.nodes))
            if table.num_rows
        }
        for name, table in tables.items():
            (model_dir / f"{name}.parquet").write_parquet(table)
        (model_dir / "model.json").write_json(
            {
                "name": self.name,
                "params": self.params,
                "intercept": self.intercept,
                "tables": list(tables),
            }
        )
