"""A persistable pipeline of preprocessor and model that predicts prices for cleaned listings."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from homeworth.models.model import Model
from homeworth.models.predictor import Predictor
from homeworth.models.scoring import BroadcastModels
from homeworth.operators.preprocessing import Preprocessor, prepare_model_inputs
from homeworth.schema import CATEGORICAL_FEATURES, FEATURES, require_columns
from homeworth.sources.files import Location

SIGNATURE = {
    "inputs": ", ".join(
        f"{name} {'string' if name in CATEGORICAL_FEATURES else 'double'}"
        for name in FEATURES
    ),
    "outputs": "prediction double",
}


@dataclass(frozen=True)
class Scorer:
    """Imputes missing values as in training, encodes the features and predicts prices."""

    preprocessor: Preprocessor
    model: Model
    inputs: str = SIGNATURE["inputs"]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        scorer_dir = Location(spark, path)
        signature = (scorer_dir / "signature.json").read_json()
        if not signature:
            raise ValueError(f"The scorer at {path} was not saved completely")
        preprocessor = Preprocessor.load(spark, (scorer_dir / "preprocessor").path)
        return cls(
            preprocessor,
            Model.load(spark, (scorer_dir / "model").path),
            signature["inputs"],
        )

    def save(self, path: str) -> None:
        spark = self.preprocessor.spark
        scorer_dir = Location(spark, path)
        # The signature is the commit marker: clear it first and write it last, so that a partial save is never
        # loaded with a mismatched model and preprocessor.
        (scorer_dir / "signature.json").write_json({})
        self.preprocessor.save((scorer_dir / "preprocessor").path)
        self.model.save(spark, (scorer_dir / "model").path)
        (scorer_dir / "signature.json").write_json({**SIGNATURE, "inputs": self.inputs})

    def weighted_slots(self) -> DataFrame:
        """Return the preprocessor's slots joined with the model's weights, in the registry format."""
        weights_df = self.preprocessor.spark.createDataFrame(self.model.weights)
        return self.preprocessor.slots().join(weights_df, "slot", "left")

    @cached_property
    def predictor(self) -> Predictor:
        slots = self.preprocessor.model_slots.join(self.model.weights, "slot")
        return Predictor(self.model.intercept, slots, self.model.nodes)

    def check(self, df: DataFrame) -> None:
        """Raise if ``df`` does not match the stored input schema. Numeric columns may have any numeric type."""
        expected_schema = StructType.fromDDL(self.inputs)
        require_columns(df, expected_schema.names)
        for field in expected_schema:
            actual_type = df.schema[field.name].dataType
            if actual_type != field.dataType and not all(
                isinstance(dtype, NumericType)
                for dtype in (actual_type, field.dataType)
            ):
                raise TypeError(
                    f"{field.name} must be {field.dataType.simpleString()}, not {actual_type.simpleString()}"
                )

    def transform(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add the predicted price as ``output_column``, leaving all other columns unchanged."""
        self.check(df)
        inputs_df = prepare_model_inputs(
            df.select(F.struct("*").alias("_row"), *FEATURES), [self.preprocessor]
        )
        price = BroadcastModels(df.sparkSession, [(0, self.predictor)]).price(0)
        return inputs_df.select("_row.*", price.alias(output_column))
