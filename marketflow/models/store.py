"""Model table that stores forecasters and policies as one row per tensor, with its shape and window length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketflow.models import lstm, qnetwork
from marketflow.models.linear import LinearForecaster
from marketflow.models.lstm import LstmForecaster
from marketflow.models.qnetwork import QNetwork
from marketflow.session import create_local_df

FORECASTER = "forecaster"
POLICY = "policy"

TENSOR_SCHEMA = """
    kind STRING, model_name STRING, tensor STRING, shape ARRAY<INT>, weights ARRAY<DOUBLE>, window_len INT"""

# Loaded models are serialized with every task that uses them for scoring, so limit how much is loaded at once.
MAX_LOADED_TENSORS = 2_000

Model = LstmForecaster | LinearForecaster | QNetwork


def tensor_records(name: str, model: Model) -> list[dict[str, object]]:
    """Convert a model to model table records, one per tensor."""
    metadata = {
        "kind": POLICY if isinstance(model, QNetwork) else FORECASTER,
        "model_name": name,
        "window_len": model.window_len,
    }
    return [
        {
            **metadata,
            "tensor": tensor_name,
            "shape": tensor.shape,
            "weights": tensor.ravel(),
        }
        for tensor_name, tensor in model.tensors().items()
    ]


class Models:
    """Wraps a model table DataFrame. Reading a tensor whose weight count does not match its shape raises an error."""

    def __init__(self, tensors_df: DataFrame) -> None:
        expected_size = F.aggregate("shape", F.lit(1), lambda acc, dim: acc * dim)
        error_msg = F.format_string(
            "weights of %s in model %s do not fit its shape", "tensor", "model_name"
        )
        validated = F.when(
            F.size("weights") == expected_size, F.col("weights")
        ).otherwise(F.raise_error(error_msg))
        self.tensors = tensors_df.withColumn("weights", validated)

    @classmethod
    def from_forecaster_columns(cls, models_df: DataFrame) -> Models:
        """Import LSTM forecasters from wide format: one row per model, with ``units`` and one column per tensor."""
        return cls(
            _unpivot(
                models_df,
                FORECASTER,
                lstm.tensor_shapes(F.col("units")),
                F.col("window_len"),
            )
        )

    @classmethod
    def from_policy_columns(cls, models_df: DataFrame, window_len: int) -> Models:
        """Import policies with the default layer sizes from wide format: one row per model, one column per tensor."""
        return cls(
            _unpivot(
                models_df, POLICY, qnetwork.tensor_shapes(window_len), F.lit(window_len)
            )
        )

    def forecaster(self, name: str) -> LstmForecaster | LinearForecaster:
        """Load a forecaster by name."""
        return self._load_one(FORECASTER, name)

    def policy(self, name: str) -> QNetwork:
        """Load a policy by name."""
        return self._load_one(POLICY, name)

    def forecasters(self) -> dict[str, LstmForecaster | LinearForecaster]:
        """Load all forecasters, keyed by name."""
        return self._load(FORECASTER, F.lit(True))

    def policies(self) -> dict[str, QNetwork]:
        """Load all policies, keyed by name."""
        return self._load(POLICY, F.lit(True))

    def with_sizes(self) -> DataFrame:
        """Return the tensor rows with ``n_parameters``, the total parameter count of each row's model."""
        model_keys = ["kind", "model_name"]
        sizes_df = self.tensors.groupBy(*model_keys).agg(
            F.sum(F.size("weights")).alias("n_parameters")
        )
        return self.tensors.join(sizes_df, model_keys)

    def _load_one(self, kind: str, name: str) -> Model:
        models = self._load(kind, F.col("model_name") == name)
        if not models:
            raise LookupError(f"there is no saved {kind} named {name!r}")
        return models[name]

    def _load(self, kind: str, condition: Column) -> dict[str, Model]:
        # Sorting makes take() run one job over all files instead of several jobs over progressively more files.
        filtered_df = self.tensors.where((F.col("kind") == kind) & condition).orderBy(
            "model_name"
        )
        rows = filtered_df.take(MAX_LOADED_TENSORS + 1)
        if len(rows) > MAX_LOADED_TENSORS:
            raise ValueError(
                f"too many models of kind {kind} to load at once; load them by name"
            )
        by_model: dict[tuple[str, int], dict[str, np.ndarray]] = defaultdict(dict)
        for row in rows:
            by_model[row.model_name, row.window_len][row.tensor] = np.reshape(
                row.weights, row.shape
            )
        return {
            name: _build_model(kind, window_len, tensors)
            for (name, window_len), tensors in by_model.items()
        }


class ModelStore:
    """Reads and writes the model table in a Parquet directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def save(self, name: str, model: Model, n_examples: int | None = None) -> None:
        """Save a model and its training example count, overwriting only a model with the same kind and name."""
        tensors_df = create_local_df(
            self.spark, tensor_records(name, model), TENSOR_SCHEMA
        )
        self.save_tensors(
            tensors_df.withColumn("n_examples", F.lit(n_examples).cast("bigint"))
        )

    def save_tensors(self, tensors_df: DataFrame) -> None:
        """Save the tensor rows of complete models, overwriting only the partitions with the same kind and name."""
        writer = tensors_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("kind", "model_name").parquet(self.folder)

    def load(self) -> Models:
        """Read the model table."""
        return Models(self.spark.read.schema(TENSOR_SCHEMA).parquet(self.folder))

    def contents(self) -> DataFrame:
        """List each model's ``kind``, ``model_name`` and ``n_examples`` (null if unknown, 0 if untrained)."""
        metadata_df = self.spark.read.schema(
            "kind STRING, model_name STRING, n_examples BIGINT"
        ).parquet(self.folder)
        return metadata_df.select("kind", "model_name", "n_examples").distinct()


def _build_model(
    kind: str, window_len: int, tensors: Mapping[str, np.ndarray]
) -> Model:
    if kind == POLICY:
        return QNetwork.from_tensors(window_len, tensors)
    return (
        LinearForecaster if "lag_weights" in tensors else LstmForecaster
    ).from_tensors(window_len, tensors)


def _unpivot(
    models_df: DataFrame, kind: str, shapes: Mapping[str, tuple], window_len: Column
) -> DataFrame:
    def build_tensor_struct(name: str) -> Column:
        weights = (
            F.col(name)
            if isinstance(models_df.schema[name].dataType, ArrayType)
            else F.array(name)
        )
        shape = F.array(*map(F.lit, shapes[name]))
        return F.struct(
            F.lit(name).alias("tensor"), shape.alias("shape"), weights.alias("weights")
        )

    tensors = F.inline(F.array(*map(build_tensor_struct, shapes)))
    return models_df.select(
        F.lit(kind).alias("kind"), "model_name", tensors, window_len.alias("window_len")
    )
