"""The model interface and adapters for externally trained models."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.operators.features import FEATURES

# Capped because every Python worker holds its own copy of the estimator.
MAX_ESTIMATOR_BYTES = 1 << 30


class Model(ABC):
    """Base class for models that score works."""

    @abstractmethod
    def score(self, works: DataFrame) -> DataFrame:
        """Add ``model_proba``, the research class probability, to works that have the ten feature columns."""


@runtime_checkable
class Estimator(Protocol):
    """A scikit-learn-style classifier whose second class is research."""

    def predict_proba(self, features: np.ndarray) -> np.ndarray:
        """Return the two class probabilities for each row of ten features."""


SuppliedModel = Model | Transformer | Estimator


@dataclass(frozen=True)
class SparkMlModel(Model):
    """Adapter for a fitted Spark ML classifier that reads ``features`` and writes ``probability``."""

    fitted: Transformer

    def score(self, works: DataFrame) -> DataFrame:
        scored = self.fitted.transform(
            works.withColumn("features", feature_vector_column())
        )
        return scored.select(
            *works.columns,
            vector_to_array(F.col("probability"))[1].alias("model_proba"),
        )


@dataclass(frozen=True)
class EstimatorModel(Model):
    """Adapter for a Python estimator, broadcast once and applied to each Arrow batch."""

    estimator: Estimator

    def score(self, works: DataFrame) -> DataFrame:
        pickled = cloudpickle.dumps(self.estimator)
        if len(pickled) > MAX_ESTIMATOR_BYTES:
            raise ValueError(
                f"The estimator takes {len(pickled)} bytes, more than can be sent to every worker"
            )
        broadcast_estimator = works.sparkSession.sparkContext.broadcast(pickled)

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            estimator = cloudpickle.loads(broadcast_estimator.value)
            for batch in batches:
                matrix = batch.flatten().to_numpy().reshape(-1, len(FEATURES))
                yield pa.array(
                    np.asarray(estimator.predict_proba(matrix), dtype=np.float64)[:, 1]
                )

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
        return works.withColumn(
            "model_proba", predict_proba.asNondeterministic()(F.array(*FEATURES))
        )


def as_model(model: SuppliedModel) -> Model:
    """Wrap a fitted Spark ML classifier or an object with ``predict_proba``; return a ``Model`` unchanged."""
    if isinstance(model, Model):
        return model
    if isinstance(model, Transformer):
        return SparkMlModel(model)
    if isinstance(model, Estimator):
        return EstimatorModel(model)
    raise TypeError(
        f"A {type(model).__name__} is no Model, no Spark ML transformer and has no predict_proba"
    )


def feature_vector_column(log_scale: bool = False) -> Column:
    """Assemble the ten features into a Spark ML vector, applying log1p if ``log_scale`` is set."""
    values = (f"log1p({name})" if log_scale else f"double({name})" for name in FEATURES)
    return array_to_vector(F.expr(f"array({', '.join(values)})"))
