"""Logistic models, scored by one native expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from colophon.models.adapters import Model
from colophon.operators.features import FEATURES

MAX_MODELS = 1_000


@dataclass(frozen=True)
class LinearModel(Model):
    """A logistic model with one weight per feature, over the features or ln(1 + x) of them."""

    intercept: float
    weights: tuple[float, ...]
    log_scale: bool = False

    def __post_init__(self):
        if len(self.weights) != len(FEATURES):
            raise ValueError(
                f"Expected {len(FEATURES)} weights, got {len(self.weights)}"
            )

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Read ``intercept``, a ``w_<feature>`` per feature and, if the row has it, ``log_scale``."""
        values = row.asDict()
        return cls(
            values["intercept"],
            tuple(values[f"w_{name}"] for name in FEATURES),
            values.get("log_scale", False),
        )

    def as_columns(self) -> dict[str, float | bool]:
        """The values that ``from_row`` reads."""
        weights = {
            f"w_{name}": float(weight) for name, weight in zip(FEATURES, self.weights)
        }
        return {
            "intercept": float(self.intercept),
            **weights,
            "log_scale": self.log_scale,
        }

    def log_odds(self) -> Column:
        """The intercept plus the weighted features, added in model order."""
        inputs = (f"log1p({name})" if self.log_scale else name for name in FEATURES)
        terms = (
            f"double('{float(weight)}') * {value}"
            for weight, value in zip(self.weights, inputs)
        )
        return F.expr(" + ".join([f"double('{float(self.intercept)}')", *terms]))

    def proba(self) -> Column:
        """The chance of research."""
        return 1 / (1 + F.exp(-self.log_odds()))

    def score(self, works: DataFrame) -> DataFrame:
        return works.withColumn("model_proba", self.proba())

    def predict_proba(self, features: np.ndarray) -> np.ndarray:
        """The chances of editorial and of research for rows of features, as an estimator gives them."""
        inputs = np.log1p(features) if self.log_scale else np.asarray(features)
        research = np.exp(
            -np.logaddexp(0, -(self.intercept + inputs @ np.array(self.weights)))
        )
        return np.column_stack([1 - research, research])


# A hand-set model to start from, until one has been trained on curators' verdicts.
BASELINE_MODEL = LinearModel(
    -2.005, (0.15, 0.30, 0.01, 0.04, 0.40, 0.02, 0.60, 0.03, 0.10, 0.10)
)


def read_linear_models(models: DataFrame) -> dict[str, LinearModel]:
    """The models of a table with one row each, by ``model_name``."""
    rows = models.take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ValueError(f"A table of models can have at most {MAX_MODELS} rows")
    return {row["model_name"]: LinearModel.from_row(row) for row in rows}
