"""Common interface for fitted models."""

from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession


class ModelNotFound(LookupError):
    """Raised when no complete model is available for scoring."""


class Model(Protocol):
    """A fitted binary classifier with named input features."""

    kind: ClassVar[str]

    @property
    def features(self) -> list[str]:
        """The feature names, in the order the model expects."""

    def score(self, df: DataFrame, feature_exprs: list[str]) -> DataFrame:
        """Add ``probability`` (of class 1), ``prediction`` and ``margin``, given one non-null expression per feature.

        The margin is positive for a buy prediction. It ranks rows in the same order as the probability, and still
        distinguishes them when the probability has rounded to 1.
        """

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing contents."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a saved model from ``path``."""
