"""Linear models stored as lists of terms and scored with a single SQL expression, in batch or streaming queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import extend, create_literal_df
from barloom.functions.numeric import sigmoid
from barloom.functions.sql import literal
from barloom.models.base import ModelNotFound

INTERCEPT = "intercept"
TERM_SCHEMA = "term_no int, feature string, weight double"


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model. ``terms`` pairs each feature name, or 'intercept', with its weight."""

    terms: tuple[tuple[str, float], ...]
    kind: ClassVar[str] = "linear"

    @classmethod
    def from_weights(
        cls, features: Sequence[str], weights: Sequence[float]
    ) -> "LinearModel":
        """Build a model from its intercept followed by one weight per feature."""
        return cls(tuple(zip([INTERCEPT, *features], map(float, weights), strict=True)))

    @property
    def features(self) -> list[str]:
        return [name for name, _ in self.terms if name != INTERCEPT]

    def margin(self, input_exprs: Sequence[str]) -> str:
        """Build the SQL expression for the log odds of class 1, given one expression per feature."""
        exprs = iter(input_exprs)
        products = (
            f"{literal(weight)} * {1 if name == INTERCEPT else next(exprs)}"
            for name, weight in self.terms
        )
        return f"({' + '.join(products)})"

    def score(self, df: DataFrame, input_exprs: list[str]) -> DataFrame:
        columns = {
            "probability": sigmoid("margin"),
            "prediction": "int(nanvl(margin, 0D) > 0)",
        }
        return extend(extend(df, {"margin": self.margin(input_exprs)}), columns)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per term, numbered from 0."""
        return create_literal_df(
            spark,
            ((term_no, *term) for term_no, term in enumerate(self.terms)),
            TERM_SCHEMA,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        rows = sorted(spark.read.schema(TERM_SCHEMA).parquet(path).collect())
        return cls(tuple((row.feature, row.weight) for row in rows))


def load_model_versions(model_terms: DataFrame) -> dict[int, LinearModel]:
    """Collect all model versions from a terms table, oldest first. Its size depends on the models, not the data."""
    rows = sorted(
        model_terms.select("model_version", "term_no", "feature", "weight").collect()
    )
    if not rows:
        raise ModelNotFound(
            "The table of model terms is empty; train and deploy a model first"
        )
    versions = groupby(rows, key=lambda row: row.model_version)
    return {
        version: LinearModel(tuple((row.feature, row.weight) for row in terms))
        for version, terms in versions
    }
