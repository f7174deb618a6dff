"""Model scoring for feature rows and prediction requests."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from barloom.functions.frames import extend
from barloom.functions.sql import quoted
from barloom.models.base import Model

CONFIDENCE = "bround(IF(signal = 1, probability, 1 - probability), 4)"


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns to a DataFrame that contains all of the model's features."""
    return model.score(df, [quoted(name) for name in model.features])


def align_inputs(model: Model, available_features: Collection[str]) -> list[str]:
    """Return one SQL expression per feature, in the model's order. Null or missing features default to 0.0."""
    return [
        f"coalesce({quoted(name)}, 0D)" if name in available_features else "0D"
        for name in model.features
    ]


def predict_with_confidence(
    model: Model, df: DataFrame, available_features: Collection[str]
) -> DataFrame:
    """Add ``signal``, ``probability`` and ``confidence``, the rounded probability of the predicted class."""
    scored_df = model.score(
        df, align_inputs(model, available_features)
    ).withColumnRenamed("prediction", "signal")
    return extend(scored_df, {"confidence": CONFIDENCE})
