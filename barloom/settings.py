"""User-configurable settings, defined as frozen dataclasses that can be loaded from a TOML file."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any


def _validate_list_fields(section: object, *field_names: str) -> None:
    """Require each field to be a list, tuple or None.

    A bare string would otherwise be iterated character by character and silently match nothing.
    """
    for name in field_names:
        if not isinstance(getattr(section, name), tuple | list | None):
            raise ValueError(f"The setting {name} must be a list")


@dataclass(frozen=True)
class InputSettings:
    """Raw CSV input paths. Each is a file, directory or glob pattern, absolute or relative to the data directory."""

    bars: str | None = None
    index: str | None = None
    companies: str | None = None


@dataclass(frozen=True)
class FeatureSettings:
    """Bar selection, feature and label settings. Windows and the label horizon are measured in bars, not days."""

    tickers: tuple[str, ...] | None = None
    extra_columns: tuple[str, ...] = ()
    momentum_windows: tuple[int, ...] = (5, 10, 21)
    volatility_windows: tuple[int, ...] = (10, 21)
    average_windows: tuple[int, ...] = (5, 10, 21, 50)
    rsi_window: int = 14
    volume_window: int = 10
    label_horizon: int = 5
    label_threshold: float = 0.0

    def __post_init__(self) -> None:
        _validate_list_fields(
            self,
            "tickers",
            "extra_columns",
            "momentum_windows",
            "volatility_windows",
            "average_windows",
        )
        windows = (
            *self.momentum_windows,
            *self.volatility_windows,
            *self.average_windows,
        )
        if min(*windows, self.rsi_window, self.volume_window, self.label_horizon) < 1:
            raise ValueError("Windows and the label horizon must span at least one bar")

    @property
    def lookback(self) -> int:
        """Number of preceding bars required to compute one bar's features."""
        change_windows = (
            *self.momentum_windows,
            *self.volatility_windows,
            self.rsi_window,
        )
        mean_windows = (*self.average_windows, self.volume_window)
        return max(max(change_windows), max(mean_windows) - 1)


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    The objective is the summed log loss plus ``penalty`` / 2 times the sum of squared weights (L2 regularization).
    """

    penalty: float = 1.0
    max_iterations: int = 1000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 200
    max_depth: int = 8


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters: ensemble size, learning rate and subsampling."""

    trees: int = 200
    max_depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    min_child_weight: float = 0.0


@dataclass(frozen=True)
class TrainingSettings:
    """Experiment name, chronological split fractions and hyperparameters for the four candidate models."""

    experiment: str = "daily-signals"
    test_share: float = 0.2
    val_share: float = 0.1
    seed: int = 42
    logistic_regression: LogisticSettings = LogisticSettings()
    random_forest: ForestSettings = ForestSettings()
    gradient_boosting: BoostingSettings = BoostingSettings()
    regularized_boosting: BoostingSettings = BoostingSettings(
        trees=300,
        max_depth=6,
        learning_rate=0.05,
        row_share=0.8,
        feature_share=0.8,
        min_child_weight=3.0,
    )

    def __post_init__(self) -> None:
        if (
            min(self.test_share, self.val_share) < 0
            or self.test_share + self.val_share >= 1
        ):
            raise ValueError(
                "The test and validation shares must not be negative and must leave rows to train on"
            )


@dataclass(frozen=True)
class ServingSettings:
    """Model serving settings.

    ``model_dir`` points to a saved model, such as ``models/best`` from training, to serve instead of ``model_terms``.
    """

    model_dir: str | None = None


@dataclass(frozen=True)
class MonitoringSettings:
    """Drift detection and retraining thresholds.

    If ``features`` is unset, all features are monitored. ``log_dir`` points to a JSON Lines serving log to read instead
    of the ``prediction_log`` table. ``match_salts`` is the minimum number of salt buckets per (symbol, date) key in the
    stream-stream join of predictions and bars. Symbols that are hot keys when that stream first starts get more.
    """

    log_dir: str | None = None
    features: tuple[str, ...] | None = None
    bins: int = 10
    drift_threshold: float = 0.05
    accuracy_threshold: float = 0.60
    drifted_share: float = 0.3
    match_salts: int = 1

    def __post_init__(self) -> None:
        _validate_list_fields(self, "features")
        if self.bins < 2:
            raise ValueError("A histogram needs at least two bins")
        if self.match_salts < 1:
            raise ValueError("Matching needs at least one salt")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all jobs."""

    input: InputSettings = InputSettings()
    features: FeatureSettings = FeatureSettings()
    training: TrainingSettings = TrainingSettings()
    serving: ServingSettings = ServingSettings()
    monitoring: MonitoringSettings = MonitoringSettings()

    def updated(self, **overrides: Mapping[str, Any]) -> "Settings":
        """Return a copy with the given overrides applied, for example ``updated(features={"rsi_window": 7})``."""
        return _apply_overrides(self, overrides)


DEFAULT_SETTINGS = Settings()


def load_settings(path: str) -> Settings:
    """Load a TOML file whose tables and keys mirror :class:`Settings`. Omitted keys keep their defaults."""
    with open(path, "rb") as file:
        return DEFAULT_SETTINGS.updated(**tomllib.load(file))


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {field.name for field in fields(section)}
    if unknown_keys:
        raise ValueError(
            f"Unknown settings for {type(section).__name__}: {sorted(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(section, name)):
            value = _apply_overrides(getattr(section, name), value)
        changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)
