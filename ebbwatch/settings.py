"""Job settings, defined as frozen dataclasses whose fields can be overridden from a JSON file."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import datetime
from typing import Any

from ebbwatch.errors import SettingsError
from ebbwatch.functions.pages import Pages

# Model fitting runs hundreds of short jobs, so scheduling overhead dominates on smaller partitions.
EXAMPLES_PER_PARTITION = 50_000


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class WindowSpec:
    """Observation period, subsequent label period and stride of a sliding training window."""

    observe_days: int = 20
    label_days: int = 10
    stride_days: int = 7

    def __post_init__(self) -> None:
        min_days = min(self.observe_days, self.label_days, self.stride_days)
        _require(min_days >= 1, "window lengths and stride must be at least one day")

    @property
    def total_days(self) -> int:
        return self.observe_days + self.label_days


@dataclass(frozen=True)
class SearchSpec:
    """Tuning budget and tree hyperparameter search space, as choices or ``(low, high)`` ranges.

    ``min_gain`` is the split penalty: the minimum reduction in a node's gradient variance required
    to split it. The variance starts near 1.
    """

    trials: int = 150
    seconds: float = 2400.0
    folds: int = 3
    trees: tuple[int, ...] = (150, 200, 250, 300, 350, 400)
    max_depth: tuple[int, int] = (5, 9)
    learning_rate: tuple[float, float] = (0.02, 0.15)
    min_leaf: tuple[int, int] = (1, 6)
    row_share: tuple[float, float] = (0.7, 0.95)
    feature_share: tuple[float, float] = (0.7, 0.95)
    positive_weight: tuple[float, float] = (1.0, 10.0)
    min_gain: tuple[float, float] = (0.0, 0.01)

    def __post_init__(self) -> None:
        _require(
            self.trials >= 1 and self.seconds > 0,
            "the search budget must allow one trial",
        )
        _require(self.folds >= 2, "cross-validation needs at least two folds")
        _require(len(self.trees) >= 1, "trees must list at least one choice")
        for name, bounds in vars(self).items():
            if isinstance(bounds, tuple) and name != "trees":
                is_range = len(bounds) == 2 and 0 <= bounds[0] <= bounds[1]
                is_valid = is_range and (bounds[0] > 0 or name == "min_gain")
                _require(is_valid, f"{name} must be a positive range [low, high]")


@dataclass(frozen=True)
class TrainingSpec:
    """Training data preparation and threshold selection settings for the boosted ensemble.

    ``include_inactive`` also trains on users with no activity in the observation period.
    ``split_by_user`` keeps all of a user's windows on the same side of every split. Without it,
    leakage between overlapping windows makes the validation metrics somewhat optimistic.
    """

    positive_share: float = 0.35
    top_features: int = 20
    holdout_share: float = 0.2
    min_recall: float = 0.55
    criterion: str = "recall_floor"
    member_seeds: tuple[int, ...] = (42, 123, 456, 789, 1010)
    include_inactive: bool = False
    split_by_user: bool = False
    parallel_fits: int = 6

    def __post_init__(self) -> None:
        _require(0 < self.positive_share < 1, "positive_share must lie between 0 and 1")
        _require(0 < self.holdout_share < 1, "holdout_share must lie between 0 and 1")
        _require(0 <= self.min_recall <= 1, "min_recall must lie within 0 to 1")
        _require(
            self.criterion in ("recall_floor", "best_f1"),
            "criterion must be recall_floor or best_f1",
        )
        _require(len(self.member_seeds) >= 1, "the ensemble needs at least one member")
        _require(self.parallel_fits >= 1, "parallel_fits must be at least 1")


@dataclass(frozen=True)
class SequenceSpec:
    """User eligibility, sequence length and neural network settings for the sequence model."""

    steps: int = 20
    signup_cutoff: datetime = datetime(2018, 11, 10)
    min_active_days: int = 4
    holdout_share: float = 0.2
    hidden_layers: tuple[int, ...] = (32,)
    passes: int = 20

    def __post_init__(self) -> None:
        _require(
            min(self.steps, self.passes) >= 1, "steps and passes must be at least 1"
        )
        _require(0 < self.holdout_share < 1, "holdout_share must lie between 0 and 1")


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    ``as_of`` is the scoring time. ``epoch_unit`` is the unit of timestamps stored as integers.
    Spark ML samples rows per partition, so reproducibility depends on ``fit_partitions`` as well as
    the seed; 0 uses one partition per ``EXAMPLES_PER_PARTITION`` examples. One-hot encoding rejects
    string columns with more than ``max_categories`` distinct values instead of dropping categories.
    """

    as_of: datetime = datetime(2018, 11, 20)
    seed: int = 42
    lookback_days: int = 10
    epoch_unit: str = "ms"
    fit_partitions: int = 0
    max_categories: int = 10_000
    pages: Pages = Pages()
    windows: WindowSpec = WindowSpec()
    search: SearchSpec = SearchSpec()
    training: TrainingSpec = TrainingSpec()
    sequences: SequenceSpec = SequenceSpec()

    def __post_init__(self) -> None:
        _require(
            self.epoch_unit in ("s", "ms", "us", "ns"),
            "epoch_unit must be s, ms, us or ns",
        )
        _require(
            self.as_of.tzinfo is None,
            "as_of must have no time zone, like the log's times",
        )
        _require(self.fit_partitions >= 0, "fit_partitions must not be negative")
        _require(self.max_categories >= 1, "max_categories must be at least 1")

    def partitions_for(self, num_examples: int) -> int:
        """Return the number of partitions for model fitting, independent of cluster size."""
        return self.fit_partitions or max(
            1, math.ceil(num_examples / EXAMPLES_PER_PARTITION)
        )

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested overrides applied, such as ``{"search": {"trials": 10}}``."""
        return _coerce_override(self, overrides, "settings")


def _coerce_override(current: Any, override: Any, name: str) -> Any:
    """Convert a value parsed from JSON to the type of the setting that it replaces."""
    if is_dataclass(current) and isinstance(override, Mapping):
        unknown_fields = sorted(
            set(override) - {field.name for field in fields(current)}
        )
        _require(not unknown_fields, f"{name} has no field {', '.join(unknown_fields)}")
        changes = {
            key: _coerce_override(getattr(current, key), value, f"{name}.{key}")
            for key, value in override.items()
        }
        return replace(current, **changes)
    if isinstance(current, tuple) and isinstance(override, (list, tuple)):
        return tuple(_coerce_override(current[0], item, name) for item in override)
    if isinstance(current, datetime) and isinstance(override, str):
        try:
            return datetime.fromisoformat(override)
        except ValueError as error:
            raise SettingsError(f"{name}: {error}") from error
    if isinstance(current, float) and type(override) is int:
        return float(override)
    _require(
        type(override) is type(current),
        f"{name} must be like {current!r}, not {override!r}",
    )
    return override


DEFAULT_SETTINGS = Settings()

# Two trials at the smallest default tree count and depth, instead of the full 40-minute search.
SHORT_SEARCH_SETTINGS = Settings(
    search=SearchSpec(trials=2, trees=(150,), max_depth=(5, 5))
)

# A minimal search over shallow trees, for smoke tests and interactive use.
QUICK_SETTINGS = Settings(search=SearchSpec(trials=2, trees=(15,), max_depth=(3, 3)))
