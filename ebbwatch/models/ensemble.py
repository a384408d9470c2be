"""An ensemble of GBT models that differ only by seed, averaged to reduce risk score variance.

Members are trained on balanced, weighted examples, so the score ranks users but is not a
calibrated probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from statistics import fmean

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.errors import SavedModelError
from ebbwatch.functions.pages import Pages
from ebbwatch.models.boosting import TreeParams, fit_gbt, with_feature_vector
from ebbwatch.models.fitting import run_concurrently, with_probability
from ebbwatch.operators.decisions import (
    DEFAULT_INACTIVE_RATE,
    DEFAULT_THRESHOLD,
    predict_cancellation,
)
from ebbwatch.settings import DEFAULT_SETTINGS, Settings, WindowSpec
from ebbwatch.sources import files
from ebbwatch.sources.frames import create_local_dataframe

_MANIFEST_FIELDS = (
    "seeds",
    "features",
    "windows",
    "pages",
    "threshold",
    "inactive_rate",
)


@dataclass(frozen=True)
class Ensemble:
    """The fitted ``members`` keyed by seed, plus the metadata needed for inference.

    The training ``windows`` and ``pages`` are stored so that later runs compute features the same
    way regardless of their own settings. ``fitted_with`` records the hyperparameters and partition
    count, which together with the examples and seeds reproduce the members.
    """

    members: Mapping[int, GBTClassificationModel]
    features: Sequence[str]
    windows: WindowSpec
    pages: Pages
    fitted_with: Mapping[str, float]
    threshold: float = DEFAULT_THRESHOLD
    inactive_rate: float = DEFAULT_INACTIVE_RATE

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        params: TreeParams,
        settings: Settings,
    ) -> Ensemble:
        """Fit one member per seed on all examples. ``features`` names the vector's components."""
        members = run_concurrently(
            examples.sparkSession,
            lambda seed: (seed, fit_gbt(examples, params, seed)),
            settings.training.member_seeds,
            settings.training.parallel_fits,
        )
        fitted_with = asdict(params) | {
            "fit_partitions": settings.partitions_for(examples.count())
        }
        return cls(
            dict(members), list(features), settings.windows, settings.pages, fitted_with
        )

    def member_scores(self, df: DataFrame) -> DataFrame:
        """Add each member's ``score_<seed>`` and their mean. Missing features default to 0."""
        scored_df = with_feature_vector(df, self.features)
        for seed, member in self.members.items():
            scored_df = with_probability(member, scored_df, f"score_{seed}")
        mean_score = sum(col(f"score_{seed}") for seed in self.members) / len(
            self.members
        )
        return scored_df.withColumn("risk_score", mean_score).drop("features")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk_score``, the members' mean probability."""
        return self.member_scores(df).select(*df.columns, "risk_score")

    def decide(self, df: DataFrame) -> DataFrame:
        """Add ``risk_score`` and the binary prediction ``target``."""
        return predict_cancellation(self.score(df), self.threshold, self.inactive_rate)

    def importances(self, top_n: int = 15) -> list[dict]:
        """Return the top features by mean importance (share of split gain), with member values."""
        by_member = {}
        for seed, member in self.members.items():
            gains = member.featureImportances.toArray().tolist()
            by_member[f"importance_{seed}"] = dict(zip(self.features, gains))
        mean = {
            name: fmean(member[name] for member in by_member.values())
            for name in self.features
        }
        top_features = sorted(self.features, key=lambda name: (-mean[name], name))[
            :top_n
        ]
        return [
            {"feature": name, "feature_rank": rank, "importance": mean[name]}
            | {column: member[name] for column, member in by_member.items()}
            for rank, name in enumerate(top_features, start=1)
        ]

    def importance_frame(self, spark: SparkSession, top_n: int = 15) -> DataFrame:
        """Return ``importances`` as a DataFrame."""
        member_fields = ", ".join(f"importance_{seed} double" for seed in self.members)
        schema = f"feature string, feature_rank int, importance double, {member_fields}"
        return create_local_dataframe(spark, self.importances(top_n), schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the ensemble to ``folder``, overwriting any existing one.

        The manifest is cleared first and written last, so an interrupted save fails to load
        instead of silently mixing old and new members.
        """
        files.write_json(spark, _manifest_path(folder), {})
        run_concurrently(
            spark,
            lambda seed: self.members[seed]
            .write()
            .overwrite()
            .save(_member_path(folder, seed)),
            self.members,
            len(self.members),
        )
        manifest = {
            "seeds": list(self.members),
            "features": list(self.features),
            "windows": asdict(self.windows),
            "pages": asdict(self.pages),
            "fitted_with": dict(self.fitted_with),
            "threshold": self.threshold,
            "inactive_rate": self.inactive_rate,
        }
        files.write_json(spark, _manifest_path(folder), manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ensemble:
        """Load a saved ensemble, or raise ``SavedModelError`` naming the missing or invalid part."""
        manifest = files.read_json(spark, _manifest_path(folder)) or {}
        missing = [
            field for field in _MANIFEST_FIELDS if manifest.get(field) in (None, [])
        ]
        if missing:
            raise SavedModelError(
                f"the model in {folder} is incomplete: no {', '.join(missing)}"
            )
        seeds = manifest["seeds"]
        features = manifest["features"]

        def load_member(seed: int) -> tuple[int, GBTClassificationModel]:
            error_prefix = f"the model in {folder} is incomplete: member {seed}"
            try:
                member = GBTClassificationModel.load(_member_path(folder, seed))
            except (Py4JJavaError, PySparkException) as error:
                raise SavedModelError(f"{error_prefix} cannot be read") from error
            if member.numFeatures != len(features):
                raise SavedModelError(f"{error_prefix} was fitted on other features")
            return seed, member

        settings = DEFAULT_SETTINGS.updated(
            {name: manifest[name] for name in ("windows", "pages")}
        )
        return cls(
            members=dict(run_concurrently(spark, load_member, seeds, len(seeds))),
            features=features,
            windows=settings.windows,
            pages=settings.pages,
            fitted_with=manifest.get("fitted_with", {}),
            threshold=manifest["threshold"],
            inactive_rate=manifest["inactive_rate"],
        )


def _manifest_path(folder: str) -> str:
    return f"{folder}/ensemble.json"


def _member_path(folder: str, seed: int) -> str:
    return f"{folder}/member-{seed}"
