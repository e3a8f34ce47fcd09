"""Fit the four detectors, flag each one's highest scores and count their votes.

Models are fitted on claims with no missing features. Incomplete claims stay in the result with
null scores and are not flagged. A higher score is always more anomalous.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimlens import schema as S
from claimlens.detectors.cblof import Cblof
from claimlens.detectors.compact_ecod import CompactEcod
from claimlens.detectors.ecod import Ecod
from claimlens.detectors.isolation_forest import IsolationForest
from claimlens.detectors.ocsvm import OneClassSvm
from claimlens.detectors.training import Point, Settings, TrainingSet
from claimlens.functions.numbers import flag_above
from claimlens.operators.quantiles import (
    compute_percentiles,
    compute_sample_guided_percentiles,
)
from claimlens.scratch import materialize, scratch_path, scratch_scope
from claimlens.session import run_concurrently
from claimlens.sources.locations import Location, ParquetFiles

# Approximate number of claims sampled to narrow the search for thresholds over all scores.
GUIDE_CLAIMS = 100_000


class Model(Protocol):
    """A fitted detector: a dataclass of arrays, numbers and DataFrames."""

    @classmethod
    def fit(cls, training: TrainingSet, settings: Settings) -> "Model":
        """Fit the model on a non-empty training set."""

    def score(self, rows: DataFrame, point: Point, output: str) -> DataFrame:
        """Add the raw score of each row's ``point`` as the column ``output``."""


class Threshold(NamedTuple):
    """The ``origin`` subtracted from raw scores, and the ``cutoff`` for flagging the result."""

    origin: float = 0.0
    cutoff: float | None = None


def get_model_types(settings: Settings) -> dict[str, type[Model]]:
    """Return the model class for each detector name."""
    ecod_type = Ecod if settings.exact_tails else CompactEcod
    return dict(zip(S.DETECTORS, (IsolationForest, Cblof, ecod_type, OneClassSvm)))


@dataclass(frozen=True)
class Ensemble:
    """Fitted detectors and their thresholds. ``models`` is empty if no claim had all features."""

    settings: Settings
    models: Mapping[str, Model]
    thresholds: Mapping[str, Threshold]

    def score(self, features: DataFrame) -> DataFrame:
        """Score new claims against the training thresholds, so the flag rate is not fixed."""
        rows = S.require_columns(features, self.settings.features, "the feature table")
        settings = self.settings
        models = dict(self.models)
        detectors = list(self.thresholds)
        point = settings.point()
        if isinstance(models.get("ecod"), Ecod):
            rows = materialize(rows)
            models["ecod"] = models["ecod"].covering(
                rows.filter(settings.is_complete()), point
            )
            point = settings.complete_point()
        scored = _with_raw_scores(rows, point, models, detectors)
        return model_agreement(_with_flags(scored, self.thresholds))


def fit_ensemble(
    features: DataFrame,
    settings: Settings = Settings(),
    detectors: Sequence[str] = S.DETECTORS,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[Ensemble, DataFrame]:
    """Fit ``detectors`` and return the ensemble and ``features`` with each one's score and flag.

    The returned DataFrame reads only from the raw score table written by ``store``.
    """
    training = TrainingSet(features, settings)
    models = _fit_models(training, settings, detectors)
    scored = store(
        _with_raw_scores(training.table, settings.complete_point(), models, detectors)
    )
    thresholds = _compute_thresholds(
        partial(compute_percentiles, scored), settings, detectors
    )
    return Ensemble(settings, models, thresholds), _with_flags(scored, thresholds)


def model_agreement(flagged: DataFrame) -> DataFrame:
    """Add the number of detectors that flag each claim."""
    flag_cols = S.present_columns(flagged, S.FLAGS.values())
    return flagged.withColumn(S.VOTE_COUNT, sum(map(F.col, flag_cols), lit(0)))


def score_claims(
    features: DataFrame, settings: Settings = Settings(), drop: Sequence[str] = ()
) -> DataFrame:
    """Add all four scores and flags, and the vote count, to a feature table.

    Columns in ``drop`` are available to the detectors but are not rewritten or returned.
    """
    raw_scores = ParquetFiles(scratch_path(features.sparkSession, "scores"))
    with scratch_scope(features.sparkSession):
        _, flagged = fit_ensemble(
            features,
            settings,
            store=lambda scored: raw_scores.replace(scored.drop(*drop)),
        )
    return model_agreement(flagged)


def store_scored_claims(
    features: DataFrame, output: Location, settings: Settings = Settings()
) -> DataFrame:
    """Write and return the result of ``score_claims``. ``features`` must not read from ``output``.

    Thresholds must be known before any claim is written. Large tables are scored twice to avoid
    materializing a full intermediate copy.
    """
    with scratch_scope(features.sparkSession):
        training = TrainingSet(features, settings)
        point = settings.complete_point()
        n_rows = training.rows.count()
        if n_rows <= GUIDE_CLAIMS:
            return output.replace(score_claims(training.table, settings))
        models = _fit_models(training, settings, S.DETECTORS)
        rows = training.table
        if settings.exact_tails:
            rows = models.pop("ecod").score(rows, point, S.SCORES["ecod"], reread=True)
        scored, scored_sample = (
            _with_raw_scores(claims, point, models, list(models))
            for claims in (rows, rows.sample(GUIDE_CLAIMS / n_rows, settings.seed))
        )
        percentile_fn = partial(
            compute_sample_guided_percentiles, scored, scored_sample
        )
        thresholds = _compute_thresholds(percentile_fn, settings, S.DETECTORS)
        return output.replace(model_agreement(_with_flags(scored, thresholds)))


def _fit_models(
    training: TrainingSet, settings: Settings, detectors: Sequence[str]
) -> dict[str, Model]:
    if training.rows.isEmpty():
        return {}
    model_types = get_model_types(settings)
    fit_fns = (
        partial(model_types[detector].fit, training, settings) for detector in detectors
    )
    return dict(zip(detectors, run_concurrently(training.spark, *fit_fns)))


def _with_raw_scores(
    rows: DataFrame, point: Point, models: Mapping[str, Model], detectors: Sequence[str]
) -> DataFrame:
    # Run ECOD first so it shuffles no score columns and the others share one Python round trip.
    for detector in sorted(detectors, key=lambda name: name != "ecod"):
        if detector in models:
            rows = models[detector].score(rows, point, S.SCORES[detector])
        else:
            rows = rows.withColumn(S.SCORES[detector], lit(None).cast("double"))
    return rows


def _compute_thresholds(
    percentile_fn: Callable[..., dict], settings: Settings, detectors: Sequence[str]
) -> dict[str, Threshold]:
    """Compute thresholds, with the origin at the forest's cutoff, the SVM's margin, or else 0."""
    score_cols = [S.SCORES[detector] for detector in detectors]
    percentiles = percentile_fn(
        score_cols, [settings.flag_percentile, 100 * (1 - settings.nu)]
    )
    thresholds = dict.fromkeys(detectors, Threshold())
    for detector, (cutoff, margin) in zip(detectors, percentiles.values()):
        if cutoff is not None:
            origin = {"isolation_forest": cutoff, "ocsvm": margin}.get(detector, 0.0)
            thresholds[detector] = Threshold(origin, cutoff - origin)
    return thresholds


def _with_flags(scored: DataFrame, thresholds: Mapping[str, Threshold]) -> DataFrame:
    output_cols = {}
    for detector, (origin, cutoff) in thresholds.items():
        output_cols[S.SCORES[detector]] = score = F.col(S.SCORES[detector]) - origin
        output_cols[S.FLAGS[detector]] = flag_above(score, cutoff)
    passthrough_cols = [
        column for column in scored.columns if column not in output_cols
    ]
    return scored.select(
        *passthrough_cols, *(col.alias(name) for name, col in output_cols.items())
    )
