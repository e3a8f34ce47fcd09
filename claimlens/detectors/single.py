"""Run individual detectors, with diagnostic columns that the ensemble omits."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from claimlens import schema as S
from claimlens.detectors.ensemble import fit_ensemble
from claimlens.detectors.kmeans import KMeans
from claimlens.detectors.training import Settings, TrainingSet
from claimlens.scratch import materialize


def _with_null_columns(df: DataFrame, **column_types: str) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


def isolation_forest(
    features_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add the isolation forest score and flag, plus a ``raw_score`` between 0 and 1."""
    ensemble, scored_df = fit_ensemble(features_df, settings, ["isolation_forest"])
    origin = ensemble.thresholds["isolation_forest"].origin
    return scored_df.withColumn("raw_score", col(S.SCORES["isolation_forest"]) + origin)


def kmeans_clusters(
    features_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return complete claims with their ``cluster_id`` and ``distance`` to the cluster centre."""
    training = TrainingSet(features_df, settings)
    if training.rows.isEmpty():
        return _with_null_columns(training.rows, cluster_id="int", distance="double")
    model = KMeans.fit(training, settings)
    point = training.point
    cluster_cols = {
        "cluster_id": model.cluster_id(point),
        "distance": model.distance(point),
    }
    return training.rows.withColumns(cluster_cols)


def cblof(features_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add the CBLOF score and flag, plus the ``cluster_id`` and ``is_large`` columns."""
    ensemble, scored_df = fit_ensemble(features_df, settings, ["cblof"])
    if not ensemble.models:
        return _with_null_columns(scored_df, cluster_id="int", is_large="boolean")
    model = ensemble.models["cblof"]
    clustered_df = scored_df.withColumn(
        "cluster_id", model.cluster_id(settings.point())
    )
    return clustered_df.withColumn(
        "is_large", col("cluster_id") < lit(model.n_large or None)
    )


def ecod(features_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add the ECOD tail-probability score and flag."""
    return fit_ensemble(features_df, settings, ["ecod"])[1]


def ecod_flag_reasons(
    features_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the claims flagged by ``ecod``, each with its top contributing feature."""
    ensemble, scored_df = fit_ensemble(
        features_df, replace(settings, exact_tails=True), ["ecod"]
    )
    flagged_df = scored_df.filter(col(S.FLAGS["ecod"]) == 1)
    if ensemble.models:
        # Row ids may be missing or duplicated; add a surrogate key, materialized to keep it stable.
        keyed_df = materialize(
            flagged_df.withColumn("_claim", monotonically_increasing_id())
        )
        model = ensemble.models["ecod"]
        point = settings.point()
        explained_df = model.explain(
            keyed_df, point, settings.features, key="_claim"
        ).drop("_claim")
    else:
        explained_df = _with_null_columns(
            flagged_df, top_feature="string", tail="string", top_term="double"
        )
    return explained_df.withColumn("top_share", col("top_term") / col(S.SCORES["ecod"]))


def ocsvm(features_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add the one-class SVM score (positive outside the decision boundary) and flag."""
    return fit_ensemble(features_df, settings, ["ocsvm"])[1]
