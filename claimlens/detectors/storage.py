"""Save and load fitted ensembles to score new claims without refitting.

Ensembles are stored as plain Parquet and JSON, so loading never executes serialised code.
"""

import json
from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from claimlens.detectors.ensemble import Ensemble, Threshold, get_model_types
from claimlens.detectors.training import Settings
from claimlens.session import run_concurrently, create_local_df
from claimlens.sources import files
from claimlens.sources.locations import ParquetFiles

MANIFEST = "ensemble.json"
ARRAYS_SCHEMA = (
    "detector string, field string, dtype string, shape array<int>, cells array<double>"
)


def save_ensemble(spark: SparkSession, ensemble: Ensemble, path: str) -> None:
    """Save the settings, scaling, models and thresholds to a directory with no existing ensemble.

    Saved ensembles are immutable because scoring jobs may be reading them. The manifest is
    written last, so a partial save cannot be loaded and is safe to retry.
    """
    if files.exists(spark, f"{path}/{MANIFEST}"):
        raise FileExistsError(f"{path} already holds an ensemble")
    array_rows, tables = [], {}
    for detector, model in ensemble.models.items():
        for field, value in vars(model).items():
            if isinstance(value, DataFrame):
                tables[f"{detector}.{field}"] = value
            else:
                array = np.asarray(value)
                flat_values = array.astype(float).ravel()
                array_rows.append(
                    (detector, field, array.dtype.name, array.shape, flat_values)
                )
    datasets = {"arrays": create_local_df(spark, array_rows, ARRAYS_SCHEMA), **tables}
    write_tasks = (
        partial(ParquetFiles(f"{path}/{name}").replace, datasets[name])
        for name in datasets
    )
    run_concurrently(spark, *write_tasks)
    manifest = {
        "settings": asdict(ensemble.settings),
        "thresholds": ensemble.thresholds,
        "models": list(ensemble.models),
        "tables": list(tables),
    }
    files.write_new_text(spark, f"{path}/{MANIFEST}", json.dumps(manifest, indent=2))


def load_ensemble(spark: SparkSession, path: str) -> Ensemble:
    """Load an ensemble from a directory written by ``save_ensemble``."""
    if not files.exists(spark, f"{path}/{MANIFEST}"):
        raise FileNotFoundError(f"{path} holds no finished ensemble")
    manifest = json.loads(files.read_text(spark, f"{path}/{MANIFEST}"))
    model_fields = {detector: {} for detector in manifest["models"]}
    for row in spark.read.schema(ARRAYS_SCHEMA).parquet(f"{path}/arrays").collect():
        array = np.array(row.cells).astype(row.dtype).reshape(row.shape)
        model_fields[row.detector][row.field] = array if array.ndim else array.item()
    for name in manifest["tables"]:
        detector, field = name.split(".")
        model_fields[detector][field] = spark.read.parquet(f"{path}/{name}")

    settings = Settings(**manifest["settings"])
    models = {
        name: get_model_types(settings)[name](**kwargs)
        for name, kwargs in model_fields.items()
    }
    thresholds = {
        name: Threshold(*args) for name, args in manifest["thresholds"].items()
    }
    return Ensemble(settings, models, thresholds)
