"""Tables of stored models: ``model_id``, ``valid_from``, ``weights`` and ``intercept``."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.numbers import is_finite
from slopeworks.functions.vectors import is_valid_vector
from slopeworks.model import LinearModel
from slopeworks.sources.folders import Folder
from slopeworks.sources.tables import SCHEMAS, create_literal_df

MODEL_SCHEMA = SCHEMAS["weight_vectors"]


def filter_valid_models(models: DataFrame, width: int) -> DataFrame:
    """Return the models with a finite intercept and exactly ``width`` finite weights."""
    return models.where(is_finite("intercept") & is_valid_vector("weights", width))


def get_latest_model(models: DataFrame, width: int) -> tuple[int, LinearModel]:
    """Return ``(model_id, model)`` for the valid model with the highest id."""
    candidates = filter_valid_models(models, width).selectExpr(
        "model_id", "weights", "intercept"
    )
    row = candidates.orderBy(F.desc("model_id")).first()
    if row is None:
        raise ValueError(f"there is no sound stored model with {width} weights")
    return row.model_id, LinearModel.of(row.weights, row.intercept)


class ModelStore:
    """An append-only model table."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def create(self, models: DataFrame) -> None:
        """Initialize the store with a copy of these models if it is empty."""
        if not self.folder.names():
            (self.folder / "initial").publish(models)

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(MODEL_SCHEMA)
        return reader.parquet(self.folder.create().path, recursiveFileLookup=True)

    def add(self, model_id: int, model: LinearModel) -> None:
        """Add a model with ``valid_from`` set to now. Adding the same model again is a no-op."""
        model_dir = self.folder / f"model-{model_id}"
        if not model_dir.exists():
            now = datetime.now(UTC).replace(tzinfo=None)
            row = (model_id, now, model.weights, model.intercept)
            model_dir.publish(create_literal_df(self.folder.spark, [row], MODEL_SCHEMA))
            return
        _, stored_model = get_latest_model(model_dir.read(MODEL_SCHEMA), model.width)
        if not np.allclose(stored_model.terms(), model.terms(), rtol=1e-9, atol=1e-12):
            raise ValueError(f"model id {model_id} is taken by a different model")
