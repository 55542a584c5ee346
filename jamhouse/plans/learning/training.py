"""Shared constants and helpers for model training."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array

from jamhouse.functions.numeric import clamp
from jamhouse.sources.warehouse import Warehouse

# Train/test split: models are trained on the facts before this timestamp and evaluated on the rest.
DEFAULT_SPLIT = datetime(2024, 7, 1)
# Just enough L2 regularisation to keep a fit well-defined when features are constant or collinear.
RIDGE_PENALTY = 1e-5
_INDEX_BOUNDS = (1.0, 20.0)


def features(columns: Sequence[Column]) -> Column:
    return array_to_vector(array(*(column.cast("double") for column in columns))).alias(
        "features"
    )


def clip_index(index: Column) -> Column:
    """Clip the congestion index to a realistic range, so that an outlier cannot dominate a fit."""
    return clamp(index.cast("double"), *_INDEX_BOUNDS)


def save_model(warehouse: Warehouse, name: str, model: Model) -> str:
    """Save a new timestamped version of a model, and return the path to pass to its class's ``load``."""
    path = f"{warehouse.root}/models/{name}/{datetime.now():%Y%m%dT%H%M%S%f}"
    model.save(path)
    return path
