"""Versioned model storage in the warehouse. Saving never overwrites a model that is in use."""

import uuid

from pyspark.ml.util import MLReadable, MLWritable

from ringledger.storage.filesystem import Journal, Location
from ringledger.storage.warehouse import Warehouse


def _model_folder(warehouse: Warehouse, name: str) -> Location:
    return warehouse.location / "models" / name


def save_model(warehouse: Warehouse, name: str, model: MLWritable, **metadata) -> None:
    """Save a model as the latest version of ``name``, with any ``metadata`` needed for scoring."""
    folder = _model_folder(warehouse, name)
    version = f"model-{uuid.uuid4().hex}"
    model.save((folder / version).path)
    Journal(folder / "_versions").append({"folder": version, "notes": metadata})


def load_model(warehouse: Warehouse, name: str, model_class: type[MLReadable]) -> tuple:
    """Return the latest version of the named model and its metadata."""
    folder = _model_folder(warehouse, name)
    if (entry := Journal(folder / "_versions").latest()) is None:
        raise FileNotFoundError(f"no model has been stored at {folder.path}")
    return model_class.load((folder / entry["folder"]).path), entry["notes"]
