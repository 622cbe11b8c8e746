"""Packaging of a model, its parameters and its feature lookups in a single folder."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfkin.features.store import FeatureLookup, with_features
from shelfkin.models.adapters import LoggedModel, MllibModel, PythonModel
from shelfkin.models.base import Model
from shelfkin.models.fares import LinearFareModel, TariffModel
from shelfkin.models.word_vectors import WordVectorModel
from shelfkin.sources.storage import Folder
from shelfkin.sources.tables import Warehouse

METADATA_FILE = "model.json"
MODEL_CLASSES = {
    cls.kind: cls
    for cls in (
        WordVectorModel,
        LinearFareModel,
        TariffModel,
        MllibModel,
        PythonModel,
        LoggedModel,
    )
}


@dataclass(frozen=True)
class PackagedModel:
    model: Model
    parameters: Mapping[str, Any] = field(default_factory=dict)
    lookups: Sequence[FeatureLookup] = ()

    def score(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Apply the feature lookups used in training, then predict. The input only needs the lookup keys."""
        return self.model.predict(with_features(warehouse, df, self.lookups))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new folder. Metadata is written last so that a partial save cannot be loaded."""
        folder = Folder(spark, location)
        metadata = {
            "kind": self.model.kind,
            "state": self.model.write(folder),
            "parameters": dict(self.parameters),
            "lookups": [asdict(lookup) for lookup in self.lookups],
        }
        folder.write_text(METADATA_FILE, json.dumps(metadata, indent=1))


def load_model(spark: SparkSession, location: str) -> PackagedModel:
    folder = Folder(spark, location)
    if not folder.exists(METADATA_FILE):
        raise LookupError(f"There is no complete model in {location}")
    metadata = json.loads(folder.read_text(METADATA_FILE))
    model = MODEL_CLASSES[metadata["kind"]].read(folder, metadata["state"])
    return PackagedModel(
        model,
        metadata["parameters"],
        [FeatureLookup(**entry) for entry in metadata["lookups"]],
    )
