"""The common model interface."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame

from shelfkin.sources.storage import Folder


class Model(ABC):
    """Base class for models. Subclasses must be dataclasses."""

    kind: ClassVar[str]
    """The type identifier stored with saved models of this class."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""

    def write(self, folder: Folder) -> dict[str, Any]:
        """Write large artifacts to ``folder`` and return the remaining state as plain values (default: all fields)."""
        return asdict(self)

    @classmethod
    def read(cls, folder: Folder, state: dict[str, Any]) -> Self:
        """Restore a model from the artifacts and state produced by :meth:`write`."""
        return cls(**state)
