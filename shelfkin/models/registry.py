"""A model registry that tracks numbered versions and the version deployed to each environment."""

from __future__ import annotations

import re
import uuid
from typing import Any

from shelfkin.models.packaging import PackagedModel, load_model
from shelfkin.sources.storage import CommitLog
from shelfkin.sources.tables import Warehouse

# Maps each environment to the registry stage it loads its model from.
ENVIRONMENT_STAGES = {"dev": "Staging", "staging": "Staging", "prod": "Production"}
ARCHIVED = "Archived"
# Note topic under which validation results are recorded.
VALIDATION = "validation"


class ValidationError(RuntimeError):
    """Raised when a model version has failed validation in ``enabled`` mode."""


def get_stage(environment: str) -> str:
    if environment not in ENVIRONMENT_STAGES:
        raise ValueError(
            f"Unknown environment {environment!r}; choose from {tuple(ENVIRONMENT_STAGES)}"
        )
    return ENVIRONMENT_STAGES[environment]


class ModelVersions:
    """Manages the registered versions of a named model in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str):
        if not name:
            raise ValueError("A model name must not be empty")
        self.name = name
        self._spark = warehouse.spark
        folder = (
            name
            if re.fullmatch(r"[A-Za-z0-9][\w.-]*", name)
            else f"~{uuid.uuid5(uuid.NAMESPACE_URL, name).hex}"
        )
        self._root = f"{warehouse.root}/registered-models/{folder}"
        self._versions = CommitLog(self._spark, f"{self._root}/versions")
        self._stages = CommitLog(self._spark, f"{self._root}/stages")

    def register(self, model: PackagedModel) -> int:
        """Save a model and return its new version number, which is assigned only after the save succeeds."""
        folder = f"files/{uuid.uuid4().hex}"
        model.save(self._spark, f"{self._root}/{folder}")
        return self._versions.add({"folder": folder})

    def numbers(self) -> list[int]:
        return list(range(1, len(self._versions) + 1))

    def location(self, version: int) -> str:
        if version not in self.numbers():
            raise LookupError(f"Model {self.name} has no version {version}")
        return f"{self._root}/{self._versions.entry(version)['folder']}"

    def load(self, version: int) -> PackagedModel:
        return load_model(self._spark, self.location(version))

    def stages(self) -> dict[int, str]:
        """Return the current stage of every version that has ever been deployed."""
        return {
            int(version): stage for version, stage in self._stages.latest()[1].items()
        }

    def deploy(self, version: int, environment: str) -> None:
        """Transition a version to the environment's stage and archive the version it replaces.

        Raises :class:`ValidationError` if the version's latest validation in ``enabled`` mode failed.
        """
        target_stage = get_stage(environment)
        if self.latest_note(version, VALIDATION).get("blocked"):
            raise ValidationError(
                f"Version {version} of model {self.name} has failed validation"
            )
        last_commit, current_stages = self._stages.latest()
        updated_stages = {
            v: ARCHIVED if stage == target_stage else stage
            for v, stage in current_stages.items()
        }
        self._stages.add(
            {**updated_stages, str(version): target_stage}, after=last_commit
        )

    def deployed(self, environment: str) -> int:
        """Return the highest version in the environment's stage."""
        target_stage = get_stage(environment)
        candidates = [
            version for version, stage in self.stages().items() if stage == target_stage
        ]
        if not candidates:
            raise LookupError(
                f"No version of model {self.name} is deployed for {environment}"
            )
        return max(candidates)

    def note(self, version: int, topic: str, content: dict[str, Any]) -> None:
        """Record metadata for a version, such as metrics or a validation result."""
        CommitLog(self._spark, f"{self.location(version)}/notes/{topic}").add(content)

    def latest_note(self, version: int, topic: str) -> dict[str, Any]:
        return CommitLog(
            self._spark, f"{self.location(version)}/notes/{topic}"
        ).latest()[1]
