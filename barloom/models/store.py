"""Versioned model storage. Each save creates a new version that supersedes older ones only once it is committed."""

from pyspark.sql import SparkSession

from barloom.models.base import Model, ModelNotFound
from barloom.models.linear import LinearModel
from barloom.models.trees import TreeModel
from barloom.sources.journal import CommitLog
from barloom.sources.storage import Location

_MODEL_CLASSES = {
    model_class.kind: model_class for model_class in (LinearModel, TreeModel)
}


class ModelStore:
    """Stores the versions of one model. Each version contains the model and a manifest of its ordered features."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, path)

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [commit.number for commit in self._journal.steps()]

    def publish(
        self,
        model: Model,
        run_id: str | None = None,
        version: int | None = None,
        source: str | None = None,
    ) -> int:
        """Save a model as the next or given version. Without ``version``, republishing the latest run is a no-op.

        ``source`` identifies the external model being imported. If omitted, it is inherited from the latest version.
        """
        if version is None and run_id is not None and self.run_id() == run_id:
            return self._journal.latest()
        lineage = {
            "run_id": run_id,
            "source": source or self._newest_manifest().get("source"),
        }

        def write_version(path: str) -> None:
            model.save(self.spark, f"{path}/model")
            manifest = {"kind": model.kind, "features": model.features, **lineage}
            Location(self.spark, f"{path}/manifest.json").write_json(manifest)

        return self._journal.add("version", write_version, version).number

    def adopt(self, model: Model, source: str) -> None:
        """Import an external model, unless the latest version is already that model or has superseded it."""
        if self._newest_manifest().get("source") != source:
            self.publish(model, source=source)

    def run_id(self) -> str | None:
        """Return the ID of the training run that produced the latest version."""
        return self._newest_manifest().get("run_id")

    def load(self, version: int | None = None) -> Model:
        """Load the latest or given version, using only its saved files."""
        paths = [
            commit.path
            for commit in self._journal.steps()
            if version in (None, commit.number)
        ]
        if not paths:
            raise ModelNotFound(f"No saved model in {self.path}; train one first")
        missing = {"manifest.json", "model"} - set(
            Location(self.spark, paths[-1]).names()
        )
        if missing:
            raise ModelNotFound(f"{paths[-1]} lacks {sorted(missing)}")
        manifest = Location(self.spark, f"{paths[-1]}/manifest.json").read_json()
        model = _MODEL_CLASSES[manifest["kind"]].load(self.spark, f"{paths[-1]}/model")
        if model.features != manifest["features"]:
            raise ModelNotFound(
                f"The model in {paths[-1]} does not take the features that its manifest lists"
            )
        return model

    def _newest_manifest(self) -> dict:
        commits = self._journal.steps()
        return (
            Location(self.spark, f"{commits[-1].path}/manifest.json").read_json()
            if commits
            else {}
        )
