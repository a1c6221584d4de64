"""Save and load trained models, stored as one subdirectory per target plus `metadata.json`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from resaleworks.learners.base import Model
from resaleworks.learners.boosted import BoostedModel
from resaleworks.learners.forest import ForestModel
from resaleworks.learners.network import NetworkModel
from resaleworks.learners.ridge import LinearModel
from resaleworks.operators.features import FittedPreprocessor
from resaleworks.runtime import run_concurrently
from resaleworks.schemas import TARGETS
from resaleworks.sources import documents, versions
from resaleworks.sources.releases import METADATA_FILE, SERVING_FILE

_MODEL_CLASSES = {
    cls.family: cls for cls in (LinearModel, BoostedModel, ForestModel, NetworkModel)
}


@dataclass(frozen=True)
class ModelSet:
    """Trained models keyed by target, with the metadata of their training run."""

    models: Mapping[str, Model]
    metadata: Mapping

    def details(self, target: str) -> Mapping:
        """Return the target's metadata, or an empty mapping if it has none."""
        return self.metadata.get("targets", {}).get(target, {})

    def score(self, df: DataFrame, target: str) -> DataFrame:
        """Add a `score` column from the target's model, or null if the target has no model."""
        model = self.models.get(target)
        return (
            model.transform(df)
            if model
            else df.selectExpr("*", "double(NULL) AS score")
        )

    def save(
        self, spark: SparkSession, folder: str, serving: Mapping | None = None
    ) -> None:
        """Write the model set and optional serving document as a new version in `folder`.

        The version is committed only after all files are written, so readers never mix two sets.
        """
        version_path = versions.next_version_path(spark, folder)

        def save_model(target: str) -> None:
            model = self.models[target]
            regressor = model.save(spark, f"{version_path}/{target}")
            document = {
                "family": model.family,
                "prep": asdict(model.prep),
                "regressor": regressor,
            }
            documents.write_json(spark, f"{version_path}/{target}/model.json", document)

        run_concurrently(spark, save_model, self.models)
        documents.write_json(spark, f"{version_path}/{METADATA_FILE}", self.metadata)
        if serving is not None:
            documents.write_json(spark, f"{version_path}/{SERVING_FILE}", serving)
        versions.mark_complete(spark, version_path)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, allow_empty: bool = False
    ) -> ModelSet:
        """Load the current model set from `folder`, tolerating a missing target or metadata."""
        folder = versions.current_version_path(spark, folder)

        def read_json_if_exists(name: str) -> dict | None:
            path = f"{folder}/{name}"
            return (
                documents.read_json(spark, path)
                if documents.exists(spark, path)
                else None
            )

        def load_model(target: str) -> Model | None:
            spec = read_json_if_exists(f"{target}/model.json")
            return spec and _MODEL_CLASSES[spec["family"]].load(
                spark,
                f"{folder}/{target}",
                FittedPreprocessor(**spec["prep"]),
                spec["regressor"],
            )

        loaded = zip(TARGETS, run_concurrently(spark, load_model, TARGETS))
        models = {target: model for target, model in loaded if model}
        if not models and not allow_empty:
            raise FileNotFoundError(
                f"There is no saved model in {folder}; train some first."
            )
        return cls(models, read_json_if_exists(METADATA_FILE) or {})
