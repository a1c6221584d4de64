"""Resumable end-to-end pipeline, from search result pages to scored requests."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.learners.catalog import Candidate
from resaleworks.operators import scoring
from resaleworks.operators.cleaning import CleaningRules
from resaleworks.plans.clean import MODELING_TABLE, clean_harvest
from resaleworks.plans.harvest import harvest
from resaleworks.plans.score import ANSWERS, screen
from resaleworks.plans.train import train_one
from resaleworks.schemas import TARGETS
from resaleworks.sources import documents
from resaleworks.sources.models import ModelSet
from resaleworks.sources.snapshots import read_snapshots
from resaleworks.sources.tables import read_modeling_table, read_output, replace_table

log = logging.getLogger(__name__)

STAGES = ("harvest", "clean", "train", "score")


@dataclass(frozen=True)
class PricingPipeline:
    """A pipeline whose stages share only the files in `folder`, so each can run separately.

    Each finished stage writes a completion marker to `receipts/` with its own run ID and those of
    its upstream stages. Rerunning a stage therefore invalidates all downstream stages without
    deleting anything.
    """

    responses: DataFrame
    requests: DataFrame
    folder: str
    rules: CleaningRules

    @property
    def _spark(self) -> SparkSession:
        return self.responses.sparkSession

    def run(self) -> DataFrame:
        """Run all unfinished stages and return the predictions."""
        for stage in STAGES:
            if self.is_finished(stage):
                log.info("Stage %s is finished already.", stage)
            else:
                self.run_stage(stage)
        return read_output(self._spark, self.folder, ANSWERS)

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already finished. The previous stage must be finished."""
        upstream = STAGES[: STAGES.index(stage)]
        if upstream and not self.is_finished(upstream[-1]):
            raise RuntimeError(
                f"Stage {stage} needs stage {upstream[-1]} to be finished first."
            )
        documents.write_text(self._spark, self._receipt_path(stage), "")
        handlers = {
            "harvest": self._harvest,
            "clean": self._clean,
            "train": self._train,
            "score": self._score,
        }
        handlers[stage]()
        run_ids = [*(self._receipt(upstream[-1]) if upstream else []), uuid.uuid4().hex]
        documents.write_text(self._spark, self._receipt_path(stage), "\n".join(run_ids))

    def is_finished(self, stage: str) -> bool:
        """Return whether a stage completed using the current output of all upstream stages."""
        *upstream_markers, run_ids = [
            self._receipt(name) for name in STAGES[: STAGES.index(stage) + 1]
        ]
        is_complete = len(run_ids) == len(upstream_markers) + 1
        return is_complete and all(
            run_ids[:n] == marker for n, marker in enumerate(upstream_markers, start=1)
        )

    def _receipt_path(self, stage: str) -> str:
        return f"{self.folder}/receipts/{stage}.txt"

    def _receipt(self, stage: str) -> list[str]:
        path = self._receipt_path(stage)
        if not documents.exists(self._spark, path):
            return []
        return documents.read_text(self._spark, path).split()

    def _harvest(self) -> None:
        harvest(self.responses, self.folder, self.rules.vocabulary, mode="sold")

    def _clean(self) -> None:
        clean_harvest(read_snapshots(self._spark, self.folder), self.folder, self.rules)

    def _train(self) -> None:
        sales = read_modeling_table(self._spark, f"{self.folder}/{MODELING_TABLE}")
        models = train_one(
            sales, Candidate.of("ridge"), self.rules.as_of.date(), with_bands=False
        )
        models.save(self._spark, f"{self.folder}/models")

    def _score(self) -> None:
        models = ModelSet.load(self._spark, f"{self.folder}/models", allow_empty=True)
        requests = screen(self.requests, self.folder, self.rules.vocabulary).filter(
            "accepted"
        )
        for target in TARGETS:
            point_estimate = {
                scoring.point_column(target): scoring.dollars(F.col("score"))
            }
            requests = (
                models.score(requests, target).withColumns(point_estimate).drop("score")
            )
        train_counts = [
            F.lit(models.details(target).get("n_train", 0))
            .cast("bigint")
            .alias(f"{target}_rows")
            for target in TARGETS
        ]
        predictions = requests.select(
            "request_id", *map(scoring.point_column, TARGETS), *train_counts
        )
        replace_table(predictions, self.folder, ANSWERS)
