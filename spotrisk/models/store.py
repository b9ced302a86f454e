"""Versioned model storage, with each version tagged by a fingerprint of its training data and settings."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from spotrisk.models.binning import TrainingCells
from spotrisk.models.classifier import Learner, SpikeModel
from spotrisk.session import application_folder
from spotrisk.sources import folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelStore:
    """Stores models under ``<folder>/<name>/<version>-<fingerprint>``. Saved models are never overwritten.

    When ``in_service`` is true, scoring jobs use the latest version of each model.
    """

    spark: SparkSession
    folder: str
    in_service: bool = True

    @classmethod
    def under(cls, spark: SparkSession, out_dir: str | None) -> "ModelStore":
        """Return the store under ``out_dir``. Jobs without one share a store for the lifetime of the application."""
        return cls(
            spark,
            f"{out_dir or application_folder(spark)}/models",
            in_service=bool(out_dir),
        )

    def newest(self, name: str) -> str | None:
        """Return the path of the latest model saved under ``name``, or None if there is none."""
        return max(self._saved(name), default=None)

    def train(
        self, name: str, cells: TrainingCells, learner: Learner, reuse: bool
    ) -> str:
        """Fit and save a model, and return its path.

        With ``reuse``, return an existing model fitted on identical cells and settings instead. If the store
        is ``in_service``, only the latest version can be reused.
        """
        versions = self._saved(name)
        fingerprint_fields = (
            learner,
            cells.binning,
            cells.cells,
            cells.rows,
            cells.spikes,
            cells.checksum,
        )
        fingerprint = hashlib.sha256(repr(fingerprint_fields).encode()).hexdigest()[:16]
        matches = [
            path
            for path in (versions[-1:] if self.in_service else versions)
            if path.endswith(fingerprint)
        ]
        if reuse and matches:
            log.info(
                "Training rows and settings are those of %s, which is used again",
                matches[-1],
            )
            return matches[-1]
        log.info(
            "Fitting %s on %d rows in %d cells: %s",
            name,
            cells.rows,
            cells.cells,
            learner,
        )
        path = f"{self.folder}/{name}/{len(versions) + 1:06d}-{fingerprint}"
        SpikeModel.fit(cells, learner).save(self.spark, path)
        return path

    def _saved(self, name: str) -> list[str]:
        entries = folders.list_names(self.spark, f"{self.folder}/{name}")
        return [
            f"{self.folder}/{name}/{entry}" for entry in entries if entry[0].isdigit()
        ]
