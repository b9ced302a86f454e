"""Calibrate class-weighted risk scores into probabilities that match observed spike rates."""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.functions.labels import flag, is_alert
from spotrisk.models.classifier import SpikeModel
from spotrisk.session import staged_briefly
from spotrisk.sources import folders


@dataclass(frozen=True)
class Calibration:
    """A monotonic step function that maps raw risks from ``starts[i]`` up to the next start to ``risks[i]``.

    Raw risks below the first start map to the first step. With no steps, risks are left unchanged.
    """

    starts: list[float]
    risks: list[float]

    @classmethod
    def fit(cls, scored: DataFrame) -> "Calibration":
        """Fit a least-squares isotonic regression of ``is_spike`` on ``risk`` over all rows.

        Rows are aggregated by distinct risk, and MLlib pools each range of risks in its own task. Only the pools
        are collected to the driver, and their number grows with roughly the cube root of the row count.
        """
        spike_rates = scored.groupBy("risk").agg(
            F.avg("is_spike").alias("rate"), F.count("*").alias("rows")
        )
        with staged_briefly(spike_rates) as staged_rates:
            if staged_rates.isEmpty():
                return cls([], [])
            model = IsotonicRegression(
                featuresCol="risk", labelCol="rate", weightCol="rows"
            ).fit(staged_rates)
        risks, first_indices = np.unique(model.predictions.toArray(), return_index=True)
        return cls(model.boundaries.toArray()[first_indices].tolist(), risks.tolist())

    def apply(self, scored: DataFrame) -> DataFrame:
        """Calibrate ``risk``, keeping the original value as ``raw_risk``."""
        scored = scored.withColumn("raw_risk", F.col("risk"))
        if not self.starts:
            return scored
        # MLlib's isotonic model would interpolate between steps and report rates that were never observed.
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.starts, math.inf],
            inputCol="raw_risk",
            outputCol="_step",
        )
        risks = F.from_json(
            F.lit(json.dumps([self.risks[0], *self.risks])), "array<double>"
        )
        return (
            bucketizer.transform(scored)
            .withColumn("risk", risks[F.col("_step").cast("int")])
            .drop("_step")
        )


@dataclass(frozen=True)
class CalibratedModel:
    """A spike model with its calibration. It can be used for scoring wherever the uncalibrated model can."""

    model: SpikeModel
    calibration: Calibration

    @classmethod
    def fit(cls, model: SpikeModel, holdout_df: DataFrame) -> "CalibratedModel":
        """Calibrate on feature rows that ``model`` was not trained on."""
        return cls(model, Calibration.fit(model.score(holdout_df)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CalibratedModel":
        folders.recover_replacement(spark, folder)
        params = folders.read_json(spark, f"{folder}/calibration.json")
        return cls(SpikeModel.load(spark, folder), Calibration(**params))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees, feature layout and calibration together, overwriting ``folder``."""
        with folders.published(spark, folder, replace=True) as staging:
            self.model.save(spark, staging)
            folders.write_json(
                spark, f"{staging}/calibration.json", asdict(self.calibration)
            )

    def score(self, features: DataFrame) -> DataFrame:
        """Add the model's ``raw_risk``, the calibrated ``risk``, and the ``predicted`` label derived from ``risk``."""
        return self.calibration.apply(self.model.score(features)).withColumn(
            "predicted", flag(is_alert())
        )
