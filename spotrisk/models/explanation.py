"""Per-feature attribution of a boosted model's risk predictions.

Each split on a row's decision path changes the expected output, and that change is attributed to the split's
feature. Across all trees, these contributions sum exactly to the row's log-odds minus the model's base log-odds.
"""

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.functions.labels import is_alert
from spotrisk.models import fitted_trees
from spotrisk.models.classifier import SpikeModel
from spotrisk.schemas import PRICE_KEY
from spotrisk.session import staged


def explain_spike_risk(features: DataFrame, model_folder: str) -> DataFrame:
    """Return one row per feature for every alert and missed spike of the boosted model in ``model_folder``.

    ``log_odds`` is the feature's contribution, and ``risk_change`` its proportional share of ``risk`` minus
    ``base_risk``. ``position`` ranks an interval's features by descending absolute contribution.
    ``features`` is scored eagerly, and the result reads only a staged copy of the explained intervals.
    """
    model = SpikeModel.load(features.sparkSession, model_folder)
    if not isinstance(model.ensemble, GBTClassificationModel):
        raise TypeError(
            f"Only boosted trees add up to log-odds, and {model_folder} holds another kind of model."
        )
    base_risk = float(
        1 / (1 + np.exp(-np.sum([outputs[0] for _, outputs in model.trees])))
    )

    is_spike = F.col("is_spike") == 1
    outcome = (
        F.when(~is_spike, "false_alarm")
        .when(is_alert(), "caught_spike")
        .otherwise("missed_spike")
    )
    flagged = model.binning.with_bins(
        staged(model.score(features).filter(is_spike | is_alert()))
    )
    attributed = flagged.withColumn(
        "credits", fitted_trees.credits(model.trees, model.binning.bin_columns)
    )

    total = F.aggregate("credits", F.lit(0.0), lambda acc, x: acc + x)
    risk_per_log_odds = F.coalesce(
        F.try_divide(F.col("risk") - base_risk, total),
        F.lit(base_risk * (1 - base_risk)),
    )
    contributions = F.sort_array(F.array(*_feature_contributions(model)))
    scaled = attributed.withColumn("risk_per_credit", risk_per_log_odds)
    return scaled.select(
        "*", F.posexplode(contributions).alias("rank", "effect")
    ).select(
        *PRICE_KEY,
        outcome.alias("outcome"),
        "risk",
        F.lit(base_risk).alias("base_risk"),
        "effect.feature",
        "effect.value",
        "effect.log_odds",
        (F.col("effect.log_odds") * F.col("risk_per_credit")).alias("risk_change"),
        (F.col("rank") + 1).alias("position"),
    )


def _feature_contributions(model: SpikeModel) -> list[Column]:
    """Build one struct per feature that sorts by descending absolute contribution, then by name."""
    return [
        F.struct(
            (-F.abs(F.col("credits")[index])).alias("weakness"),
            F.lit(name).alias("feature"),
            value.alias("value"),
            F.col("credits")[index].alias("log_odds"),
        )
        for index, (name, value) in enumerate(model.layout.columns().items())
    ]
