"""Per-region live spike models, all fitted in a single aggregation.

Each model uses linear discriminant analysis (LDA), which needs only the class means and covariances of the
features. These are ordinary Spark aggregates, so no rows are collected and the fit scales to millions of regions.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.labels import flag, is_alert
from spotrisk.models.encoding import Layout
from spotrisk.models.feature_sets import LIVE
from spotrisk.operators.keyed import join_lookup

# Every category is one-hot encoded. A category absent from a region has zero variance there, so it gets zero weight.
LAYOUT = Layout(
    list(LIVE.numeric),
    {"day_type": ["weekday", "weekend"], "season": sorted(market.SEASON_MONTHS)},
)
# Prices are transformed with asinh(price / PRICE_SCALE): near linear at typical levels, logarithmic in the tails.
PRICE_INPUTS = ("rrp_prev_interval", "rrp_rolling_1hr")
PRICE_SCALE = 100
# Regularisation: the fraction of each feature's total variance added to its within-class variance.
SHRINKAGE = 0.05


def fit_regional_models(train_df: DataFrame) -> DataFrame:
    """Return one row per region with its training counts and model. Model fields are null if a class is missing.

    Demand is the only feature that may be null in ``train_df``. It is imputed with the region's mean demand.
    """
    terms = [
        F.lit(1.0),
        *(F.zeroifnull(value) for value in _input_columns()),
        flag(F.col("total_demand").isNull()),
    ]
    term_names = [f"x{index}" for index in range(len(terms))]
    moments_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(term_names, 2)
    )
    class_moments = (
        train_df.select("region", "is_spike", *terms)
        .toDF("region", "is_spike", *term_names)
        .groupBy("region", "is_spike")
        .agg(
            F.count("*").alias("rows"), F.expr(f"array({moments_sql})").alias("moments")
        )
    )
    fit_udf = F.udf(
        _fit_linear_discriminant,
        "centre array<double>, weights array<double>",
        useArrow=True,
    )
    return class_moments.groupBy("region").agg(
        F.sum("rows").alias("train_rows"),
        F.sum(F.col("rows") * F.col("is_spike")).alias("train_spikes"),
        F.lit(LAYOUT.names).alias("inputs"),
        fit_udf(
            *(
                F.max(F.when(F.col("is_spike") == label, F.col("moments")))
                for label in (0, 1)
            )
        ).alias("model"),
    )


def regions_without_model(regions: DataFrame, models: DataFrame) -> DataFrame:
    """Return the ``regions`` that have no fitted model, each with a ``reason``."""
    reason = (
        F.when(F.col("train_rows").isNull(), "no_training_rows")
        .when(F.col("train_spikes") == 0, "no_spikes")
        .when(F.col("train_spikes") == F.col("train_rows"), "only_spikes")
    )
    return (
        regions.join(models, "region", "left")
        .select("region", reason.alias("reason"))
        .dropna()
    )


def score_by_region(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``train_rows``, ``risk`` and ``predicted``, dropping rows whose region has no model."""
    fitted_models = models.filter(F.col("model.weights").isNotNull()).select(
        "region", "train_rows", "model.*"
    )
    # A null feature contributes zero, which is equivalent to imputing the midpoint of the two class means.
    log_odds = sum(
        F.zeroifnull((value - F.col("centre")[index]) * F.col("weights")[index])
        for index, value in enumerate(_input_columns())
    )
    return (
        join_lookup(features, fitted_models, "region", spread_by="settlement_date")
        .withColumn("risk", 1 / (1 + F.exp(-log_odds)))
        .withColumn("predicted", flag(is_alert()))
        .drop("centre", "weights")
    )


def _input_columns() -> list[Column]:
    columns = LAYOUT.columns().items()
    return [
        F.asinh(value / PRICE_SCALE) if name in PRICE_INPUTS else value
        for name, value in columns
    ]


def _fit_linear_discriminant(quiet_moments, spike_moments) -> tuple:
    """Return the centre and weights that map a region's features to log-odds, assuming equal class priors.

    Each argument is the upper triangle of one class's Gram matrix over (1, features, missing-demand indicator).
    """
    if quiet_moments is None or spike_moments is None:
        return None, None
    num_terms = len(LAYOUT.names) + 2
    gram = np.zeros((2, num_terms, num_terms))
    row_idx, col_idx = np.triu_indices(num_terms)
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = [
        quiet_moments,
        spike_moments,
    ]

    totals = gram.sum(axis=0)[0]
    demand_idx = 1 + LAYOUT.names.index("total_demand")
    imputation_matrix = np.eye(num_terms - 1, num_terms)
    imputation_matrix[demand_idx, -1] = totals[demand_idx] / max(
        totals[0] - totals[-1], 1
    )
    moments = imputation_matrix @ (gram / gram[:, :1, :1]) @ imputation_matrix.T

    means = moments[:, 0, 1:]
    within_cov = (moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]).mean(
        axis=0
    )
    mean_diff = means[1] - means[0]
    centre = means.mean(axis=0)
    # The last term dominates floating-point error, so a constant feature gets no weight.
    ridge = SHRINKAGE * (within_cov.diagonal() + mean_diff**2 / 4) + 1e-9 * (
        1 + centre**2
    )
    return (
        centre.tolist(),
        np.linalg.solve(within_cov + np.diag(ridge), mean_diff).tolist(),
    )
