"""An interpretable logistic regression baseline for the tree-based spike models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk.models.preparation import class_weights
from spotrisk.session import create_small_dataframe, staged

# Divisor per feature: a coefficient is the change in log-odds per 1000 MW, per 10 degrees, or per flag.
FEATURE_SCALES = {
    "total_demand": 1000,
    "temperature_2m": 10,
    "is_peak_hour": 1,
    "is_temp_extreme": 1,
    "is_known_outage_period": 1,
}


def logistic_coefficients(training: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression and return its intercept and coefficients.

    Minimises the class-balanced mean log loss plus ``l2_penalty`` times the sum of squared coefficients.
    Rows with a missing feature are dropped. The result is empty unless both classes are present.
    """
    scaled_features = F.array(
        *(F.col(name).cast("double") / scale for name, scale in FEATURE_SCALES.items())
    )
    complete_df = staged(training.select("is_spike", *FEATURE_SCALES).dropna())
    terms = []
    if complete_df.select("is_spike").distinct().count() == 2:
        estimator = LogisticRegression(
            labelCol="is_spike",
            weightCol="weight",
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=1000,
            tol=1e-12,
        )
        model = estimator.fit(
            class_weights(complete_df).withColumn(
                "features", array_to_vector(scaled_features)
            )
        )
        terms = [
            ("intercept", model.intercept),
            *zip(FEATURE_SCALES, model.coefficients.toArray().tolist()),
        ]
    return create_small_dataframe(
        training.sparkSession, terms, "term string, coefficient double"
    )
