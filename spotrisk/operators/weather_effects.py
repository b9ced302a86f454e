"""Statistics relating temperature to price and demand. Inputs are price rows with a ``temperature_2m`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.labels import demand_bucket, spike_label
from spotrisk.functions.measures import (
    correlation,
    mean,
    divide_or_null,
    is_non_constant,
)


def correlations(intervals: DataFrame) -> DataFrame:
    """Compute pairwise correlations between demand, price and temperature for each region."""
    return intervals.groupBy("region").agg(
        F.count("*").alias("row_count"),
        correlation("total_demand", "rrp").alias("demand_price"),
        correlation("temperature_2m", "rrp").alias("temperature_price"),
        correlation("temperature_2m", "total_demand").alias("temperature_demand"),
    )


def temperature_response(intervals: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute the spike rate and mean price by temperature band and demand bucket."""
    band_start = (
        F.floor(F.col("temperature_2m").cast("double") / band_width) * band_width
    ).cast("int")
    return (
        intervals.dropna(subset="temperature_2m")
        .groupBy(band_start.alias("band_start"), demand_bucket().alias("demand_bucket"))
        .agg(
            F.count("*").alias("interval_count"),
            F.avg(spike_label()).alias("spike_rate"),
            mean("rrp").alias("avg_price"),
        )
    )


def demand_temperature_fit(
    intervals: DataFrame, base_temperature: int = market.COMFORT_TEMPERATURE
) -> DataFrame:
    """Fit a least-squares regression of demand on heating and cooling degrees for each region.

    The covariances are computed in one aggregation and the two normal equations are solved in closed form.
    A unique solution requires at least three distinct temperatures, spanning both sides of ``base_temperature``.
    """
    temp_delta = (F.col("temperature_2m") - base_temperature).cast("double")
    demand = F.col("total_demand").cast("double")
    heating = F.greatest(-temp_delta, F.lit(0.0))
    cooling = F.greatest(temp_delta, F.lit(0.0))
    has_heating_and_cooling = (F.min(temp_delta) < 0) & (F.max(temp_delta) > 0)
    has_third_distinct_temp = (
        is_non_constant(F.when(temp_delta < 0, temp_delta))
        | is_non_constant(F.when(temp_delta > 0, temp_delta))
        | F.bool_or(temp_delta == 0)
    )

    var_heating = F.var_pop(heating)
    var_cooling = F.var_pop(cooling)
    cov_heating_cooling = F.covar_pop(heating, cooling)
    cov_demand_heating = F.covar_pop(demand, heating)
    cov_demand_cooling = F.covar_pop(demand, cooling)
    determinant = F.when(
        has_heating_and_cooling & has_third_distinct_temp,
        var_heating * var_cooling - cov_heating_cooling * cov_heating_cooling,
    )
    heating_slope = divide_or_null(
        cov_demand_heating * var_cooling - cov_demand_cooling * cov_heating_cooling,
        determinant,
    )
    cooling_slope = divide_or_null(
        cov_demand_cooling * var_heating - cov_demand_heating * cov_heating_cooling,
        determinant,
    )
    base_demand = (
        F.avg(demand) - heating_slope * F.avg(heating) - cooling_slope * F.avg(cooling)
    )
    explained_variance = (
        heating_slope * cov_demand_heating + cooling_slope * cov_demand_cooling
    )
    return (
        intervals.dropna(subset=["temperature_2m", "total_demand"])
        .groupBy("region")
        .agg(
            F.count("*").alias("row_count"),
            base_demand.alias("base_demand"),
            heating_slope.alias("heating_slope"),
            cooling_slope.alias("cooling_slope"),
            F.when(
                is_non_constant(demand),
                divide_or_null(explained_variance, F.var_pop(demand)),
            ).alias("r_squared"),
        )
    )
