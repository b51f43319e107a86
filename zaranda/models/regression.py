"""Linear regression of yield on growing-season weather (January to March)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.operators.weather import aggregate_daily_weather
from zaranda.operators.yields import yearly_mean_yield_by_lot
from zaranda.sources.workspace import materialize

SEASON_MONTHS = ("01", "02", "03")
MIN_SEASON_DAYS = 60

# Relative tolerance for floating-point error when detecting constant or collinear features.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class WeatherFit:
    """Least-squares fit of yield on mean rainfall and mean temperature.

    If the solution is not ``unique``, the slopes are 0 and the intercept is the mean yield.
    """

    n_examples: int
    unique: bool
    intercept: float | None
    rain_slope: float = 0.0
    temperature_slope: float = 0.0

    def predict(self) -> Column:
        """Return the predicted yield for each row of :func:`build_season_features`."""
        weather_effect = (
            F.col("rain") * self.rain_slope
            + F.col("temperature") * self.temperature_slope
        )
        return weather_effect + F.lit(self.intercept)


def build_season_features(
    landed_yields: DataFrame, landed_weather: DataFrame
) -> DataFrame:
    """Build weather features per lot and ``year``, with ``rinde_mean`` where available.

    Seasons with fewer than ``MIN_SEASON_DAYS`` days of weather data are excluded.
    """
    season_weather = landed_weather.filter(
        F.substring("fecha", 6, 2).isin(*SEASON_MONTHS)
    )
    features = (
        aggregate_daily_weather(season_weather)
        .groupBy("lote_id", F.year("fecha").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("precipitacion").alias("rain"),
            F.avg("temperatura").alias("temperature"),
        )
        .filter(F.col("n_days") >= MIN_SEASON_DAYS)
    )
    return materialize(
        features.join(
            yearly_mean_yield_by_lot(landed_yields), ["lote_id", "year"], "left"
        )
    )


def fit_weather_regression(training_df: DataFrame) -> WeatherFit:
    """Fit the regression in one aggregation, using centred moments for numerical stability."""
    (
        n,
        mean_rain,
        mean_temp,
        mean_yield,
        var_rain,
        var_temp,
        cov_rain_temp,
        cov_rain_yield,
        cov_temp_yield,
    ) = training_df.agg(
        F.count("*"),
        F.avg("rain"),
        F.avg("temperature"),
        F.avg("rinde_mean"),
        F.var_pop("rain"),
        F.var_pop("temperature"),
        F.covar_pop("rain", "temperature"),
        F.covar_pop("rain", "rinde_mean"),
        F.covar_pop("temperature", "rinde_mean"),
    ).first()
    if (
        n < 3
        or var_rain <= (_ROUNDING_TOLERANCE * mean_rain) ** 2
        or var_temp <= (_ROUNDING_TOLERANCE * mean_temp) ** 2
    ):
        return WeatherFit(n, False, mean_yield)
    determinant = var_rain * var_temp - cov_rain_temp**2
    if determinant <= _ROUNDING_TOLERANCE * var_rain * var_temp:
        return WeatherFit(n, False, mean_yield)
    rain_slope = (
        cov_rain_yield * var_temp - cov_temp_yield * cov_rain_temp
    ) / determinant
    temp_slope = (
        cov_temp_yield * var_rain - cov_rain_yield * cov_rain_temp
    ) / determinant
    return WeatherFit(
        n,
        True,
        mean_yield - rain_slope * mean_rain - temp_slope * mean_temp,
        rain_slope,
        temp_slope,
    )


def root_mean_squared_error(predicted: Column, actual: Column) -> Column:
    """Return the RMSE over rows where both values are non-null."""
    return F.sqrt(F.avg((predicted - actual) ** 2))


def weather_regression(features: DataFrame) -> DataFrame:
    """Fit on all rows that have a yield and return one row with the coefficients and RMSE.

    The coefficients and RMSE are null if the solution is not unique.
    """
    training_df = features.dropna(subset="rinde_mean")
    fit = fit_weather_regression(training_df)
    summary_cols = {
        "intercept": F.lit(fit.intercept),
        "rain_slope": F.lit(fit.rain_slope),
        "temperature_slope": F.lit(fit.temperature_slope),
        "rmse": root_mean_squared_error(fit.predict(), F.col("rinde_mean")),
    }
    return training_df.agg(
        F.count("*").alias("n_examples"),
        *(
            F.when(F.lit(fit.unique), v).cast("double").alias(name)
            for name, v in summary_cols.items()
        ),
    )
