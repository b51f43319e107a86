"""End-of-March yield forecasts for each lot, based on season weather and the lot's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.models.regression import (
    WeatherFit,
    fit_weather_regression,
    root_mean_squared_error,
)
from zaranda.tables import RINDE


def forecast_yields(features_df: DataFrame, year: int) -> DataFrame:
    """Forecast yields for ``year`` with a model trained only on earlier years.

    ``baseline_rinde`` is the weather regression alone. ``predicted_rinde`` adds the lot's random
    effect, estimated from its past residuals, as a proxy for soil and management.
    """
    train_df = features_df.filter(F.col("year") < year).dropna(subset="rinde_mean")
    model = fit_weather_regression(train_df)
    prediction = model.predict() + F.coalesce("advantage", F.lit(0.0))
    (bounds,) = RINDE.ranges
    clamped_prediction = (
        F.when(prediction < bounds.low, bounds.low)
        .when(prediction > bounds.high, bounds.high)
        .otherwise(prediction)
    )
    return (
        features_df.filter(F.col("year") == year)
        .join(_estimate_lot_random_effects(train_df, model), "lote_id", "left")
        .select(
            "lote_id",
            clamped_prediction.alias("predicted_rinde"),
            F.col("rinde_mean").alias("actual_rinde"),
            model.predict().alias("baseline_rinde"),
        )
    )


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the model and baseline RMSE over the harvested lots."""
    actual = F.col("actual_rinde")
    return forecast_df.agg(
        F.count(actual).alias("n_harvested"),
        root_mean_squared_error(F.col("predicted_rinde"), actual).alias("model_rmse"),
        root_mean_squared_error(F.col("baseline_rinde"), actual).alias("baseline_rmse"),
    )


def _estimate_lot_random_effects(train_df: DataFrame, model: WeatherFit) -> DataFrame:
    """Return each lot's mean residual, shrunk towards zero to discount season-to-season noise.

    This is the best linear predictor of a random lot effect, with the within-lot and between-lot
    variances estimated from the residuals. It is 0 if there is no evidence of between-lot variance.
    """
    residual = F.col("rinde_mean") - model.predict()
    lots_df = train_df.groupBy("lote_id").agg(
        F.count("*").alias("n"),
        F.avg(residual).alias("mean"),
        F.var_pop(residual).alias("spread"),
    )
    n, mean = F.col("n"), F.col("mean")
    within_sum_squares = F.sum(n * F.col("spread"))
    within_var, total_var = lots_df.agg(
        F.try_divide(within_sum_squares, F.sum(n - 1)),
        (within_sum_squares + F.sum(n * mean * mean)) / F.sum(n),
    ).first()
    if within_var is None or total_var <= within_var:
        return lots_df.select("lote_id", F.lit(0.0).alias("advantage"))
    return lots_df.select(
        "lote_id",
        (mean * n / (n + within_var / (total_var - within_var))).alias("advantage"),
    )
