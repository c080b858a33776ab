"""Driving behaviour models: next-window speed forecasting and driving style clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.event_time import DAY_S, WINDOW_S, period_index, start_of_period
from cairnway.functions.telemetry import (
    MAX_SPEED_KMH,
    has_usable_speed,
    is_moving,
    is_plausible_speed,
    is_stationary,
)
from cairnway.functions.values import clamp, min_struct, max_struct
from cairnway.operators import regression
from cairnway.sources.scratch import materialize

# K-means restarts with a new seed while the unexplained variance ratio exceeds this threshold,
# for at most MAX_ATTEMPTS runs. The model with the lowest cost is kept.
MAX_UNEXPLAINED_RATIO = 0.45
MAX_ATTEMPTS = 10


def forecast_speed(readings: DataFrame) -> DataFrame:
    """Return the predicted and actual speed for each window of the last UTC day.

    A linear model is trained on earlier days only. Its features include the previous window's first
    and last speeds, whether the vehicle had stopped, and its historical averages. Without training
    data, the last speed is carried forward.
    """
    samples, features = _build_forecast_features(readings)
    samples = materialize(samples)
    windows_per_day = DAY_S // WINDOW_S
    last_window = samples.agg(F.max("window")).first()[0] or 0
    is_holdout = F.col("window") + 1 >= last_window - last_window % windows_per_day
    prediction = regression.fit(samples.where(~is_holdout), features, "actual_speed")
    return samples.where(is_holdout & F.col("actual_speed").isNotNull()).select(
        "vehicle",
        start_of_period(F.col("window") + 1, WINDOW_S).alias("window_start"),
        F.col("mean").alias("previous_speed"),
        "actual_speed",
        clamp(F.coalesce(prediction, "closing"), 0.0, MAX_SPEED_KMH).alias(
            "predicted_speed"
        ),
    )


def _build_forecast_features(readings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one sample per vehicle and window, and the feature column names.

    Features use only readings up to the window's end. The label, ``actual_speed``, is the next
    window's mean speed.
    """
    sort_columns = ("timestamp", "reading_id", "speed")
    windows = (
        readings.where(has_usable_speed())
        .groupBy(period_index("timestamp", WINDOW_S).alias("window"), "vehicle")
        .agg(
            F.avg("speed").alias("mean"),
            F.min("speed").alias("slowest"),
            F.max("speed").alias("fastest"),
            min_struct(*sort_columns)["speed"].alias("opening"),
            max_struct(*sort_columns)["speed"].alias("closing"),
            F.avg(F.when(is_moving(), F.col("speed"))).alias("moving_mean"),
        )
    )
    # Partition size is bounded by the time range, regardless of how often a vehicle reports.
    vehicle_history = Window.partitionBy("vehicle").orderBy("window")
    window, mean = F.col("window"), F.col("mean")
    has_previous_window = F.lag(window).over(vehicle_history) == window - 1
    has_next_window = F.lead(window).over(vehicle_history) == window + 1
    history_features = {
        "mean_before": F.when(
            has_previous_window, F.lag(mean).over(vehicle_history)
        ).otherwise(mean),
        "usual": F.avg(mean).over(vehicle_history),
        "cruising": F.coalesce(F.avg("moving_mean").over(vehicle_history), F.lit(0.0)),
    }
    stopped_flag = is_stationary("closing").cast("double")
    interaction_features = {
        f"halted_{name}": stopped_flag * F.col(name)
        for name in ("mean", *history_features)
    }
    samples = windows.withColumns(
        {
            **history_features,
            "actual_speed": F.when(has_next_window, F.lead(mean).over(vehicle_history)),
        }
    ).withColumns({"halted": stopped_flag, **interaction_features})
    features = [
        "mean",
        "slowest",
        "fastest",
        "opening",
        "closing",
        "halted",
        *history_features,
        *interaction_features,
    ]
    return samples.select("vehicle", "window", "actual_speed", *features), features


def driving_profiles(
    readings: DataFrame, num_profiles: int = 3, min_moving_readings: int = 20
) -> DataFrame:
    """Cluster vehicles by mean moving speed and fraction of stationary readings.

    Runs k-means on the standardised features. Profiles are numbered from slowest to fastest.
    """
    features = ("moving_speed", "standing_share")
    vehicles = materialize(
        readings.where(F.col("vehicle").isNotNull() & is_plausible_speed())
        .groupBy("vehicle")
        .agg(
            F.count_if(is_moving()).alias("moving"),
            F.avg(F.when(is_moving(), F.col("speed"))).alias("moving_speed"),
            (F.count_if(is_stationary()) / F.count("*")).alias("standing_share"),
        )
        .where(F.col("moving") >= min_moving_readings)
        .drop("moving")
    )
    vehicle_count, *moments = vehicles.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return vehicles.withColumn("profile", F.lit(0))

    scaled_features = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(features, moments)
    )
    samples = vehicles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = []
    for seed in range(MAX_ATTEMPTS):
        models.append(KMeans(k=num_profiles, seed=seed, tol=0.01).fit(samples))
        if (
            models[-1].summary.trainingCost
            <= MAX_UNEXPLAINED_RATIO * len(features) * vehicle_count
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    profile_ids = F.lit([sorted(centres).index(centre) for centre in centres])
    return best_model.transform(samples).select(
        *vehicles.columns, F.get(profile_ids, "prediction").alias("profile")
    )
