"""Estimate the elevation gain from the road to a hut, for listings where it is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.values import clamp
from cairnway.operators.regression import cross_fit
from cairnway.plans.huts.catalogue import deduplicate_by_id
from cairnway.plans.huts.geography import has_mileage

# Larger values are data entry errors, and are clamped so that they do not distort the model.
MAX_WALK_MILES = 100.0
MAX_ELEVATION_FEET = 30_000.0


def estimate_gain(huts: DataFrame) -> DataFrame:
    """Return ``predicted_gain`` and the stored gain for every hut with an elevation and a mileage.

    Gain increases with mileage, at a rate that depends on the hut's elevation. Huts with equal
    elevation and mileage share a fold, so neither a hut's own gain nor that of a duplicate listing
    leaks into its prediction, and the error on huts with a known gain is out-of-sample.
    """
    miles = clamp("mileage_one_way", 0.0, MAX_WALK_MILES)
    elevation = clamp("elevation", 0.0, MAX_ELEVATION_FEET)
    features = {
        "miles": miles,
        "root_miles": F.sqrt(miles),
        "height": elevation,
        "miles_by_height": miles * elevation,
    }
    features_df = huts.where(
        F.col("elevation").isNotNull() & has_mileage()
    ).withColumns(features)
    huts = deduplicate_by_id(features_df, "elevation_gain", *features)
    prediction = cross_fit(
        huts, list(features), "elevation_gain", F.struct("miles", "height")
    )
    return huts.select(
        "hut_id",
        "elevation_gain",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_gain"),
    )
