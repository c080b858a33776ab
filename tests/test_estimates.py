"""Test sketches against exact results and models against held-out data."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairnway.operators import regression
from cairnway.operators.frequent import frequent_items
from cairnway.plans.gps.activity import ActivitySummaries
from cairnway.plans.huts.gain import estimate_gain
from cairnway.plans.speed import models
from cairnway.plans.sql import HAS_VEHICLE_AND_TIMESTAMP
from cairnway.plans.tracks import drive_times
from tests import awkward
from tests.support import (
    INF,
    NAN,
    QUERIES,
    SQL_BY_QUERY,
    assert_rows,
    timestamp_at,
    metres_to_degrees,
    huts,
    limits,
    make_reading,
    readings,
    rows,
    run_sql,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_published_messages_match_normalised_readings(spark, data_dir):
    def format_timestamp(timestamp: datetime | None) -> str | None:
        return timestamp and timestamp.isoformat(timespec="milliseconds")

    published_df = QUERIES["gps_publish"](spark, data_dir)
    expected = [
        (*row[1:6], format_timestamp(row[6]))
        for row in rows(run_sql(data_dir, SQL_BY_QUERY["gps_normalize"]))
    ]
    assert_rows(published_df.drop("key", "value"), expected, within=0)
    for key, value, vehicle, *_, timestamp in rows(published_df):
        event = json.loads(value)
        assert (key, event["vehicle"], event["timestamp"], len(event)) == (
            None,
            vehicle,
            timestamp,
            6,
        )


def test_approx_active_vehicles_are_close_to_exact_counts(spark, data_dir):
    vehicles_by_period = defaultdict(list)
    valid_readings_sql = (
        f"SELECT vehicle, timestamp FROM gps_readings WHERE {HAS_VEHICLE_AND_TIMESTAMP}"
    )
    for vehicle, timestamp in rows(run_sql(data_dir, valid_readings_sql)):
        hour = timestamp.replace(minute=0, second=0, microsecond=0)
        for period in [("hour", hour), ("day", hour.replace(hour=0)), ("all", None)]:
            vehicles_by_period[period].append(vehicle)
    actual = rows(QUERIES["approx_active_vehicles"](spark, data_dir))
    assert len(actual) == len(vehicles_by_period)
    for grain, start, count, estimate in actual:
        exact_count = len(set(vehicles_by_period[grain, start]))
        assert count == len(vehicles_by_period[grain, start]) and abs(
            estimate - exact_count
        ) <= max(2, 0.05 * exact_count)


def test_large_fleet_sketches_are_compact_and_mergeable(spark, tmp_path):
    fleet_df = spark.range(600_000).selectExpr(
        "string(id % 250000) AS vehicle",
        "timestamp_seconds(id div 200000 * 3600) AS timestamp",
    )
    summaries = ActivitySummaries(spark, str(tmp_path))
    summaries.summarise(fleet_df)
    assert (
        summaries.table.read().agg(F.max(F.octet_length("sketch"))).first()[0] < 20_000
    )
    estimates = [row[3] for row in rows(summaries.active_vehicles())]
    assert estimates == pytest.approx([250_000] * 2 + [200_000] * 3, rel=0.03)


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    speeds_by_group = defaultdict(list)
    moving_readings_sql = (
        "FROM gps_readings SELECT speed, vehicle WHERE speed BETWEEN 2 AND 300"
    )
    for speed, vehicle in rows(
        run_sql(data_dir, f"{moving_readings_sql} AND vehicle NOTNULL")
    ):
        speeds_by_group["vehicle", vehicle].append(speed)
        speeds_by_group["fleet", None].append(speed)
    actual = rows(QUERIES["approx_speed_quantiles"](spark, data_dir))
    assert len(actual) == len(speeds_by_group)
    for scope, vehicle, count, *estimates in actual:
        speeds = sorted(speeds_by_group[scope, vehicle])
        assert count == len(speeds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert speeds[min_rank - 1] <= estimate <= speeds[max_rank - 1]


def test_busy_cells_include_frequent_and_exclude_infrequent_cells(spark, data_dir):
    grid = rows(run_sql(data_dir, SQL_BY_QUERY["traffic_grid"]))
    exact_counts = {
        (lat, lon): fixes for zoom, lat, lon, fixes, *_ in grid if zoom == 1000
    }
    total = sum(exact_counts.values())
    actual = rows(QUERIES["approx_busy_cells"](spark, data_dir))
    assert {row[:2] for row in actual} >= {
        cell for cell, n in exact_counts.items() if n >= total / 1000
    }
    for lat, lon, estimate, total_fixes in actual:
        assert total_fixes == total and exact_counts[lat, lon] >= total / 2000
        assert abs(estimate - exact_counts[lat, lon]) <= total / 2000


def test_finds_frequent_items_when_cardinality_exceeds_counter_capacity(spark):
    ids_df = spark.range(60_000, numPartitions=5)
    item = F.expr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN 9999 div (id % 997 + 1) ELSE id END"
    )
    exact_counts = Counter(value for (value,) in rows(ids_df.select(item)))
    with limits(spark, block_rows=700):
        actual = {
            row[0]: row[1:] for row in rows(frequent_items(ids_df, item, 0.02, 0.005))
        }
    assert (
        set(actual)
        >= {value for value, count in exact_counts.items() if count >= 1200}
        > {-1}
    )
    for value, (count, total) in actual.items():
        assert (
            total == 60_000
            and max(900, exact_counts[value] - 300) <= count <= exact_counts[value]
        )


def test_linear_regression_ignores_constant_and_duplicate_features(spark):
    training_df = spark.range(50).selectExpr(
        "id AS a", "id AS copy", "id % 7 AS b", "3.3D AS same"
    )
    training_df = training_df.selectExpr("*", "nullif(2 * a - b + 5, 5) AS y")
    prediction = regression.fit(training_df, ["a", "copy", "b", "same"], "y")
    assert_rows(
        training_df.select("a", prediction),
        [(n, 2.0 * n - n % 7 + 5) for n in range(50)],
        0.001,
    )


def generate_climbs(count: int = 300) -> list[dict]:
    rng = Random(1)
    routes = [(rng.uniform(0, 12), rng.randrange(4000, 12_000)) for _ in range(count)]
    return [
        {
            "mileage_one_way": miles,
            "elevation": elevation,
            "elevation_gain": int(miles * elevation / 30 + rng.gauss(0, 150)),
        }
        for miles, elevation in routes
    ]


def assert_gain_estimates_accurate(estimates_pdf) -> None:
    labelled_pdf = estimates_pdf.dropna()
    assert len(labelled_pdf) >= 200 and estimates_pdf.hut_id.is_unique
    assert estimates_pdf.predicted_gain.between(0, 1e6).all()
    assert (
        rms(labelled_pdf.predicted_gain - labelled_pdf.elevation_gain)
        <= labelled_pdf.elevation_gain.std() / 2
    )


def test_gain_estimates_are_accurate_on_sample_data(spark, data_root):
    assert_gain_estimates_accurate(
        QUERIES["hut_gain_estimate"](spark, f"{data_root}/sf0.01").toPandas()
    )


def test_gain_estimates_handle_outliers_invalid_values_and_duplicates(spark):
    outlier_huts = [
        {"elevation": 2**31 - 1, "mileage_one_way": 1e300},
        {**generate_climbs(1)[0], "elevation": -9},
    ]
    invalid_huts = [
        {"elevation": 1, "mileage_one_way": miles} for miles in (None, NAN, INF, -1.0)
    ]
    huts_df = huts(
        spark,
        *generate_climbs(),
        *outlier_huts,
        *invalid_huts,
        {"mileage_one_way": 1.0},
    )
    estimates_pdf = estimate_gain(huts_df.union(huts_df)).toPandas()
    assert len(estimates_pdf) == 302
    assert_gain_estimates_accurate(estimates_pdf)


def test_gain_estimate_has_no_target_leakage(spark):
    first_hut, *other_huts = generate_climbs(60)
    before = rows(estimate_gain(huts(spark, first_hut, *other_huts)))
    after = rows(
        estimate_gain(huts(spark, {**first_hut, "elevation_gain": 9000}, *other_huts))
    )
    assert after[0][2] == pytest.approx(before[0][2]) and after[1:] != before[1:]


def test_gain_estimate_defaults_to_zero_without_labels(spark):
    unlabelled_df = huts(spark, {"elevation": 9000, "mileage_one_way": 2.0})
    assert rows(estimate_gain(unlabelled_df)) == [(1, None, 0.0)]


def generate_random_walk(vehicle: str, start: int, count: int = 900) -> list[dict]:
    rng = Random(f"{vehicle}{start}")
    speed = 50.0
    records = []
    for step in range(count):
        speed = max(0.0, speed + 0.05 * (50 - speed) + rng.gauss(0, 4))
        records.append(make_reading(vehicle, start + 5 * step, speed=speed))
    return records


def assert_forecasts_beat_baseline(forecasts_pdf) -> None:
    assert (
        len(forecasts_pdf) >= 200 and np.isfinite(forecasts_pdf.predicted_speed).all()
    )
    baseline_rmse = rms(forecasts_pdf.previous_speed - forecasts_pdf.actual_speed)
    assert (
        rms(forecasts_pdf.predicted_speed - forecasts_pdf.actual_speed)
        <= 0.85 * baseline_rmse
    )


def test_forecasts_beat_baseline_on_sample_data(spark, data_root):
    assert_forecasts_beat_baseline(
        QUERIES["speed_forecast"](spark, f"{data_root}/sf0.01").toPandas()
    )


def test_forecasts_cover_all_eligible_windows_of_last_day(spark, data_dir):
    valid_readings_sql = "SELECT * FROM main.gps_readings WHERE speed BETWEEN 0 AND 300 AND vehicle NOTNULL"
    windows = run_sql(
        data_dir,
        f"WITH gps_readings AS ({valid_readings_sql}) FROM ({SQL_BY_QUERY['speed_windows']})",
    )
    mean_by_window_end = {
        (vehicle, end): mean for _, end, vehicle, _, mean in rows(windows)
    }
    last_day = max(row[0] for row in rows(windows)).date()
    expected = [
        (vehicle, start, mean_by_window_end[vehicle, start], mean)
        for start, _, vehicle, _, mean in rows(windows)
        if start.date() == last_day and (vehicle, start) in mean_by_window_end
    ]
    assert_rows(
        QUERIES["speed_forecast"](spark, data_dir).drop("predicted_speed"), expected
    )


def test_forecasts_beat_baseline_without_lookahead(spark):
    valid_readings = [
        r
        for vehicle in "ab"
        for start in (0, SECONDS_PER_DAY - 600)
        for r in generate_random_walk(vehicle, start)
    ]
    invalid_readings = [
        make_reading("a", SECONDS_PER_DAY + 7, speed=speed)
        for speed in (None, NAN, -1.0, 655.35)
    ]
    invalid_readings += [
        make_reading(None, 3 * SECONDS_PER_DAY),
        make_reading("a", None),
    ]
    forecasts_df = models.forecast_speed(
        readings(spark, *valid_readings, *invalid_readings)
    )
    assert_forecasts_beat_baseline(forecasts_df.toPandas())

    cutoff = timestamp_at(SECONDS_PER_DAY + 600)
    altered_readings = [
        {**r, "speed": 250.0} if r["timestamp"] >= cutoff else r for r in valid_readings
    ]
    forecasts_to_cutoff = [
        df.where(F.col("window_start") <= cutoff).drop("actual_speed")
        for df in (
            forecasts_df,
            models.forecast_speed(readings(spark, *altered_readings)),
        )
    ]
    assert_rows(forecasts_to_cutoff[0], rows(forecasts_to_cutoff[1]), within=1e-4)


def test_profiles_explain_most_variance_on_sample_data(spark, data_root):
    profiles_pdf = QUERIES["driving_profiles"](spark, f"{data_root}/sf0.01").toPandas()
    features = profiles_pdf[["moving_speed", "standing_share"]]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    residuals = z_scores - z_scores.groupby(profiles_pdf.profile).transform("mean")
    assert set(profiles_pdf.profile) == {0, 1, 2}
    assert (residuals**2).sum().sum() <= (z_scores**2).sum().sum() / 2


def test_profiles_recover_synthetic_clusters(spark):
    input_rows, expected = [], []
    for profile, (speed, stationary_count) in enumerate(
        [(20.0, 60), (55.0, 0), (110.0, 20)]
    ):
        for n in range(5):
            vehicle, speeds = (
                f"{profile}-{n}",
                [speed + n // 2] * 20 + [1.99] * stationary_count,
            )
            input_rows += [
                make_reading(vehicle, None, speed=s)
                for s in [*speeds, NAN, None, -1.0, 301.0]
            ]
            expected.append(
                (vehicle, speed + n // 2, stationary_count / len(speeds), profile)
            )
    input_rows += [make_reading("rarely moves", 0)] * 19 + [make_reading(None, 0)] * 30
    assert_rows(models.driving_profiles(readings(spark, *input_rows)), expected)


@pytest.mark.parametrize("speeds", [[30.0], [30.0, 30.0], [30.0, 30.0, 90.0]])
def test_profiles_handle_fewer_distinct_points_than_clusters(spark, speeds):
    input_rows = [
        make_reading(str(n), 0, speed=speed) for n, speed in enumerate(speeds)
    ] * 20
    profiles_df = models.driving_profiles(readings(spark, *input_rows)).select(
        "moving_speed", "profile"
    )
    assert rows(profiles_df) == [(speed, int(speed > 30)) for speed in speeds]


def test_drive_time_mae_is_under_half_of_median_baseline(spark, data_root):
    readings_df = spark.read.parquet(f"{data_root}/sf0.1/gps_readings.parquet")
    forecasts_pdf = drive_times.forecast_last_day(readings_df).toPandas()
    drives_pdf = drive_times.detect_drives(readings_df).toPandas()
    median_seconds = drives_pdf.seconds[
        drives_pdf.end_time < forecasts_pdf.start_time.min()
    ].median()
    assert (
        len(forecasts_pdf) > 200 and np.isfinite(forecasts_pdf.predicted_seconds).all()
    )
    mae = (forecasts_pdf.predicted_seconds - forecasts_pdf.actual_seconds).abs().mean()
    assert mae < 0.4 * (median_seconds - forecasts_pdf.actual_seconds).abs().mean()


def test_drive_time_training_excludes_last_day(spark):
    def make_drive(vehicle: str, start: float, seconds: float) -> list[dict]:
        arrival = make_reading(
            vehicle, start + seconds, latitude=40 + metres_to_degrees(900)
        )
        return [make_reading(vehicle, start), arrival]

    def predict_durations(holdout_seconds: float) -> list[tuple]:
        last_day_readings = make_drive(
            "a", SECONDS_PER_DAY, holdout_seconds
        ) + make_drive("new", SECONDS_PER_DAY + 500, holdout_seconds)
        # The end of this drive can only be confirmed with data from the last day.
        midnight_readings = make_drive("late", SECONDS_PER_DAY - 61, holdout_seconds)
        readings_df = readings(
            spark, *make_drive("a", 0, 50), *midnight_readings, *last_day_readings
        )
        return rows(
            drive_times.forecast_last_day(readings_df).select("predicted_seconds")
        )

    assert (
        predict_durations(30)
        == predict_durations(60)
        == [(pytest.approx(50, rel=0.01),)] * 2
    )
