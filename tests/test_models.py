"""Tests for model predictions against holdout labels, and for inferred locations against synthetic ground truth."""

import math
import random
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from routepulse.models.route_clusters import PERIODS, cluster_profiles
from routepulse.models.speed_forecast import SpeedForecast
from routepulse.queries import models
from routepulse.queries import shared_sql as sql
from routepulse.queries.operations import TRIP_SUMMARIES_SQL
from tests.builders import at, make_reading, write_exports
from tests.compare import assert_same_rows, run_duckdb

CUTOFF_SQL = f"""(
    SELECT min(h) FROM (
        SELECT h FROM (SELECT DISTINCT date_trunc('hour', vehicle_timestamp) AS h FROM {sql.IDENTIFIED_POSITIONS})
        QUALIFY row_number() OVER (ORDER BY h DESC) <= ceil(count(*) OVER () / 5)))"""

# Labelled examples per model: two key columns, the label, and train/holdout flags based on the cutoff.
EXAMPLES = {
    models.predict_next_delay: f"""
        SELECT vehicle_id, vehicle_timestamp, lead(is_delayed) OVER bus IS TRUE AS next_delayed,
               lead(vehicle_timestamp) OVER bus < {CUTOFF_SQL} AS trains, vehicle_timestamp >= {CUTOFF_SQL} AS held_out
        FROM {sql.IDENTIFIED_POSITIONS} WINDOW bus AS {sql.BY_VEHICLE}
        QUALIFY lead(vehicle_timestamp) OVER bus <= vehicle_timestamp + INTERVAL 900 SECOND""",
    models.forecast_route_speed: f"""
        SELECT *, "hour" < {CUTOFF_SQL} AS trains, "hour" >= {CUTOFF_SQL} AS held_out FROM (
            SELECT route, date_trunc('hour', vehicle_timestamp) AS "hour", {sql.MEDIAN_SPEED} AS median_speed_mph
            FROM {sql.SPEEDS} WHERE route IS NOT NULL GROUP BY ALL HAVING count(derived_speed_mph) >= 5)""",
    models.predict_trip_end: f"""
        SELECT vehicle_id, vehicle_timestamp, date_diff('second', vehicle_timestamp, trip_end) AS remaining_sec,
               trip_end < {CUTOFF_SQL} AS trains, vehicle_timestamp >= {CUTOFF_SQL} AS held_out
        FROM {sql.IDENTIFIED_POSITIONS} JOIN ({TRIP_SUMMARIES_SQL}) USING (vehicle_id, trip_id)
        WHERE finished AND vehicle_timestamp BETWEEN trip_start AND trip_end""",
}

# Per model: the loss function, the constant baseline, and the maximum ratio of model loss to baseline loss.
TARGETS = {
    models.predict_next_delay: (np.square, np.mean, 0.8),
    models.forecast_route_speed: (np.abs, np.mean, 0.85),
    models.predict_trip_end: (np.abs, np.median, 0.7),
}

parametrize_prediction_jobs = pytest.mark.parametrize(
    "job", EXAMPLES, ids=lambda job: job.__name__
)


def run_and_check_predictions(job, spark, data_dir):
    """Run the job and return its result, asserting it has exactly the holdout examples and valid predictions."""
    result = job(spark, data_dir).toArrow()
    examples = run_duckdb(EXAMPLES[job], data_dir)
    assert_same_rows(
        result.select([0, 1, 2]),
        examples.filter(pc.field("held_out")).select([0, 1, 2]),
    )
    upper_bound = 1 if job is models.predict_next_delay else math.inf
    assert all(
        math.isfinite(prediction) and 0 <= prediction <= upper_bound
        for prediction in result[3].to_pylist()
    )
    return result


@parametrize_prediction_jobs
def test_prediction_beats_constant_baseline_without_data_leakage(
    job, spark, exports, tmp_path
):
    result = run_and_check_predictions(job, spark, exports)
    loss, baseline, max_ratio = TARGETS[job]
    train_labels = (
        run_duckdb(EXAMPLES[job], exports).filter(pc.field("trains"))[2].to_numpy()
    )
    labels = result[2].to_numpy().astype(float)
    assert (
        loss(result[3].to_numpy() - labels).mean()
        <= max_ratio * loss(baseline(train_labels) - labels).mean()
    )

    perturb_after = at("03-11 14:00")
    rows = pq.read_table(f"{exports}/vehicle_readings.parquet").to_pylist()
    for row in rows:
        if row["vehicle_timestamp"] and row["vehicle_timestamp"] > perturb_after:
            row.update(
                is_delayed=True, pattern_dist_ft=(row["pattern_dist_ft"] or 0) * 3
            )
    perturbed_result = job(
        spark, write_exports(tmp_path, vehicle_readings=rows)
    ).toArrow()
    is_unperturbed = pc.field(result.column_names[1]) <= perturb_after
    assert result.filter(is_unperturbed).num_rows > 100
    assert_same_rows(
        *(
            table.filter(is_unperturbed).select([0, 1, 3])
            for table in (result, perturbed_result)
        )
    )


@parametrize_prediction_jobs
@pytest.mark.parametrize("data", ["awkward_exports", "empty_exports"])
def test_prediction_handles_edge_case_and_empty_inputs(job, spark, data, request):
    run_and_check_predictions(job, spark, request.getfixturevalue(data))


@parametrize_prediction_jobs
def test_prediction_falls_back_to_default_without_training_data(job, spark, tmp_path):
    rows = [
        make_reading("A", f"08:{5 * step:02}", 1000 * step, trip_id=str(step // 4))
        for step in range(10)
    ]
    assert run_and_check_predictions(
        job, spark, write_exports(tmp_path, vehicle_readings=rows)
    ).num_rows


@pytest.mark.parametrize("data", ["exports", "awkward_exports", "empty_exports"])
def test_routes_are_assigned_to_nearest_centroid(spark, data, request):
    data_dir = request.getfixturevalue(data)
    result = models.cluster_route_profiles(spark, data_dir).toArrow()
    periods = {
        "morning": "h BETWEEN 6 AND 9",
        "midday": "h BETWEEN 10 AND 14",
        "evening": "h BETWEEN 15 AND 18",
    }
    medians = ", ".join(
        f"coalesce(quantile_disc(mph, 0.5) FILTER ({hour_filter}), quantile_disc(mph, 0.5)) AS {name}_mph"
        for name, hour_filter in {**periods, "night": "h NOT BETWEEN 6 AND 18"}.items()
    )
    speeds = f"(SELECT route, hour(vehicle_timestamp) AS h, derived_speed_mph AS mph FROM {sql.SPEEDS})"
    profiles = f"SELECT route, {medians} FROM {speeds} WHERE route IS NOT NULL GROUP BY route HAVING count(mph) >= 30"
    assert_same_rows(result.drop_columns("cluster"), run_duckdb(profiles, data_dir))

    if result.num_rows:
        points = result.to_pandas().set_index("cluster").drop(columns="route")
        centroids = points.groupby("cluster").mean()
        squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(
            axis=2
        )
        assert set(centroids.index) <= {0, 1, 2, 3}
        assert list(centroids.index[squared_distances.argmin(axis=1)]) == list(
            points.index
        )
        assert (
            squared_distances.min(axis=1).sum()
            <= 0.4 * ((points - points.mean()) ** 2).values.sum()
        )


def make_route_fix(
    distance_ft: float, east_ft: float = 0, rng: random.Random | None = None
) -> dict:
    """Build a GPS fix on a route that runs 10,000 feet north from 10° N, 20° E, then 10,000 feet east."""
    north = min(distance_ft, 10_000)
    east = max(distance_ft - 10_000, 0) + east_ft
    if rng:
        north = rng.gauss(north, 20)
        east = rng.gauss(east, 20)
    return {"latitude": 10 + north / 364_800, "longitude": 20 + east / 359_300}


def test_route_shape_inference_tolerates_noise_and_flags_only_real_deviations(
    spark, tmp_path
):
    rng = random.Random(5)
    rows = []
    for bus in range(40):
        for step, distance in enumerate(range(rng.randrange(2000), 20_000, 2000)):
            offset_ft = (
                1500
                if bus == 0 and step in (1, 2)
                else 30_000 if (bus, step) == (1, 3) else 0
            )
            odometer = 15_000 if (bus, step) == (2, 1) else distance
            destination = rng.choice(["Harbour", "HARBOUR "])
            fix = make_route_fix(distance, offset_ft, rng)
            rows.append(
                make_reading(
                    str(bus),
                    f"08:{5 * step:02}",
                    odometer,
                    destination=destination,
                    **fix,
                )
            )
    rows += [
        make_reading(
            "lost", "08:00", 500, destination="Harbour", latitude=0.0, longitude=0.0
        )
    ]
    rows += [
        make_reading(
            "spike", "08:00", math.inf, destination="Harbour", **make_route_fix(500)
        )
    ]

    result = (
        models.infer_route_shapes(spark, write_exports(tmp_path, vehicle_readings=rows))
        .toArrow()
        .to_pylist()
    )
    path = [row for row in result if row["kind"] == "path"]
    assert len(path) >= 44 and {row["direction"] for row in path} == {"HARBOUR"}
    for point in path:
        assert {
            axis: point[axis] for axis in ("latitude", "longitude")
        } == pytest.approx(make_route_fix(point["distance_ft"]), abs=2e-4)
    flagged = {
        (row["kind"], row["vehicle_id"], row["off_from"], row["off_until"])
        for row in result
        if row not in path
    }
    assert flagged == {
        ("detour", "0", at("08:05"), at("08:10")),
        ("stray_fix", "1", at("08:15"), at("08:15")),
    }


ODOMETER_FAULTS = {
    "frozen": lambda rng: 0.0,
    "silent": lambda rng: None,
    "spiked": lambda rng: rng.choice([-5.0, 9e8, rng.uniform(1e5, 1e6)]),
}


@pytest.mark.parametrize("faulty_buses", [1, 60], ids=["one bus", "all buses"])
def test_detour_is_flagged_despite_odometer_faults(spark, tmp_path, faulty_buses):
    rng = random.Random(6)
    rows = [
        make_reading(
            "rare", "08:00", 0, route="rare", destination="Harbour", **make_route_fix(0)
        )
    ]
    for fault, simulate_fault in ODOMETER_FAULTS.items():
        for bus in range(60):
            for step, distance in enumerate(range(rng.randrange(2000), 20_000, 2000)):
                fix = make_route_fix(
                    distance, 1500 if bus == 0 and step in (1, 2) else 0, rng
                )
                fix |= {
                    "heading_degrees": 90 * (distance > 10_000),
                    "destination": "Harbour" if bus else None,
                }
                odometer = simulate_fault(rng) if bus < faulty_buses else distance
                rows.append(
                    make_reading(
                        f"{fault}{bus}",
                        f"08:{5 * step:02}",
                        odometer,
                        route=fault,
                        **fix,
                    )
                )

    result = models.infer_route_shapes(
        spark, write_exports(tmp_path, vehicle_readings=rows)
    ).collect()
    flagged = {
        (row.kind, row.route, row.vehicle_id, row.readings)
        for row in result
        if row.kind != "path"
    }
    assert flagged == {
        ("detour", fault, f"{fault}0", 2) for fault in ODOMETER_FAULTS
    } | {("no_path", "rare", None, 1)}
    for fault in ODOMETER_FAULTS:
        path = sorted(
            row[3:6] for row in result if (row.kind, row.route) == ("path", fault)
        )
        assert path[0][1:] == pytest.approx(tuple(make_route_fix(0).values()), abs=2e-3)
        assert path[-1][0] == pytest.approx(20_000, rel=0.1)


@pytest.mark.parametrize("data", ["small_exports", "exports"])
def test_well_sampled_routes_have_paths_and_few_off_route_fixes(spark, data, request):
    data_dir = request.getfixturevalue(data)
    result = models.infer_route_shapes(spark, data_dir).toPandas()
    counts_sql = "SELECT route, count(*) AS n FROM vehicle_readings WHERE route <> '' GROUP BY route HAVING n > 100"
    route_counts = run_duckdb(counts_sql, data_dir)
    off_route_counts = (
        result[result["vehicle_id"].notna()].groupby("route")["readings"].sum()
    )
    for route, num_readings in zip(*route_counts.to_pydict().values()):
        assert ((result["route"] == route) & (result["kind"] == "path")).sum() >= 40
        assert off_route_counts.get(route, 0) <= 0.03 * num_readings


def test_speed_forecast_is_robust_to_outliers_in_training_and_holdout(spark):
    speeds = [1e9 if hour in (30, 90) else 100.0 + hour % 2 for hour in range(100)]
    rows = [
        ("express", at("00:00") + timedelta(hours=hour), speed)
        for hour, speed in enumerate(speeds)
    ]
    medians_df = spark.createDataFrame(
        rows, "route string, hour timestamp, median_speed_mph double"
    )
    forecasts = (
        SpeedForecast.fit(medians_df, before=rows[80][1])
        .predict(medians_df, since=rows[80][1])
        .collect()
    )
    assert len(forecasts) == 20 and all(
        95 < row.forecast_mph < 106 for row in forecasts
    )


def test_clustering_raises_when_not_converged(spark):
    points = np.random.default_rng(1).random((300, 4)).tolist()
    profiles_df = spark.createDataFrame(
        [(str(n), *point) for n, point in enumerate(points)], ["route", *PERIODS]
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_profiles(profiles_df, max_steps=1)


def test_layover_sites_include_terminals_and_timing_points_but_not_traffic_jams(
    spark, tmp_path
):
    rng = random.Random(8)
    rows = []
    for bus in "ABC":
        time = at("05:00")
        for trip in range(12):
            jam_ft = rng.choice([rng.uniform(1000, 5000), rng.uniform(7000, 19_000)])
            for distance in sorted(
                [6000, 6000, jam_ft, jam_ft, *[20_000 * (1 - trip % 2)] * 3],
                reverse=trip % 2 == 1,
            ):
                time += timedelta(minutes=5)
                rows.append(
                    make_reading(
                        bus,
                        time,
                        None,
                        trip_id=str(trip),
                        **make_route_fix(distance, rng=rng),
                    )
                )

    data_dir = write_exports(tmp_path, vehicle_readings=rows)
    sites = models.infer_layover_sites(spark, data_dir).orderBy("latitude").collect()
    assert [
        (site.kind, site.stops, site.vehicles, site.mean_wait_sec) for site in sites
    ] == [
        ("terminal", 18, 3, 600),
        ("waiting_place", 36, 3, 300),
        ("terminal", 18, 3, 600),
    ]
    for site, distance in zip(sites, (0, 6000, 20_000)):
        assert [site.latitude, site.longitude] == pytest.approx(
            list(make_route_fix(distance).values()), abs=1e-4
        )


def test_layover_sites_match_bays_reported_by_feed(spark, exports):
    sites = (
        models.infer_layover_sites(spark, exports)
        .toPandas()[["latitude", "longitude"]]
        .values
    )
    bays_sql = """SELECT median(latitude), median(longitude) FROM vehicle_readings WHERE "zone" <> ''
              GROUP BY route, destination HAVING count(*) >= 5"""
    is_near = (
        np.abs(sites[:, None] - run_duckdb(bays_sql, exports).to_pandas().values).max(
            axis=2
        )
        < 0.002
    )
    assert is_near.any(axis=0).mean() >= 0.95 and is_near.any(axis=1).mean() >= 0.95


@pytest.mark.parametrize(
    "job",
    [models.infer_route_shapes, models.infer_layover_sites],
    ids=lambda job: job.__name__,
)
def test_inferred_coordinates_are_valid_for_edge_case_and_empty_inputs(
    job, spark, awkward_exports, empty_exports
):
    assert all(
        abs(row.latitude) <= 90 and abs(row.longitude) <= 180
        for row in job(spark, awkward_exports).collect()
    )
    assert job(spark, empty_exports).isEmpty()
