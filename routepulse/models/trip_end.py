"""Predict the time remaining until a bus finishes its trip."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.moves import MAX_DISTANCE_FT
from routepulse.analytics.trips import on_trips, trip_summaries
from routepulse.functions.numbers import lower_median
from routepulse.functions.times import hour_of_day, seconds_between, weekday_of
from routepulse.models.training import Correction
from routepulse.operators.joins import join_as_of
from routepulse.operators.skew import lookup_join
from routepulse.sources.scratch import checkpoint_with_metrics

_RUSH_HOURS = (7, 8, 16, 17)
_FEATURES = ["rule", "behind", "delayed", "rush"]


def compute_trip_progress(positions: DataFrame) -> DataFrame:
    """Return readings from completed trips, with elapsed and remaining trip time in seconds."""
    required_cols = [
        "vehicle_id",
        "vehicle_timestamp",
        "route",
        "pattern_dist_ft",
        "is_delayed",
    ]
    positions, _ = checkpoint_with_metrics(
        on_trips(positions).select(*required_cols, "destination", "trip_id")
    )
    readings = positions.select(*required_cols)
    trips, _ = checkpoint_with_metrics(
        trip_summaries(positions).select(
            "vehicle_id", "trip_start", "trip_end", "finished"
        )
    )
    return (
        join_as_of(readings, trips, ["vehicle_id"], "vehicle_timestamp", "trip_start")
        .filter("finished")
        .select(
            *readings.columns,
            "trip_end",
            seconds_between("trip_start", "vehicle_timestamp").alias("elapsed_sec"),
            seconds_between("vehicle_timestamp", "trip_end").alias("remaining_sec"),
        )
    )


@dataclass(frozen=True)
class TripEndModel:
    """Estimate remaining time as the route's remaining fraction times its median runtime, corrected for trip conditions.

    ``fit`` and ``predict`` take ``compute_trip_progress`` output. Routes with no completed trips use network averages.
    """

    route_norms: DataFrame
    network_norms: dict[str, float]
    correction: Correction = Correction()

    @classmethod
    def fit(cls, progress: DataFrame, before: datetime) -> "TripEndModel":
        """Fit the model on trips that ended earlier than ``before``."""
        history = progress.filter(F.col("trip_end") < before)
        distance = F.col("pattern_dist_ft")
        totals = {
            "runtime_sec": F.col("elapsed_sec"),
            "length_ft": F.when(
                distance.between(0, MAX_DISTANCE_FT), F.rint(distance / 10) * 10
            ),
        }
        trips = history.filter(
            F.col("vehicle_timestamp") == F.col("trip_end")
        ).withColumns(totals)
        medians = (lower_median(name).alias(name) for name in totals)
        by_route = trips.dropna(subset="route").groupBy("route").agg(*medians)
        route_medians, metrics = checkpoint_with_metrics(
            by_route, **{name: F.avg(name) for name in totals}
        )
        baseline = cls(route_medians, {name: metrics[name] or 0.0 for name in totals})
        residual = F.col("remaining_sec") - F.col("rule")
        return replace(
            baseline,
            correction=Correction.fit(
                baseline._with_features(history), _FEATURES, residual
            ),
        )

    def predict(self, progress: DataFrame, since: datetime) -> DataFrame:
        """Return ``predicted_sec`` for each reading from ``since`` on, using only that reading and its trip's start."""
        readings = self._with_features(
            progress.filter(F.col("vehicle_timestamp") >= since)
        )
        predicted = self.correction.applied_to("rule").alias("predicted_sec")
        return readings.select(
            "vehicle_id", "vehicle_timestamp", "remaining_sec", predicted
        )

    def _with_features(self, progress: DataFrame) -> DataFrame:
        runtime = F.col("runtime_sec")
        fraction_complete = F.col("done")
        distance_fraction = F.try_divide("pattern_dist_ft", "length_ft")
        # Fall back to elapsed time when the distance is missing or an outlier.
        raw_fraction = F.when(
            distance_fraction.between(0, 1.2), distance_fraction
        ).otherwise(F.try_divide("elapsed_sec", runtime))
        is_rush_hour = hour_of_day("vehicle_timestamp").isin(*_RUSH_HOURS) & (
            weekday_of("vehicle_timestamp") <= 5
        )
        return (
            lookup_join(
                progress, self.route_norms, ["route"], "left", "vehicle_timestamp"
            )
            .fillna(self.network_norms)
            .withColumn("done", F.least(raw_fraction, F.lit(1.0)))
            .withColumn("rule", runtime * (1 - fraction_complete))
            .withColumns(
                {
                    "behind": (F.col("elapsed_sec") - fraction_complete * runtime)
                    * (1 - fraction_complete),
                    "delayed": F.when(F.col("is_delayed"), 1.0).otherwise(0.0),
                    "rush": F.when(is_rush_hour, F.col("rule")).otherwise(0.0),
                }
            )
        )
