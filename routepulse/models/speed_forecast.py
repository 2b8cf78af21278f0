"""Forecast each route's median speed for the next hour."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.numbers import round_to_tenths
from routepulse.functions.times import (
    HOUR_SEC,
    hour_of_day,
    time_bucket_index,
    weekday_of,
)
from routepulse.models.training import PRIOR_EXAMPLES, Correction

# 24 weekday hours followed by 24 weekend hours.
_NUM_HOUR_BUCKETS = 48
_FEATURES = ["last_hour", "last_3_hours", "from_network"]


@dataclass(frozen=True)
class SpeedForecast:
    """Forecast speed as the route's trailing 7-day level plus network-wide daily seasonality, corrected by recent hours.

    ``fit`` and ``predict`` take the output of ``hourly_medians``: one row per route and hour. Level and
    seasonality use medians so that one hour of bad distance data does not distort a week of forecasts.
    """

    network_mph: float
    rhythm_mph: Sequence[float]
    correction: Correction = Correction()

    @classmethod
    def fit(cls, medians: DataFrame, before: datetime) -> "SpeedForecast":
        """Fit the seasonality and residual correction on hours earlier than ``before``."""
        speed = F.col("median_speed_mph")
        history = medians.filter(F.col("hour") < before)
        bucket_stats = (
            history.withColumn(
                "unusual",
                round_to_tenths(
                    speed - F.median(speed).over(Window.partitionBy("route"))
                ),
            )
            .rollup(_hour_bucket().alias("part"))
            .agg(
                F.count("*").alias("hours"),
                F.median("unusual").alias("unusual"),
                F.median(speed).alias("speed"),
            )
            .collect()
        )
        seasonality = {
            row.part: row.unusual * row.hours / (row.hours + PRIOR_EXAMPLES)
            for row in bucket_stats
        }
        baseline = cls(
            network_mph=next(
                (row.speed for row in bucket_stats if row.part is None), 0.0
            ),
            rhythm_mph=[
                seasonality.get(bucket, 0.0) for bucket in range(_NUM_HOUR_BUCKETS)
            ],
        )
        correction = Correction.fit(
            baseline._with_features(history),
            _FEATURES,
            baseline._damped(speed - F.col("rule")),
        )
        return replace(baseline, correction=correction)

    def predict(self, medians: DataFrame, since: datetime) -> DataFrame:
        """Predict ``forecast_mph`` for each row from ``since`` on, using only that route's earlier hours."""
        forecast = self.correction.applied_to("rule").alias("forecast_mph")
        features = self._with_features(medians).filter(F.col("hour") >= since)
        return features.select("route", "hour", "median_speed_mph", forecast)

    def _with_features(self, medians: DataFrame) -> DataFrame:
        route_window = Window.partitionBy("route").orderBy("hour_number")
        level = F.col("level")

        def rolling_median(hours: int) -> Column:
            # Exact median does not support window frames; at this accuracy the sketch retains a full week of values.
            return F.percentile_approx("steady_mph", 0.5, 1_000).over(
                route_window.rangeBetween(-hours, -1)
            )

        return (
            medians.withColumn("hour_number", time_bucket_index("hour", HOUR_SEC))
            .withColumn("rhythm", F.lit(list(self.rhythm_mph))[_hour_bucket()])
            .withColumn("steady_mph", F.col("median_speed_mph") - F.col("rhythm"))
            .withColumn(
                "level", F.coalesce(rolling_median(7 * 24), F.lit(self.network_mph))
            )
            .withColumns(
                {
                    "rule": level + F.col("rhythm"),
                    "last_hour": self._damped(
                        F.coalesce(rolling_median(1), level) - level
                    ),
                    "last_3_hours": self._damped(
                        F.coalesce(rolling_median(3), level) - level
                    ),
                    "from_network": self._damped(level - self.network_mph),
                }
            )
        )

    def _damped(self, difference: Column) -> Column:
        """Soft-clip ``difference`` with tanh, scaled by the network speed, to make the regression robust to outliers."""
        scale = self.network_mph or 1.0
        return scale * F.tanh(difference / scale)


def _hour_bucket() -> Column:
    return hour_of_day("hour") + F.when(weekday_of("hour") > 5, 24).otherwise(0)
