"""Shared training utilities: a time-based holdout split and a linear correction to a baseline prediction."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.functions.times import HOUR_SEC, time_bucket_index
from routepulse.transforms.positions import filter_identified

# Pseudo-count used to shrink estimates towards their prior.
PRIOR_EXAMPLES = 30


def get_holdout_cutoff(readings: DataFrame) -> datetime:
    """Return the start of the latest 20% of hours that have readings. Models train only on earlier data."""
    # The collected set stays small: ten years contain fewer than 90,000 hours.
    hours = F.sort_array(F.collect_set("hour_number"))
    first_holdout_hour = F.get(hours, F.floor(F.array_size(hours) * 4 / 5).cast("int"))
    distinct_hours = (
        filter_identified(readings)
        .select(time_bucket_index("vehicle_timestamp", HOUR_SEC).alias("hour_number"))
        .distinct()
    )
    (hour_number,) = distinct_hours.agg(first_holdout_hour).first()
    return datetime.fromtimestamp((hour_number or 0) * HOUR_SEC, timezone.utc)


@dataclass(frozen=True)
class Correction:
    """Additive correction to a baseline prediction: an intercept plus a weighted sum of feature columns."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, examples: DataFrame, features: list[str], residual: Column
    ) -> "Correction":
        """Fit a ridge regression of the baseline's ``residual`` on ``features``.

        Only means and covariances are needed, so fitting takes a single aggregation over the examples.
        """
        terms = [*map(F.col, features), residual]
        count, means, covariances = examples.agg(
            F.count("*"),
            F.array(*map(F.avg, terms)),
            F.array(
                *(
                    F.array(*(F.covar_pop(feature, term) for term in terms))
                    for feature in features
                )
            ),
        ).first()
        if not count:
            return cls()
        feature_cov = np.array(covariances)[:, :-1]
        cross_cov = np.array(covariances)[:, -1]
        penalty = np.diag(feature_cov.diagonal()) * PRIOR_EXAMPLES / count
        weights = np.linalg.lstsq(feature_cov + penalty, cross_cov, rcond=None)[0]
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(features, weights.tolist())),
        )

    def applied_to(self, baseline_col: str) -> Column:
        """Return the corrected prediction, clipped to be non-negative."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return F.greatest(sum(terms, F.col(baseline_col) + self.intercept), F.lit(0.0))
