"""Predict whether a bus will be flagged as delayed at its next reading."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.moves import MAX_GAP_SEC
from routepulse.models.training import PRIOR_EXAMPLES
from routepulse.operators.neighbours import with_adjacent_rows
from routepulse.transforms.positions import filter_identified

# A state encodes three flags, most predictive first: currently delayed, previously delayed, stationary.
_FLAG_CODES = "yn?"
_STATES = ["".join(flags) for flags in product(_FLAG_CODES, repeat=3)]


@dataclass(frozen=True)
class DelayModel:
    """Markov chain with a delay probability per state, since delays tend to persist across readings."""

    chances: Mapping[str, float]

    @classmethod
    def fit(cls, positions: DataFrame, before: datetime) -> "DelayModel":
        """Estimate each state's delay probability, smoothing rare states towards the estimate for their prefix."""
        examples = _build_training_examples(
            positions.filter(F.col("vehicle_timestamp") < before)
        )
        total_counts = Counter()
        delayed_counts = Counter()
        outcomes = examples.groupBy("situation").agg(
            F.count("*"), F.count_if("next_delayed")
        )
        for state, n_examples, n_delayed in outcomes.collect():
            for prefix in _state_prefixes(state):
                total_counts[prefix] += n_examples
                delayed_counts[prefix] += n_delayed

        probabilities = {}
        for state in _STATES:
            probability = (delayed_counts[""] + 1) / (total_counts[""] + 2)
            for prefix in _state_prefixes(state):
                probability = (
                    delayed_counts[prefix] + PRIOR_EXAMPLES * probability
                ) / (total_counts[prefix] + PRIOR_EXAMPLES)
            probabilities[state] = probability
        return cls(probabilities)

    def predict(self, positions: DataFrame, since: datetime) -> DataFrame:
        """Predict the delay ``probability`` per reading from ``since`` on; ``next_delayed`` is the label, if known."""
        timestamp = F.col("vehicle_timestamp")
        readings = _with_states(
            positions.filter(timestamp >= since - timedelta(seconds=MAX_GAP_SEC))
        )
        probabilities = F.map_from_arrays(
            F.lit(list(self.chances)), F.lit(list(self.chances.values()))
        )
        probability = probabilities[F.col("situation")].alias("probability")
        return readings.filter(timestamp >= since).select(
            "vehicle_id", timestamp, "next_delayed", probability
        )


def _state_prefixes(state: str) -> list[str]:
    return [state[:length] for length in range(len(state) + 1)]


def _build_training_examples(positions: DataFrame) -> DataFrame:
    return _with_states(positions).filter(F.col("next_delayed").isNotNull())


def _with_states(positions: DataFrame) -> DataFrame:
    def encode_flag(flag: Column) -> Column:
        return F.when(flag, "y").when(~flag, "n").otherwise("?")

    value_cols = ["is_delayed", "pattern_dist_ft"]
    paired = with_adjacent_rows(
        filter_identified(positions),
        ["vehicle_id"],
        "vehicle_timestamp",
        MAX_GAP_SEC,
        value_cols,
    )
    is_stationary = F.col("previous.pattern_dist_ft") == F.col("pattern_dist_ft")
    return paired.withColumns(
        {
            "situation": F.concat(
                encode_flag(F.col("is_delayed")),
                encode_flag(F.col("previous.is_delayed")),
                encode_flag(is_stationary),
            ),
            "next_delayed": F.when(
                F.col("next").isNotNull(), F.col("next.is_delayed").eqNullSafe(True)
            ),
        }
    )
