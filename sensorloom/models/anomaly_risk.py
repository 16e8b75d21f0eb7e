"""Early-warning model for the probability that a series' next reading is an anomaly.

Faults occur in bursts, and some sensors are more prone to them. Each reading's state (the
``situation`` column) therefore encodes its current anomaly streak length, the number of anomalies
in the preceding few readings, and its series' cumulative anomaly rate. The model is the smoothed
anomaly rate following each state. It trains in one aggregation and has a few dozen rows regardless
of input size.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnan,
    lit,
    posexplode,
    when,
)

from sensorloom.functions.times import timestamp_literal
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds
from sensorloom.operators.folds import sum_aggregator
from sensorloom.operators.slicing import WindowFrame, Slicing
from sensorloom.schemas import SERIES, TIME_ORDER

_LAG_COLUMNS = ("back1", "back2", "back3")
_SHARE_BANDS = (0.05, 0.15, 0.4)
_STATES_PER_STREAK = (len(_LAG_COLUMNS) + 1) * (len(_SHARE_BANDS) + 1)
_NUM_STREAK_LEVELS = len(_LAG_COLUMNS) + 2

# Pseudo-count that smooths each state towards its streak's rate, and each streak towards the
# overall rate.
_PRIOR_SAMPLE_SIZE = 20

_MODEL_SCHEMA = "situation int, risk double"


def situations(readings: DataFrame, bounds: Bounds = NORMAL_BOUNDS) -> DataFrame:
    """Return each reading's state (``situation``) with the next reading's time and anomaly label."""
    value = col("value")
    direction = when(value < bounds.low, -1).when(value > bounds.high, 1).otherwise(0)
    slicing = Slicing.of(readings, SERIES, TIME_ORDER)
    running_totals = {
        "anomalies": sum_aggregator(F.abs("side")),
        "seen": sum_aggregator(lit(1)),
    }
    features = slicing.add(
        readings.filter(~isnan(value)).withColumn("side", direction),
        slicing.neighbours(WindowFrame.BEFORE, ["side"], *_LAG_COLUMNS),
        slicing.neighbours(WindowFrame.AFTER, ["reading_time", "side"], "next"),
        slicing.folded(
            **{name: (agg, WindowFrame.THROUGH) for name, agg in running_totals.items()}
        ),
    )

    lagged_directions = [coalesce(f"{name}.side", lit(0)) for name in _LAG_COLUMNS]
    streak = when(col("side") == 0, 0)
    for lag, lagged_direction in enumerate(lagged_directions, 1):
        streak = streak.when(lagged_direction != col("side"), lag)
    streak = streak.otherwise(_NUM_STREAK_LEVELS - 1)
    recent_anomalies = sum(map(F.abs, lagged_directions))
    rate_bucket = sum(
        (col("anomalies") >= col("seen") * threshold).cast("int")
        for threshold in _SHARE_BANDS
    )
    state = (
        streak * _STATES_PER_STREAK
        + recent_anomalies * (len(_SHARE_BANDS) + 1)
        + rate_bucket
    )
    return features.select(
        "reading_id",
        *SERIES,
        "reading_time",
        state.alias("situation"),
        col("next.reading_time").alias("next_time"),
        (col("next.side") != 0).alias("next_is_anomaly"),
    )


@dataclass(frozen=True)
class RiskModel:
    """Next-reading anomaly probabilities, indexed by state."""

    risks: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame, before: datetime) -> "RiskModel":
        """Train on the ``situations`` rows whose label was known before the cutoff time."""
        state_counts = (
            samples.filter(col("next_time") < timestamp_literal(before))
            .groupBy("situation")
            .agg(count("*").alias("cases"), count_if("next_is_anomaly").alias("hits"))
            .collect()
        )

        def estimate_rate(
            rows: list, prior: float, prior_weight: int = _PRIOR_SAMPLE_SIZE
        ) -> float:
            total = sum(row["cases"] for row in rows) + prior_weight
            return (sum(row["hits"] for row in rows) + prior * prior_weight) / max(
                total, 1
            )

        overall_rate = estimate_rate(state_counts, 0.0, prior_weight=0)
        risks = []
        for state in range(_NUM_STREAK_LEVELS * _STATES_PER_STREAK):
            streak = state // _STATES_PER_STREAK
            streak_rows = [
                row
                for row in state_counts
                if row["situation"] // _STATES_PER_STREAK == streak
            ]
            state_rows = [row for row in streak_rows if row["situation"] == state]
            risks.append(
                estimate_rate(state_rows, estimate_rate(streak_rows, overall_rate))
            )
        return cls(tuple(risks))

    def risk(self) -> Column:
        """Return an expression that looks up the predicted risk for each ``situations`` row."""
        return get(lit(list(self.risks)), "situation")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        model_df = spark.range(1, numPartitions=1).select(
            posexplode(lit(list(self.risks)))
        )
        model_df.toDF("situation", "risk").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        return cls(tuple(risk for _, risk in sorted(rows)))
