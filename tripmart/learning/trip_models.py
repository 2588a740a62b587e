"""Trip-level models for duration and tip propensity.

Both models train on the first 24 days of each month and score the remaining days. They scan the facts
twice, once to aggregate training trips into weighted rows and once to score, and never shuffle individual trips.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import is_finite
from tripmart.models.marts import (
    BOROUGH_ROUTE,
    has_plausible_distance,
    paid_by_card,
    trip_seconds,
)
from tripmart.models.staging import TRIP_KEY, trip_id
from tripmart.runtime import materialize

# The fact columns that each model reads.
DURATION_INPUT_COLUMNS = (
    *TRIP_KEY,
    "year",
    "month",
    *BOROUGH_ROUTE,
    "dropoff_datetime",
    "trip_distance",
)
TIPPING_INPUT_COLUMNS = (
    *TRIP_KEY,
    "pickup_locationid",
    *BOROUGH_ROUTE,
    "rate_code",
    "trip_type",
    "payment_type",
    "tip_amount",
)

_LAST_TRAINING_DAY = 24
_SHORTEST_SECONDS, _LONGEST_SECONDS = 60, 10_800
# Fallback predictions when there is no training data: 12 mph and a 50% tip probability.
_UNTRAINED_SECONDS_PER_MILE = 300
_UNTRAINED_PROBABILITY = 0.5
# Ridge penalty, in trips: a category with about this many trips has its coefficient shrunk by half.
_PRIOR_TRIPS = 3
# Training trips in the same bucket have distances within about a third of each other.
_BUCKETS_PER_LOG_MILE = 3


def predict_durations(facts: DataFrame) -> DataFrame:
    """Return ``actual_seconds`` and ``predicted_seconds`` for each plausible holdout trip.

    Log duration is modeled as a cubic in log distance plus effects for borough pair, month, hour
    and weekend. Fitting on the log scale targets the median and limits the influence of traffic jams.
    """
    traffic_features = {
        "area": F.concat_ws(">", *BOROUGH_ROUTE),
        "period": F.concat_ws("-", "year", "month"),
        "hour": F.hour("pickup_datetime"),
        "weekend": (F.weekday("pickup_datetime") >= 5).cast("int"),
    }
    distance_features = {
        f"log_miles_{power}": F.pow("log_miles", power) for power in (1, 2, 3)
    }
    trips = facts.withColumns(
        {
            "actual_seconds": trip_seconds(),
            "log_miles": F.log1p("trip_distance"),
            **traffic_features,
        }
    )
    trips = trips.filter(
        has_plausible_distance()
        & F.col("actual_seconds").between(_SHORTEST_SECONDS, _LONGEST_SECONDS)
    )

    train_df = (
        trips.filter(_is_training_row())
        .groupBy(
            *traffic_features,
            F.floor(F.col("log_miles") * _BUCKETS_PER_LOG_MILE).alias("distance_cell"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.avg(F.ln("actual_seconds")).alias("label"),
            F.avg("log_miles").alias("log_miles"),
        )
        .withColumns(distance_features)
    )
    model = _fit_pipeline(
        LinearRegression(), train_df, traffic_features, distance_features
    )

    holdout_df = trips.filter(~_is_training_row()).withColumns(distance_features)
    scored = model.transform(holdout_df) if model else holdout_df
    seconds = (
        F.exp("prediction")
        if model
        else F.col("trip_distance") * _UNTRAINED_SECONDS_PER_MILE
    )
    clipped_seconds = F.least(
        F.greatest(seconds, F.lit(_SHORTEST_SECONDS)), F.lit(_LONGEST_SECONDS)
    )
    return scored.select(
        *_trip_id_columns(),
        "actual_seconds",
        clipped_seconds.alias("predicted_seconds"),
    )


def predict_tipping(facts: DataFrame) -> DataFrame:
    """Return the ``tipped`` label and logistic regression ``tip_probability`` for each holdout card trip."""
    categorical_cols = (
        "pickup_locationid",
        *BOROUGH_ROUTE,
        "hour",
        "rate_code",
        "hiring",
        "vendorid",
    )
    trips = facts.filter(paid_by_card() & is_finite("tip_amount")).withColumns(
        {
            "tipped": F.col("tip_amount") > 0,
            "hour": F.hour("pickup_datetime"),
            "hiring": F.concat_ws("/", "service_type", "trip_type"),
        }
    )
    train_df = (
        trips.filter(_is_training_row())
        .groupBy(*categorical_cols, F.col("tipped").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    model = _fit_pipeline(
        LogisticRegression(family="binomial", tol=1e-4), train_df, categorical_cols
    )

    holdout_df = trips.filter(~_is_training_row())
    scored = model.transform(holdout_df) if model else holdout_df
    probability = (
        vector_to_array(F.col("probability"))[1]
        if model
        else F.lit(_UNTRAINED_PROBABILITY)
    )
    return scored.select(
        *_trip_id_columns(), "tipped", probability.alias("tip_probability")
    )


def _trip_id_columns() -> list[Column]:
    return [F.col("service_type"), trip_id().alias("id")]


def _is_training_row() -> Column:
    return F.day("pickup_datetime") <= _LAST_TRAINING_DAY


def _fit_pipeline(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    categorical_cols: Iterable[str],
    numeric_cols: Iterable[str] = (),
) -> PipelineModel | None:
    """Fit a pipeline on aggregated trips with ``weight`` and ``label`` columns, or return None if there are none."""
    train_df = materialize(train_df)
    trip_count = train_df.agg(F.sum("weight")).first()[0]
    if not trip_count:
        return None
    categorical_cols = list(categorical_cols)
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_dummies" for name in categorical_cols]
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"),
        estimator.setParams(
            weightCol="weight",
            regParam=_PRIOR_TRIPS / trip_count,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)
