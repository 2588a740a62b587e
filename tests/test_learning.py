"""Tests for the ML models: holdout accuracy, data leakage and known results on synthetic data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import make_trip, write_delivery
from tripmart.learning import (
    anomalies,
    boroughs,
    clusters,
    demand,
    queries,
    trip_models,
)
from tripmart.models.inputs import ParquetDelivery
from tripmart.models.marts import SERVICE_MONTH
from tripmart.runtime import materialize
from tripmart.services import YELLOW

TRIP_ID_COLUMNS = ["service_type", "id"]
HOLDOUT_FILTER = "day(pickup_datetime) > 24"


@pytest.fixture(scope="module")
def facts(spark, deliveries):
    return materialize(ParquetDelivery(spark, deliveries["medium"]).facts())


def timed_facts(folder):
    return (
        run_reference_sql("timed_facts", folder)
        .to_pandas()
        .set_index(TRIP_ID_COLUMNS)
        .sort_index()
    )


def to_pandas_by_trip(df):
    return df.toPandas().set_index(TRIP_ID_COLUMNS).sort_index()


@pytest.mark.parametrize("data", ["small", "medium", "odd"])
def test_duration_model_outperforms_constant_speed_baseline(spark, deliveries, data):
    trips = timed_facts(deliveries[data]).query(
        "60 <= seconds <= 10800 and 0 < trip_distance <= 100"
    )
    train = trips[trips.pickup_datetime.dt.day <= 24]
    holdout = trips[trips.pickup_datetime.dt.day > 24]
    predictions = to_pandas_by_trip(
        queries.trip_duration_model(spark, deliveries[data])
    )
    assert (
        predictions.actual_seconds.equals(holdout.seconds)
        and predictions.predicted_seconds.between(60, 10_800).all()
    )
    if data != "odd":
        baseline = (
            holdout.trip_distance * train.seconds.sum() / train.trip_distance.sum()
        )
        mae = (predictions.predicted_seconds - holdout.seconds).abs().mean()
        assert mae <= 0.75 * (baseline - holdout.seconds).abs().mean()


@pytest.mark.parametrize("data", ["small", "medium", "odd"])
def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, deliveries, data):
    trips = timed_facts(deliveries[data]).query("payment_type == 'Credit Card'")
    holdout = trips[np.isfinite(trips.tip_amount) & (trips.pickup_datetime.dt.day > 24)]
    predictions = to_pandas_by_trip(
        queries.tip_propensity_model(spark, deliveries[data])
    )
    assert (
        predictions.tipped.equals(holdout.tip_amount > 0)
        and predictions.tip_probability.between(0, 1).all()
    )
    if data != "odd":
        num_positives = predictions.tipped.sum()
        mean_rank = predictions.tip_probability.rank()[predictions.tipped].mean()
        auc = (mean_rank - (num_positives + 1) / 2) / (len(predictions) - num_positives)
        assert auc >= 0.65
        assert predictions.tip_probability.mean() == pytest.approx(
            predictions.tipped.mean(), abs=0.05
        )


def test_holdout_labels_do_not_leak_into_predictions(facts):
    masked_df = facts.withColumns(
        {
            "tip_amount": F.expr(f"if({HOLDOUT_FILTER}, 0 * tip_amount, tip_amount)"),
            "total_amount": F.expr(f"if({HOLDOUT_FILTER}, 1, total_amount)"),
            "dropoff_datetime": F.expr(
                f"if({HOLDOUT_FILTER}, pickup_datetime + INTERVAL 5 MINUTES, dropoff_datetime)"
            ),
        }
    )
    for predict in (trip_models.predict_durations, trip_models.predict_tipping):
        original_preds, masked_preds = (
            to_pandas_by_trip(predict(df)).iloc[:, -1] for df in (facts, masked_df)
        )
        np.testing.assert_allclose(
            masked_preds[original_preds.index], original_preds, rtol=1e-6
        )


@pytest.mark.parametrize(
    "days", [[28], [3, 28]], ids=["no training trip", "one training trip"]
)
def test_holdout_trips_are_scored_with_little_or_no_training_data(
    spark, tmp_path, days
):
    folder = write_delivery(
        tmp_path,
        yellow_trips=[make_trip(YELLOW, f"2020-01-{day:02} 10:00") for day in days],
    )
    assert (
        60
        <= queries.trip_duration_model(spark, folder).first().predicted_seconds
        <= 10_800
    )
    assert 0 <= queries.tip_propensity_model(spark, folder).first().tip_probability <= 1


@pytest.mark.parametrize("data", ["small", "medium", "odd"])
def test_zones_are_assigned_to_nearest_centroid(spark, deliveries, data):
    trips = run_reference_sql("fact_trips", deliveries[data]).to_pandas()
    counts = pd.crosstab(trips.pickup_locationid, trips.pickup_datetime.dt.hour)
    counts = counts[counts.sum(axis=1) >= 24]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        queries.zone_demand_clusters(spark, deliveries[data])
        .toPandas()
        .set_index("pickup_locationid")
        .sort_index()
    )
    assert result.trips.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(result.cluster_id).mean()
    assert (
        centroids.index.tolist() == result.drop_duplicates("cluster_id").index.tolist()
    )
    assert len(centroids) == min(4, len(profiles.drop_duplicates()))
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        result.squared_distance, distances.min(axis=1), atol=1e-12
    )
    assert (
        result.squared_distance.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_borough_imputation_outperforms_same_borough_baseline(spark, deliveries, facts):
    masked_df = facts.withColumn(
        "dropoff_locationid", F.expr(f"if({HOLDOUT_FILTER}, NULL, dropoff_locationid)")
    )
    dimension_df = ParquetDelivery(spark, deliveries["medium"]).dimension()
    predictions = to_pandas_by_trip(
        boroughs.impute_boroughs(masked_df.select(*boroughs.INPUTS), dimension_df)
    )
    holdout = to_pandas_by_trip(facts.where(HOLDOUT_FILTER))
    assert predictions.index.equals(holdout.index) and set(predictions.trip_end) == {
        "dropoff"
    }

    error_rate = (predictions.likely_borough != holdout.dropoff_borough).mean()
    assert (
        error_rate <= 0.8 * (holdout.pickup_borough != holdout.dropoff_borough).mean()
    )
    assert predictions.probability.mean() == pytest.approx(1 - error_rate, abs=0.05)


def test_imputes_borough_for_every_edge_case_trip_with_one_unknown_zone(
    spark, deliveries
):
    zones = (
        run_reference_sql("dim_zones", deliveries["odd"])
        .to_pandas()
        .dropna(subset="id")
    )
    trips = (
        run_reference_sql("staged_trips", deliveries["odd"])
        .to_pandas()
        .set_index(TRIP_ID_COLUMNS)
        .sort_index()
    )
    trips = trips.query(
        "start_of_month <= pickup_datetime < dropoff_datetime <= end_of_month"
    )
    pickup_known = trips.pickup_locationid.isin(zones.id)
    dropoff_known = trips.dropoff_locationid.isin(zones.id)
    expected = pickup_known[pickup_known != dropoff_known].map(
        {True: "dropoff", False: "pickup"}
    )

    predictions = to_pandas_by_trip(
        queries.unknown_zone_boroughs(spark, deliveries["odd"])
    )
    assert list(predictions.trip_end.items()) == list(expected.items())
    assert (
        predictions.likely_borough.isin(zones.borough).all()
        and predictions.probability.between(0, 1, "neither").all()
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    trips_df = spark.range(5 * 24).selectExpr(
        "int(id % 5) AS pickup_locationid",
        "make_timestamp_ntz(2020, 1, 1, id % 5 % 2, 0, 0) AS pickup_datetime",
    )
    result = (
        clusters.cluster_daily_profiles(trips_df).orderBy("pickup_locationid").collect()
    )
    assert [(row.cluster_id, row.squared_distance) for row in result] == [
        (0, 0),
        (1, 0),
        (0, 0),
        (1, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("data", ["small", "medium", "odd"])
def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, deliveries, data):
    trips = run_reference_sql("fact_trips", deliveries[data]).to_pandas()
    daily_counts = pd.crosstab(
        trips.pickup_datetime.dt.normalize(), trips.pickup_borough
    ).asfreq("D", fill_value=0)
    daily_counts = daily_counts.loc[:, daily_counts[:-28].sum() > 0]
    result = queries.borough_demand_forecast(spark, deliveries[data]).toPandas()
    result = result.pivot(index="pickup_date", columns="pickup_borough")
    assert result.index.tolist() == daily_counts.index[-28:].date.tolist()
    np.testing.assert_array_equal(result.actual_trips, daily_counts[-28:])

    def sum_squared_errors(forecast):
        return ((forecast - daily_counts[-28:].to_numpy()) ** 2).sum()

    assert (result.forecast_trips >= 0).all(axis=None)
    assert sum_squared_errors(result.forecast_trips.to_numpy()) <= sum_squared_errors(
        np.tile(daily_counts[-35:-28], (4, 1))
    )


def test_holdout_period_does_not_leak_into_forecast(facts):
    doubled_holdout_df = facts.union(
        facts.where("pickup_datetime >= TIMESTAMP_NTZ '2021-12-04 00:00:00'")
    )
    assert_same_rows(
        *(
            demand.backtest_daily_forecast(df).drop("actual_trips")
            for df in (doubled_holdout_df, facts)
        )
    )


def test_forecast_learns_weekly_seasonality_from_early_history(spark, tmp_path):
    days = [date(2020, 1, 6) + timedelta(offset) for offset in range(280)]
    early_mondays = [day for day in days[:70] if day.weekday() == 0]
    records = [make_trip(YELLOW, f"{day} 08:00") for day in days]
    records += [
        make_trip(YELLOW, f"{day} 09:{minute:02}")
        for day in early_mondays
        for minute in range(20)
    ]
    result = queries.borough_demand_forecast(
        spark, write_delivery(tmp_path, yellow_trips=records)
    ).collect()
    forecast_by_weekday = {
        row.pickup_date.weekday(): row.forecast_trips for row in result
    }
    assert forecast_by_weekday[0] > 1.5 * forecast_by_weekday[1]


def test_forecast_carries_forward_single_day_of_history(spark, tmp_path):
    folder = write_delivery(
        tmp_path,
        yellow_trips=[
            make_trip(YELLOW, "2020-01-01 10:00"),
            make_trip(YELLOW, "2020-01-29 10:00"),
        ],
    )
    assert [
        row.forecast_trips
        for row in queries.borough_demand_forecast(spark, folder).collect()
    ] == [1] * 28


def test_lost_demand_recovers_simulated_loss_and_skips_missing_month(spark):
    rng = np.random.default_rng(2)
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(731)]
    days = [day for day in days if (day.year, day.month) != (2020, 7)]
    num_impact_days = sum(day >= date(2020, 3, 1) for day in days)
    rates_by_zone = {1: (100, 10), 2: (40, 40), 3: (5, 0), 4: (0, 3)}
    daily_counts = [
        (zone, day.year, day.month, int(rng.poisson(rates[day >= date(2020, 3, 1)])))
        for zone, rates in rates_by_zone.items()
        for day in days
    ]
    trips_df = spark.createDataFrame(
        daily_counts, "pickup_locationid int, year int, month int, trips int"
    ).selectExpr(
        "* EXCEPT (trips)",
        "'Yellow' AS service_type",
        "explode(array_repeat(10D, trips)) AS fare_amount",
    )
    delivered_months_df = trips_df.select(*SERVICE_MONTH).distinct()
    estimates = {
        row.pickup_locationid: row
        for row in demand.estimate_lost_demand(trips_df, delivered_months_df).collect()
    }
    assert estimates.keys() == {1, 2, 3}
    for zone, row in estimates.items():
        baseline_rate, impact_rate = rates_by_zone[zone]
        assert (
            row.lost_trips_low
            <= (baseline_rate - impact_rate) * num_impact_days
            <= row.lost_trips_high
        )
        assert (
            row.lost_trips_high - row.lost_trips_low
            <= 0.25 * baseline_rate * num_impact_days
        )
        assert row.lost_fares == pytest.approx(10 * row.lost_trips)
        assert (row.months_covered, row.months_missing) == (9, 1)


def test_lost_demand_counts_month_without_facts_and_keeps_outlier_fares_in_actuals_only(
    spark, tmp_path
):
    days = [date(2019, 10, 1) + timedelta(offset) for offset in range(183)]
    outlier_fares = {date(2019, 11, 5): 900_000, date(2020, 3, 5): 700}
    records = [
        make_trip(YELLOW, f"{day} 09:00", fare_amount=outlier_fares.get(day, 10))
        for day in days
    ]
    invalid_april_trip = make_trip(YELLOW, "2020-04-10", vendorid=None)
    folder = write_delivery(tmp_path, yellow_trips=[*records, invalid_april_trip])
    (estimate,) = queries.lost_demand_estimate(spark, folder).collect()
    assert (estimate.actual_trips, estimate.lost_trips, estimate.months_covered) == (
        31,
        pytest.approx(30),
        2,
    )
    assert estimate.actual_fares == 1000 and estimate.expected_fares == pytest.approx(
        610, rel=0.2
    )


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_lost_demand_is_finite_and_counts_actual_trips(spark, deliveries, data):
    trips = run_reference_sql("fact_trips", deliveries[data]).to_pandas()
    estimates = (
        queries.lost_demand_estimate(spark, deliveries[data])
        .toPandas()
        .set_index("pickup_locationid")
    )
    assert set(estimates.index) == set(
        trips[trips.pickup_datetime < "2020-03-01"].pickup_locationid
    )
    trip_counts = trips.query(
        "year == 2020 and month >= 3"
    ).pickup_locationid.value_counts()
    assert (
        estimates.actual_trips.tolist()
        == trip_counts.reindex(estimates.index, fill_value=0).tolist()
    )
    assert np.isfinite(estimates).all(axis=None)
    assert estimates.lost_fares.between(
        estimates.lost_fares_low, estimates.lost_fares_high
    ).all()


def test_injected_anomalies_get_top_scores_and_correct_main_signal(facts):
    is_normal = "rate_code = 'Standard Rate' AND trip_distance BETWEEN 1 AND 10 AND fare_amount BETWEEN 5 AND 50"
    fault = f"if({is_normal}, try_element_at(map('00', 'fare', '01', 'distance', '02', 'duration'), left(id, 2)), NULL)"
    injected_df = facts.withColumn("fault", F.expr(fault)).withColumns(
        {
            "fare_amount": F.expr("fare_amount * if(fault = 'fare', 5, 1)"),
            "total_amount": F.expr(
                "total_amount + if(fault = 'fare', 4 * fare_amount, 0)"
            ),
            "trip_distance": F.expr("trip_distance * if(fault = 'distance', 100, 1)"),
            "dropoff_datetime": F.expr(
                "dropoff_datetime + INTERVAL 8 HOURS * int(fault <=> 'duration')"
            ),
        }
    )
    scores = to_pandas_by_trip(
        anomalies.score_trips(injected_df).join(
            injected_df.select(*TRIP_ID_COLUMNS, "fault"), TRIP_ID_COLUMNS
        )
    )
    threshold = scores[scores.fault.isna()].anomaly_score.quantile(0.97)
    for fault, fault_scores in scores.groupby("fault"):
        assert (fault_scores.anomaly_score > threshold).mean() >= 0.95, fault
        assert (fault_scores.main_signal == fault).mean() >= 0.9, fault


def test_non_finite_values_get_top_anomaly_scores(spark, tmp_path):
    faults = [
        ("fare_amount", np.nan),
        ("fare_amount", np.inf),
        ("trip_distance", np.inf),
        ("total_amount", -np.inf),
    ]
    records = [
        make_trip(YELLOW, f"2020-01-10 08:{minute:02}", fare_amount=10 ** (minute % 6))
        for minute in range(50)
    ]
    records += [
        make_trip(YELLOW, f"2020-01-10 09:0{minute}", **{column: value})
        for minute, (column, value) in enumerate(faults)
    ]
    scores_df = queries.trip_anomaly_scores(
        spark, write_delivery(tmp_path, yellow_trips=records)
    )
    *top_rows, top_finite_row = scores_df.orderBy(F.desc("anomaly_score")).take(5)
    assert sorted(row.main_signal for row in top_rows) == [
        "distance",
        "fare",
        "fare",
        "surcharges",
    ]
    assert top_rows[-1].anomaly_score > 100 * top_finite_row.anomaly_score


def test_every_edge_case_trip_gets_one_finite_anomaly_score(spark, deliveries):
    scores = to_pandas_by_trip(queries.trip_anomaly_scores(spark, deliveries["odd"]))
    assert scores.index.equals(timed_facts(deliveries["odd"]).index)
    assert np.isfinite(scores.anomaly_score).all() and (scores.anomaly_score >= 0).all()
