"""Tests for model accuracy on held-out data and for target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineworks.functions.states import CHANGEOVER, MAINTENANCE, NO_ORDER
from lineworks.models import (
    anomalies,
    behaviour,
    forecast,
    maintenance_risk,
    missing_states,
    missing_targets,
    reject_rates,
)
from lineworks.models.training import DEFAULT_CUTOFF, starts_before
from lineworks.schema import FACT, GOOD, MACHINES, STATE, TARGETS
from lineworks.sources.tables import ParquetSource
from lineworks.specs import render_spec_sql
from tests.comparison import assert_same_rows, run_sql, to_tuples
from tests.samples import create_table_df, record

PARAMETRIZE_PLANTS = pytest.mark.parametrize("plant", ["medium_plant", "awkward_plant"])
CLASSIFIED_RECORDS_SQL = f"({render_spec_sql('classified_records')})"
DAILY_REJECT_RATES_SQL = f"""
    SELECT machine, product, start_date, 1 - sum(goodmadebiscuits) / sum(totalbiscuitsmade) AS rate FROM {CLASSIFIED_RECORDS_SQL}
    WHERE running AND machine || product IS NOT NULL AND totalbiscuitsmade > 0
      AND goodmadebiscuits BETWEEN 0 AND totalbiscuitsmade
    GROUP BY ALL
"""


def overwrite_column_from_day(fact_df, day: date, column: str, value):
    return fact_df.withColumn(
        column, F.when(~starts_before(day), value).otherwise(F.col(column))
    )


@PARAMETRIZE_PLANTS
def test_reject_rates(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    result = reject_rates.query_reject_rate_model(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop("predicted_rate"),
        run_sql(
            data_dir, f"{DAILY_REJECT_RATES_SQL} HAVING start_date >= '2024-03-25'"
        ),
    )
    result_pdf = result.to_pandas()
    assert result_pdf.predicted_rate.between(0, 1).all()
    if plant == "medium_plant":
        median = np.median(
            run_sql(
                data_dir, f"{DAILY_REJECT_RATES_SQL} HAVING start_date < '2024-03-25'"
            )["rate"]
        )
        assert (
            result_pdf.predicted_rate - result_pdf.actual_rate
        ).abs().mean() < 0.6 * (median - result_pdf.actual_rate).abs().mean()


def test_reject_rates_ignore_good_counts_after_cutoff(spark, small_plant, tmp_path):
    def train_and_predict(fact_df):
        reject_rates.train_reject_model(fact_df, str(tmp_path))
        return {
            row[:3]: row[4]
            for row in to_tuples(
                reject_rates.predict_reject_rates(fact_df, str(tmp_path))
            )
        }

    fact_df = ParquetSource(spark, small_plant).fact
    baseline = train_and_predict(fact_df)
    altered = train_and_predict(
        overwrite_column_from_day(fact_df, DEFAULT_CUTOFF, GOOD, 0)
    )
    assert baseline == pytest.approx({key: altered[key] for key in baseline})


@PARAMETRIZE_PLANTS
def test_missing_states(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    result = missing_states.query_missing_state_model(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT *, CASE WHEN oee_category = '{CHANGEOVER}' THEN 'changeover'
                       WHEN oee_category = '{NO_ORDER}' THEN 'no_order'
                       WHEN oee_category = '{MAINTENANCE}' THEN 'maintenance'
                       WHEN oee_category <> '0' THEN 'running' END AS s
        FROM fact_oee WHERE s IS NULL OR startdatetime >= '2024-03-25'
    """
    assert_same_rows(result.drop("predicted_state"), run_sql(data_dir, expected_sql))
    result_pdf = result.to_pandas()
    assert result_pdf.predicted_state.isin(missing_states.STATES).all()
    if plant == "medium_plant":
        labelled_pdf = result_pdf.dropna(subset="actual_state")
        assert (labelled_pdf.predicted_state == labelled_pdf.actual_state).mean() > 0.92


def test_state_predictions_ignore_labels_of_scored_records(
    spark, small_plant, tmp_path
):
    def train_and_predict(fact_df):
        missing_states.train_state_model(fact_df, str(tmp_path / "model"))
        return to_tuples(
            missing_states.predict_states(fact_df, str(tmp_path / "model")).drop(
                STATE, "actual_state"
            )
        )

    fact_df = ParquetSource(spark, small_plant).fact
    assert_same_rows(
        train_and_predict(
            overwrite_column_from_day(fact_df, DEFAULT_CUTOFF, STATE, NO_ORDER)
        ),
        train_and_predict(fact_df),
    )


@PARAMETRIZE_PLANTS
def test_missing_targets(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    result = missing_targets.query_missing_target_model(spark, data_dir).toArrow()
    expected_sql = f"SELECT machine, product, if(max_rate > 0, max_rate, NULL) FROM ({render_spec_sql('target_coverage')})"
    assert_same_rows(result.drop("estimated_rate"), run_sql(data_dir, expected_sql))
    result_pdf = result.to_pandas()
    assert result_pdf.estimated_rate.between(0, np.inf, inclusive="neither").all()
    if plant == "medium_plant":
        assert (result_pdf.estimated_rate / result_pdf.listed_rate).dropna().between(
            0.9, 1.1
        ).mean() > 0.75


def test_target_speed_does_not_leak_into_its_own_estimate(spark):
    fact_df = create_table_df(
        spark,
        FACT,
        [record(product=product) for product in ("Wafer", "Ring", "Unlisted")],
    )

    def estimate_rates(*targets):
        estimates_df = missing_targets.estimate_target_speeds(
            fact_df,
            create_table_df(spark, MACHINES, []),
            create_table_df(spark, TARGETS, targets),
        )
        return dict(to_tuples(estimates_df.select("product", "estimated_rate")))

    for product in ("Wafer", "Never made"):
        rates = (700, 7_000_000, None)
        assert (
            len(
                {
                    estimate_rates(("Oven", "Ring", 660), ("Oven", product, rate))[
                        product
                    ]
                    for rate in rates
                }
            )
            == 1
        )
    single_target_estimates = estimate_rates(("Oven", "Wafer", 700))
    assert single_target_estimates == {
        "Wafer": None,
        "Ring": pytest.approx(700),
        "Unlisted": pytest.approx(700),
    }


@PARAMETRIZE_PLANTS
def test_behaviour_clusters(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    result = behaviour.query_machine_behaviour_clusters(spark, data_dir).toArrow()
    shares_sql = ", ".join(
        f"sum(if({condition}, duration, 0)) / sum(duration)"
        for condition in ("running", "cleaning", "maintenance", "NOT planned")
    )
    expected_sql = f"""
        SELECT machine, {shares_sql} FROM {CLASSIFIED_RECORDS_SQL} WHERE machine IS NOT NULL AND duration > 0 AND oee_category <> '0'
        GROUP BY machine HAVING count(*) >= 50
    """
    assert_same_rows(result.drop("cluster_no"), run_sql(data_dir, expected_sql))
    features_pdf = result.drop("machine").to_pandas().set_index("cluster_no")
    assert set(features_pdf.index) <= {0, 1, 2, 3}
    assert features_pdf.groupby(level=0).run_share.mean().is_monotonic_decreasing
    if plant == "medium_plant":
        within_cluster_sse = (
            ((features_pdf - features_pdf.groupby(level=0).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse
            <= 0.25 * ((features_pdf - features_pdf.mean()) ** 2).to_numpy().sum()
        )


def test_behaviour_clusters_do_not_depend_on_row_order(spark, medium_plant):
    fact_df = ParquetSource(spark, medium_plant).fact
    reordered_clusters_df = behaviour.cluster_machines_by_behaviour(
        fact_df.repartition(7, "duration")
    )
    assert_same_rows(
        reordered_clusters_df, behaviour.cluster_machines_by_behaviour(fact_df)
    )


def test_identical_machines_share_cluster_with_fewer_machines_than_clusters(spark):
    fact_df = create_table_df(spark, FACT, [record("Oven"), record("Mixer")] * 50)
    assert to_tuples(
        behaviour.cluster_machines_by_behaviour(fact_df).select("cluster_no")
    ) == [(0,), (0,)]


@PARAMETRIZE_PLANTS
def test_maintenance_risk(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    result = maintenance_risk.query_maintenance_risk_model(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT DISTINCT machine, start_date,
               EXISTS (FROM {CLASSIFIED_RECORDS_SQL} n
                       WHERE n.maintenance AND n.machine = r.machine AND n.start_date = r.start_date + 1)
        FROM {CLASSIFIED_RECORDS_SQL} r WHERE machine IS NOT NULL AND start_date BETWEEN '2024-03-25' AND '2024-03-30'
    """
    assert_same_rows(result.drop("risk"), run_sql(data_dir, expected_sql))
    result_pdf = result.to_pandas()
    assert result_pdf.risk.between(0, 1).all()
    if plant == "medium_plant":
        margins = np.subtract.outer(
            result_pdf.risk[result_pdf.maintenance_next_day].values,
            result_pdf.risk[~result_pdf.maintenance_next_day].values,
        )
        assert (np.sign(margins).mean() + 1) / 2 > 0.78


def test_maintenance_risk_ignores_future_records(spark, small_plant, tmp_path):
    def train_and_predict(fact_df):
        histories_df = maintenance_risk.build_machine_histories(fact_df)
        maintenance_risk.train_risk_model(histories_df, str(tmp_path / "model"))
        scored_df = maintenance_risk.predict_maintenance_risk(
            histories_df, str(tmp_path / "model"), DEFAULT_CUTOFF, DEFAULT_CUTOFF
        )
        return dict(to_tuples(scored_df.select("machine", "risk")))

    fact_df = ParquetSource(spark, small_plant).fact
    assert train_and_predict(
        overwrite_column_from_day(
            fact_df, DEFAULT_CUTOFF + timedelta(1), STATE, MAINTENANCE
        )
    ) == pytest.approx(train_and_predict(fact_df))


@PARAMETRIZE_PLANTS
def test_output_forecast(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    daily_output = {
        (product, day): good
        for product, day, good in to_tuples(
            run_sql(data_dir, render_spec_sql("daily_good_output"))
        )
    }
    forecast_dates = [DEFAULT_CUTOFF + timedelta(offset) for offset in range(7)]
    known_products = {product for product, day in daily_output if day < DEFAULT_CUTOFF}
    rows = to_tuples(forecast.query_product_output_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (product, day, daily_output.get((product, day), 0))
            for product in known_products
            for day in forecast_dates
        ],
    )
    assert all(0 <= row[3] < np.inf for row in rows)
    if plant == "medium_plant":
        seasonal_naive_error = sum(
            abs(daily_output.get((product, day - timedelta(7)), 0) - actual)
            for product, day, actual, _ in rows
        )
        assert (
            sum(abs(predicted - actual) for *_, actual, predicted in rows)
            < 0.85 * seasonal_naive_error
        )


def test_output_forecast_ignores_data_in_forecast_horizon(spark, small_plant):
    fact_df = ParquetSource(spark, small_plant).fact
    assert_same_rows(
        forecast.forecast_product_output(
            fact_df.where(starts_before(DEFAULT_CUTOFF))
        ).drop("actual_output"),
        forecast.forecast_product_output(fact_df).drop("actual_output"),
    )


def test_anomaly_detection_finds_injected_anomalies_and_skips_invalid_data(spark):
    rng = np.random.default_rng(0)
    count_overrides = {
        ("M0", 5): {"total": 250, "good": 245},
        ("M1", 9): {"good": 400},
        ("M2", 3): {"total": 100, "good": 600},
    }
    records = []
    for machine in ("M0", "M1", "M2", "M3"):
        for day in range(1, 31):
            total = int(rng.integers(580, 620))
            counts = {
                "total": total,
                "good": total - int(rng.integers(9, 15)),
                **count_overrides.get((machine, day), {}),
            }
            downtime_min = (
                600 if (machine, day) == ("M3", 20) else int(rng.integers(4, 8))
            )
            records += [
                record(machine, datetime(2024, 3, day), **counts),
                record(
                    machine, datetime(2024, 3, day, 1), downtime_min, 0, 0, MAINTENANCE
                ),
            ]
    targets_df = create_table_df(
        spark, TARGETS, [(f"M{number}", "Wafer", 650) for number in range(4)]
    )
    anomalies_df = anomalies.detect_machine_day_anomalies(
        create_table_df(spark, FACT, records),
        create_table_df(spark, MACHINES, []),
        targets_df,
    )
    assert_same_rows(
        anomalies_df.select("machine", F.day("start_date"), "main_departure"),
        [
            ("M0", 5, "speed_ratio"),
            ("M1", 9, "reject_rate"),
            ("M3", 20, "downtime_share"),
        ],
    )


def test_anomaly_detection_includes_days_without_run_time_or_target(spark):
    rng = np.random.default_rng(0)
    records = [record("Rated", datetime(2024, 4, 1), 1440, 0, 0, MAINTENANCE)]
    for machine in ("Rated", "Unrated"):
        for day in range(1, 31):
            total = (
                250 if (machine, day) == ("Unrated", 7) else int(rng.integers(580, 620))
            )
            records += [
                record(
                    machine,
                    datetime(2024, 3, day),
                    60,
                    total,
                    int(total * rng.uniform(0.97, 0.99)),
                ),
                record(
                    machine,
                    datetime(2024, 3, day, 1),
                    int(rng.integers(4, 8)),
                    0,
                    0,
                    MAINTENANCE,
                ),
            ]
    targets_df = create_table_df(spark, TARGETS, [("Rated", "Wafer", 650)])
    anomalies_df = anomalies.detect_machine_day_anomalies(
        create_table_df(spark, FACT, records),
        create_table_df(spark, MACHINES, []),
        targets_df,
    )
    assert_same_rows(
        anomalies_df.select("machine", F.day("start_date"), "main_departure"),
        [("Rated", 1, "downtime_share"), ("Unrated", 7, "speed_ratio")],
    )


@PARAMETRIZE_PLANTS
def test_anomalies_are_ranked_by_score(spark, request, plant):
    anomalies_pdf = (
        anomalies.query_unusual_machine_days(spark, request.getfixturevalue(plant))
        .toArrow()
        .to_pandas()
    )
    ranked_pdf = anomalies_pdf.sort_values("unusual_rank")
    assert list(ranked_pdf.unusual_rank) == list(range(1, len(anomalies_pdf) + 1))
    assert (
        ranked_pdf.score.is_monotonic_decreasing
        and (ranked_pdf.score > anomalies.SCORE_THRESHOLD).all()
    )
