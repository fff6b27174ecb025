"""Test models against exact solutions and simple baselines on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from lagledger.definitions import has_sql_definition
from lagledger.files import SharedPath
from lagledger.jobs import all_jobs
from lagledger.models.forecast import forecast_hourly_api_load
from lagledger.models.predictions import predict_run_time, predict_slow_api_calls
from lagledger.models.slowness import query_and_user_slowness
from lagledger.models.working_hours import cluster_users_by_hours
from lagledger.plans.storage.loading import scan_log_table
from lagledger.sources import Logs
from tests.support import at, query_source, records, sorted_tuples, write_source

HOLDOUT_DATE = "2024-01-29"
JOBS_WITHOUT_SQL_DEFINITION = [
    name for name in all_jobs() if not has_sql_definition(name)
]


def read(source_dir, sql: str) -> pd.DataFrame:
    return query_source(source_dir, sql).to_pandas()


def assert_factors_solve_the_ridge_problem(spark, source_dir) -> None:
    runs = read(
        source_dir,
        "FROM query_audit WHERE query_id + run_by IS NOT NULL AND time_to_finish >= 0",
    )
    design = pd.concat(
        {"query": pd.get_dummies(runs.query_id), "user": pd.get_dummies(runs.run_by)},
        axis=1,
    )
    x = design.to_numpy(float)
    y = np.log1p(runs.time_to_finish.to_numpy())
    exact_coefficients = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean())
    )

    factors = sorted_tuples(query_and_user_slowness(spark, source_dir))
    assert [row[:3] for row in factors] == [
        (*feature, count) for feature, count in design.sum().items()
    ]
    assert [row[3] for row in factors] == pytest.approx(
        np.exp(exact_coefficients), rel=0.01
    )


def test_slowness_model_matches_ridge_and_removes_intermediate_tables(
    spark, sample_logs, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lagledger.models.slowness.shared_folder",
        lambda session: SharedPath(session, tmp_path),
    )
    assert_factors_solve_the_ridge_problem(spark, sample_logs)
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.usefixtures("spread_out")
def test_slowness_model_matches_ridge_on_skewed_data(spark, awkward_logs):
    assert_factors_solve_the_ridge_problem(spark, awkward_logs)


def test_run_time_predictions_beat_per_query_median_baseline(spark, sample_logs):
    runs = read(
        sample_logs,
        "SELECT DISTINCT * FROM query_audit WHERE query_id IS NOT NULL AND time_to_finish >= 0",
    )
    runs = (
        runs.set_index("audit_id")
        .sort_index()
        .assign(log_ms=lambda df: np.log1p(df.time_to_finish))
    )
    train = runs[runs.time_of_exec < HOLDOUT_DATE]
    holdout = runs[runs.time_of_exec >= HOLDOUT_DATE]
    medians = holdout.query_id.map(train.groupby("query_id").log_ms.median()).fillna(
        train.log_ms.median()
    )

    predicted = (
        predict_run_time(spark, sample_logs)
        .toPandas()
        .set_index("audit_id")
        .sort_index()
    )
    assert predicted.actual_ms.to_dict() == holdout.time_to_finish.to_dict()
    assert (np.log1p(predicted.predicted_ms) - holdout.log_ms).abs().mean() < (
        medians - holdout.log_ms
    ).abs().mean()


def test_slow_call_scores_beat_per_url_baseline_and_are_calibrated(spark, sample_logs):
    calls = read(
        sample_logs,
        """SELECT DISTINCT call_id, call_start_time, call_end_time >= call_start_time + INTERVAL 1 SECOND AS slow,
               concat(method, regexp_replace(url, '[0-9]', '', 'g')) AS pattern
           FROM api_calls WHERE call_end_time >= call_start_time""",
    ).set_index("call_id")
    train = calls[calls.call_start_time < HOLDOUT_DATE]
    holdout = calls[calls.call_start_time >= HOLDOUT_DATE]
    slow_rates = holdout.pattern.map(train.groupby("pattern").slow.mean()).fillna(
        train.slow.mean()
    )

    scored = predict_slow_api_calls(spark, sample_logs).toPandas().set_index("call_id")
    assert (
        len(scored) == len(holdout) and scored.slow.to_dict() == holdout.slow.to_dict()
    )
    assert (
        scored.score.rank()[holdout.slow].mean()
        > slow_rates.rank()[holdout.slow].mean()
    )
    assert scored.score.mean() == pytest.approx(holdout.slow.mean(), abs=0.02)


def test_predictions_handle_edge_cases_without_label_leakage(spark, awkward_logs):
    logs = Logs(spark, awkward_logs)

    def replace_holdout_outcomes(df, time_col: str, outcome_col: str, value):
        is_holdout = col(time_col).cast("date") >= HOLDOUT_DATE
        return df.withColumn(
            outcome_col, when(is_holdout, value).otherwise(col(outcome_col))
        )

    modified_logs = {
        "query_audit": replace_holdout_outcomes(
            logs.query_audit, "time_of_exec", "time_to_finish", 7
        ),
        "api_calls": replace_holdout_outcomes(
            logs.api_calls, "call_start_time", "call_end_time", col("call_start_time")
        ),
    }
    for job, upper_bound in ((predict_run_time, 1e9), (predict_slow_api_calls, 1)):
        before = {
            row_id: value
            for row_id, _, value in sorted_tuples(job(spark, awkward_logs))
        }
        after = {
            row_id: value
            for row_id, _, value in sorted_tuples(job(spark, modified_logs))
        }
        assert before and all(0 <= value <= upper_bound for value in after.values())
        assert before == pytest.approx({row_id: after[row_id] for row_id in before})


def test_forecast_beats_seasonal_mean_baseline_without_data_leakage(spark, sample_logs):
    hours = read(
        sample_logs,
        "SELECT date_diff('hour', DATE '2024-01-01', call_start_time) AS hour FROM api_calls",
    )
    weeks = np.bincount(hours.hour.dropna().astype(int), minlength=5 * 168).reshape(
        5, 168
    )

    starts, actual, forecast = map(
        list, zip(*sorted_tuples(forecast_hourly_api_load(spark, sample_logs)))
    )
    assert starts == list(pd.date_range(HOLDOUT_DATE, periods=168, freq="h"))
    assert actual == weeks[4].tolist()
    assert (
        np.abs(forecast - weeks[4]).mean()
        < np.abs(weeks[:4].mean(axis=0) - weeks[4]).mean()
    )

    train = Logs(spark, sample_logs, last_day=at("28 00:00").date()).api_calls
    assert [
        row[2]
        for row in sorted_tuples(forecast_hourly_api_load(spark, {"api_calls": train}))
    ] == pytest.approx(forecast)


def test_clusters_converge_with_inertia_comparable_to_six_hour_buckets(
    spark, sample_logs
):
    calls = read(
        sample_logs, "SELECT user_id, hour(call_start_time) AS hour FROM api_calls"
    ).dropna()
    counts = pd.crosstab(calls.user_id, calls.hour).loc[lambda df: df.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    def compute_inertia(labels) -> float:
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    users, totals, clusters = map(
        np.array, zip(*sorted_tuples(cluster_users_by_hours(spark, sample_logs)))
    )
    assert dict(zip(users, totals)) == counts.sum(axis=1).to_dict()
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    centroid_offsets = (
        profiles.to_numpy()[:, None] - profiles.groupby(clusters).mean().to_numpy()
    )
    assert (
        (centroid_offsets**2).sum(axis=2).argmin(axis=1) + 1 == clusters
    ).mean() >= 0.95
    assert compute_inertia(clusters) <= 1.25 * compute_inertia(
        counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )


@pytest.mark.parametrize(
    ("hours", "clusters"), [([9, 3, 9, 3, 20], 3), ([9] * 30 + [1, 2, 3, 4], 4)]
)
def test_few_distinct_profiles_populate_as_many_clusters_as_possible(
    spark, tmp_path, hours, clusters
):
    calls = [
        (user * 20 + n, user, at(f"15 {hour:02}:00"))
        for user, hour in enumerate(hours)
        for n in range(20)
    ]
    source = write_source(
        tmp_path, api_calls=records("call_id user_id call_start_time", *calls)
    )
    cluster_ids = [
        row[2] for row in sorted_tuples(cluster_users_by_hours(spark, source))
    ]
    assert list(dict.fromkeys(cluster_ids)) == list(range(1, clusters + 1))
    assert len(set(zip(hours, cluster_ids))) == len(set(hours))


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL_DEFINITION)
def test_jobs_handle_empty_logs(spark, empty_logs, tmp_path, name):
    source = empty_logs
    if name == "expire_old_logs":
        scan_log_table(spark, empty_logs, output=tmp_path)
        source = tmp_path / "tables"
    assert len(sorted_tuples(all_jobs()[name](spark, source))) == (
        168 if name == "forecast_hourly_api_load" else 0
    )
