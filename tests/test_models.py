"""Tests for model quality on held-out data, data leakage and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import day, table, values
from tests.compare import assert_same_rows, run_sql
from wakeledger.functions.times import is_in_dates
from wakeledger.jobs import training
from wakeledger.models.anomalies import compute_anomaly_scores
from wakeledger.plans.boiler import RATE
from wakeledger.plans.consumption import get_valid_rows
from wakeledger.queries.predictions import SPLIT_DATE
from wakeledger.sources.filesystem import Journal
from wakeledger.sources.inputs import ReportDatabase
from wakeledger.sources.tables import read_table
from wakeledger.sources.warehouse import Warehouse


def get_latest_quality(warehouse: Warehouse, model_name: str) -> dict:
    return Journal(
        warehouse.spark, warehouse.path(f"models/{model_name}/quality")
    ).records()[-1]


@pytest.fixture
def consumption(spark, sample_tables):
    return read_table(spark, sample_tables, "consumption")


@pytest.fixture
def roster(spark, sample_tables):
    return read_table(spark, sample_tables, "roster")


def test_boiler_model_beats_mean_baseline(warehouse, consumption, sample_tables):
    scored_pdf = training.train_boiler_rate(
        warehouse, consumption, SPLIT_DATE
    ).toPandas()
    train_mean = run_sql(
        f"""SELECT avg({RATE}) FROM consumption
        WHERE span_name = 'Propelling' AND machine_id = 6 AND batch_date < '{SPLIT_DATE}'
            AND isfinite(seawater_temperature + ave_output + {RATE})""",
        sample_tables,
    )[0][0].as_py()
    model_mae = scored_pdf.excess_rate.abs().mean()
    baseline_mae = (scored_pdf[RATE] - train_mean).abs().mean()
    assert model_mae <= 0.9 * baseline_mae
    assert (scored_pdf.expected_rate >= 0).all()
    expected_metrics = {
        "examples": len(scored_pdf),
        "model_error": model_mae,
        "baseline_error": baseline_mae,
    }
    assert get_latest_quality(warehouse, "boiler_rate") == pytest.approx(
        expected_metrics
    )


def test_saved_boiler_model_has_no_holdout_leakage(spark, warehouse, consumption):
    is_holdout = col("batch_date") >= SPLIT_DATE
    perturbed_df = consumption.withColumn(
        RATE, col(RATE) * when(is_holdout, 9).otherwise(1)
    )
    training.train_boiler_rate(warehouse, perturbed_df, SPLIT_DATE)
    scored_df = training.score_boiler_rate(warehouse, consumption.where(is_holdout))
    assert_same_rows(
        scored_df, training.train_boiler_rate(warehouse, consumption, SPLIT_DATE)
    )


def test_boiler_model_requires_only_one_training_example(spark, warehouse):
    base_row = {"seawater_temperature": 20.0, "ave_output": 50.0, RATE: 0.7}
    extreme_row = base_row | {"seawater_temperature": 1e300, "batch_date": day(9)}
    df = table(spark, "consumption", base_row, extreme_row)
    assert training.train_boiler_rate(warehouse, df, day(1)).isEmpty()
    scored_df = training.train_boiler_rate(warehouse, df, day(9))
    assert_same_rows(scored_df.select("expected_rate"), [(0.7,)])


def test_imputed_feed_rates_beat_mean_baseline(spark, warehouse, sample_tables):
    database = ReportDatabase.from_folder(spark, sample_tables)
    imputed_df = training.impute_feed_rates(warehouse, database, SPLIT_DATE)
    pdf = imputed_df.toPandas()
    train = pdf[pdf.reporttime < str(SPLIT_DATE)]
    holdout = pdf[pdf.reporttime >= str(SPLIT_DATE)]
    model_mae = (holdout.measured_rate - holdout.estimated_rate).abs().mean()
    assert (
        model_mae
        <= 0.8 * (holdout.measured_rate - train.measured_rate.mean()).abs().mean()
    )
    assert get_latest_quality(warehouse, "feed_rate")["model_error"] == pytest.approx(
        model_mae
    )
    assert (pdf.estimated_rate > 0).all() and np.isfinite(pdf.estimated_rate).all()
    assert pdf.filled_rate.equals(pdf.measured_rate.fillna(pdf.estimated_rate))

    factor = when(col("reporttime").cast("date") >= SPLIT_DATE, 9).otherwise(1)
    perturbed_db = database._replace(
        feed_rate=database.feed_rate.withColumn("qa", col("qa") * factor)
    )
    reimputed_df = training.impute_feed_rates(warehouse, perturbed_db, SPLIT_DATE)
    assert_same_rows(
        reimputed_df[["eventid", "estimated_rate"]],
        imputed_df[["eventid", "estimated_rate"]],
    )


def test_missed_deliveries_get_higher_probabilities(warehouse, roster, consumption):
    pdf = training.train_missing_reports(
        warehouse, roster, consumption, SPLIT_DATE
    ).toPandas()
    probabilities = pdf.miss_probability.to_numpy()
    margins = probabilities[pdf.missed, None] - probabilities[~pdf.missed]
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.7
    assert pdf.miss_probability.between(0, 1).all()
    assert get_latest_quality(warehouse, "missing_reports")[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_forecast_uses_only_earlier_deliveries(warehouse, roster, consumption):
    scored_df = training.train_missing_reports(
        warehouse, roster, consumption, SPLIT_DATE
    )
    run_date = SPLIT_DATE.replace(day=9)
    history_df = consumption.where(col("batch_date") < run_date)
    forecast_df = training.forecast_missing_reports(
        warehouse, roster, history_df, run_date
    )
    assert_same_rows(
        forecast_df, scored_df.where(is_in_dates([run_date])).drop("missed")
    )


def test_miss_probability_defaults_to_half_without_history(spark, warehouse):
    roster = table(spark, "roster", {"imono": 1})
    consumption = table(spark, "consumption")
    scored_df = training.train_missing_reports(warehouse, roster, consumption, day(1))
    assert_same_rows(scored_df, [(1, day(2), True, 0.5)])


def test_operating_modes_are_compact_clusters(spark, warehouse, consumption):
    pdf = training.learn_operating_modes(warehouse, consumption).toPandas()
    features = pdf[["temperature", "engine_output", "boiler_rate"]]
    points = features / features.std(ddof=0)
    centroids = points.groupby(pdf.mode_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.mode_no).mean() >= 0.95
    assert squared_distances[pdf.index, pdf.mode_no].sum() <= 0.5 * points.size

    stored_df = spark.read.parquet(warehouse.path("models/operating_modes"))
    expected = (
        features.groupby(pdf.mode_no).mean().assign(events=pdf.mode_no.value_counts())
    )
    assert_same_rows(stored_df, expected.itertuples())


def test_assigns_modes_with_fewer_points_than_clusters(spark, warehouse):
    base_row = {"seawater_temperature": 20.0, "ave_output": 50.0}
    rows = (
        base_row | {"event_id": event_id, RATE: rate}
        for event_id, rate in zip("abc", (1.0, 1.0, 2.0))
    )
    assigned_df = training.learn_operating_modes(
        warehouse, table(spark, "consumption", *rows)
    )
    assert values(assigned_df, "event_id", "mode_no") == [("a", 0), ("b", 0), ("c", 1)]


def test_four_distinct_points_yield_four_modes_even_when_close(spark, warehouse):
    base_row = {"seawater_temperature": 20.0, "ave_output": 50.0}
    rows = (
        base_row | {"event_id": str(rate), RATE: rate}
        for rate in (1.0, 1.001, 1.002, 900.0)
    )
    modes_df = training.learn_operating_modes(
        warehouse, table(spark, "consumption", *rows)
    )
    assert modes_df.select("mode_no").distinct().count() == 4


def test_injected_anomalies_get_highest_scores(spark, any_size):
    def make_event(event_id: str, rate: float = 20.0, **overrides) -> list[dict]:
        base_row = {
            "event_id": event_id,
            "oil_name": "VLSFO",
            "is_dg1_used": "1",
        } | overrides
        return [
            base_row | {"machine_id": 1, RATE: rate},
            base_row | {"machine_id": 6, RATE: 1.0},
        ]

    rows = [row for i in range(40) for row in make_event(f"e{i}", 19.5 + i / 40)]
    rows += [row for i in range(9) for row in make_event(f"big{i}", 200.0, imono=2)]
    rows += make_event("rate", 200.0) + make_event("mix", oil_name="LNG")
    rows += make_event("generators", is_dg2_used="1", is_dg3_used="1")
    rows += make_event("corrected", 200.0) + make_event("corrected", batch_date=day(3))
    scores_df = compute_anomaly_scores(
        get_valid_rows(table(spark, "consumption", *rows))
    )
    assert values(scores_df.where("anomaly_score > 1"), "event_id", "main_reason") == [
        ("generators", "generators"),
        ("mix", "mix"),
        ("rate", "rate"),
    ]
