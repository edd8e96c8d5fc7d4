import pytest
from pyspark.sql.functions import col, when

from tests.support import make_position_report, run_sql, collect_sorted_tuples
from trilane import queries
from trilane.plans.duckdb_sql import ON_GLOBE
from trilane.plans.ship.duckdb_sql import HAS_KNOWN_DESTINATION, NAME
from trilane.plans.ship.models import predicted_destinations, predicted_statuses
from trilane.sources.tables import read_table


def test_status_model_outperforms_majority_class_baseline(spark, data_dir):
    input_dir = data_dir("sf0.1")
    reports = run_sql(
        input_dir, "SELECT mmsi, navigational_status FROM ship_positions"
    ).to_pandas()
    train_reports = reports[
        reports.navigational_status.between(0, 14) & (reports.mmsi % 5 != 0)
    ]
    predictions = queries.ship_status_model(spark, input_dir).toPandas()
    assert len(predictions) == len(reports) - len(train_reports)
    assert set(predictions.predicted_status) <= set(train_reports.navigational_status)
    assert (
        predictions.held_out == predictions.navigational_status.between(0, 14)
    ).all()

    holdout_labels = predictions[predictions.held_out].navigational_status
    baseline_accuracy = (
        holdout_labels == train_reports.navigational_status.mode()[0]
    ).mean()
    assert (
        holdout_labels == predictions[predictions.held_out].predicted_status
    ).mean() >= baseline_accuracy + 0.15


def test_destination_model_outperforms_majority_class_baseline(spark, data_dir):
    input_dir = data_dir("sf0.1")
    ships = run_sql(
        input_dir,
        f"""SELECT mmsi, arg_max({NAME}, reported_at) FILTER ({HAS_KNOWN_DESTINATION}) AS label
        FROM ship_positions WHERE {ON_GLOBE} GROUP BY mmsi""",
    ).to_pandas()
    train_mask = ships.label.notna() & (ships.mmsi % 5 != 0)
    predictions = queries.ship_destination_model(spark, input_dir).toPandas()
    assert sorted(zip(predictions.mmsi, predictions.destination_name)) == sorted(
        zip(ships[~train_mask].mmsi, ships[~train_mask].label)
    )
    assert set(predictions.predicted_name) <= set(ships[train_mask].label)

    labelled = predictions.dropna()
    baseline_accuracy = (
        labelled.destination_name == ships[train_mask].label.mode()[0]
    ).mean()
    assert (
        labelled.destination_name == labelled.predicted_name
    ).mean() >= baseline_accuracy + 0.05


@pytest.mark.parametrize(
    ("model", "answer", "prediction"),
    [
        (predicted_statuses, "navigational_status", "predicted_status"),
        (predicted_destinations, "destination", "predicted_name"),
    ],
)
def test_models_have_no_label_leakage(spark, data_dir, model, answer, prediction):
    positions_df = read_table(spark, data_dir("sf0.01"), "ship_positions").where(
        ON_GLOBE
    )
    is_holdout = col("mmsi") % 2 == 0
    masked_df = positions_df.withColumn(answer, when(~is_holdout, col(answer))).drop(
        "raw_payload"
    )
    original_predictions, masked_predictions = (
        collect_sorted_tuples(model(df, is_holdout), "mmsi", prediction)
        for df in (positions_df, masked_df)
    )
    assert original_predictions == masked_predictions


@pytest.mark.parametrize(
    ("teacher", "status", "port"), [(10, None, None), (1, 7, "kiel")]
)
def test_models_handle_zero_or_one_training_example(
    spark, landing, teacher, status, port
):
    landing.add(
        ship_positions=[
            make_position_report(teacher, 0, navigational_status=7, destination="KIEL"),
            make_position_report(2, 0, sog=None, latitude=-33.0),
        ]
    )
    statuses_df = queries.ship_status_model(spark, landing.dir).where("mmsi = 2")
    assert collect_sorted_tuples(statuses_df, "held_out", "predicted_status") == [
        (False, status)
    ]
    destinations_df = queries.ship_destination_model(spark, landing.dir).where(
        "mmsi = 2"
    )
    assert collect_sorted_tuples(destinations_df) == [(2, None, port)]


def test_injected_anomalies_rank_above_normal_traffic(spark, landing):
    def make_track(mmsi, **overrides):
        return [
            make_position_report(
                mmsi, 600 * step, **{"longitude": 8 + step / 20, "cog": 85.0}
            )
            | (overrides if step in (10, 11) else {})
            for step in range(20)
        ] + [
            make_position_report(mmsi, 600 * step, longitude=9.01, sog=0.0)
            for step in range(20, 25)
        ]

    anomalies = {
        "false_position": {"latitude": 0.0, "longitude": 0.0},
        "drifting": {"sog": 0.9},
        "loitering": {"sog": 0.1},
        "off_pattern": {"cog": 265.0},
    }
    reports = [row for mmsi in range(100, 160) for row in make_track(mmsi)]
    for mmsi, overrides in enumerate(anomalies.values()):
        reports += make_track(mmsi, **overrides)

    ranked_df = queries.ship_track_anomalies(
        spark, landing.add(ship_positions=reports).dir
    )
    findings = [
        row[1:]
        for row in collect_sorted_tuples(ranked_df, "anomaly_rank", "mmsi", "finding")
    ]
    assert sorted(findings[:4]) == list(enumerate(anomalies))
    assert findings[4:] == [(mmsi, "normal") for mmsi in range(100, 160)]
